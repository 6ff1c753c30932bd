"""Laws that hold for any input, checked on the stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from tickframe.operators import pairs, stats
from tickframe.sources.tables import daily_bars


@pytest.fixture(scope="module")
def bars(spark, data_root):
    return daily_bars(spark, os.path.join(data_root, "odd"), ["sym", "trade_date", "close", "volume"])


def test_histogram_frequencies_sum_to_counts(bars):
    hist = stats.histogram(bars, "close").groupBy("sym").agg(F.sum("frequency").alias("f"),
                                                             F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    counts = bars.where("close is not null").groupBy("sym").count()
    joined = hist.join(counts, "sym").collect()
    assert joined and all(r["f"] == r["count"] and 1 <= r["lo"] and r["hi"] <= 20 for r in joined)


def test_median_is_a_value_and_iqr_non_negative(bars):
    med = stats.median_iqr(bars, "close")
    assert med.where("iqr < 0").count() == 0
    values = bars.select("sym", F.col("close").alias("median")).distinct()
    assert med.join(values, ["sym", "median"], "left_anti").count() == 0


def test_correlation_is_within_bounds(bars):
    assert pairs.correlation(bars, "close").where("pcc < -1 or pcc > 1").count() == 0


def test_approximate_quartiles_respect_rank_bound(bars):
    approx = stats.approx_median_iqr(bars, "volume")
    exact_rank = (bars.where("volume is not null")
                  .groupBy("sym").agg(F.count("*").alias("m"), F.sort_array(F.collect_list("volume")).alias("s")))
    for r in approx.join(exact_rank, "sym").collect():
        m, s = r["m"], r["s"]
        slack = 0.001 * m + 1
        lo = max(0, int(m // 2 - slack))
        hi = min(m - 1, int(m // 2 + slack))
        assert r["median"] in s[lo:hi + 1]


def test_exact_positions_match_sorting_for_many_sizes(spark):
    rows = [(f"S{n}", float((i * 7919) % (n + 3))) for n in range(1, 60) for i in range(n)]
    df = spark.createDataFrame(rows, "sym string, close double")
    got = {r["sym"]: (r["median"], r["iqr"]) for r in stats.median_iqr(df, "close").collect()}
    for n in range(1, 60):
        s = sorted(x for sym, x in rows if sym == f"S{n}")
        assert got[f"S{n}"] == (s[n // 2], s[(3 * n) // 4] - s[n // 4])


def test_exact_positions_when_the_sketch_is_approximate(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    big = rng.integers(0, 40000, size=60000).astype(float) / 4.0
    skewed = np.concatenate([np.full(30000, 5.0), rng.normal(100.0, 30.0, size=30000).round(2)])
    rows = [("BIG", float(x)) for x in big] + [("SKEW", float(x)) for x in skewed]
    df = spark.createDataFrame(rows, "sym string, close double").repartition(6)
    got = {r["sym"]: (r["median"], r["iqr"]) for r in stats.median_iqr(df, "close").collect()}
    for sym, values in (("BIG", big), ("SKEW", skewed)):
        s = np.sort(values)
        m = len(s)
        assert got[sym] == (s[m // 2], s[(3 * m) // 4] - s[m // 4])
