"""The physical plans keep work inside the JVM and avoid all-pairs products."""

import os
import re

from tickframe.operators import bars as bar_ops
from tickframe.operators import pairs, stats
from tickframe.plans import statistics
from tickframe.sources.tables import daily_bars
from tickframe.streaming import market_days
from tickframe.streaming.batches import BARS_SCHEMA


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_stay_in_the_jvm(spark, data_root):
    bars = daily_bars(spark, os.path.join(data_root, "sf0.001"), ["sym", "close", "volume"])
    for df in (stats.summary_stats(bars), stats.variance_sd(bars), stats.kurtosis(bars, "close"),
               stats.mode(bars, "close"), stats.histogram(bars, "close")):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_correlation_has_no_cartesian_product(spark, data_root):
    bars = daily_bars(spark, os.path.join(data_root, "sf0.001"), ["sym", "trade_date", "close"])
    text = plan_text(pairs.correlation(bars, "close"))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    bars = daily_bars(spark, os.path.join(data_root, "sf0.001"), ["sym", "close", "volume"])
    text = bars.where("close > 10")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(close), GreaterThan(close,10.0)]" in text
    assert "ReadSchema: struct<sym:string,close:double,volume:bigint>" in text


def test_bar_versions_carry_each_column_once(spark):
    ranked = re.search(r"max\(struct\((.*?)\)\)", bar_ops.latest_bars(spark.createDataFrame([], BARS_SCHEMA))._jdf.queryExecution().optimizedPlan().toString())
    columns = re.findall(r"#\d+", ranked[1])
    assert len(columns) == len(set(columns)) == 9


def test_market_days_keep_a_row_per_symbol_and_month(spark, scratch):
    spark.createDataFrame([], market_days.COUNTS_SCHEMA).write.parquet(f"{scratch}/counts/batch_id=0")
    text = plan_text(market_days.market_day_counts(spark, scratch))
    assert not re.search(r"keys=\[[^]]*trade_date#\d+, sym#", text)


def test_returns_are_worked_out_before_they_are_correlated(spark, scratch):
    # Made-up bars: on the second day a later version replaces the first, and two versions tie but for the close.
    rows = [(sym, f"2020-01-0{day}", close, f"2020-01-0{day} {hour}:00:00") for sym in ("A", "B")
            for day, close, hour in ((1, 10.0, 18), (2, 99.0, 18), (2, 11.0, 19), (2, 12.0, 19), (3, 9.0, 18), (4, 9.5, 18))]
    bars = spark.createDataFrame(rows, "sym string, day string, close double, at string").selectExpr(
        "sym", "'M' as market_code", "date(day) as trade_date", "close as open", "close as high", "close as low", "close",
        "1L as volume", "close as adj_close", "'feed' as feed", "timestamp(at) as received_at")
    bars.write.parquet(f"{scratch}/daily_bars.parquet")
    assert sorted(bar_ops.latest_closes(bars).collect()) == sorted(bar_ops.latest_bars(bars).select("sym", "trade_date", "close").collect())
    found = statistics.return_correlation(spark, scratch)
    assert "received_at" not in plan_text(found)
    assert [(row.n_shared, round(row.pcc, 9)) for row in found.collect()] == [(3, 1.0)]
