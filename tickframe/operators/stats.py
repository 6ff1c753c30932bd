"""Per-symbol statistics of one value column (closing price or volume).

Every statistic is a ``groupBy`` aggregation, so Spark combines partial
results on the map side before the shuffle and a symbol with very many rows
never has to fit in one task. Where an order statistic is needed (median,
quartiles, mode) the rows are first collapsed to (symbol, value, count), which
absorbs repeated rows, and exact positions are found by counting rather than
by sorting a whole symbol in one task.

Functions take a DataFrame, the grouping key columns and the value column, so
price and volume (and any other grouping, such as market) share one code path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import checkpoint_root

# Accuracy of the quantile sketch that narrows exact order statistics, as
# Spark's percentile_approx accuracy (rank error <= m / accuracy). The exact
# step then ranks about 6 / accuracy of a key's values around each target.
BAND_ACCURACY = 1000
# Accuracy of the approximate median and IQR (rank error <= m / 10000).
SKETCH_ACCURACY = 10000


# Parts into which join_per_key deals the rows of each key.
KEY_PARTS = 16


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], *by: str) -> DataFrame:
    """Join rows with a table of one row per key, so that a key with very many rows spans several tasks.

    A hash of the columns ``by`` deals each key's rows to ``KEY_PARTS`` parts,
    and every part gets a copy of the key's one row.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(KEY_PARTS)))
    copies = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(KEY_PARTS - 1).cast("bigint"))))
    return dealt.join(copies, [*keys, "_part"]).drop("_part")


def summary_stats(bars: DataFrame, key: str | Sequence[str] = "sym",
                  price: str = "close", volume: str = "volume") -> DataFrame:
    """Row count and min, max and mean of price and of volume, one pass.

    Nulls are skipped by each statistic, but every row counts in ``n``.
    """
    keys = _keys(key)
    return bars.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(price).cast("double").alias("min_price"),
        F.max(price).cast("double").alias("max_price"),
        F.avg(price).alias("mean_price"),
        F.min(volume).cast("bigint").alias("min_volume"),
        F.max(volume).cast("bigint").alias("max_volume"),
        F.avg(volume).alias("mean_volume"),
    )


def variance_sd(bars: DataFrame, key: str | Sequence[str] = "sym", price: str = "close",
                volume: str = "volume", literal: bool = False) -> DataFrame:
    """Variance and standard deviation of price and of volume.

    The default is the sample variance (divisor m - 1, null below two
    values). ``literal=True`` gives the population variance minus one, the
    legacy report formula, whose square root is NaN when
    the variance is below one.
    """
    keys = _keys(key)
    vol = F.col(volume).cast("double")
    if literal:
        vp = F.var_pop(price) - F.lit(1.0)
        vv = F.var_pop(vol) - F.lit(1.0)
    else:
        vp = F.var_samp(price)
        vv = F.var_samp(vol)
    out = bars.groupBy(*keys).agg(vp.alias("var_price"), vv.alias("var_volume"))
    return out.select(*keys, "var_price", F.sqrt("var_price").alias("sd_price"),
                      "var_volume", F.sqrt("var_volume").alias("sd_volume"))


def kurtosis_column(n: Column, pop_kurtosis: Column, var_pop: Column,
                    literal: bool = False) -> Column:
    """Bias-corrected sample excess kurtosis from population moments.

    ``pop_kurtosis`` is Spark's ``kurtosis`` (m4 / m2^2 - 3, null for a
    constant series). The default converts it to
    n(n+1)Σz⁴/((n-1)(n-2)(n-3)) - 3(n-1)²/((n-2)(n-3)) with z taken against
    the sample standard deviation. ``literal=True`` takes z against the
    defective deviation sqrt(var_pop - 1): NaN when var_pop <= 1.
    All arithmetic is in doubles; null below four values.
    """
    nd = n.cast("double")
    tail = F.lit(3.0) * (nd - 1) * (nd - 1) / ((nd - 2) * (nd - 3))
    if not literal:
        value = (nd - 1) * ((nd + 1) * pop_kurtosis + 6) / ((nd - 2) * (nd - 3))
        return F.when(n >= 4, value)
    # Σ(x - mean)^4 = n * (g + 3) * var_pop^2, and z uses sd^2 = var_pop - 1.
    sum_z4 = nd * (pop_kurtosis + 3) * var_pop * var_pop / ((var_pop - 1) * (var_pop - 1))
    value = nd * (nd + 1) * sum_z4 / ((nd - 1) * (nd - 2) * (nd - 3)) - tail
    return F.when(n < 4, F.lit(None).cast("double")).when(var_pop <= 1, F.lit(float("nan"))).otherwise(value)


def kurtosis(bars: DataFrame, value: str, key: str | Sequence[str] = "sym",
             literal: bool = False) -> DataFrame:
    """Per-key excess kurtosis of ``value`` (see ``kurtosis_column``)."""
    keys = _keys(key)
    x = F.col(value).cast("double")
    agg = bars.where(x.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.kurtosis(x).alias("_g"), F.var_pop(x).alias("_vp"))
    return agg.select(*keys, kurtosis_column(F.col("_n"), F.col("_g"), F.col("_vp"),
                                             literal).alias("kurtosis"))


def value_counts(bars: DataFrame, value: str, key: str | Sequence[str] = "sym") -> DataFrame:
    """(key, x, w): each distinct non-null value with its number of rows.

    Collapsing repeated values first keeps every later step proportional to
    the distinct values, and the map-side combine absorbs repeated rows.
    """
    keys = _keys(key)
    return (bars.where(F.col(value).isNotNull())
            .groupBy(*keys, F.col(value).alias("x"))
            .agg(F.count(F.lit(1)).alias("w")))


def mode(bars: DataFrame, value: str, key: str | Sequence[str] = "sym") -> DataFrame:
    """Most frequent exact value and its count; ties go to the smallest value."""
    keys = _keys(key)
    counts = value_counts(bars, value, keys)
    dtype = dict(counts.dtypes)["x"]
    # max over (count, reversed value) picks the highest count, then the
    # smallest value; bitwise NOT reverses integer order without overflow.
    rev = F.bitwise_not("x") if dtype in ("bigint", "int", "smallint", "tinyint") else -F.col("x")
    best = counts.groupBy(*keys).agg(F.max(F.struct(F.col("w"), rev.alias("r"), F.col("x"))).alias("b"))
    return best.select(*keys, F.col("b.x").alias("mode"), F.col("b.w").cast("bigint").alias("mode_count"))


def histogram(bars: DataFrame, value: str, key: str | Sequence[str] = "sym",
              buckets: int = 20) -> DataFrame:
    """Counts in equal-width, right-closed buckets over each key's own range.

    Bucket 1 holds the minimum; any other x goes to ceil((x - lo) / width)
    with width = (hi - lo) / buckets, clamped to ``buckets`` against
    rounding. Empty buckets are omitted.
    """
    keys = _keys(key)
    counts = value_counts(bars, value, keys).withColumn("x", F.col("x").cast("double"))
    bounds = counts.groupBy(*keys).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(buckets))
    bucket = F.when(F.col("x") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.ceil((F.col("x") - F.col("lo")) / width), F.lit(buckets)))
    return (join_per_key(counts, bounds, keys, "x")
            .groupBy(*keys, bucket.cast("int").alias("bucket"))
            .agg(F.sum("w").cast("bigint").alias("frequency")))


def _floor_position(m: Column, num: int, den: int) -> Column:
    return F.floor(m * F.lit(num) / F.lit(den)).cast("bigint")


def exact_positions(bars: DataFrame, value: str, targets: dict[str, tuple[int, int]],
                    key: str | Sequence[str] = "sym",
                    accuracy: int = BAND_ACCURACY) -> DataFrame:
    """Exact order statistics by position, without sorting a whole key.

    For each target ``name -> (num, den)`` returns s[floor(m * num / den)],
    where s is the key's non-null values sorted ascending from 0 and m their
    number. Steps, all distributed:

    1. A quantile sketch per key (``percentile_approx``, merged map-side)
       gives a value band [lo, hi] around each target fraction that is
       guaranteed to contain the target value.
    2. The rows are collapsed to (key, value, count); each key's count of
       values below the band and the few distinct values inside it are kept.
    3. A running count over each band, ordered by value, locates the exact
       position. A band holds about 6 / accuracy of the key's rows, and all
       of them when the key has fewer rows than the sketch keeps exactly.

    The per-key sketch table is checkpointed so that both uses of it see the
    same bands even if tasks are recomputed.
    """
    keys = _keys(key)
    x = F.col(value)
    margin = 3.0 / accuracy
    names = list(targets)
    fractions = []
    for name in names:
        num, den = targets[name]
        f = num / den
        fractions += [max(0.0, f - margin), min(1.0, f + margin)]
    vals = bars.where(x.isNotNull()).select(*keys, x.alias("x"))
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.percentile_approx("x", fractions, accuracy).alias("band"))
    checkpoint_root(bars.sparkSession)
    sketch = sketch.checkpoint(eager=True)
    counts = vals.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("w"))
    joined = join_per_key(counts, sketch, keys, "x")

    below = []
    in_band = []
    for i, name in enumerate(names):
        lo = F.col("band")[2 * i]
        hi = F.col("band")[2 * i + 1]
        below.append(F.sum(F.when(F.col("x") < lo, F.col("w")).otherwise(0)).alias(f"below_{i}"))
        in_band.append(F.when((F.col("x") >= lo) & (F.col("x") <= hi), F.lit(i)))
    below_df = joined.groupBy(*keys).agg(F.first("m").alias("m"), *below)

    band_rows = (joined.select(*keys, "x", "w", F.explode(F.filter(F.array(*in_band),
                                                                   lambda c: c.isNotNull())).alias("t")))
    w = Window.partitionBy(*keys, "t").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = band_rows.withColumn("upto", F.sum("w").over(w)).join(below_df, keys)

    picks = []
    for i, name in enumerate(names):
        num, den = targets[name]
        pos = _floor_position(F.col("m"), num, den)
        start = F.col(f"below_{i}") + F.col("upto") - F.col("w")
        end = F.col(f"below_{i}") + F.col("upto")
        hit = (F.col("t") == i) & (start <= pos) & (pos < end)
        picks.append(F.max(F.when(hit, F.col("x"))).alias(name))
    return ranked.groupBy(*keys).agg(*picks)


QUARTILE_TARGETS = {"q1": (1, 4), "median": (1, 2), "q3": (3, 4)}


def median_iqr(bars: DataFrame, value: str, key: str | Sequence[str] = "sym") -> DataFrame:
    """Exact upper median s[m div 2] and IQR s[3m div 4] - s[m div 4]."""
    keys = _keys(key)
    pos = exact_positions(bars, value, QUARTILE_TARGETS, keys)
    return pos.select(*keys, F.col("median"), (F.col("q3") - F.col("q1")).alias("iqr"))


def approx_median_iqr(bars: DataFrame, value: str, key: str | Sequence[str] = "sym",
                      accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Median and IQR from a mergeable quantile sketch, rank error <= m / accuracy.

    Values are always taken from the data. Suited to very long histories,
    where one pass with a bounded-size sketch per key is enough.
    """
    keys = _keys(key)
    x = F.col(value)
    q = (bars.where(x.isNotNull()).groupBy(*keys)
         .agg(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q")))
    return q.select(*keys, F.col("q")[1].alias("median"), (F.col("q")[2] - F.col("q")[0]).alias("iqr"))


def symbol_statistics(bars: DataFrame, value: str = "close", key: str | Sequence[str] = "sym") -> DataFrame:
    """All per-symbol statistics of one value column in one wide row.

    The moment statistics (count, mean, variance, kurtosis) share one
    aggregation; the order statistics share one collapsed value table.
    """
    keys = _keys(key)
    x = F.col(value).cast("double")
    moments = bars.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(x).alias("_m"),
        F.avg(x).alias("mean_price"),
        F.var_samp(x).alias("var_price"),
        F.kurtosis(x).alias("_g"),
        F.var_pop(x).alias("_vp"),
    ).where(F.col("_m") > 0)
    moments = moments.select(
        *keys, "n", "mean_price", "var_price", F.sqrt("var_price").alias("sd_price"),
        kurtosis_column(F.col("_m"), F.col("_g"), F.col("_vp")).alias("kurtosis"))
    med = median_iqr(bars, value, keys).select(
        *keys, F.col("median").cast("double").alias("median_price"),
        F.col("iqr").cast("double").alias("iqr_price"))
    mo = mode(bars, value, keys).select(*keys, F.col("mode").cast("double").alias("mode_price"), "mode_count")
    out = moments.join(med, keys).join(mo, keys)
    return out.select(*keys, "n", "mean_price", "median_price", "iqr_price", "mode_price",
                      "mode_count", "var_price", "sd_price", "kurtosis")
