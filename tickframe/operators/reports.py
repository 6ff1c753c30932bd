"""Tab-separated text reports of the per-symbol statistics.

Each report is a DataFrame ``(line_no, line)``: line 1 is the header, then
one line per symbol (or symbol and bucket, or symbol and block) sorted by
symbol in code-point order. Lines are built with JVM string functions. Only
tables bounded by the number of symbols are ordered as a whole; the block
average reports, which grow with the input, number lines within each symbol
and offset them by per-symbol counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.formatting import fixed, integer, tab_join, text
from tickframe.session import stored

# Report file names of the analysis job.
SUMMARY_FILE = "count_min_max_mean.txt"
PRICE_MEDIAN_FILE = "price_median_IQR.txt"
PRICE_MODE_FILE = "price_mode.txt"
VOLUME_MEDIAN_FILE = "volume_median_IQR.txt"
VOLUME_MODE_FILE = "volume_mode.txt"
VARIANCE_FILE = "variance_sd.txt"
PRICE_HISTOGRAM_FILE = "priceHistogram.txt"
VOLUME_HISTOGRAM_FILE = "volHistogram.txt"
PRICE_PCC_FILE = "pricePCC.txt"
VOLUME_PCC_FILE = "volumePCC.txt"
PRICE_KURTOSIS_FILE = "priceKurt.txt"
VOLUME_KURTOSIS_FILE = "volumeKurt.txt"
PRICE_MOVING_AVERAGE_FILE = "priceMovingAvg.txt"
VOLUME_MOVING_AVERAGE_FILE = "volumeMovingAvg.txt"

# Header lines, fields joined by tabs.
SUMMARY_HEADER = "Sym\tCount\tMin. Price\tMax. Price\tMean Price\tMin. Volume\tMax. Volume\tMean Volume"
PRICE_MEDIAN_HEADER = "Sym\tMedian Price\tIQR(Price)"
PRICE_MODE_HEADER = "Sym\tMode Price"
VOLUME_MEDIAN_HEADER = "Sym\tMedian Volume\tIQR(Volume)"
VOLUME_MODE_HEADER = "Sym\tMode Volume"
VARIANCE_HEADER = "Sym\tVariance(Price)\tSD(Price)\tVariance(Volume)\tSD(Volume)"
PRICE_HISTOGRAM_HEADER = "Sym\tPrice Bucket\tFrequency\t"
VOLUME_HISTOGRAM_HEADER = "Sym\tVolume Bucket\tFrequency\t"
MOVING_AVERAGE_HEADER = "Sym\tDate      \tAverage"
KURTOSIS_HEADER = "Sym\tKurtosis\t"
MATRIX_BLANK = "     "


def _with_header(spark: SparkSession, header: str, body: DataFrame) -> DataFrame:
    head = spark.createDataFrame([(1, header)], "line_no int, line string")
    return head.unionByName(body.select(F.col("line_no").cast("int"), "line"))


def number_lines(body: DataFrame, key: str, within: list[str]) -> DataFrame:
    """Add ``line_no`` (from 2, after the header) in order of ``key``, then ``within``.

    Lines are numbered within each key; each key is offset by the line counts
    of the keys before it, a running sum over a table with one row per key.
    So the only ordering of the whole report is over its keys (symbols).
    """
    per_key = body.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    prior = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_key.select(key, F.coalesce(F.sum("_k").over(prior), F.lit(0)).alias("_off"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*within)) if within else F.lit(1)
    return (body.join(offsets, key)
            .withColumn("line_no", F.col("_off") + rank + 1)
            .drop("_off"))


def keyed_lines(stats: DataFrame, header: str, line: Column, order: list[str]) -> DataFrame:
    """Header plus one line per row of ``stats``, numbered in ``order``.

    ``stats`` has one row per report key (symbol, or symbol and bucket), a
    table bounded by the symbol count times a constant; the report is one
    file written by one task, so one ranking window over it costs nothing
    extra.
    """
    w = Window.orderBy(*order)
    body = stats.select(line.alias("line"), (F.row_number().over(w) + 1).alias("line_no"))
    return _with_header(stats.sparkSession, header, body)


def summary_report(summary: DataFrame) -> DataFrame:
    line = tab_join(text(F.col("sym"), 4), integer(F.col("n"), 5),
                    fixed(F.col("min_price"), 10), fixed(F.col("max_price"), 10),
                    fixed(F.col("mean_price"), 10), integer(F.col("min_volume"), 11),
                    integer(F.col("max_volume"), 11), fixed(F.col("mean_volume"), 11))
    return keyed_lines(summary, SUMMARY_HEADER, line, ["sym"])


def price_median_report(median_iqr: DataFrame) -> DataFrame:
    line = tab_join(text(F.col("sym"), 4), fixed(F.col("median"), 12), fixed(F.col("iqr"), 10))
    return keyed_lines(median_iqr, PRICE_MEDIAN_HEADER, line, ["sym"])


def volume_median_report(median_iqr: DataFrame) -> DataFrame:
    line = tab_join(text(F.col("sym"), 4), integer(F.col("median"), 13), integer(F.col("iqr"), 11))
    return keyed_lines(median_iqr, VOLUME_MEDIAN_HEADER, line, ["sym"])


def price_mode_report(mode: DataFrame) -> DataFrame:
    line = tab_join(text(F.col("sym"), 4), fixed(F.col("mode"), 10))
    return keyed_lines(mode, PRICE_MODE_HEADER, line, ["sym"])


def volume_mode_report(mode: DataFrame) -> DataFrame:
    line = tab_join(text(F.col("sym"), 4), integer(F.col("mode"), 11))
    return keyed_lines(mode, VOLUME_MODE_HEADER, line, ["sym"])


def variance_report(variance: DataFrame) -> DataFrame:
    line = tab_join(text(F.col("sym"), 4), fixed(F.col("var_price"), 15), fixed(F.col("sd_price"), 9),
                    fixed(F.col("var_volume"), 16), fixed(F.col("sd_volume"), 10))
    return keyed_lines(variance, VARIANCE_HEADER, line, ["sym"])


def histogram_report(histogram: DataFrame, header: str) -> DataFrame:
    line = tab_join(text(F.col("sym"), 4), integer(F.col("bucket"), 13), integer(F.col("frequency"), 9))
    return keyed_lines(histogram, header, line, ["sym", "bucket"])


def kurtosis_report(kurtosis: DataFrame) -> DataFrame:
    line = tab_join(text(F.col("sym"), 4), fixed(F.col("kurtosis")))
    return keyed_lines(kurtosis, KURTOSIS_HEADER, line, ["sym"])


def moving_average_report(blocks: DataFrame) -> DataFrame:
    """Header plus one line per (sym, block); line numbers come from per-symbol offsets."""
    line = tab_join(text(F.col("sym"), 4), text(F.date_format("trade_date", "yyyy-MM-dd"), 10),
                    fixed(F.col("average")))
    body = blocks.select("sym", "block", line.alias("line"))
    return _with_header(blocks.sparkSession, MOVING_AVERAGE_HEADER, number_lines(body, "sym", ["block"]))


def correlation_matrix_report(pairs: DataFrame) -> DataFrame:
    """The upper-triangle correlation matrix as text, k + 1 lines for k symbols.

    The axis is every symbol in a pair row. Each line holds one cell per
    symbol, so a line's length grows with k. A row's pairs are put in order of
    column, and each gap between them is filled with cells without a value.
    """
    # The pairs feed the axis and the cells; store them once so the
    # correlation behind them is computed once. Printed values take less room
    # than exact ones, as few of them differ.
    pairs = stored(pairs.select("sym1", "sym2", F.concat(fixed(F.col("pcc"), None, 3), F.lit("\t")).alias("cell")), "matrix-pairs")
    axis_syms = pairs.select(F.col("sym1").alias("sym")).union(pairs.select(F.col("sym2").alias("sym"))).distinct()
    axis = axis_syms.select("sym", F.row_number().over(Window.orderBy("sym")).alias("i"),
                            F.count(F.lit(1)).over(Window.partitionBy()).alias("k"))
    # One small row per symbol goes to the pairs.
    columns = F.broadcast(axis.select(F.col("sym").alias("sym2"), F.col("i").alias("j")))
    cells = (pairs.join(columns, "sym2")
             .select(F.col("sym1").alias("sym"), "j", "cell"))
    row_cells = cells.groupBy("sym").agg(F.array_sort(F.collect_list(F.struct("j", "cell"))).alias("c"))
    empty = F.concat(fixed(F.lit(None).cast("double"), None, 3), F.lit("\t"))

    def gap(after: Column, before: Column) -> Column:
        return F.repeat(empty, (before - after - 1).cast("int"))

    def with_gap(cell: Column, place: Column) -> Column:
        return F.concat(gap(F.coalesce(F.get("c", place - 1)["j"], F.col("i")), cell["j"]), cell["cell"])

    last = F.coalesce(F.get("c", F.size("c") - 1)["j"], F.col("i"))
    lines = axis.join(row_cells, "sym", "left").select(
        (F.col("i") + 1).alias("line_no"),
        F.concat(text(F.col("sym"), 5), F.lit("\t"), F.repeat(F.lit(MATRIX_BLANK + "\t"), F.col("i")),
                 F.coalesce(F.array_join(F.transform("c", with_gap), ""), F.lit("")),
                 gap(last, F.col("k") + 1)).alias("line"))
    head = axis.agg(F.array_sort(F.collect_list(F.struct("i", "sym"))).alias("a")).select(
        F.lit(1).alias("line_no"),
        F.concat(F.lit(MATRIX_BLANK + "\t"),
                 F.coalesce(F.array_join(F.transform("a", lambda s: F.concat(text(s["sym"], 5), F.lit("\t"))), ""),
                            F.lit(""))).alias("line"))
    return head.unionByName(lines).select(F.col("line_no").cast("int"), "line")
