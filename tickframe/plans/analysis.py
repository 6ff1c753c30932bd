"""The analysis job: raw quote files in, fourteen text reports out.

The job loads and validates the quote files once (invalid lines are set
aside with their reason), keeps the loaded bars in memory, and builds every
report from them. Count, extremes, means, variances and kurtosis of both
columns come from one aggregation; correlation, order statistics and block
averages each take their own distributed plan. Each report is written as one
text file (the block-average reports, which grow with the input, as ordered
parts), replacing an earlier output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import pairs, reports, series, stats
from tickframe.plans.quote_loads import load_quote_files_to
from tickframe.sources import sinks
from tickframe.sources.tables import daily_bars, quote_file_lines
from tickframe.session import stored, work_dir

REPORT_ORDER = [
    reports.SUMMARY_FILE, reports.PRICE_MEDIAN_FILE, reports.PRICE_MODE_FILE,
    reports.VOLUME_MEDIAN_FILE, reports.VOLUME_MODE_FILE, reports.VARIANCE_FILE,
    reports.PRICE_HISTOGRAM_FILE, reports.VOLUME_HISTOGRAM_FILE, reports.PRICE_PCC_FILE,
    reports.VOLUME_PCC_FILE, reports.PRICE_KURTOSIS_FILE, reports.VOLUME_KURTOSIS_FILE,
    reports.PRICE_MOVING_AVERAGE_FILE, reports.VOLUME_MOVING_AVERAGE_FILE,
]
# Reports that grow with the input and may span several ordered parts.
MULTI_PART = {reports.PRICE_MOVING_AVERAGE_FILE, reports.VOLUME_MOVING_AVERAGE_FILE}


def moments(bars: DataFrame) -> DataFrame:
    """One aggregation with every moment statistic of close and volume per symbol."""
    c = F.col("close")
    v = F.col("volume").cast("double")
    agg = bars.groupBy("sym").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("close").alias("min_price"), F.max("close").alias("max_price"),
        F.avg(c).alias("mean_price"),
        F.min("volume").cast("bigint").alias("min_volume"),
        F.max("volume").cast("bigint").alias("max_volume"),
        F.avg(v).alias("mean_volume"),
        F.count(c).alias("m_price"), F.count(v).alias("m_volume"),
        F.var_samp(c).alias("vs_price"), F.var_samp(v).alias("vs_volume"),
        F.var_pop(c).alias("vp_price"), F.var_pop(v).alias("vp_volume"),
        F.kurtosis(c).alias("g_price"), F.kurtosis(v).alias("g_volume"))
    return agg


def _variance_from(m: DataFrame, literal: bool) -> DataFrame:
    if literal:
        vp = F.col("vp_price") - F.lit(1.0)
        vv = F.col("vp_volume") - F.lit(1.0)
    else:
        vp, vv = F.col("vs_price"), F.col("vs_volume")
    return m.select("sym", vp.alias("var_price"), F.sqrt(vp).alias("sd_price"),
                    vv.alias("var_volume"), F.sqrt(vv).alias("sd_volume"))


def _kurtosis_from(m: DataFrame, metric: str, literal: bool) -> DataFrame:
    kurt = stats.kurtosis_column(F.col(f"m_{metric}"), F.col(f"g_{metric}"), F.col(f"vp_{metric}"), literal)
    return m.where(F.col(f"m_{metric}") > 0).select("sym", kurt.alias("kurtosis"))


def build_reports(bars: DataFrame, literal: bool = False, correlations: DataFrame | None = None,
                  moment_table: DataFrame | None = None) -> dict[str, DataFrame]:
    """All fourteen reports of ``bars`` (sym, trade_date, close, volume) as line tables.

    ``correlations`` and ``moment_table`` may pass in a ``pair_correlations``
    result of close and volume and a ``moments`` table computed (and cached)
    by the caller.
    """
    m = moment_table if moment_table is not None else moments(bars)
    both = correlations if correlations is not None else pairs.pair_correlations(bars, ["close", "volume"])
    out = {
        reports.SUMMARY_FILE: reports.summary_report(m),
        reports.PRICE_MEDIAN_FILE: reports.price_median_report(stats.median_iqr(bars, "close")),
        reports.PRICE_MODE_FILE: reports.price_mode_report(stats.mode(bars, "close")),
        reports.VOLUME_MEDIAN_FILE: reports.volume_median_report(stats.median_iqr(bars, "volume")),
        reports.VOLUME_MODE_FILE: reports.volume_mode_report(stats.mode(bars, "volume")),
        reports.VARIANCE_FILE: reports.variance_report(_variance_from(m, literal)),
        reports.PRICE_HISTOGRAM_FILE: reports.histogram_report(
            stats.histogram(bars, "close"), reports.PRICE_HISTOGRAM_HEADER),
        reports.VOLUME_HISTOGRAM_FILE: reports.histogram_report(
            stats.histogram(bars, "volume"), reports.VOLUME_HISTOGRAM_HEADER),
        reports.PRICE_PCC_FILE: reports.correlation_matrix_report(
            pairs.select_correlation(both, "close", literal)),
        reports.VOLUME_PCC_FILE: reports.correlation_matrix_report(
            pairs.select_correlation(both, "volume", literal)),
        reports.PRICE_KURTOSIS_FILE: reports.kurtosis_report(_kurtosis_from(m, "price", literal)),
        reports.VOLUME_KURTOSIS_FILE: reports.kurtosis_report(_kurtosis_from(m, "volume", literal)),
        reports.PRICE_MOVING_AVERAGE_FILE: reports.moving_average_report(
            series.block_average(bars, "close")),
        reports.VOLUME_MOVING_AVERAGE_FILE: reports.moving_average_report(
            series.block_average(bars, "volume")),
    }
    return out


def write_report(lines: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Store a report's lines, write them under ``output_dir/name``, return them."""
    kept = stored(lines, "report-lines")
    target = f"{output_dir.rstrip('/')}/{name}"
    if name in MULTI_PART:
        sinks.write_text_parts(kept, target)
    else:
        sinks.write_single_text_file(kept, target)
    return kept


def analyze_lines(lines: DataFrame, output_dir: str, literal: bool = False,
                  parallel_reports: int = 7) -> DataFrame:
    """Load quote-file lines once and write all fourteen reports into ``output_dir``.

    Invalid lines are stored with their reason under ``output_dir/_load``.
    Returns (report, line_no, line) for every written line.
    """
    valid, _ = load_quote_files_to(lines, f"{output_dir.rstrip('/')}/_load")
    bars = valid.select("sym", "trade_date", "close", "volume").persist(StorageLevel.MEMORY_AND_DISK)
    # Both correlation matrices come from one pass of the pair kernel.
    both = pairs.pair_correlations(bars, ["close", "volume"]).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per symbol, shared by the summary, variance and kurtosis reports.
    m = moments(bars).persist(StorageLevel.MEMORY_AND_DISK)
    built = build_reports(bars, literal, both, m)
    # The reports are independent jobs over the same cached bars: submitting
    # them together lets the scheduler fill the cluster with all of them.
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        done = dict(zip(REPORT_ORDER, pool.map(lambda name: write_report(built[name], output_dir, name),
                                               REPORT_ORDER)))
    m.unpersist()
    both.unpersist()
    bars.unpersist()
    written = [done[name].select(F.lit(name).alias("report"), "line_no", "line") for name in REPORT_ORDER]
    return reduce(DataFrame.unionByName, written)


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quote files anywhere under ``folder`` as (file_name, line_no, line) rows.

    Each file is read whole and split on newlines, so line numbers are exact.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    body = F.regexp_replace("value", "\n\\z", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n")).alias("i", "line")).select(
        "file_name", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def analyze(spark: SparkSession, input_path: str, output_dir: str, literal: bool = False,
            input_format: str = "lines") -> DataFrame:
    """The analysis job: ``input_path`` is a stored line table or a folder of raw files."""
    lines = (spark.read.parquet(input_path).select("file_name", "line_no", "line")
             if input_format == "lines" else read_delivered_files(spark, input_path))
    return analyze_lines(lines, output_dir, literal)


def analyze_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen reports of the delivered quote files, written to a fresh folder."""
    return analyze_lines(quote_file_lines(spark, data_dir), work_dir(spark, "analysis"))


def analyze_quotes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen reports with the legacy variance, correlation and kurtosis formulas."""
    return analyze_lines(quote_file_lines(spark, data_dir), work_dir(spark, "analysis-literal"), literal=True)


# -- single reports over the delivered daily bars -----------------------------

def _report_job(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    bars = daily_bars(spark, data_dir, ["sym", "trade_date", "close", "volume"])
    return write_report(build(bars), work_dir(spark, "report"), name)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.SUMMARY_FILE,
                       lambda b: reports.summary_report(moments(b)))


def report_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.PRICE_MEDIAN_FILE,
                       lambda b: reports.price_median_report(stats.median_iqr(b, "close")))


def report_median_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VOLUME_MEDIAN_FILE,
                       lambda b: reports.volume_median_report(stats.median_iqr(b, "volume")))


def report_mode_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.PRICE_MODE_FILE,
                       lambda b: reports.price_mode_report(stats.mode(b, "close")))


def report_mode_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VOLUME_MODE_FILE,
                       lambda b: reports.volume_mode_report(stats.mode(b, "volume")))


def report_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VARIANCE_FILE,
                       lambda b: reports.variance_report(_variance_from(moments(b), False)))


def report_variance_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VARIANCE_FILE,
                       lambda b: reports.variance_report(_variance_from(moments(b), True)))


def report_histogram_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.PRICE_HISTOGRAM_FILE,
                       lambda b: reports.histogram_report(stats.histogram(b, "close"),
                                                          reports.PRICE_HISTOGRAM_HEADER))


def report_histogram_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VOLUME_HISTOGRAM_FILE,
                       lambda b: reports.histogram_report(stats.histogram(b, "volume"),
                                                          reports.VOLUME_HISTOGRAM_HEADER))


def report_kurtosis_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.PRICE_KURTOSIS_FILE,
                       lambda b: reports.kurtosis_report(_kurtosis_from(moments(b), "price", False)))


def report_kurtosis_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VOLUME_KURTOSIS_FILE,
                       lambda b: reports.kurtosis_report(_kurtosis_from(moments(b), "volume", False)))


def report_kurtosis_price_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.PRICE_KURTOSIS_FILE,
                       lambda b: reports.kurtosis_report(_kurtosis_from(moments(b), "price", True)))


def report_kurtosis_volume_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VOLUME_KURTOSIS_FILE,
                       lambda b: reports.kurtosis_report(_kurtosis_from(moments(b), "volume", True)))


def report_moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.PRICE_MOVING_AVERAGE_FILE,
                       lambda b: reports.moving_average_report(series.block_average(b, "close")))


def report_moving_average_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VOLUME_MOVING_AVERAGE_FILE,
                       lambda b: reports.moving_average_report(series.block_average(b, "volume")))


def correlation_matrix_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.PRICE_PCC_FILE,
                       lambda b: reports.correlation_matrix_report(pairs.correlation(b, "close")))


def correlation_matrix_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VOLUME_PCC_FILE,
                       lambda b: reports.correlation_matrix_report(pairs.correlation(b, "volume")))


def correlation_matrix_price_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.PRICE_PCC_FILE,
                       lambda b: reports.correlation_matrix_report(pairs.correlation(b, "close", literal=True)))


def correlation_matrix_volume_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, reports.VOLUME_PCC_FILE,
                       lambda b: reports.correlation_matrix_report(pairs.correlation(b, "volume", literal=True)))


# -- SQL statements of the same results, for cross-checking with DuckDB over the
# stored tables registered as views under their own names. The number format
# rounds half up from the shortest decimal form of each double, as the report
# format does, and never cuts a value wider than its field. ------------------

def _pad(text: str, width: int) -> str:
    return f"(CASE WHEN length({text}) >= {width} THEN {text} ELSE lpad({text}, {width}, ' ') END)"


def _fixed_sql(x: str, width: int, decimals: int = 2) -> str:
    digits = (f"CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {decimals}) "
              f"AS DECIMAL(38,{decimals}))")
    text = (f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN 'NaN' "
            f"WHEN isinf({x}) THEN CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END "
            f"WHEN {x} < 0 AND {digits} = 0 THEN '-' || CAST({digits} AS VARCHAR) "
            f"ELSE CAST({digits} AS VARCHAR) END)")
    return _pad(text, width) if width else text


def _int_sql(x: str, width: int) -> str:
    return _pad(f"COALESCE(CAST({x} AS VARCHAR), 'NaN')", width)


def _keyed_report_sql(stats_sql: str, header: str, fields: list[str], order: str = "sym") -> str:
    line = " || chr(9) || ".join(fields)
    return f"""
WITH s AS ({stats_sql})
SELECT 1 AS line_no, '{header}' AS line
UNION ALL
SELECT ROW_NUMBER() OVER (ORDER BY {order}) + 1 AS line_no, {line} AS line FROM s
"""


def _report_sqls(literal: bool) -> dict[str, str]:
    from tickframe.plans import statistics as st
    corr_price = st.CORRELATION_PRICE_LITERAL_SQL if literal else st.CORRELATION_PRICE_SQL
    corr_volume = st.CORRELATION_VOLUME_LITERAL_SQL if literal else st.CORRELATION_VOLUME_SQL
    variance = st.VARIANCE_SD_LITERAL_SQL if literal else st.VARIANCE_SD_SQL
    kurt_price = st.KURTOSIS_PRICE_LITERAL_SQL if literal else st.KURTOSIS_PRICE_SQL
    kurt_volume = st.KURTOSIS_VOLUME_LITERAL_SQL if literal else st.KURTOSIS_VOLUME_SQL
    sym4 = _pad("sym", 4)
    return {
        reports.SUMMARY_FILE: _keyed_report_sql(st.SUMMARY_SQL, reports.SUMMARY_HEADER, [
            sym4, _int_sql("n", 5), _fixed_sql("min_price", 10), _fixed_sql("max_price", 10),
            _fixed_sql("mean_price", 10), _int_sql("min_volume", 11), _int_sql("max_volume", 11),
            _fixed_sql("mean_volume", 11)]),
        reports.PRICE_MEDIAN_FILE: _keyed_report_sql(st.MEDIAN_IQR_PRICE_SQL, reports.PRICE_MEDIAN_HEADER, [
            sym4, _fixed_sql("median", 12), _fixed_sql("iqr", 10)]),
        reports.PRICE_MODE_FILE: _keyed_report_sql(st.MODE_PRICE_SQL, reports.PRICE_MODE_HEADER, [
            sym4, _fixed_sql("mode", 10)]),
        reports.VOLUME_MEDIAN_FILE: _keyed_report_sql(st.MEDIAN_IQR_VOLUME_SQL, reports.VOLUME_MEDIAN_HEADER, [
            sym4, _int_sql("median", 13), _int_sql("iqr", 11)]),
        reports.VOLUME_MODE_FILE: _keyed_report_sql(st.MODE_VOLUME_SQL, reports.VOLUME_MODE_HEADER, [
            sym4, _int_sql("mode", 11)]),
        reports.VARIANCE_FILE: _keyed_report_sql(variance, reports.VARIANCE_HEADER, [
            sym4, _fixed_sql("var_price", 15), _fixed_sql("sd_price", 9), _fixed_sql("var_volume", 16),
            _fixed_sql("sd_volume", 10)]),
        reports.PRICE_HISTOGRAM_FILE: _keyed_report_sql(st.HISTOGRAM_PRICE_SQL, reports.PRICE_HISTOGRAM_HEADER, [
            sym4, _int_sql("bucket", 13), _int_sql("frequency", 9)], "sym, bucket"),
        reports.VOLUME_HISTOGRAM_FILE: _keyed_report_sql(st.HISTOGRAM_VOLUME_SQL, reports.VOLUME_HISTOGRAM_HEADER, [
            sym4, _int_sql("bucket", 13), _int_sql("frequency", 9)], "sym, bucket"),
        reports.PRICE_PCC_FILE: _matrix_sql(corr_price),
        reports.VOLUME_PCC_FILE: _matrix_sql(corr_volume),
        reports.PRICE_KURTOSIS_FILE: _keyed_report_sql(kurt_price, reports.KURTOSIS_HEADER, [
            sym4, _fixed_sql("kurtosis", 0)]),
        reports.VOLUME_KURTOSIS_FILE: _keyed_report_sql(kurt_volume, reports.KURTOSIS_HEADER, [
            sym4, _fixed_sql("kurtosis", 0)]),
        reports.PRICE_MOVING_AVERAGE_FILE: _keyed_report_sql(
            st.MOVING_AVERAGE_PRICE_SQL, reports.MOVING_AVERAGE_HEADER,
            [sym4, _pad("strftime(trade_date, '%Y-%m-%d')", 10), _fixed_sql("average", 0)], "sym, block"),
        reports.VOLUME_MOVING_AVERAGE_FILE: _keyed_report_sql(
            st.MOVING_AVERAGE_VOLUME_SQL, reports.MOVING_AVERAGE_HEADER,
            [sym4, _pad("strftime(trade_date, '%Y-%m-%d')", 10), _fixed_sql("average", 0)], "sym, block"),
    }


def _matrix_sql(pairs_sql: str) -> str:
    blank = reports.MATRIX_BLANK
    return f"""
WITH p AS ({pairs_sql}),
axis AS (SELECT sym, ROW_NUMBER() OVER (ORDER BY sym) AS i
         FROM (SELECT sym1 AS sym FROM p UNION SELECT sym2 FROM p)),
cells AS (SELECT a.i, b.i AS j, {_fixed_sql('p.pcc', 0, 3)} || chr(9) AS cell
          FROM axis a JOIN axis b ON b.i > a.i LEFT JOIN p ON p.sym1 = a.sym AND p.sym2 = b.sym),
r AS (SELECT a.i, a.sym, string_agg(c.cell, '' ORDER BY c.j) AS cells
      FROM axis a LEFT JOIN cells c ON c.i = a.i GROUP BY a.i, a.sym)
SELECT 1 AS line_no, '{blank}' || chr(9) || COALESCE((SELECT string_agg({_pad('sym', 5)} || chr(9), '' ORDER BY i)
                                                     FROM axis), '') AS line
UNION ALL
SELECT i + 1, {_pad('sym', 5)} || chr(9) || repeat('{blank}' || chr(9), CAST(i AS INTEGER)) || COALESCE(cells, '')
FROM r
"""


_DEFAULT_REPORTS = _report_sqls(False)
_LITERAL_REPORTS = _report_sqls(True)

REPORT_SUMMARY_SQL = _DEFAULT_REPORTS[reports.SUMMARY_FILE]
REPORT_MEDIAN_PRICE_SQL = _DEFAULT_REPORTS[reports.PRICE_MEDIAN_FILE]
REPORT_MEDIAN_VOLUME_SQL = _DEFAULT_REPORTS[reports.VOLUME_MEDIAN_FILE]
REPORT_MODE_PRICE_SQL = _DEFAULT_REPORTS[reports.PRICE_MODE_FILE]
REPORT_MODE_VOLUME_SQL = _DEFAULT_REPORTS[reports.VOLUME_MODE_FILE]
REPORT_VARIANCE_SQL = _DEFAULT_REPORTS[reports.VARIANCE_FILE]
REPORT_VARIANCE_LITERAL_SQL = _LITERAL_REPORTS[reports.VARIANCE_FILE]
REPORT_HISTOGRAM_PRICE_SQL = _DEFAULT_REPORTS[reports.PRICE_HISTOGRAM_FILE]
REPORT_HISTOGRAM_VOLUME_SQL = _DEFAULT_REPORTS[reports.VOLUME_HISTOGRAM_FILE]
CORRELATION_MATRIX_PRICE_SQL = _DEFAULT_REPORTS[reports.PRICE_PCC_FILE]
CORRELATION_MATRIX_VOLUME_SQL = _DEFAULT_REPORTS[reports.VOLUME_PCC_FILE]
CORRELATION_MATRIX_PRICE_LITERAL_SQL = _LITERAL_REPORTS[reports.PRICE_PCC_FILE]
CORRELATION_MATRIX_VOLUME_LITERAL_SQL = _LITERAL_REPORTS[reports.VOLUME_PCC_FILE]
REPORT_KURTOSIS_PRICE_SQL = _DEFAULT_REPORTS[reports.PRICE_KURTOSIS_FILE]
REPORT_KURTOSIS_VOLUME_SQL = _DEFAULT_REPORTS[reports.VOLUME_KURTOSIS_FILE]
REPORT_KURTOSIS_PRICE_LITERAL_SQL = _LITERAL_REPORTS[reports.PRICE_KURTOSIS_FILE]
REPORT_KURTOSIS_VOLUME_LITERAL_SQL = _LITERAL_REPORTS[reports.VOLUME_KURTOSIS_FILE]
REPORT_MOVING_AVERAGE_PRICE_SQL = _DEFAULT_REPORTS[reports.PRICE_MOVING_AVERAGE_FILE]
REPORT_MOVING_AVERAGE_VOLUME_SQL = _DEFAULT_REPORTS[reports.VOLUME_MOVING_AVERAGE_FILE]


def _analysis_sql(report_sqls: dict[str, str]) -> str:
    from tickframe.plans.quote_loads import QUOTE_LINES_CTE
    parts = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, line_no, line FROM ({report_sqls[name]})" for name in REPORT_ORDER)
    return f"""
WITH {QUOTE_LINES_CTE},
daily_bars AS (SELECT sym, trade_date, close, volume FROM loaded)
{parts}
"""


ANALYZE_QUOTES_SQL = _analysis_sql(_DEFAULT_REPORTS)
ANALYZE_QUOTES_LITERAL_SQL = _analysis_sql(_LITERAL_REPORTS)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m tickframe.plans.analysis -i INPUT -o OUTPUT [--literal] [--raw]``.

    INPUT is a stored quote-file line table (Parquet with file_name, line_no,
    line) or, with ``--raw``, a folder of delivered CSV files.
    """
    import argparse

    from tickframe.session import build_session

    parser = argparse.ArgumentParser(description="Write the fourteen quote statistics reports.")
    parser.add_argument("-i", "--input", required=True)
    parser.add_argument("-o", "--output", required=True)
    parser.add_argument("--literal", action="store_true", help="use the legacy report formulas")
    parser.add_argument("--raw", action="store_true", help="INPUT is a folder of raw quote files")
    args = parser.parse_args(argv)
    spark = build_session(app_name="tickframe-analysis")
    result = analyze(spark, args.input, args.output, args.literal, "raw" if args.raw else "lines")
    result.groupBy("report").count().orderBy("report").show(truncate=False)


if __name__ == "__main__":
    main()
