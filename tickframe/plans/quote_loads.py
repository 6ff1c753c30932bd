"""Quote-file loading, bar versioning and the canonical quotes table.

The load classifies every delivered line once (typed values plus the first
rule it breaks) and writes that classification as one Parquet dataset
partitioned by outcome; valid bars and quarantined lines are both read from
it, so the raw lines are parsed a single time however many outputs follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as bar_ops
from tickframe.sources import quote_files, sinks
from tickframe.sources.tables import QUOTE_COLUMNS, daily_bars, instruments, quote_file_lines
from tickframe.session import work_dir

CLASSIFIED_SCHEMA = ("file_name STRING, line_no INT, line STRING, sym STRING, trade_date DATE, "
                     "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
                     "adj_close DOUBLE, reason STRING, outcome STRING")


def load_quote_files_to(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Parse, validate and store quote-file lines under ``target``.

    Writes ``target/outcome=loaded`` (typed bars) and
    ``target/outcome=quarantined`` (lines with their reason) in one pass,
    replacing an earlier load. Returns (valid bars, quarantined lines).
    """
    classified = quote_files.classify_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")))
    classified.write.mode("overwrite").partitionBy("outcome").parquet(target)
    spark = lines.sparkSession
    stored = spark.read.schema(CLASSIFIED_SCHEMA).parquet(target)
    return (quote_files.valid_bars(stored.where(F.col("outcome") == "loaded")),
            quote_files.quarantined(stored.where(F.col("outcome") == "quarantined")))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_file_lines(spark, data_dir)


def drop_quote_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-file lines without any header line."""
    return quote_files.drop_headers(_lines(spark, data_dir))


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-file fields bound by header name, as text."""
    return quote_files.read_quotes(_lines(spark, data_dir))


def project_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol, date, close and volume of quote-file lines, leniently typed."""
    return quote_files.project_metrics(_lines(spark, data_dir))


def load_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed bars of the quote files, written to a fresh load folder."""
    valid, _ = load_quote_files_to(_lines(spark, data_dir), work_dir(spark, "quote-load"))
    return valid


def quarantine_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-file lines that cannot be loaded, with the first failing rule."""
    _, rejected = load_quote_files_to(_lines(spark, data_dir), work_dir(spark, "quote-load"))
    return rejected


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current delivered bar per symbol and date."""
    return bar_ops.latest_bars(daily_bars(spark, data_dir))


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered bar with each basic rule it breaks."""
    return bar_ops.validate_bars(daily_bars(spark, data_dir), instruments(spark, data_dir))


def merge_quote_files_into(stored: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Load the quote files, upsert them into ``stored`` and write the merged table.

    ``stored`` is a merged table or ``stored_versions`` of delivered bars.
    ``root/load`` keeps the load and ``root/bars`` the merged table. ``stored``
    is only read, so a stop half-way loses nothing and a rerun into the same
    root writes the same table; the next merge goes to a root of its own.
    """
    valid, _ = load_quote_files_to(lines, f"{root}/load")
    merged = bar_ops.merge_versions(stored, valid)
    merged.write.mode("overwrite").parquet(f"{root}/bars")
    return stored.sparkSession.read.schema(merged.schema).parquet(f"{root}/bars")


def merge_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered bars with the quote files upserted: the last delivered version wins."""
    merged = merge_quote_files_into(bar_ops.stored_versions(daily_bars(spark, data_dir)), _lines(spark, data_dir),
                                    work_dir(spark, "bar-merge"))
    return merged.select(*QUOTE_COLUMNS, "source", "delivered_at")


def build_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical quotes table: current stock and fund bars, then the index series."""
    from tickframe.plans.index_ingest import index_quotes
    root = work_dir(spark, "quotes")
    merged = merge_quote_files_into(bar_ops.stored_versions(daily_bars(spark, data_dir)), _lines(spark, data_dir), root)
    quotes = bar_ops.canonical_quotes(merged, index_quotes(spark, data_dir))
    quotes.write.mode("overwrite").parquet(f"{root}/quotes")
    return spark.read.parquet(f"{root}/quotes").select(*QUOTE_COLUMNS)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bars dataset created by appending daily bars, then the loaded quote-file bars."""
    root = work_dir(spark, "bar-append")
    target = f"{root}/bars"
    sinks.append_rows(daily_bars(spark, data_dir, QUOTE_COLUMNS), target)
    valid, _ = load_quote_files_to(_lines(spark, data_dir), f"{root}/load")
    sinks.append_rows(valid.select(*QUOTE_COLUMNS), target)
    return spark.read.parquet(target).select(*QUOTE_COLUMNS)


def merge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of files delivered in December 2026, compacted into one text dataset."""
    return sinks.merge_files(_lines(spark, data_dir), "2026-12-", work_dir(spark, "merged"))


def write_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote-file lines written as gzip text and read back."""
    return sinks.write_compressed(_lines(spark, data_dir), work_dir(spark, "compressed"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each delivered file under its date folder, then count files and bytes per folder."""
    root = work_dir(spark, "delivered")
    sinks.store_files_by_folder(_lines(spark, data_dir), root)
    return sinks.file_inventory(spark, root)



# -- SQL statements of the same results, for cross-checking with DuckDB over the
# stored tables registered as views under their own names. ---------------------

_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _dec(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DECIMAL}) THEN CAST({x} AS DOUBLE) END"


# CTEs: every data line bound to its file's first header, typed, with its reason.
QUOTE_LINES_CTE = rf"""
p AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM quote_file_lines),
k AS (SELECT *, CASE WHEN trim(t) = '' THEN 'blank' WHEN split_part(t, ',', 1) = 'Sym' THEN 'header'
                     ELSE 'data' END AS kind FROM p),
h AS (SELECT file_name, arg_min(t, line_no) AS header, MIN(line_no) AS hline
      FROM k WHERE kind = 'header' GROUP BY file_name),
d AS (SELECT k.file_name, k.line_no, k.line, string_split(k.t, ',') AS parts,
             string_split(h.header, ',') AS hp, COALESCE(h.hline < k.line_no, false) AS has_header
      FROM k LEFT JOIN h ON k.file_name = h.file_name WHERE k.kind = 'data'),
b AS (SELECT file_name, line_no, line, has_header, len(parts) AS n_fields, len(hp) AS n_header,
             parts[list_position(hp, 'Sym')] AS sym, parts[list_position(hp, 'Date')] AS date,
             parts[list_position(hp, 'Open')] AS open, parts[list_position(hp, 'High')] AS high,
             parts[list_position(hp, 'Low')] AS low, parts[list_position(hp, 'Close')] AS close,
             parts[list_position(hp, 'Volume')] AS volume, parts[list_position(hp, 'Adjusted')] AS adjusted
      FROM d),
c AS (SELECT file_name, line_no, line, has_header, n_fields, n_header, sym,
             CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END
               AS trade_date,
             {_dec('open')} AS open, {_dec('high')} AS high, {_dec('low')} AS low, {_dec('close')} AS close,
             CASE WHEN regexp_full_match(volume, '-?[0-9]+') THEN TRY_CAST(volume AS BIGINT) END AS volume,
             {_dec('adjusted')} AS adj_close
      FROM b),
classified AS (SELECT *, CASE WHEN NOT has_header THEN 'no_header'
                              WHEN n_fields < n_header THEN 'short_line'
                              WHEN trade_date IS NULL THEN 'bad_date'
                              WHEN close IS NULL THEN 'bad_close'
                              WHEN volume IS NULL THEN 'bad_volume' END AS reason FROM c),
loaded AS (SELECT file_name, line_no, sym, trade_date, open, high, low, close, volume, adj_close
           FROM classified WHERE reason IS NULL)
"""

DROP_QUOTE_HEADERS_SQL = """
SELECT file_name, line_no, line FROM quote_file_lines WHERE split_part(line, ',', 1) <> 'Sym'
"""

READ_QUOTES_SQL = f"""
WITH {QUOTE_LINES_CTE}
SELECT file_name, line_no, sym, date, open, high, low, close, volume, adjusted FROM b WHERE has_header
"""

PROJECT_METRICS_SQL = f"""
WITH {QUOTE_LINES_CTE}
SELECT file_name, line_no, sym, trade_date, close, volume FROM c WHERE has_header
"""

LOAD_QUOTE_FILES_SQL = f"""
WITH {QUOTE_LINES_CTE}
SELECT * FROM loaded
"""

QUARANTINE_QUOTE_LINES_SQL = f"""
WITH {QUOTE_LINES_CTE}
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

LATEST_BARS_SQL = """
SELECT sym, market_code, trade_date, open, high, low, close, volume, adj_close, feed, received_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sym, trade_date ORDER BY received_at DESC,
        feed DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
        high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST,
        market_code DESC NULLS LAST) AS rn
      FROM daily_bars)
WHERE rn = 1
"""

VALIDATE_BARS_SQL = """
WITH r AS (SELECT b.*, i.delisted_on, i.sym IS NOT NULL AS known
           FROM daily_bars b LEFT JOIN instruments i ON b.sym = i.sym)
SELECT sym, trade_date, feed, received_at, 'null_close' AS rule FROM r WHERE close IS NULL
UNION ALL SELECT sym, trade_date, feed, received_at, 'bad_close' FROM r WHERE close IS NOT NULL AND close <= 0
UNION ALL SELECT sym, trade_date, feed, received_at, 'high_below_low' FROM r WHERE high < low
UNION ALL SELECT sym, trade_date, feed, received_at, 'close_outside_range' FROM r
  WHERE high >= low AND close IS NOT NULL AND (close < low OR close > high)
UNION ALL SELECT sym, trade_date, feed, received_at, 'negative_volume' FROM r WHERE volume < 0
UNION ALL SELECT sym, trade_date, feed, received_at, 'unknown_symbol' FROM r WHERE NOT known
UNION ALL SELECT sym, trade_date, feed, received_at, 'after_delisting' FROM r
  WHERE delisted_on IS NOT NULL AND trade_date >= delisted_on
"""

MERGE_QUOTE_FILES_SQL = f"""
WITH {QUOTE_LINES_CTE},
versions AS (
  SELECT sym, trade_date, open, high, low, close, volume, adj_close, 'bars' AS source,
         CAST(received_at AS TIMESTAMP) AS delivered_at, 0 AS rnk, NULL::VARCHAR AS f, NULL::INTEGER AS l, feed
  FROM daily_bars
  UNION ALL
  SELECT sym, trade_date, open, high, low, close, volume, adj_close, 'file',
         CAST(CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) + INTERVAL 1 DAY
              AS TIMESTAMP) - INTERVAL 1 MICROSECOND,
         1, file_name, line_no, NULL
  FROM loaded)
SELECT sym, trade_date, open, high, low, close, volume, adj_close, source, delivered_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sym, trade_date ORDER BY delivered_at DESC, rnk DESC,
        f DESC NULLS LAST, l DESC NULLS LAST, feed DESC NULLS LAST, close DESC NULLS LAST,
        volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
        adj_close DESC NULLS LAST) AS rn
      FROM versions)
WHERE rn = 1
"""

APPEND_ROWS_SQL = f"""
WITH {QUOTE_LINES_CTE}
SELECT sym, trade_date, open, high, low, close, volume, adj_close FROM daily_bars
UNION ALL
SELECT sym, trade_date, open, high, low, close, volume, adj_close FROM loaded
"""

MERGE_FILES_SQL = """
SELECT file_name, line_no, line FROM quote_file_lines WHERE contains(file_name, '2026-12-')
"""

WRITE_COMPRESSED_SQL = r"""
SELECT regexp_replace(line, '\r$', '') AS line FROM quote_file_lines
"""

FILE_INVENTORY_SQL = """
SELECT regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS folder,
       COUNT(DISTINCT file_name) AS n_files, SUM(strlen(line) + 1) AS n_bytes
FROM quote_file_lines GROUP BY 1
"""


def _build_quotes_sql() -> str:
    from tickframe.plans.index_ingest import INDEX_QUOTES_CTE
    merged = MERGE_QUOTE_FILES_SQL.replace("WITH ", "", 1)
    return f"""
WITH {INDEX_QUOTES_CTE},
merged AS (WITH {merged})
SELECT sym, trade_date, open, high, low, close, volume, adj_close FROM merged
UNION ALL
SELECT sym, trade_date, open, high, low, close, volume, adj_close FROM index_quotes WHERE trade_date IS NOT NULL
"""


BUILD_QUOTES_SQL = _build_quotes_sql()
