"""The index ingest job and its steps.

From the download log and the downloaded lines, the job keeps each index's
newest successful download, drops its header line, parses it by position,
stores it as one partition per index (replacing only those of downloaded indices)
and registers one table per index. Indices whose download failed keep their
earlier partition; failed attempts are recorded with their status. Rerunning
the job, or running it again after a stop, gives the same store.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import bars as bar_ops
from tickframe.operators import stats
from tickframe.operators.pairs import correlation
from tickframe.plans import catalog
from tickframe.plans.catalog import INDEX_TABLE_DDL
from tickframe.sources import index_files
from tickframe.sources.index_files import INDEX_COLUMNS
from tickframe.sources.tables import index_fetches, index_file_lines, instruments, markets
from tickframe.session import stored, work_dir

STORE_COLUMNS = ["index_sym", *INDEX_COLUMNS]
# Constant query parameters of a dated index download URL.
DATED_URL_SUFFIX = "&g=d&a=9&b=1&c=1928&ignore=.csv"


def source_manifest(index_instruments: DataFrame, market_table: DataFrame, as_of: dt.date) -> DataFrame:
    """Table name, file name, storage path and download URL of each index as of a date.

    ``plain`` markets take the ticker only; ``dated`` markets take a caret
    escape and the as-of date as 0-based month, day and year. An index
    whose market is unknown gets a null URL.
    """
    idx = index_instruments.where(F.col("kind") == "index").select(
        F.col("sym").alias("index_sym"), "ticker", "market_code")
    mk = market_table.select("market_code", "url_base", "url_style")
    day = F.lit(as_of)
    table_name = catalog.index_table_name(F.col("ticker"))
    plain = F.concat(F.col("url_base"), F.lit("?s="), F.col("ticker"))
    dated = F.concat(F.col("url_base"), F.lit("?s=%5E"), F.col("ticker"),
                     F.lit("&d="), (F.month(day) - 1).cast("string"),
                     F.lit("&e="), F.dayofmonth(day).cast("string"),
                     F.lit("&f="), F.year(day).cast("string"), F.lit(DATED_URL_SUFFIX))
    url = F.when(F.col("url_style") == "plain", plain).when(F.col("url_style") == "dated", dated)
    return idx.join(mk, "market_code", "left").select(
        "index_sym", "market_code", table_name.alias("table_name"),
        F.concat(table_name, F.lit(".csv")).alias("file_name"),
        F.concat(F.lit("stockindex/"), table_name, F.lit("/"), table_name, F.lit(".csv")).alias("path"),
        url.alias("url"))


def write_index_store(rows: DataFrame, store: str, indices: DataFrame) -> None:
    """Write rows partitioned by index, replacing the partitions of ``indices`` and no others.

    An index without rows (its download held only a header) has its stored
    partition replaced by an empty one. The rebalance hint groups each index's
    rows into few files while letting adaptive execution split an index too
    large for one task.
    """
    spark = rows.sparkSession
    folders = catalog.partition_folders(spark, store, "index_sym")
    if folders:
        emptied = indices.select("index_sym").distinct().join(rows.select("index_sym").distinct(), "index_sym", "left_anti")
        nothing = spark.createDataFrame([], INDEX_TABLE_DDL)
        for folder in [folders[row["index_sym"]] for row in emptied.collect() if row["index_sym"] in folders]:
            nothing.write.mode("overwrite").parquet(folder)
    (rows.select(*STORE_COLUMNS).hint("rebalance", "index_sym")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("index_sym").parquet(store))


STORE_SCHEMA = f"{INDEX_TABLE_DDL}, index_sym STRING"


def read_index_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored rows; the partition column is read as text, never inferred."""
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*STORE_COLUMNS)


def ingest(spark: SparkSession, fetches: DataFrame, lines: DataFrame, root: str,
           instrument_table: DataFrame | None = None, namespace: str | None = None) -> DataFrame:
    """Run the ingest job into ``root`` and return the stored rows.

    Layout: ``root/store`` holds the index partitions, ``root/fetch_log``
    the failed attempts of this run. With ``instrument_table`` and
    ``namespace`` the stored partitions are registered as tables.
    """
    index_files.failed_fetches(fetches).write.mode("overwrite").parquet(f"{root}/fetch_log")
    rows = index_files.index_rows(fetches, lines, "latest")
    store = f"{root}/store"
    write_index_store(rows, store, index_files.chosen_fetches(fetches))
    spark.catalog.refreshByPath(store)
    if instrument_table is not None and namespace:
        catalog.ensure_namespace(spark, namespace, f"{root}/catalog")
        catalog.register_index_tables(spark, store, instrument_table, namespace)
    return read_index_store(spark, store)


def download_and_ingest(spark: SparkSession, manifest: DataFrame, root: str,
                        instrument_table: DataFrame | None = None, namespace: str | None = None,
                        timeout: float = 30.0) -> DataFrame:
    """Fetch every manifest URL on the executors, then run the ingest on what came back.

    Each run keeps its download log and lines under ``root/downloads/<run>``;
    an index whose download fails in this run keeps its stored partition.
    """
    from tickframe.sources.downloads import download

    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    fetches, lines = download(manifest, f"{root}/downloads/{run}", timeout)
    return ingest(spark, fetches, lines, root, instrument_table, namespace)


def namespace_for(root: str) -> str:
    """A catalog namespace private to one store."""
    return "tf_" + hashlib.sha1(root.encode()).hexdigest()[:12]


# -- jobs over the stored tables ----------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return index_fetches(spark, data_dir), index_file_lines(spark, data_dir)


def fetch_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every successful download with index and request time.

    Attempts without data (an error status or a time-out) are recorded with
    their status in a fetch log instead of failing the job.
    """
    fetches, lines = _inputs(spark, data_dir)
    index_files.failed_fetches(fetches).write.mode("overwrite").parquet(
        f"{work_dir(spark, 'fetch-log')}/fetch_log")
    return index_files.fetch_sources(fetches, lines)


def fetch_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index: attempts, successes, latest status and current download."""
    return index_files.fetch_status(index_fetches(spark, data_dir))


def source_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage and download locations of every index as of 2026-12-31."""
    return source_manifest(instruments(spark, data_dir), markets(spark, data_dir), dt.date(2026, 12, 31))


def drop_index_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded lines without each body's header line."""
    return index_files.drop_index_header(index_file_lines(spark, data_dir))


def read_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed positional index rows of all downloaded lines."""
    return index_files.read_index(index_file_lines(spark, data_dir))


def ingest_index_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ingest job into a fresh store; returns the stored rows."""
    fetches, lines = _inputs(spark, data_dir)
    root = work_dir(spark, "index-ingest")
    return ingest(spark, fetches, lines, root, instruments(spark, data_dir), namespace_for(root))


def write_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two writes into one store: earliest downloads, then latest for indices with two or more.

    The second write replaces only the partitions of the indices it covers.
    """
    fetches, lines = _inputs(spark, data_dir)
    store = f"{work_dir(spark, 'index-store')}/store"
    write_index_store(index_files.index_rows(fetches, lines, "earliest"), store, index_files.chosen_fetches(fetches, "earliest"))
    repeat = index_files.chosen_fetches(fetches, "latest").where(F.col("n_ok") >= 2).select("index_sym")
    latest = index_files.index_rows(fetches, lines, "latest").join(repeat, "index_sym", "left_semi")
    write_index_store(latest, store, repeat)
    return read_index_store(spark, store)


def _registered(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    fetches, lines = _inputs(spark, data_dir)
    root = work_dir(spark, "index-tables")
    namespace = namespace_for(root)
    rows = index_files.index_rows(fetches, lines, "latest")
    write_index_store(rows, f"{root}/store", index_files.chosen_fetches(fetches))
    catalog.ensure_namespace(spark, namespace, f"{root}/catalog")
    counts = catalog.register_index_tables(spark, f"{root}/store", instruments(spark, data_dir), namespace)
    return namespace, counts


def register_index_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then register one table per stored index; returns names and row counts."""
    return _registered(spark, data_dir)[1]


def show_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the index tables registered by the ingest job."""
    namespace, counts = _registered(spark, data_dir)
    names = [r["table_name"] for r in counts.select("table_name").collect()]
    return catalog.show_tables(spark, namespace, names)


def _first_table(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The registered table of the smallest index symbol, named in upper case."""
    namespace, _ = _registered(spark, data_dir)
    registered = [t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary]
    names = (instruments(spark, data_dir)
             .select(F.col("sym").alias("index_sym"), catalog.index_table_name(F.col("ticker")).alias("table_name"))
             .where(F.col("table_name").isin(registered))
             .orderBy("index_sym").limit(1).collect())
    return namespace, names[0]["table_name"].upper()


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the first registered index table, named in upper case."""
    namespace, name = _first_table(spark, data_dir)
    return catalog.scan_table(spark, name, namespace)


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 100 rows of the first registered index table."""
    namespace, name = _first_table(spark, data_dir)
    return catalog.limit_rows(spark, name, 100, namespace)


def index_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each successful download changed in its index's history."""
    return index_files.index_revisions(*_inputs(spark, data_dir))


def index_rows_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches, lines = _inputs(spark, data_dir)
    return index_files.index_rows(fetches, lines, "latest")


def index_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested index series in the canonical quote layout."""
    return bar_ops.index_quotes(index_rows_latest(spark, data_dir))


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index: count and min, max, mean of level and volume."""
    return stats.summary_stats(index_quotes(spark, data_dir))


def index_correlation_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of closing levels between every two indices."""
    return correlation(index_quotes(spark, data_dir), "close")


def export_quote_lines(quotes: DataFrame) -> DataFrame:
    """Quote rows as the lines of one multi-symbol quote CSV, header first.

    Rows are ordered by symbol, date, then the line text; ``line_no`` comes
    from per-symbol row counts and per-symbol numbering, so no step sorts
    all rows in one task.
    """
    from tickframe.functions.formatting import plain_number
    from tickframe.operators.series import sequence_numbers
    from tickframe.sources.quote_files import HEADER_LINE

    rows = quotes.where(F.col("close").isNotNull() & F.col("volume").isNotNull())
    fields = [F.col("sym"), F.date_format("trade_date", "yyyy-MM-dd"),
              plain_number(F.col("open")), plain_number(F.col("high")), plain_number(F.col("low")),
              plain_number(F.col("close")), F.col("volume").cast("string"), plain_number(F.col("adj_close"))]
    line = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    body = rows.select("sym", "trade_date", line.alias("line"))
    numbered = sequence_numbers(body, ["sym"], ["trade_date", "line"], F.year("trade_date"))
    per_symbol = body.groupBy("sym").agg(F.count(F.lit(1)).alias("_k"))
    prior = Window.orderBy("sym").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_symbol.select("sym", F.coalesce(F.sum("_k").over(prior), F.lit(0)).alias("_off"))
    lines = numbered.join(offsets, "sym").select(
        (F.col("_off") + F.col("seq") + 1).cast("bigint").alias("line_no"), "line")
    head = quotes.sparkSession.createDataFrame([(1, HEADER_LINE)], "line_no bigint, line string")
    return head.unionByName(lines)


def export_quote_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested index series written as one multi-symbol quote CSV file."""
    from tickframe.sources.sinks import write_single_text_file

    lines = stored(export_quote_lines(index_quotes(spark, data_dir)), "quote-export-lines")
    write_single_text_file(lines, f"{work_dir(spark, 'quote-export')}/index_quotes.csv")
    return lines


# -- SQL statements of the same results, for cross-checking with DuckDB over the
# stored tables registered as views under their own names. ---------------------

_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _index_fields_sql(line: str) -> str:
    parts = f"string_split({line}, ',')"
    names = INDEX_COLUMNS[1:]
    typed = ", ".join(
        f"CASE WHEN regexp_full_match({parts}[{i}], {_DECIMAL}) THEN CAST({parts}[{i}] AS DOUBLE) END AS {name}"
        for i, name in enumerate(names, start=2))
    return f"{parts}[1] AS report_date, {typed}"


def _chosen_rows_cte(order: str) -> str:
    """CTEs ``chosen`` (one status-200 fetch per index) and ``rows`` (its parsed lines)."""
    return f"""
ok AS (SELECT * FROM index_fetches WHERE status = 200),
ranked AS (SELECT index_sym, fetch_id, COUNT(*) OVER (PARTITION BY index_sym) AS n_ok,
                  ROW_NUMBER() OVER (PARTITION BY index_sym ORDER BY {order}) AS rn FROM ok),
chosen AS (SELECT index_sym, fetch_id, n_ok FROM ranked WHERE rn = 1),
firsts AS (SELECT fetch_id, MIN(line_no) AS f FROM index_file_lines GROUP BY fetch_id),
body AS (SELECT c.index_sym, l.line_no, l.line, c.n_ok FROM index_file_lines l
         JOIN chosen c ON l.fetch_id = c.fetch_id JOIN firsts ON firsts.fetch_id = l.fetch_id
         WHERE NOT (l.line_no = firsts.f AND split_part(l.line, ',', 1) = 'Date') AND l.line <> ''),
rows AS (SELECT index_sym, n_ok, {_index_fields_sql('line')} FROM body)
"""


LATEST_ROWS_CTE = _chosen_rows_cte("requested_at DESC, fetch_id DESC")

FETCH_SOURCES_SQL = """
SELECT l.fetch_id, f.index_sym, f.requested_at, l.line_no, l.line
FROM index_file_lines l JOIN index_fetches f ON l.fetch_id = f.fetch_id WHERE f.status = 200
"""

FETCH_STATUS_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY index_sym ORDER BY requested_at DESC, fetch_id DESC) AS rn,
                  ROW_NUMBER() OVER (PARTITION BY index_sym, status = 200
                                     ORDER BY requested_at DESC, fetch_id DESC) AS rn_ok
           FROM index_fetches),
a AS (SELECT index_sym, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status = 200) AS successes
      FROM index_fetches GROUP BY index_sym),
l AS (SELECT index_sym, status AS last_status FROM r WHERE rn = 1),
s AS (SELECT index_sym, fetch_id AS last_success_fetch_id, requested_at AS last_success_at
      FROM r WHERE status = 200 AND rn_ok = 1)
SELECT a.index_sym, attempts, successes, last_status, last_success_fetch_id, last_success_at,
       COALESCE(last_status = 200, false) AS current_ok
FROM a JOIN l ON a.index_sym = l.index_sym LEFT JOIN s ON a.index_sym = s.index_sym
"""

INDEX_REVISIONS_SQL = f"""
WITH steps AS (SELECT index_sym, fetch_id, LAG(fetch_id) OVER (PARTITION BY index_sym ORDER BY requested_at, fetch_id) AS previous
               FROM (SELECT DISTINCT index_sym, fetch_id, requested_at FROM index_fetches WHERE status = 200)),
firsts AS (SELECT fetch_id, MIN(line_no) AS f FROM index_file_lines GROUP BY fetch_id),
parsed AS (SELECT l.fetch_id, line_no, {_index_fields_sql('line')} FROM index_file_lines l JOIN firsts ON firsts.fetch_id = l.fetch_id
           WHERE NOT (line_no = f AND split_part(line, ',', 1) = 'Date') AND line <> ''),
h AS (SELECT * FROM parsed QUALIFY ROW_NUMBER() OVER (PARTITION BY fetch_id, report_date ORDER BY line_no DESC) = 1),
n AS (SELECT s.index_sym, s.fetch_id AS id, s.previous, h.* FROM steps s JOIN h ON h.fetch_id = s.fetch_id WHERE previous IS NOT NULL),
o AS (SELECT s.index_sym, s.fetch_id AS id, s.previous, h.* FROM steps s JOIN h ON h.fetch_id = s.previous)
SELECT COALESCE(n.index_sym, o.index_sym) AS index_sym, COALESCE(n.id, o.id) AS fetch_id,
       COALESCE(n.previous, o.previous) AS previous_fetch_id, COALESCE(n.report_date, o.report_date) AS report_date,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.close AS old_close, n.close AS new_close
FROM n FULL JOIN o ON n.id = o.id AND n.report_date = o.report_date
WHERE n.id IS NULL OR o.id IS NULL OR (n.open, n.high, n.low, n.close, n.volume, n.adj_close)
      IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.volume, o.adj_close)
"""

SOURCE_MANIFEST_SQL = f"""
SELECT i.sym AS index_sym, i.market_code, 'idx_' || lower(i.ticker) AS table_name,
       'idx_' || lower(i.ticker) || '.csv' AS file_name,
       'stockindex/idx_' || lower(i.ticker) || '/idx_' || lower(i.ticker) || '.csv' AS path,
       CASE WHEN m.url_style = 'plain' THEN m.url_base || '?s=' || i.ticker
            WHEN m.url_style = 'dated' THEN m.url_base || '?s=%5E' || i.ticker || '&d=11&e=31&f=2026'
                                         || '{DATED_URL_SUFFIX}' END AS url
FROM instruments i LEFT JOIN markets m ON i.market_code = m.market_code
WHERE i.kind = 'index'
"""

DROP_INDEX_HEADER_SQL = """
WITH firsts AS (SELECT fetch_id, MIN(line_no) AS f FROM index_file_lines GROUP BY fetch_id)
SELECT l.fetch_id, l.line_no, l.line FROM index_file_lines l JOIN firsts ON l.fetch_id = firsts.fetch_id
WHERE NOT (l.line_no = firsts.f AND split_part(l.line, ',', 1) = 'Date')
"""

READ_INDEX_SQL = f"""
SELECT fetch_id, line_no, {_index_fields_sql('line')}
FROM index_file_lines WHERE line <> '' AND split_part(line, ',', 1) <> 'Date'
"""

INGEST_INDEX_HISTORY_SQL = f"""
WITH {LATEST_ROWS_CTE}
SELECT index_sym, report_date, open, high, low, close, volume, adj_close FROM rows
"""

WRITE_BY_INDEX_SQL = f"""
WITH {LATEST_ROWS_CTE},
first_rows AS (
  WITH {_chosen_rows_cte("requested_at ASC, fetch_id ASC")}
  SELECT * FROM rows)
SELECT index_sym, report_date, open, high, low, close, volume, adj_close FROM rows WHERE n_ok >= 2
UNION ALL
SELECT index_sym, report_date, open, high, low, close, volume, adj_close FROM first_rows WHERE n_ok = 1
"""

REGISTER_INDEX_TABLES_SQL = f"""
WITH {LATEST_ROWS_CTE}
SELECT 'idx_' || lower(i.ticker) AS table_name, COUNT(*) AS n_rows
FROM rows JOIN instruments i ON i.sym = rows.index_sym GROUP BY 1
"""

SHOW_TABLES_SQL = f"""
SELECT table_name FROM ({REGISTER_INDEX_TABLES_SQL})
"""

SCAN_TABLE_SQL = f"""
WITH {LATEST_ROWS_CTE},
first_index AS (SELECT MIN(index_sym) AS s FROM rows JOIN instruments i ON i.sym = rows.index_sym)
SELECT report_date, open, high, low, close, volume, adj_close FROM rows, first_index WHERE index_sym = s
"""

INDEX_QUOTES_CTE = f"""{LATEST_ROWS_CTE},
index_quotes AS (
  SELECT index_sym AS sym,
         CASE WHEN regexp_full_match(report_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(report_date AS DATE) END AS trade_date,
         open, high, low, close, CAST(trunc(volume) AS BIGINT) AS volume, adj_close
  FROM rows)
"""

INDEX_QUOTES_SQL = f"""
WITH {INDEX_QUOTES_CTE}
SELECT * FROM index_quotes WHERE trade_date IS NOT NULL
"""

INDEX_SUMMARY_SQL = f"""
WITH {INDEX_QUOTES_CTE}
SELECT sym, COUNT(*) AS n, MIN(close) AS min_price, MAX(close) AS max_price, AVG(close) AS mean_price,
       MIN(volume) AS min_volume, MAX(volume) AS max_volume, AVG(CAST(volume AS DOUBLE)) AS mean_volume
FROM index_quotes WHERE trade_date IS NOT NULL GROUP BY sym
"""

INDEX_CORRELATION_PRICE_SQL = f"""
WITH {INDEX_QUOTES_CTE},
v AS (SELECT sym, trade_date, close AS x FROM index_quotes WHERE trade_date IS NOT NULL AND close IS NOT NULL)
SELECT a.sym AS sym1, b.sym AS sym2, COUNT(*) AS n_shared,
       CASE WHEN VAR_POP(a.x) = 0 OR VAR_POP(b.x) = 0 THEN NULL
            ELSE GREATEST(-1.0, LEAST(1.0, COVAR_POP(a.x, b.x) / SQRT(VAR_POP(a.x) * VAR_POP(b.x)))) END AS pcc
FROM v a JOIN v b ON a.trade_date = b.trade_date AND a.sym < b.sym
GROUP BY a.sym, b.sym
"""

EXPORT_QUOTE_CSV_SQL = f"""
WITH {INDEX_QUOTES_CTE},
q AS (SELECT * FROM index_quotes WHERE trade_date IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL),
l AS (SELECT sym, trade_date,
             concat_ws(',', sym, strftime(trade_date, '%Y-%m-%d'), COALESCE(CAST(open AS VARCHAR), ''),
                       COALESCE(CAST(high AS VARCHAR), ''), COALESCE(CAST(low AS VARCHAR), ''),
                       CAST(close AS VARCHAR), CAST(volume AS VARCHAR), COALESCE(CAST(adj_close AS VARCHAR), ''))
               AS line
      FROM q)
SELECT CAST(1 AS BIGINT) AS line_no, 'Sym,Date,Open,High,Low,Close,Volume,Adjusted' AS line
UNION ALL
SELECT ROW_NUMBER() OVER (ORDER BY sym, trade_date, line) + 1, line FROM l
"""


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m tickframe.plans.index_ingest --data DIR --root STORE --namespace NS``.

    DIR holds the download log (index_fetches) and lines (index_file_lines)
    and the instruments table; with ``--download`` the indices of the
    instruments table are fetched first from their market URLs as of today.
    """
    import argparse

    from tickframe.session import build_session

    parser = argparse.ArgumentParser(description="Ingest index histories into a partitioned store.")
    parser.add_argument("--data", required=True)
    parser.add_argument("--root", required=True)
    parser.add_argument("--namespace", required=True)
    parser.add_argument("--download", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(app_name="tickframe-index-ingest")
    inst = instruments(spark, args.data)
    if args.download:
        manifest = source_manifest(inst, markets(spark, args.data), dt.date.today())
        rows = download_and_ingest(spark, manifest, args.root, inst, args.namespace)
    else:
        rows = ingest(spark, index_fetches(spark, args.data), index_file_lines(spark, args.data), args.root,
                      inst, args.namespace)
    rows.groupBy("index_sym").count().orderBy("index_sym").show(truncate=False)


if __name__ == "__main__":
    main()
