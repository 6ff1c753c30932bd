"""SQL access: running statement lists and registering index tables.

Each stored index partition becomes an external Parquet table named
``idx_<ticker>`` (lower case) in a catalog namespace chosen by the caller, so
several stores can be registered in one session without clashing.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.sources.index_files import INDEX_COLUMNS

INDEX_TABLE_DDL = ("report_date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                   "volume DOUBLE, adj_close DOUBLE")


def run_sql(spark: SparkSession, statements: list[str]) -> DataFrame:
    """Run statements in order in one session and return the last one's rows, lazily.

    Earlier statements take effect (views, tables, settings). Statements are
    never joined into one string. An empty list is an error.
    """
    if not statements:
        raise ValueError("run_sql needs at least one statement")
    result = None
    for statement in statements:
        result = spark.sql(statement)
    return result


def index_table_name(ticker_col) -> F.Column:
    return F.concat(F.lit("idx_"), F.lower(ticker_col))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)} LOCATION '{location}'")


def partition_folders(spark: SparkSession, root: str, column: str) -> dict[str, str]:
    """Map each partition value stored under ``root`` to its folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    out = {}
    prefix = column + "="
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out[unquote(name[len(prefix):])] = status.getPath().toString()
    return out


def register_index_tables(spark: SparkSession, store: str, instruments: DataFrame,
                          namespace: str) -> DataFrame:
    """Create one external table per stored index partition, if absent, and refresh it.

    ``store`` is a folder partitioned by ``index_sym``. An index whose
    symbol has no instruments row is not registered. Returns
    (table_name, n_rows), counting rows through each table.
    """
    folders = partition_folders(spark, store, "index_sym")
    if not folders:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    names = (instruments.where(F.col("sym").isin(list(folders)))
             .select("sym", index_table_name(F.col("ticker")).alias("table_name"))
             .collect())
    counts = []
    for row in sorted(names, key=lambda r: r["table_name"]):
        qualified = f"{_quote(namespace)}.{_quote(row['table_name'])}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({INDEX_TABLE_DDL}) USING parquet "
                  f"LOCATION '{folders[row['sym']]}'")
        spark.catalog.refreshTable(f"{namespace}.{row['table_name']}")
        counts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(row["table_name"]).alias("table_name"), "n_rows"))
    if not counts:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    return reduce(DataFrame.unionByName, counts)


def show_tables(spark: SparkSession, namespace: str, registered: list[str] | None = None) -> DataFrame:
    """Names of the tables in ``namespace`` (optionally only those in ``registered``)."""
    tables = spark.sql(f"SHOW TABLES IN {_quote(namespace)}").where(~F.col("isTemporary"))
    if registered is not None:
        tables = tables.where(F.col("tableName").isin(registered))
    return tables.select(F.col("tableName").alias("table_name"))


def scan_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Every row of one table; the name is matched without regard to case."""
    qualified = f"{_quote(namespace)}.{_quote(name)}" if namespace else _quote(name)
    return spark.table(qualified).select(*INDEX_COLUMNS)


def limit_rows(spark: SparkSession, name: str, n: int = 100, namespace: str | None = None) -> DataFrame:
    """At most ``n`` rows of a table, in no fixed order."""
    return scan_table(spark, name, namespace).limit(n)
