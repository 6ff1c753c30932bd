"""Readers for the stored input tables (one Parquet dataset per table).

Each reader selects only the columns its callers need, so the scan's
``ReadSchema`` stays narrow and filters placed on the result reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_COLUMNS = ["sym", "market_code", "trade_date", "open", "high", "low", "close",
               "volume", "adj_close", "feed", "received_at"]
QUOTE_COLUMNS = ["sym", "trade_date", "open", "high", "low", "close", "volume", "adj_close"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one stored table, optionally narrowed to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def daily_bars(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars", columns)


def quote_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_file_lines", ["file_name", "line_no", "line"])


def index_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_fetches",
                      ["fetch_id", "index_sym", "url", "requested_at", "status", "content_length"])


def index_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_file_lines", ["fetch_id", "line_no", "line"])


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")
