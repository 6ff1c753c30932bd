"""Landing-folder sources and idempotent per-batch outputs shared by the streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BARS_SCHEMA = ("sym STRING, market_code STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
               "close DOUBLE, volume BIGINT, adj_close DOUBLE, feed STRING, received_at TIMESTAMP")
LINES_SCHEMA = "file_name STRING, line_no INT, line STRING"


def landing_stream(spark: SparkSession, landing: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land in ``landing``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def write_batch(df: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch into ``root/batch_id=<n>``, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything the batches wrote under ``root``, with the batch number."""
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(root)


def latest_per_key(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each key, the row written by the highest batch number."""
    best = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *[F.col(c) for c in columns])).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])
