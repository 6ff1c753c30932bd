"""Continuous load of quote files: the batch validation applied to each arrival.

A landed Parquet file holds the lines of one or more whole quote files
(file_name, line_no, line). Each micro-batch is classified exactly as the
batch load does; valid bars go to ``<root>/bars`` and invalid lines with their
reason to ``<root>/quarantine``, each batch in its own folder. The file
source's checkpoint records which landed files were processed, so each file is
loaded once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.sources import quote_files
from tickframe.streaming.batches import LINES_SCHEMA, landing_stream, read_batches, write_batch

BARS_OUT_SCHEMA = ("file_name STRING, line_no INT, sym STRING, trade_date DATE, open DOUBLE, high DOUBLE, "
                   "low DOUBLE, close DOUBLE, volume BIGINT, adj_close DOUBLE")
QUARANTINE_SCHEMA = "file_name STRING, line_no INT, line STRING, reason STRING"


def start(spark: SparkSession, landing: str, root: str, checkpoint: str,
          max_files: int | None = 1, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start the load stream from ``landing`` into ``root``."""
    lines = landing_stream(spark, landing, LINES_SCHEMA, max_files)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        classified = quote_files.classify_lines(batch).persist()
        try:
            write_batch(quote_files.valid_bars(classified), batch_id, f"{root}/bars")
            write_batch(quote_files.quarantined(classified), batch_id, f"{root}/quarantine")
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def loaded_bars(spark: SparkSession, root: str) -> DataFrame:
    """All bars loaded so far."""
    return read_batches(spark, f"{root}/bars", BARS_OUT_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines set aside so far, with their reason."""
    return read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
