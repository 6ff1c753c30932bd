"""Streams over bar deliveries: a live per-symbol summary and the current bars.

Both read delivered bars landing as Parquet files in ``received_at`` order.

The summary is a streaming aggregation in update mode: the state holds one
row per symbol, and each micro-batch writes only the symbols it changed; the
current summary of a symbol is the row of its latest batch.

Current bars are upserted per micro-batch: the batch is reduced to the best
version of each (sym, trade_date) it carries and written to its batch folder;
the current table keeps, per key, the best version over all batches, with the
same choice as the batch job. No unbounded per-key state is kept in the
stream itself. ``compact_bars`` writes that choice once, so that reads stay fast
as batches accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators import bars as bar_ops
from tickframe.operators.stats import summary_stats
from tickframe.sources.tables import BAR_COLUMNS
from tickframe.streaming import compaction
from tickframe.streaming.batches import BARS_SCHEMA, landing_stream, latest_per_key, read_batches, write_batch

SUMMARY_COLUMNS = ["n", "min_price", "max_price", "mean_price", "min_volume", "max_volume", "mean_volume"]
SUMMARY_SCHEMA = ("sym STRING, n BIGINT, min_price DOUBLE, max_price DOUBLE, mean_price DOUBLE, "
                  "min_volume BIGINT, max_volume BIGINT, mean_volume DOUBLE")


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")


def start_summary(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  max_files: int | None = 1, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Keep the per-symbol summary up to date as bars land."""
    bars = landing_stream(spark, landing, BARS_SCHEMA, max_files)
    summary = summary_stats(bars.select("sym", "close", "volume"))
    writer = (summary.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, target))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def current_summary(spark: SparkSession, target: str) -> DataFrame:
    """The summary of every symbol seen so far."""
    log = read_batches(spark, target, SUMMARY_SCHEMA)
    return latest_per_key(log, ["sym"], SUMMARY_COLUMNS)


def start_latest_bars(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      max_files: int | None = 1, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Upsert each landed batch of bars into the current-version table at ``target``."""
    bars = landing_stream(spark, landing, BARS_SCHEMA, max_files)
    writer = (bars.writeStream
              .foreachBatch(lambda batch, batch_id: write_batch(bar_ops.latest_bars(batch), batch_id, target))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def current_bars(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every (sym, trade_date) delivered so far."""
    return bar_ops.latest_bars(compaction.read(spark, target, BARS_SCHEMA))


def compact_bars(spark: SparkSession, target: str) -> DataFrame:
    """Rewrite the batches so far as one table without superseded versions; returns that table.

    The stream may go on meanwhile and afterwards, and ``current_bars`` gives
    the same rows before and after.
    """
    return compaction.compact(spark, target, BARS_SCHEMA, bar_ops.latest_bars).select(*BAR_COLUMNS)
