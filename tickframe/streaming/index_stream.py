"""Keeps the stored index tables current as downloads arrive.

The stream reads the download log. A successful download that is newer than the
one stored for its index replaces the index's whole partition; everything else
leaves the store alone. What was stored is written down only after it was, in
the batch's own folder. A batch that is replayed after a stop ignores its own
notes and so repeats the same writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.plans.index_ingest import read_index_store, write_index_store
from tickframe.sources import index_files
from tickframe.streaming.batches import landing_stream, read_batches, write_batch

FETCHES_SCHEMA = ("fetch_id BIGINT, index_sym STRING, url STRING, requested_at TIMESTAMP, status INT, "
                  "content_length BIGINT")
FAILED_SCHEMA = "fetch_id BIGINT, index_sym STRING, url STRING, requested_at TIMESTAMP, status INT"
STORED_SCHEMA = "index_sym STRING, fetch_id BIGINT, requested_at TIMESTAMP"


def _newer_downloads(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The batch's newest successful download of each index, if newer than the one other batches stored."""
    order = F.struct("requested_at", "fetch_id")
    known = (read_batches(batch.sparkSession, f"{root}/stored", STORED_SCHEMA).where(F.col("batch_id") != batch_id)
             .groupBy("index_sym").agg(F.max(order).alias("known")))
    return (index_files.chosen_fetches(batch).join(known, "index_sym", "left")
            .where(F.col("known").isNull() | (order > F.col("known"))).select("index_sym", "fetch_id", "requested_at"))


def start(spark: SparkSession, landing: str, lines_path: str, root: str, max_files: int | None = 1,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Ingest the downloads whose log rows land in ``landing``.

    ``lines_path`` is a Parquet dataset of (fetch_id, line_no, line) that
    holds a download's lines by the time its log row lands; each batch reads
    it anew. If it is partitioned by fetch_id, only new downloads are read.
    """
    # Number -1 stands for what was stored before the first batch: nothing.
    spark.createDataFrame([], STORED_SCHEMA).write.mode("ignore").parquet(f"{root}/stored/batch_id=-1")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(index_files.failed_fetches(batch), batch_id, f"{root}/failed")
        newer = _newer_downloads(batch, batch_id, root).persist()
        try:
            if not newer.isEmpty():
                lines = session.read.schema("fetch_id BIGINT, line_no INT, line STRING").parquet(lines_path)
                chosen = newer.withColumn("status", F.lit(index_files.OK_STATUS))
                write_index_store(index_files.index_rows(chosen, lines), f"{root}/store", newer)
            write_batch(newer, batch_id, f"{root}/stored")
        finally:
            newer.unpersist()

    writer = (landing_stream(spark, landing, FETCHES_SCHEMA, max_files).writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def index_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows of every index."""
    spark.catalog.refreshByPath(f"{root}/store")
    return read_index_store(spark, f"{root}/store")


def stored_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The download that each index's stored rows come from."""
    log = read_batches(spark, f"{root}/stored", STORED_SCHEMA)
    newest = log.groupBy("index_sym").agg(F.max(F.struct("requested_at", "fetch_id")).alias("newest"))
    return newest.select("index_sym", "newest.fetch_id", "newest.requested_at")


def failed_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt that brought no data, with its status."""
    return read_batches(spark, f"{root}/failed", FAILED_SCHEMA).drop("batch_id")
