"""On-time bar counts per market and trading day from the delivery stream.

A bar is late when it is received at or after 00:00 UTC of trade_date + 5
days. Each micro-batch is reduced to one row per (market_code, trade_date,
sym) in its batch folder, and its late bars are written aside unchanged. The
counts of a market-day are added up on reading, so the stream keeps no state,
a market-day with very many symbols is spread over tasks, and batch boundaries
change nothing.

Bars are delivered in order of ``received_at``. So once a bar has been received
at or after a day's cut-off, no on-time bar can still arrive: the day is closed
and ``closed_days`` returns it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.bars import utc_instant
from tickframe.streaming.batches import BARS_SCHEMA, landing_stream, read_batches, write_batch

LATE_AFTER_DAYS = 5
COUNTS_SCHEMA = ("market_code STRING, trade_date DATE, sym STRING, n_on_time BIGINT, n_late BIGINT, "
                 "newest TIMESTAMP")


def cutoff(trade_date: Column) -> Column:
    """The first instant at which a bar of ``trade_date`` counts as late: 00:00 UTC, 5 days on."""
    return utc_instant(F.date_add(trade_date, LATE_AFTER_DAYS))


def start(spark: SparkSession, landing: str, root: str, max_files: int | None = 1,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; its counts, late bars and checkpoint live under ``root``."""
    late = F.col("received_at") >= cutoff(F.col("trade_date"))

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("market_code", "trade_date", "sym").agg(
            F.count_if(~late).alias("n_on_time"), F.count_if(late).alias("n_late"),
            F.max("received_at").alias("newest"))
        write_batch(counts, batch_id, f"{root}/counts")
        write_batch(batch.where(late), batch_id, f"{root}/late")

    writer = (landing_stream(spark, landing, BARS_SCHEMA, max_files).writeStream.foreachBatch(count_batch)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def market_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per market-day seen: on-time bars, their distinct symbols, late bars.

    A symbol's days of a month are gathered as one number with a bit for each
    day, so a task keeps a row per symbol and month and not one per bar.
    """
    counts, zero = read_batches(spark, f"{root}/counts", COUNTS_SCHEMA), F.lit(0).cast("bigint")
    bars = counts.groupBy("market_code", "trade_date").agg(
        F.sum("n_on_time").alias("n_bars"), zero.alias("n_symbols"), F.sum("n_late").alias("n_late"))
    months = (counts.where("sym is not null and n_on_time > 0").groupBy("market_code", "sym", F.trunc("trade_date", "month").alias("month"))
              .agg(F.expr("bit_or(shiftleft(1, dayofmonth(trade_date) - 1))").alias("days")))
    day = F.explode(F.expr("filter(sequence(0, 30), day -> getbit(days, day) = 1)"))
    symbols = (months.select("market_code", "month", day.alias("day"))
               .groupBy("market_code", F.expr("date_add(month, day)").alias("trade_date"))
               .agg(zero.alias("n_bars"), F.count(F.lit(1)).alias("n_symbols"), zero.alias("n_late")))
    return bars.unionByName(symbols).groupBy("market_code", "trade_date").agg(
        *[F.sum(name).alias(name) for name in ("n_bars", "n_symbols", "n_late")])


def closed_days(spark: SparkSession, root: str) -> DataFrame:
    """The market-days for which no on-time bar can still arrive; only ``n_late`` may grow."""
    newest = read_batches(spark, f"{root}/counts", COUNTS_SCHEMA).agg(F.max("newest")).first()[0]
    return market_day_counts(spark, root).where(cutoff(F.col("trade_date")) <= F.lit(newest))


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """All bars received too late so far."""
    return read_batches(spark, f"{root}/late", BARS_SCHEMA).drop("batch_id")
