"""One reduced table in place of the many outputs of a stream's batches.

A stream writes every micro-batch into its own folder, and readers choose
between versions of a row. The more batches, the slower that gets. A compaction
writes the choice once, as a snapshot of all batches up to a number. Readers
take the newest complete snapshot and the batches after it.

A snapshot is a new folder under ``_snapshots``, named by the last batch that it
covers, and counts from the moment Spark marks it as complete. So a compaction
that stops half-way changes nothing for readers, the stream needn't pause, and
a batch that is replayed after a stop stays covered. Nothing is deleted: batch
folders up to ``compacted_through`` and older snapshots are free to go once
their last reader has ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMPLETE = "_SUCCESS"


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """Number and path of the folders ``prefix<number>...`` under ``root`` whose write has ended, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    named = [(status.getPath().getName(), status.getPath().toString()) for status in fs.listStatus(path) if status.isDirectory()]
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted((int(name.removeprefix(prefix).split("-")[0]), folder) for name, folder in named
                  if name.startswith(prefix) and fs.exists(marker(folder, _COMPLETE)))


def _newest_snapshot(spark: SparkSession, root: str) -> tuple[int, str | None]:
    return max(complete_folders(spark, f"{root}/_snapshots", "through="), default=(-1, None))


def compacted_through(spark: SparkSession, root: str) -> int:
    """The last batch that the newest snapshot covers; -1 without one."""
    return _newest_snapshot(spark, root)[0]


def read(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows that may still count: those of the newest snapshot and of the complete batches after it."""
    through, snapshot = _newest_snapshot(spark, root)
    folders = [folder for number, folder in complete_folders(spark, root, "batch_id=") if number > through]
    folders += [snapshot] if snapshot else []
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def compact(spark: SparkSession, root: str, schema: str, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write what ``choose`` keeps of all complete batches as a new snapshot, and read it back.

    ``choose`` has to give the same rows whether it sees all versions or those
    that it chose before together with later ones. Without new batches the
    newest snapshot is returned as it is. A batch that the stream is still
    writing is left for the next compaction, as is everything after it.
    """
    through, snapshot = _newest_snapshot(spark, root)
    done = {number for number, _ in complete_folders(spark, root, "batch_id=")}
    last = through
    while last + 1 in done:
        last += 1
    if last > through:
        folders = [f"{root}/batch_id={number}" for number in range(through + 1, last + 1)]
        rows = spark.read.schema(schema).parquet(*folders, *([snapshot] if snapshot else []))
        snapshot = f"{root}/_snapshots/through={last}-{uuid.uuid4().hex[:12]}"
        choose(rows).write.parquet(snapshot)
    return spark.read.schema(schema).parquet(snapshot) if snapshot else spark.createDataFrame([], schema)
