"""Meets equal 64-bit keys from many documents, shipped as packed arrays.

A row per key would cost Spark far more than the key itself. Each scan task
sorts its keys into buckets instead and sends one row of packed arrays per
bucket; the bucket's task then works on whole numpy arrays. The number of
buckets grows with the input, so that a bucket stays small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def n_buckets(docs: DataFrame, text: str, bytes_each: int) -> int:
    """Buckets for the documents' text bytes at so many a bucket."""
    return max(1, math.ceil((docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) / bytes_each))


def scatter(keys: np.ndarray, columns: list[np.ndarray], buckets: int) -> Iterator[tuple]:
    """A tuple for each bucket that the keys touch: its number, then its part of every column as bytes."""
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    ends = np.cumsum(sizes)
    columns = [column[order] for column in columns]
    for i in np.flatnonzero(sizes).tolist():
        yield i, *(column[ends[i] - sizes[i]:ends[i]].tobytes() for column in columns)


def gather(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The packed arrays of a bucket's rows as one."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def meet(packed: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to all rows of each bucket together."""
    return packed.groupBy("bucket").applyInArrow(work, schema)


def store(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read back, with the shuffle files of the write deleted as soon as it is done.

    Spark would otherwise keep them until the driver collects its garbage.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(setting, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
