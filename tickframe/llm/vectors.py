"""What the vector searches share: usable rows, a grid of bounded tasks, and best lists.

Vectors are dealt into shards and queries into blocks, by a hash of their ids.
Every block meets every shard in a task of its own, so no task holds more than
one of each. Vectors of different lengths have no inner product and never meet.

Trees over a shard work with angles, which obey the triangle inequality. Points
get one more component that brings them all to the same length; a point's angle
to a query then falls exactly as their inner product rises.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in one shard and queries in one block, about.
SHARD = 1 << 13
BLOCK = 1 << 12

#: Angles are exact to about 1e-8, so bounds give way by more than that.
SLACK = 1e-6
_NO_ID = np.iinfo(np.int64).max


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def meet(queries: DataFrame, points: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to every block of queries and shard of points; both have an ``id`` and a ``vector``."""
    def dealt(rows: DataFrame, each: int) -> tuple[int, Column]:
        parts = max(1, math.ceil(rows.count() / each))
        return parts, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def copies(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    (blocks, block), (shards, shard) = dealt(queries, BLOCK), dealt(points, SHARD)
    key = [F.size("vector").alias("_length"), "_block", "_shard"]
    left = queries.select("*", block.alias("_block"), copies(shards).alias("_shard"))
    right = points.select("*", shard.alias("_shard"), copies(blocks).alias("_block"))
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(work, schema)


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a task's rows, one a row, in double precision."""
    values = table["vector"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def on_sphere(points: np.ndarray) -> tuple[np.ndarray, float]:
    """The points with one more component, scaled to length 1, and the length that this stands for."""
    squares = (points ** 2).sum(axis=1)
    radius = math.sqrt(max(squares.max(initial=0.0), 1e-300))
    rest = np.sqrt(np.maximum(1 - squares / radius ** 2, 0))
    return np.column_stack([points / radius, rest]), radius


def directions(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The queries scaled to length 1 in the space of on_sphere(), and their lengths; zero stays zero."""
    lengths = np.sqrt((queries ** 2).sum(axis=1))
    return np.column_stack([queries / np.where(lengths > 0, lengths, 1)[:, None], np.zeros(len(queries))]), lengths


def angles(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The angle between every two rows of length 1."""
    return np.arccos(np.clip(one @ other.T, -1, 1))


def angle_of(scores: np.ndarray, lengths: np.ndarray, radius: float) -> np.ndarray:
    """The angle at which points have these inner products with queries of these lengths."""
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        return np.arccos(np.clip(np.where(lengths > 0, scores / (lengths * radius), 0), -1, 1))


class Best:
    """The best ``k`` points of each query so far: higher scores first, ties by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), _NO_ID)

    def promising(self, queries: np.ndarray, scores: np.ndarray, margin: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of the scores (a row for each query) that may enter the lists; never those of minus infinity."""
        least = self.scores[queries, -1]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        return np.nonzero((scores >= least[:, None] - margin) & (scores > -np.inf))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge points into the lists, given as equally long arrays."""
        rows = np.unique(queries)
        queries = np.concatenate([queries, np.repeat(rows, self.k)])
        scores = np.concatenate([scores, self.scores[rows].ravel()])
        ids = np.concatenate([ids, self.ids[rows].ravel()])
        order = np.lexsort((ids, -scores, queries))
        queries = queries[order]
        place = np.arange(len(order)) - np.searchsorted(queries, queries)
        kept = place < self.k
        self.scores[queries[kept], place[kept]] = scores[order][kept]
        self.ids[queries[kept], place[kept]] = ids[order][kept]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of all points in the lists."""
        row, column = np.nonzero(self.scores > -np.inf)
        return row, self.ids[row, column], self.scores[row, column]
