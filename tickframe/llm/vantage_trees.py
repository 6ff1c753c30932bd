"""Approximate nearest neighbours by inner product, with a vantage-point tree for each shard.

A node of the tree orders its points by their angle to one of them, the vantage
point, and halves them. A query goes to the nearer half first. By the triangle
inequality, no point of the other half can be closer to the query than their
angles to the vantage point differ. If that is more than the angle of the worst
neighbour found so far, the half is left out.

The difference is multiplied by ``factor`` before the comparison. At 1 the
search is exact; the larger the factor, the more is left out, at the risk of
missing neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import vectors

NEIGHBOURS = 20
#: Measured recall is above 0.99 up to here, and sinks from 1.3 on where lengths vary widely.
FACTOR = 1.2
LEAF = 256

_PAIRS_AT_ONCE = 1 << 15


class _Search:
    """All queries of a block in the tree of a shard."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, factor: float):
        self.queries, self.query_ids, self.points, self.ids, self.factor = queries, query_ids, points, ids, factor
        self.sphere, self.radius = vectors.on_sphere(points)
        self.toward, self.lengths = vectors.directions(queries)
        self.best = vectors.Best(len(queries), k)
        self.tree = self._split(np.arange(len(points)))

    def _split(self, members: np.ndarray) -> tuple:
        """A leaf (members,), or a node: vantage point, then the angle range and tree of the nearer and the farther half."""
        if len(members) <= LEAF:
            return (members,)
        # The point farthest from any one point lies at the edge, where angles differ most.
        vantage = members[np.argmin(self.sphere[members] @ self.sphere[members[0]])]
        angle = vectors.angles(self.sphere[members], self.sphere[[vantage]])[:, 0]
        order = np.argsort(angle, kind="stable")
        halves = np.array_split(order, 2)
        return vantage, *((angle[half[0]], angle[half[-1]], self._split(members[half])) for half in halves)

    def visit(self, node: tuple, active: np.ndarray) -> None:
        """Look for neighbours of the active queries under a node."""
        if not len(active):
            return
        if len(node) == 1:
            self._scan(node[0], active)
            return
        vantage, near, far = node
        angle = vectors.angles(self.toward[active], self.sphere[[vantage]])[:, 0]
        first = angle < (near[1] + far[0]) / 2
        for half, chosen in ((near, first), (far, ~first)):
            self.visit(half[2], active[chosen])
        for half, chosen in ((far, first), (near, ~first)):
            gap = np.maximum(angle - half[1], half[0] - angle) * self.factor
            reach = vectors.angle_of(self.best.scores[active, -1], self.lengths[active], self.radius)
            self.visit(half[2], active[chosen & (gap <= reach + vectors.SLACK)])

    def _scan(self, members: np.ndarray, active: np.ndarray) -> None:
        scores = self.queries[active] @ self.points[members].T
        scores[self.query_ids[active][:, None] == self.ids[members]] = -np.inf
        # A matrix product may round equal vectors differently. What comes near is
        # computed again, each pair in the same order of additions.
        row, column = self.best.promising(active, scores, 1e-12 * self.radius * self.lengths.max())
        pairs = [(active[row[i:i + _PAIRS_AT_ONCE]], members[column[i:i + _PAIRS_AT_ONCE]]) for i in range(0, len(row), _PAIRS_AT_ONCE)]
        for query, point in pairs:
            self.best.add(query, (self.queries[query] * self.points[point]).sum(axis=1), self.ids[point])


def nearest(rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
            k: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of the ``k`` rows found nearest to each query.

    Nearest is the largest inner product, ties go to the smaller id. A query
    never finds rows with its own id. Rows or queries without an id, and
    vectors that are null, empty, all zero, or hold a null or non-finite
    component take no part. Repeated rows are found as often as they occur; a
    repeated query is answered once, for the greatest of its vectors.
    """
    def taking_part(table: DataFrame) -> DataFrame:
        there = table[key].isNotNull() & vectors.usable(table[vector]) & F.exists(table[vector], lambda x: x != 0)
        return table.where(there).select(table[key].cast("bigint").alias("id"), table[vector].alias("vector"))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(block) and len(shard):
            query_ids = block["id"].to_numpy()
            task = _Search(vectors.matrix(block), query_ids, vectors.matrix(shard), shard["id"].to_numpy(), k, factor)
            task.visit(task.tree, np.arange(len(block)))
            row, ids, scores = task.best.found()
            found = query_ids[row], ids, scores
        return pa.table(dict(zip(("query_id", "id", "score"), found, strict=True)))

    asked = taking_part(queries).groupBy("id").agg(F.max("vector").alias("vector"))
    found = vectors.meet(asked, taking_part(rows), search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
