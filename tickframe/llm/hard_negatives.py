"""Hard negatives for contrastive training, found with multiway hyperplane trees.

A negative is hard if it scores nearly as high as a positive: within a share of
the positive's score, so that it misleads a model but isn't a mislabelled
positive. First each anchor's best rows of its own label are found, then for
each of these the best rows of other labels within its window of scores.

A node of the tree has several split points, and every vector belongs to the
nearest one. For each split point the node stores the range of angles to each
sibling's subtree. A window of scores is a ring around the anchor. A subtree is
left out as soon as its range to one split point shows that it can't reach into
the ring. Leaves are compared exactly, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import vectors
from tickframe.session import stored

POSITIVES = 5
NEGATIVES = 10
#: A negative's score in percent of the positive's.
LOW, HIGH = 30, 90
#: Components are rounded down to whole multiples of one part in so many.
SCALE = 256

LEAF = 256
SPLITS = 8


class Tree:
    """Vectors of a shard under split points; ``search`` finds each query's best ones within its window."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.points, self.ids, self.labels = points, ids, labels
        self.sphere, self.radius = vectors.on_sphere(points)
        self.root = self._split(np.arange(len(points)))

    def _split(self, members: np.ndarray) -> tuple:
        """A leaf (members,), or a node: split points, least and greatest angles [split point, subtree], subtrees."""
        if len(members) <= LEAF:
            return (members,)
        splits = [members[0]]
        nearest = np.full(len(members), np.inf)
        for _ in range(SPLITS - 1):
            nearest = np.minimum(nearest, vectors.angles(self.sphere[members], self.sphere[splits[-1:]])[:, 0])
            splits.append(members[np.argmax(nearest)])
        angle = vectors.angles(self.sphere[members], self.sphere[splits])
        owner = np.argmin(angle, axis=1)
        parts = [np.flatnonzero(owner == i) for i in np.unique(owner)]
        if len(parts) == 1:  # all vectors are equal
            return (members,)
        low = np.column_stack([angle[part].min(axis=0) for part in parts])
        high = np.column_stack([angle[part].max(axis=0) for part in parts])
        return np.array(splits), low, high, [self._split(members[part]) for part in parts]

    def search(self, anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray, low: np.ndarray, high: np.ndarray,
               same_label: bool, k: int) -> vectors.Best:
        """The best ``k`` vectors of each anchor, of its own label or of others, that score from ``low`` to ``high``."""
        best = vectors.Best(len(anchors), k)
        toward, lengths = vectors.directions(anchors)
        inner = vectors.angle_of(high, lengths, self.radius) - vectors.SLACK
        wide = lengths == 0  # every vector scores zero, whatever its angle

        def visit(node: tuple, active: np.ndarray) -> None:
            if len(node) == 1:
                members = node[0]
                scores = anchors[active] @ self.points[members].T
                fits = (anchor_labels[active][:, None] == self.labels[members]) == same_label
                fits &= (scores >= low[active][:, None]) & (scores <= high[active][:, None])
                fits &= anchor_ids[active][:, None] != self.ids[members]
                row, column = best.promising(active, np.where(fits, scores, -np.inf))
                best.add(active[row], scores[row, column], self.ids[members[column]])
                return
            splits, least, greatest, subtrees = node
            angle = vectors.angles(toward[active], self.sphere[splits])[:, :, None]
            closest = np.maximum(angle - greatest, least - angle).max(axis=1)
            farthest = (angle + greatest).min(axis=1)
            for place in np.argsort(closest.mean(axis=0)):
                outer = vectors.angle_of(np.maximum(low[active], best.scores[active, -1]), lengths[active], self.radius) + vectors.SLACK
                reaches = wide[active] | ((closest[:, place] <= outer) & (farthest[:, place] >= inner[active]))
                if reaches.any():
                    visit(subtrees[place], active[reaches])

        if len(anchors) and len(self.points):
            visit(self.root, np.arange(len(anchors)))
        return best


def _best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``place``, ``rank``, ``found`` and ``score``: the best ``k`` rows for each place of each anchor."""
    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        row, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(block) and len(shard):
            tree = Tree(vectors.matrix(shard), shard["id"].to_numpy(), shard["label"].to_numpy())
            low, high = (block[name].to_numpy().astype(np.float64) for name in ("low", "high"))
            row, ids, scores = tree.search(vectors.matrix(block), block["id"].to_numpy(), block["label"].to_numpy(), low, high, same_label, k).found()
        return pa.table({"anchor_id": block["id"].to_numpy()[row], "place": block["place"].to_numpy()[row], "found": ids, "score": scores.astype(np.int64)})

    found = vectors.meet(anchors, rows, search, "anchor_id bigint, place int, found bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` marks the anchors among ``rows``. A score is the inner
    product of two vectors whose components were rounded down to whole
    multiples of 1/``scale``, in units of 1/``scale`` squared. An anchor's
    positives are its ``positives`` best other rows of the same label; each one
    gets the ``negatives`` best rows of other labels that score from ``low`` to
    ``high`` percent of it. Ties go to the smaller id.

    Rows without an id or label, and vectors that are null, empty or hold a
    null or non-finite component take no part. Repeated rows are found as often
    as they occur; a repeated anchor is used once, with the greatest of its
    labels and vectors.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    there = F.col(key).isNotNull() & F.col(label).isNotNull() & vectors.usable(F.col(vector))
    taking_part = stored(rows.where(there).select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "hard-negatives")
    anchors = taking_part.where("anchor").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("_row")) \
        .select("id", "_row.label", "_row.vector")
    points = taking_part.select("id", "label", "vector")

    anywhere = [F.lit(sign * float("inf")).alias(name) for sign, name in ((-1, "low"), (1, "high"))]
    found = stored(_best_rows(anchors.select("*", F.lit(0).alias("place"), *anywhere), points, True, positives).select(
        "anchor_id", F.col("rank").alias("place"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # The least and greatest whole scores s with low * positive <= 100 * s <= high * positive.
    window = [(-F.floor(-F.col("positive_score") * low / 100)).alias("low"), F.floor(F.col("positive_score") * high / 100).alias("high")]
    pairs = stored(found.join(anchors, F.col("anchor_id") == F.col("id")).select("id", "label", "vector", "place", *window), "windows")
    return _best_rows(pairs, points, False, negatives).join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
