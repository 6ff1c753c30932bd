"""Vector searches against brute force; vectors are drawn at random for the tests, some as near copies of others."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import hard_negatives, vantage_trees, vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _points(n: int, seed: int = 5) -> np.ndarray:
    draw = np.random.default_rng(seed)
    points = draw.normal(size=(n, 12)) * draw.uniform(0.2, 3, (n, 1))
    points[n // 2:] = points[draw.integers(0, n // 20, n - n // 2)] + draw.normal(size=(n - n // 2, 12)) * 0.05
    points[-n // 10:] = points[0]
    return points.astype(np.float32).astype(float)


def _rows(spark, n: int):
    """Usable rows with ties, repeats and zero vectors, rows that can't take part, and a column named like a result."""
    rows = [(i, vector.tolist(), i % 4) for i, vector in enumerate(_points(n))]
    rows[3] = (3, [0.0] * 12, 1)
    odd = [(None, [1.0] * 12, 1), (n + 20, None, 1), (n + 40, [], 1), (n + 60, [1.0, None] * 6, 1), (n + 80, [float("nan")] * 12, 2),
           (n + 100, [float("inf")] * 12, 2), (n + 120, [1.0, 2.0], 3)]
    return spark.createDataFrame(rows + rows[7:9] + odd, SCHEMA).withColumn("score", F.lit("kept")), rows + rows[7:9]


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 150)
    monkeypatch.setattr(vectors, "BLOCK", 10)


def test_nearest_vectors_match_brute_force(spark, small_tasks):
    df, rows = _rows(spark, 400)
    found = vantage_trees.nearest(df, df.where("vec_id % 20 = 0"), k=6, factor=1)
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.id, row.score))
    ids = np.array([row[0] for row in rows if any(row[1])])
    points = np.array([row[1] for row in rows if any(row[1])])
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0}
    for query, neighbours in got.items():
        scores = (points * points[ids == query][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:6]
        assert [i for i, _ in neighbours] == ids[order].tolist()
        assert [score for _, score in neighbours] == pytest.approx(scores[order], rel=1e-12)


def test_relaxed_search_leaves_points_out_and_keeps_its_recall():
    points = _points(4000)
    ids, asked = np.arange(4000), np.arange(0, 4000, 20)
    found = {}
    for factor in (1, vantage_trees.FACTOR, 50):
        search = vantage_trees._Search(points[asked], asked, points, ids, 10, factor)
        search.visit(search.tree, np.arange(len(asked)))
        found[factor] = search.best.scores
    truth = points[asked] @ points.T
    truth[np.arange(len(asked)), asked] = -np.inf
    truth = -np.sort(-truth, axis=1)[:, :10]
    assert found[1] == pytest.approx(truth)
    assert np.isclose(found[vantage_trees.FACTOR], truth).mean() > 0.95
    assert np.isclose(found[50], truth).mean() < 0.95


@pytest.mark.parametrize("label", [0, 1])
def test_tree_finds_the_best_within_a_window(label):
    points = np.floor(_points(3000) * 20)
    ids, labels, asked = np.arange(3000), np.arange(3000) % 2, np.arange(0, 3000, 30)
    tree = hard_negatives.Tree(points, ids, labels)
    assert len(tree.root) == 4
    scores = points[asked] @ points.T
    low, high = np.quantile(scores, 0.6, axis=1), np.quantile(scores, 0.9, axis=1)
    found = tree.search(points[asked], asked, labels[asked], low, high, bool(label), 8)
    fits = (scores >= low[:, None]) & (scores <= high[:, None]) & ((labels[asked][:, None] == labels) == bool(label)) & (asked[:, None] != ids)
    assert np.array_equal(found.scores, -np.sort(-np.where(fits, scores, -np.inf), axis=1)[:, :8])


def test_hard_negatives_match_brute_force(spark, small_tasks):
    df, rows = _rows(spark, 400)
    found = hard_negatives.mine(df, F.col("vec_id") % 25 == 0, positives=3, negatives=4, scale=16)
    expected = []
    whole = [np.floor(np.array(vector) * 16) for _, vector, _ in rows]
    for anchor, _, label in rows:
        if anchor % 25:
            continue
        scored = sorted((-int(vector @ whole[anchor]), other, kind) for vector, (other, _, kind) in zip(whole, rows, strict=True) if other != anchor)
        for best, positive, _ in [row for row in scored if row[2] == label][:3]:
            fits = [row for row in scored if row[2] != label and 30 * -best <= 100 * -row[0] <= 90 * -best][:4]
            expected += [(anchor, positive, rank, other, -best, -score) for rank, (score, other, _) in enumerate(fits, 1)]
    assert sorted(tuple(row) for row in found.collect()) == sorted(expected)
    assert expected


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vantage_trees.nearest(empty, empty).count() == 0
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0
