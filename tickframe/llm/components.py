"""Connected components of a graph given as edges, in a few Spark joins a round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with every b, and a itself, led to the smallest node next to a."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(smallest, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of the edges (a, b).

    Rounds alternate two steps that keep the graph connected: larger
    neighbours of a node move to its smallest neighbour, then smaller ones do.
    In the end every node hangs on its component's smallest node. Loops,
    repeated edges and either direction are fine; edges with a null are
    ignored. The rounds grow with the logarithm of the nodes, and each is
    written to the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a is not null and b is not null").distinct().checkpoint()
    alone = edges.where("a = b").select(F.col("a").alias("node")).distinct()
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(down)
    while state[0]:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _to_smallest(large).select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")) \
            .select("e.a", "e.b").where("a != b").distinct()
        down = small.checkpoint()
        earlier, state = state, _state(down)
        if state == earlier:
            break
    labelled = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = labelled.select(F.col("component").alias("node"), "component").distinct()
    return labelled.unionByName(roots).unionByName(
        alone.join(labelled.unionByName(roots), "node", "left_anti").select("node", F.col("node").alias("component")))
