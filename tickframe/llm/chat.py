"""Formats the best branches of reply trees as conversations for training.

Messages name the message that they answer. Iterative self-joins double each
message's reach towards its root, so a thread of n messages takes log2(n)
rounds. That gives every branch, from root to leaf, its length and score. The
branches chosen are then spelled out by the same jumps, and written with a
template. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that models read as control tokens. They never stand in a formatted text as they are.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double backslashes, and put one behind the first character of each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """The text before escape()."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _reach(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Length and score sum of each message's path from its root; and for each k the ancestors 2**k up.

    Messages that answer each other in a circle, and those below them, have no root and are left out.
    """
    known = messages.select("tree", F.col("node").alias("up"))
    parents = messages.select("tree", "node", F.col("parent").alias("up"), "score")
    missing = parents.join(known, ["tree", "up"], "left_anti").select("tree", "node", F.lit(None).cast("string").alias("up"), "score")
    state = parents.join(known, ["tree", "up"]).select("tree", "node", "up", "score").unionByName(missing) \
        .withColumn("length", F.lit(1).cast("bigint")).checkpoint()
    most = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jumps = []
    while 2 ** len(jumps) <= most:
        linked = state.where("up is not null")
        if linked.isEmpty():
            break
        jumps.append(linked.select("tree", "node", "up"))
        above = state.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"),
                             F.col("length").alias("further"))
        further = linked.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("length") + F.col("further")).alias("length"))
        state = state.where("up is null").select("tree", "node", "up", "score", "length").unionByName(further).checkpoint()
    return state.where("up is null").drop("up"), jumps


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths from root to leaf of each tree, formatted.

    ``messages`` has tree, node, parent, role, text and score; node is unique
    in its tree, and a message whose parent is null or unknown is a root.
    Messages whose tree is null form one tree, which stays null. A
    path's score is the mean of its messages' (null counts as 0); ties go to
    the smaller leaf. Null roles and texts are empty. Columns of other names
    are ignored; an empty table gives an empty result.

    Returns tree, leaf, rank, score, n_turns and ``segments``: pieces that
    joined make the formatted conversation, each with ``loss``, true for the
    texts that a model is to learn, those of the assistant.
    """
    checkpoint_root(messages.sparkSession)
    # A struct around a null is equal to another one, so that such messages meet in joins.
    rows = messages.select(F.struct("tree").alias("tree"), F.col("node").cast("string"), F.col("parent").cast("string"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    reached, jumps = _reach(rows)
    leaves = reached.join(rows.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "node")
    chosen = leaves.withColumn("score", F.col("score") / F.col("length")).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= branches).select("tree", F.col("node").alias("leaf"), "rank", "score", "length").checkpoint()
    path = chosen.select("tree", "leaf", F.col("leaf").alias("node"), F.col("length").alias("place"))
    for k in reversed(range(len(jumps))):
        above = path.join(jumps[k], ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("place") - 2**k).alias("place"))
        path = path.unionByName(above).checkpoint()
    turns = path.join(rows.select("tree", "node", "role", "text"), ["tree", "node"]).groupBy("tree", "leaf") \
        .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    return chosen.join(turns, ["tree", "leaf"]).select("tree.tree", "leaf", "rank", "score", F.col("length").alias("n_turns"),
                                                       F.flatten(F.transform("turns", _segments)).alias("segments"))


def _segments(turn: Column) -> Column:
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\\n"))
    return F.array(segment(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
                   segment(escape(turn["text"]), turn["role"] == TRAINED_ROLE), segment(F.lit(END), F.lit(False)))


def formatted(segments: str = "segments") -> Column:
    """The whole conversation as one text."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def learned(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was written."""
    trained = F.filter(segments, lambda segment: segment["loss"])
    return unescape(F.array_join(F.transform(trained, lambda segment: segment["text"]), ""))


def read_turns(text: str) -> Column:
    """Roles and texts of a formatted conversation, as they were written."""
    parts = F.split(text, r"<\|im_end\|>\n")
    turn = r"(?s)^<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*)$"
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.regexp_extract(part, turn, 1)).alias("role"), unescape(F.regexp_extract(part, turn, 2)).alias("text")))
