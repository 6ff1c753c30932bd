"""The trie of conversation prefixes: how many conversations begin with the same turns.

Shared beginnings can be computed once and kept, in a key-value cache of a model
for instance. The trie has a node for every distinct sequence of first turns.

1. Each conversation becomes a row of packed 128-bit digests, one for each of
   its prefixes. Only digests travel from here on, never texts.
2. Conversations are handled in shards. A shard gives its distinct digests
   consecutive slots with a minimal perfect hash; a digest only takes a slot
   that no other digest claims. Counts are scattered into flat arrays by slot,
   and Spark adds up what the shards found for equal digests.
3. Every node belongs to its smallest conversation. With that known, each node
   is counted in one shard alone, and sums over subtrees are taken in a shard
   by walking the array of parent slots from the deepest level up. Parts of a
   subtree in other shards are again added up by digest, so a first turn that
   very many conversations share is spread over all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm import texts
from tickframe.session import work_dir

#: Conversations whose numbers agree but for the last bits, so many, are listed together.
ID_BITS = 20
#: Stands for a missing conversation number, which so is the last to name a node.
_NO_ID = (1 << 63) - 1
_STEP = 0x9E3779B97F4A7C15


def slots(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each digest (high, low), equal for equal ones, and the number of slots; none stays empty.

    On each level the digests left are hashed into a table. Those that have a
    place to themselves get the next free slots, the others go on.
    """
    slot, taken, level = np.zeros(len(high), np.int64), 0, 0
    left = np.arange(len(high))
    while len(left):
        place = (texts.mix(low[left] ^ texts.mix(high[left] + np.uint64(level * _STEP % 2**64))) % np.uint64(len(left))).astype(np.int64)
        holder = np.zeros(len(left), np.int64)
        holder[place] = left
        holder = holder[place]
        contested = np.zeros(len(left), bool)
        contested[place[(high[holder] != high[left]) | (low[holder] != low[left])]] = True
        alone = ~contested[place]
        used = np.zeros(len(left), bool)
        used[place[alone]] = True
        slot[left[alone]] = taken - 1 + np.cumsum(used)[place[alone]]
        taken, left, level = taken + int(used.sum()), left[~alone], level + 1
    return slot, taken


class _Shard:
    """The prefixes of a batch of conversations, all in one array, and the slots of their digests."""

    def __init__(self, batch: pa.RecordBatch):
        high, low, size = (batch.column(name) for name in ("high", "low", "size"))
        self.last = np.cumsum(high.value_lengths().to_numpy().astype(np.int64)) - 1
        self.first = np.append(0, self.last[:-1] + 1)
        self.high, self.low = (column.flatten().to_numpy().view(np.uint64) for column in (high, low))
        self.size = size.flatten().to_numpy()
        self.depth = np.arange(len(self.high)) - np.repeat(self.first, self.last - self.first + 1)
        self.slot, self.count = slots(self.high, self.low)
        self.parent = np.full(self.count, -1)
        below = np.flatnonzero(self.depth)
        self.parent[self.slot[below]] = self.slot[below - 1]

    def each(self, values: np.ndarray) -> np.ndarray:
        """A conversation's value for each of its prefixes."""
        return np.repeat(values, self.last - self.first + 1)

    def of_slot(self, values: np.ndarray) -> np.ndarray:
        """A prefix's value for its slot, where it depends on the digest alone."""
        found = np.zeros(self.count, values.dtype)
        found[self.slot] = values
        return found

    def total(self, values: np.ndarray) -> np.ndarray:
        found = np.zeros(self.count, np.int64)
        np.add.at(found, self.slot, values)
        return found

    def digests(self) -> list[np.ndarray]:
        return [self.of_slot(lane).view(np.int64) for lane in (self.high, self.low)]


def _rows(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From turns to prefixes: the digest of a prefix is the sum of its turns' hashes, each mixed with its place."""
    for batch in batches:
        turns = batch.column("turns")
        lengths = turns.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        values = turns.flatten()
        place = np.arange(len(values)) - np.repeat(ends - lengths, lengths) + 1
        offsets = pa.array(np.append(0, np.cumsum(lengths + 1)), pa.int32())
        # Where each conversation begins, the root comes first, which has no text.
        roots = ends - lengths
        columns = []
        for lane in ("a", "b"):
            hashes = values.field(lane).to_numpy().view(np.uint64)
            mixed = texts.mix(hashes ^ texts.mix(place.astype(np.uint64) * np.uint64(_STEP)))
            sums = np.append(np.uint64(0), np.cumsum(mixed, dtype=np.uint64))
            prefix = sums[1:] - np.repeat(sums[roots], lengths)
            columns.append(np.insert(texts.mix(prefix + place.astype(np.uint64)), roots, np.uint64(0)).view(np.int64))
        columns.append(np.insert(values.field("size").to_numpy().astype(np.int64), roots, 0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.ListArray.from_arrays(offsets, pa.array(column)) for column in columns)],
            names=["conv_id", "high", "low", "size"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a shard knows of each prefix by itself."""
    for batch in batches:
        shard = _Shard(batch)
        ends = np.zeros(len(shard.slot), np.int64)
        ends[shard.last] = 1
        smallest = np.full(shard.count, _NO_ID)
        np.minimum.at(smallest, shard.slot, shard.each(batch.column("conv_id").to_numpy()))
        high, low = shard.digests()
        below = shard.parent >= 0
        yield _rows({"high": high, "low": low, "depth": shard.of_slot(shard.depth), "conv_id": smallest,
                     "up_high": np.where(below, high[shard.parent], 0), "up_low": np.where(below, low[shard.parent], 0),
                     "n_convs": shard.total(np.ones(len(shard.slot), np.int64)), "n_ends": shard.total(ends)})


def _accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard's part of each subtree. ``head`` is the first depth at which a conversation owns its nodes."""
    for batch in batches:
        shard = _Shard(batch)
        owned = shard.depth >= shard.each(batch.column("head").to_numpy())
        children = np.zeros(shard.count, np.int64)
        np.add.at(children, shard.parent[shard.slot[owned & (shard.depth > 0)]], 1)
        leaves = np.zeros(len(shard.slot), np.int64)
        leaves[shard.last] = batch.column("leaf").to_numpy(zero_copy_only=False)
        # Every member saves its last text but the one that owns the node.
        leaves, saved = shard.total(leaves), shard.total(np.where(owned, 0, shard.size))
        depth = shard.of_slot(shard.depth)
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            if len(level) and depth[level[0]]:
                np.add.at(leaves, shard.parent[level], leaves[level])
                np.add.at(saved, shard.parent[level], saved[level])
        high, low = shard.digests()
        yield _rows({"high": high, "low": low, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of each node, which come in order, one at a time."""
    node, state = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch.column(name).to_pylist() for name in ("high", "low", "ids")), strict=True):
            if node == (high, low):
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (high, low), hashlib.sha256(ids.encode())
        yield _hashes(done)
    if node:
        yield _hashes([(*node, state.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("high", "low", "ends_sha256"), row, strict=True)) for row in rows],
                                      pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())]))


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node, in ascending order.

    A long list is written in pieces that each cover a range of numbers, so it
    is never in memory as a whole.
    """
    pieces = paths.where(F.col("conv_id") != _NO_ID) \
        .groupBy(F.element_at("high", -1).alias("high"), F.element_at("low", -1).alias("low"), F.shiftright("conv_id", ID_BITS).alias("piece")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return pieces.repartition("high", "low").sortWithinPartitions("high", "low", "piece").drop("piece") \
        .mapInArrow(_hash_lists, "high bigint, low bigint, ends_sha256 string")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text).

    Turns of a conversation follow their number, null first; equal numbers
    come in a fixed order that depends on the content. A null role or text
    counts as empty. Repeated rows are turns of their own. ``conversations``
    (conv_id) may name more conversations, which have no turns. Rows without a
    conv_id are one conversation, which is last to name a node (by null) and is
    left out of ``ends_sha256``. Without any conversation there are no nodes.

    A node stands for the conversations that begin with its turns, its members:
    ``conv_id`` is the smallest one and, with ``depth``, the number of turns,
    names the node; ``parent_conv_id`` names its parent, null for the root.
    ``n_convs`` members, ``n_children`` nodes one turn longer, ``n_leaves``
    nodes without children in the subtree, the node included. ``saved_tokens``
    counts UTF-8 bytes of text that repeat in the subtree: for each node the
    bytes of its last text for every member but one. ``ends_sha256`` is the
    SHA-256 in hex of the members that have no further turn, comma-joined.

    A conversation's digests, 16 bytes a turn, have to fit into a task.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "prefix-trie")
    conv_id = F.coalesce(F.col("conv_id").cast("bigint"), F.lit(_NO_ID)).alias("conv_id")
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).alias("size"))
    rows = turns.select(conv_id, turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")) \
        .mapInArrow(_digests, "conv_id bigint, high array<bigint>, low array<bigint>, size array<bigint>")
    paths.write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    node = ["high", "low"]
    counted = paths.mapInArrow(_count, "high bigint, low bigint, depth bigint, conv_id bigint, up_high bigint, up_low bigint, n_convs bigint, n_ends bigint")
    counted.groupBy(*node).agg(*(F.min(name).alias(name) for name in ("depth", "conv_id", "up_high", "up_low")),
                               *(F.sum(name).alias(name) for name in ("n_convs", "n_ends"))).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # A conversation owns the nodes from one depth on. Its last node is a leaf if all members end there.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("head"), F.max_by(F.col("n_convs") == F.col("n_ends"), "depth").alias("leaf"))
    ranked = paths.join(owners, "conv_id", "left").select(*node, "size", F.coalesce("head", F.lit(_NO_ID)).alias("head"), F.coalesce("leaf", F.lit(False)).alias("leaf"))
    sums = ranked.mapInArrow(_accumulate, "high bigint, low bigint, n_children bigint, n_leaves bigint, saved_tokens bigint") \
        .groupBy(*node).agg(*(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")))
    parents = nodes.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent_conv_id"))

    def named(column: str):
        return F.nullif(F.col(column), F.lit(_NO_ID)).alias(column)

    return nodes.join(sums, node).join(_ends(paths), node, "left").join(parents, ["up_high", "up_low"]).select(
        named("conv_id"), "depth", F.when(F.col("depth") > 0, named("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
