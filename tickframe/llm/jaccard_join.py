"""Links documents whose word shingles are nearly the same, with signature trees.

1. Each text becomes a set of shingle hashes. Texts with equal sets are one
   node from here on, however many copies there are.
2. Two sets as similar as asked differ in few shingles. Dealt by hash into more
   than half as many parts, at least one part differs in one shingle or none,
   so two of its thirds are equal in both. Sets that share such thirds are
   compared by small signatures, which bound from below how many shingles
   differ. Those that can be similar, directly or through others, form a
   block; sets in different blocks can't be linked.
3. In a block, a tree over the sets holds in every node the OR of their token
   bitmaps and their range of sizes. Two trees, or a tree and itself, are
   descended together, and node pairs that can't overlap enough are dropped.
   The pairs that remain are compared exactly.

Blocks too large for a task are dealt into cells by size and hash, and every
two cells that can hold similar sets meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import buckets, texts
from tickframe.llm.components import components
from tickframe.session import work_dir

SHINGLE = 3
PERCENT = 90
#: Sizes of sets that are dealt into the same number of parts grow by this factor.
CLASS_GROWTH = 1.25
#: Keys that meet in one bucket, and shingles that are compared in one task.
BUCKET_KEYS = 1 << 19
TASK_SHINGLES = 1 << 20

#: Bits of the signatures that rule out most sets with a common key.
SIGNATURE_BITS = 1024
#: Signatures that are compared in one task.
TASK_SIGNATURES = 1 << 18

BITMAP_WORDS = 64
LEAF = 16
FANOUT = 8
_PAIRS_AT_ONCE = 1 << 14


def shingle_sets(column: pa.Array, length: int = SHINGLE) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct hashes of the shingles, of ``length`` words, of each text."""
    for chunk in texts.chunks(column):
        words = texts.words(chunk, ~texts.IS_SPACE)
        hashes = texts.grams(words.hash, length)
        for row, (first, last) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
            if last - first >= length:
                yield chunk.first + row, np.unique(hashes[first:last - length + 1])
            else:
                yield chunk.first + row, texts.grams(words.hash[first:last], last - first) if last > first else hashes[:0]


def set_id(shingles: np.ndarray) -> int:
    """Signed 64-bit hash of a set."""
    return int(texts.mix(np.array([texts.mix(shingles).sum(dtype=np.uint64)])).view(np.int64)[0])


@cache
def n_parts(differing: int, least: float) -> int:
    """Parts for sets of ``least`` shingles or more, of which ``differing`` can differ.

    In more than half as many parts as shingles can differ, one part differs in
    one shingle at most. Parts are added until a set will hardly have more of
    them with two empty thirds than there are to spare; where no number
    achieves that, the one that comes nearest is taken.
    """
    fewest, best = differing // 2 + 1, (-math.inf, 0)
    for parts in range(fewest, 2 * fewest + 1):
        thin = 3 * parts * (1 - 2 / (3 * parts)) ** least
        best = max(best, ((parts - fewest + 0.5 - thin) / math.sqrt(thin), -parts))
        if best[0] >= 1:
            break
    return -best[1]


def part_keys(shingles: np.ndarray, differing: int, parts: int, seed: int, depth: int = 0) -> np.ndarray:
    """Keys of every two thirds of the set's parts; two sets that differ in at most ``differing`` shingles share a key.

    Two empty thirds have no key, and there are parts to spare for that. A set
    with more such parts is also dealt anew, under another seed, as is every
    such partner.
    """
    spare = parts - differing // 2 - 1
    third = texts.mix(shingles + np.uint64(seed)) % np.uint64(3 * parts)
    sums, filled = np.zeros(3 * parts, np.uint64), np.zeros(3 * parts, bool)
    np.add.at(sums, third, texts.mix(shingles))
    filled[third] = True
    names = texts.mix(np.arange(3 * parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    sums, filled = sums.reshape(-1, 3), filled.reshape(-1, 3)
    keys = texts.mix(sums.sum(axis=1, keepdims=True) - sums + names.reshape(-1, 3))
    has_key = filled.sum(axis=1, keepdims=True) > filled
    if (~has_key.all(axis=1)).sum() <= spare:
        return keys[has_key]
    return keys.ravel() if depth == 8 else np.concatenate([keys[has_key], part_keys(shingles, differing, parts, int(names[0]), depth + 1)])


def size_classes(size: int, percent: int) -> list[tuple[int, int]]:
    """Number and upper size of each class in which a set of this size can meet a larger partner, its own first."""
    found, upper, number = [], 1, 0
    while True:
        if upper >= size:
            found.append((number, upper))
        if upper >= size * 100 // percent:
            return found
        upper, number = max(upper + 1, int(upper * CLASS_GROWTH)), number + 1


@cache
def _dealings(size: int, percent: int) -> list[tuple[int, int, int]]:
    """How a set of this size is dealt: for each class, the shingles that can differ, the parts and a seed."""
    found = []
    for number, upper in size_classes(size, percent):
        differing = (100 - percent) * 2 * upper // (100 + percent)
        found.append((differing, n_parts(differing, upper / CLASS_GROWTH * percent / 100), number * 0x51ED2701))
    return found


def _keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets share one if they are similar enough."""
    return np.concatenate([part_keys(shingles, *dealing) for dealing in _dealings(len(shingles), percent) if dealing[0]] or [shingles[:0]])


def signature(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit; two sets differ in at least as many shingles as bits."""
    bits = np.bincount((texts.mix(shingles) % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
    return np.packbits(bits.astype(bool)).tobytes()


def _sharing(docs: DataFrame, text: str, n_keys: int, percent: int, length: int) -> DataFrame:
    """``sharing`` and ``set_id``: the sets that have a key in common, each such group of sets once a bucket."""
    count = max(1, math.ceil(n_keys / BUCKET_KEYS))

    def packed_rows(keys: list[np.ndarray], owners: list[int]) -> Iterator[pa.RecordBatch]:
        owner = np.repeat(np.array(owners, np.int64), [len(own) for own in keys])
        for row in buckets.scatter(every := np.concatenate(keys), [every.astype(np.uint32), owner], count):
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=["bucket", "keys", "owners"])

    def emit(batches):
        for batch in batches:
            keys, owners, seen, waiting = [], [], set(), 0
            for _, shingles in shingle_sets(batch.column(0), length):
                if len(shingles) and (own := set_id(shingles)) not in seen:
                    seen.add(own)
                    keys.append(_keys(shingles, percent))
                    owners.append(own)
                    waiting += len(keys[-1])
                if waiting >= BUCKET_KEYS:
                    yield from packed_rows(keys, owners)
                    keys, owners, waiting = [], [], 0
            if keys:
                yield from packed_rows(keys, owners)

    def meet(table: pa.Table) -> pa.Table:
        # Half a key is enough in a bucket: sets that meet by chance are told apart later.
        keys, owners = buckets.gather(table["keys"], np.uint32), buckets.gather(table["owners"], np.int64)
        order = np.lexsort([owners, keys])
        keys, owners = keys[order], owners[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))[:len(keys)]
        keys, owners = keys[new], owners[new]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        sizes = np.diff(np.append(first, len(keys)))
        groups = np.add.reduceat(texts.mix(owners.view(np.uint64)), first) if len(keys) else np.zeros(0, np.uint64)
        _, once = np.unique(groups, return_index=True)
        kept = np.zeros(len(groups), bool)
        kept[once] = True
        rows = np.repeat(kept & (sizes > 1), sizes)
        return pa.table({"sharing": np.repeat(groups, sizes)[rows].view(np.int64), "set_id": owners[rows]})

    packed = docs.select(text).mapInArrow(emit, "bucket bigint, keys binary, owners binary")
    return buckets.meet(packed, meet, "sharing bigint, set_id bigint")


def _can_be_similar(percent: int):
    """Edges (a, b) between sets with a common key whose signatures and sizes allow a link; enough to connect all such sets."""
    def work(table: pa.Table) -> pa.Table:
        group, owner, size = (table[name].to_numpy() for name in ("sharing", "set_id", "n"))
        order = np.lexsort([owner, size, group])
        group, owner, size = group[order], owner[order], size[order]
        bits = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(order), -1)[order]
        label = np.arange(len(order))
        row, apart, found = label[:-1], 1, []
        while len(row := row[row + apart < len(order)]) and len(row := row[group[row] == group[row + apart]]):
            one = row[label[row] != label[row + apart]]
            for part in np.array_split(one, math.ceil(len(one) / _PAIRS_AT_ONCE) or 1):
                other = part + apart
                differing = np.bitwise_count(bits[part] ^ bits[other]).sum(axis=1)
                fits = (100 * size[part] >= percent * size[other]) & ((100 + percent) * differing <= (100 - percent) * (size[part] + size[other]))
                found.append(np.stack([part[fits], other[fits]], axis=1))
                _join_labels(label, found[-1])
            apart += 1
        pairs = np.unique(owner[np.concatenate(found)], axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return work


def _join_labels(label: np.ndarray, pairs: np.ndarray) -> None:
    """Give the rows that pairs connect a common label, the smallest row's."""
    while len(pairs):
        ends = label[pairs]
        pairs = pairs[ends[:, 0] != ends[:, 1]]
        ends = np.sort(label[pairs], axis=1)
        np.minimum.at(label, ends[:, 1], ends[:, 0])
        while (label[label] != label).any():
            label[:] = label[label]


class Tree:
    """Sets in order of size, under nodes with OR-combined bitmaps and size ranges, leaves first.

    ``slack`` is how many of a set's shingles at most share their bit with
    another one of the same set.
    """

    def __init__(self, sets: list[np.ndarray], owners: list[int]):
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), owners[i]))
        self.sets, self.owners = [sets[i] for i in order], [owners[i] for i in order]
        bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        for row, shingles in zip(bits, self.sets, strict=True):
            np.bitwise_or.at(row, (shingles >> np.uint64(6)) % np.uint64(BITMAP_WORDS), np.uint64(1) << (shingles & np.uint64(63)))
        sizes = np.array([len(shingles) for shingles in self.sets])
        slack = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, slack)]
        while len(bits) > 1:
            first = np.arange(0, len(bits), LEAF if len(self.levels) == 1 else FANOUT)
            bits, low, high, slack = self.levels[-1]
            self.levels.append((bits := np.bitwise_or.reduceat(bits, first), np.minimum.reduceat(low, first),
                                np.maximum.reduceat(high, first), np.maximum.reduceat(slack, first)))

    def children(self, level: int, node: int) -> np.ndarray:
        width = LEAF if level == 1 else FANOUT
        return np.arange(node * width, min(node * width + width, len(self.levels[level - 1][0])))


def _possible(left: Tree, right: Tree, level: int, pairs: np.ndarray, percent: int) -> np.ndarray:
    """The node pairs that can hold two sets with enough overlap."""
    kept = []
    for part in np.array_split(pairs, max(1, math.ceil(len(pairs) / _PAIRS_AT_ONCE))):
        (a_bits, a_low, a_high, a_slack), (b_bits, b_low, b_high, b_slack) = (
            [column[part[:, side]] for column in tree.levels[level]] for side, tree in enumerate((left, right)))
        common = np.bitwise_count(a_bits & b_bits).sum(axis=1) + np.minimum(a_slack, b_slack)
        needed = percent * (a_low + b_low) / (100 + percent)
        fits = (100 * a_high >= percent * b_low) & (100 * b_high >= percent * a_low)
        kept.append(part[fits & (common >= needed)])
    return np.concatenate(kept)


def similar_pairs(left: Tree, right: Tree, percent: int) -> Iterator[tuple[int, int]]:
    """Owners of linked sets of two trees (or of one, given twice); enough pairs to connect all that are linked."""
    itself = left is right
    depth = max(len(left.levels), len(right.levels))
    for tree in (left, right):
        while len(tree.levels) < depth:
            tree.levels.append(tree.levels[-1])
    pairs = np.zeros((1, 2), np.int64)
    for level in range(depth - 1, -1, -1):
        pairs = _possible(left, right, level, pairs, percent)
        if level:
            pairs = np.array([(a, b) for x, y in pairs.tolist() for a in left.children(level, x)
                              for b in right.children(level, y) if a <= b or not itself], np.int64).reshape(-1, 2)
    group = {}

    def root(owner: int) -> int:
        while group.get(owner, owner) != owner:
            group[owner] = owner = group.get(group[owner], group[owner])
        return owner

    for a, b in pairs.tolist():
        one, other = root(left.owners[a]), root(right.owners[b])
        if one != other:
            common = len(np.intersect1d(left.sets[a], right.sets[b], assume_unique=True))
            if 100 * common >= percent * (len(left.sets[a]) + len(right.sets[b]) - common):
                group[one] = other
                yield left.owners[a], right.owners[b]


def _cells(members: DataFrame, percent: int) -> DataFrame:
    """Tasks in which sets are compared: ``task``, ``side`` and the set's columns.

    A block within ``TASK_SHINGLES`` is one task. A larger one is dealt into
    cells by size step and hash, and each two cells whose steps allow it make a task.
    """
    step = F.floor(F.log("n") / F.lit(-math.log(percent / 100)))
    blocks = members.groupBy("block").agg(F.sum("n").alias("block_n"))
    members = members.join(blocks, "block").withColumn("step", F.when(F.col("block_n") > TASK_SHINGLES, step).otherwise(-1))
    sizes = members.groupBy("block", "step").agg(F.sum("n").alias("step_n")) \
        .withColumn("ways", F.when(F.col("step") < 0, 1).otherwise(F.ceil(F.col("step_n") * 2 / TASK_SHINGLES)).cast("int"))
    cells = sizes.select("block", "step", F.explode(F.sequence(F.lit(0), F.col("ways") - 1)).alias("way"))
    cell = F.struct("step", "way")
    one, other = cells.select("block", cell.alias("one")), cells.select("block", cell.alias("other"))
    near = (F.col("one") <= F.col("other")) & (F.col("other.step") - F.col("one.step") <= 1)
    tasks = one.join(other, "block").where(near).withColumn("task", F.xxhash64("block", "one", "other"))
    sides = F.when(F.col("one") == F.col("other"), F.array(F.struct(F.lit(0).alias("side"), F.col("one").alias("cell")))) \
        .otherwise(F.array(F.struct(F.lit(0).alias("side"), F.col("one").alias("cell")),
                           F.struct(F.lit(1).alias("side"), F.col("other").alias("cell"))))
    sides = tasks.select("block", "task", F.inline(sides))
    placed = members.join(sizes.select("block", "step", "ways"), ["block", "step"]) \
        .withColumn("cell", F.struct("step", F.pmod(F.xxhash64("set_id"), "ways").cast("int").alias("way")))
    return placed.join(sides, ["block", "cell"]).select("row_key", "set_id", "n", "task", "side")


def _compare(percent: int, length: int):
    """Links (a, b) between the sets of every task in a bin."""
    def work(table: pa.Table) -> pa.Table:
        tasks: dict[int, tuple[dict, dict]] = {}
        for batch in table.to_batches():
            owner, task, side = (batch[name].to_pylist() for name in ("set_id", "task", "side"))
            for row, shingles in shingle_sets(batch["text"], length):
                if len(shingles) and set_id(shingles) == owner[row]:
                    tasks.setdefault(task[row], ({}, {}))[side[row]][owner[row]] = shingles
        links = []
        for sides in tasks.values():
            trees = [Tree(list(sets.values()), list(sets)) for sets in sides if sets]
            links += similar_pairs(trees[0], trees[-1], percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return work


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, so that ids may be missing or name several texts."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _linked(docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``n`` and ``component`` of each row of (doc_id, text); null without shingles."""
    spark = docs.sparkSession

    def describe(column: pa.Array) -> list:
        found = [(n := len(shingles), set_id(shingles), sum(3 * parts for differing, parts, _ in _dealings(n, percent) if differing) if n else 0,
                  signature(shingles)) for _, shingles in shingle_sets(column, shingle)]
        columns = zip(*found, strict=True) if found else ((), (), (), ())
        return [pa.array(values, kind) for values, kind in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True)]

    folder = work_dir(spark, "jaccard-join")
    texts.add_columns(docs.withColumn("row_key", _row_key(docs)), "n bigint, set_id bigint, n_keys bigint, signature binary", describe, "text", ["doc_id", "row_key"]) \
        .write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    distinct = sets.where("n > 0").groupBy("set_id", "n").agg(F.min("row_key").alias("row_key"))
    n_keys = sets.agg(F.sum("n_keys")).first()[0] or 0
    # Sets with much in common meet in many buckets; one meeting is enough to compare their signatures.
    sharing = buckets.store(buckets.store(_sharing(docs, "text", n_keys, percent, shingle), f"{folder}/met").distinct(), f"{folder}/sharing")
    signatures = sets.where("n > 0").groupBy("set_id", "n").agg(F.first("signature").alias("signature"))
    signed = sharing.join(signatures, "set_id").withColumn("bucket", F.pmod("sharing", F.lit(math.ceil(sharing.count() / TASK_SIGNATURES) or 1)))
    near = buckets.store(buckets.meet(signed, _can_be_similar(percent), "a bigint, b bigint"), f"{folder}/near")
    blocks = components(near).select(F.col("node").alias("set_id"), F.col("component").alias("block"))
    tasks = buckets.store(_cells(distinct.join(blocks, "set_id"), percent), f"{folder}/tasks")
    bins = max(1, math.ceil((tasks.agg(F.sum("n")).first()[0] or 0) / TASK_SHINGLES))
    # Both sides grow with the corpus, so the plan is the same at every size.
    links = docs.select("text", _row_key(docs).alias("row_key")).hint("merge").join(tasks, "row_key") \
        .select("text", "set_id", "task", "side", F.pmod("task", F.lit(bins)).alias("bucket"))
    linked = components(buckets.store(buckets.meet(links, _compare(percent, shingle), "a bigint, b bigint"), f"{folder}/links"))
    classes = distinct.join(linked, distinct.set_id == linked.node, "left") \
        .select(distinct.set_id, "n", F.coalesce("component", distinct.set_id).alias("component"))
    return sets.join(classes, ["set_id", "n"], "left").select("doc_id", "row_key", "n", "component")


def near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id",
                    percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Two documents are linked if ``percent`` of their distinct shingles, runs of
    ``shingle`` words (A-Z lower-cased), are common; a shorter text is one
    shingle. ``component_id`` is the smallest key that links lead to. Null,
    empty and blank texts have no shingles and stand alone. Repeated rows give
    repeated results; a null key stays null and takes the smallest key of its
    component, or null if there is none.
    """
    folder = work_dir(spark, "near-duplicates")
    found = buckets.store(_linked(docs.select(docs[key].alias("doc_id"), docs[text].alias("text")), percent, shingle), folder)
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def deduplicate(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest ``doc_id``.

    Of rows repeated in id and text one stays. Where an id names several texts,
    each is judged by itself. Rows without an id stay, as do texts without
    shingles.
    """
    folder = work_dir(spark, "deduplicate")
    found = buckets.store(_linked(docs.select("doc_id", "text"), percent, shingle), folder).where("component is not null and doc_id is not null")
    first = found.groupBy("component").agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias("first"))
    rows = found.join(first, "component").groupBy("row_key").agg(F.count("*").alias("n"), F.first(F.col("row_key") == F.col("first")).alias("stays"))
    keyed = docs.withColumn("_row_key", _row_key(docs))
    kept = keyed.join(rows.where("not stays").select(F.col("row_key").alias("_row_key")), "_row_key", "left_anti")
    repeated = rows.where("stays and n > 1").select(F.col("row_key").alias("_row_key"))
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    again = kept.join(repeated, "_row_key", "left_semi").dropDuplicates(["_row_key"])
    return kept.join(repeated, "_row_key", "left_anti").unionByName(again).select(*docs.columns)
