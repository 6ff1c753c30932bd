"""Removes byte strings that earlier documents hold, by prefix doubling on names.

A suffix array ranks all positions by the text that follows. Prefix doubling
builds the ranks from those of half the length: position i's rank for 2k bytes
is the pair of k-byte ranks at i and i + k. Here a rank is a 64-bit name, a
hash of the pair, so a text's own task computes it, and Spark is needed only to
find names that several documents share. Three things keep the names few:

* Starts of ``LENGTH``-byte strings that have the same smallest
  ``ANCHOR``-byte name inside form a run of up to 31 starts. Equal strings lie
  in runs with equal anchors, so anchors unique to a document end the search.
* A run is named as a whole, again by a pair of names at an offset. A run
  that an earlier document also holds is covered in full.
* Only where an anchor is shared but the runs around it differ, at the ends of
  repeated passages, does every start get its own ``LENGTH``-byte name.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import buckets, texts
from tickframe.session import work_dir

LENGTH = 50
ANCHOR = 20
#: Text whose runs meet in one bucket, and text that one task marks at once.
BUCKET_BYTES = 24 << 20
GROUP_BYTES = 16 << 20

_SPAN = LENGTH - ANCHOR + 1
_CODES = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64)
_LEFT, _RIGHT = np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F)


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Name of two names in order."""
    name = left * _LEFT + (right ^ (right >> np.uint64(29))) * _RIGHT
    return name ^ (name >> np.uint64(32))


def _at(names: np.ndarray, offset: int) -> np.ndarray:
    """Pairs of the names at every position and at an offset from it."""
    return pair(names[:-offset], names[offset:])


class Runs(NamedTuple):
    """Runs of starts with a common anchor: first and last start, anchor name, whole name; and names of all starts."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    name: np.ndarray
    starts: np.ndarray


def find_runs(data: np.ndarray) -> Runs:
    """The runs of one text, which must be at least ``LENGTH`` bytes long."""
    names = _CODES[data]
    for size in (1, 2, 4, 8):
        names = _at(names, size)
    anchors = _at(names, ANCHOR - 16)
    names = _at(names, 16)
    starts = _at(names, LENGTH - 32)
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    for size in (1, 2, 4, 8):
        least = np.minimum(least[:-size], least[size:])
    least = np.minimum(least[:1 - _SPAN + 15], least[_SPAN - 16:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    place = anchor[first]
    name = texts.mix(pair(starts[first], starts[last]) + ((place - first) * 64 + last - first).astype(np.uint64))
    return Runs(first, last, anchors[place], name, starts)


def _texts_of(column: pa.Array):
    """Row number and bytes of every text of at least ``LENGTH`` bytes."""
    for chunk in texts.chunks(column):
        for row, (first, last) in enumerate(zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), strict=True)):
            if last - first >= LENGTH:
                yield chunk.first + row, chunk.data[first:last]


def _run_names(docs: DataFrame, count: int) -> DataFrame:
    """Packed (anchor, run name, document) of all runs, once per document."""
    def emit(batches):
        for batch in batches:
            keys, parts = batch.column(0).to_numpy(), []
            for row, data in _texts_of(batch.column(1)):
                runs = find_runs(data)
                name, at = np.unique(runs.name, return_index=True)
                parts.append((runs.anchor[at], name, np.full(len(name), keys[row])))
            if parts:
                anchor, name, key = map(np.concatenate, zip(*parts, strict=True))
                short = (anchor & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                for row in buckets.scatter(anchor, [short, name, key], count):
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row],
                                                     names=["bucket", "anchors", "names", "keys"])

    return docs.select("key", "text").mapInArrow(emit, "bucket bigint, anchors binary, names binary, keys binary")


def _by_group(groups: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Answers packed for the document groups they go to."""
    group = keys % groups
    order = np.argsort(group, kind="stable")
    numbers, first = np.unique(group[order], return_index=True)
    parts = np.split(order, first[1:]) if len(numbers) else []
    return pa.table({"group_id": pa.array(numbers, pa.int64())}
                    | {name: pa.array([column[part].tobytes() for part in parts], pa.binary()) for name, column in {"keys": keys, **columns}.items()})


def _earlier(names: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by name, then key, and which rows in that order have an earlier document with their name."""
    order = np.lexsort((keys, names))
    names, keys = names[order], keys[order]
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
    least = np.repeat(keys[first], np.diff(np.append(first, len(names))))
    return order, keys > least


def _judge_runs(groups: int):
    """Tell documents which of their runs an earlier one holds, and which need a closer look."""
    def work(table: pa.Table) -> pa.Table:
        anchors, names = buckets.gather(table["anchors"], np.uint32), buckets.gather(table["names"], np.uint64)
        keys = buckets.gather(table["keys"], np.int64)
        order = np.argsort(anchors, kind="stable")
        opens = np.flatnonzero(np.append(True, np.diff(anchors[order]) != 0)[:len(order)])
        ends = np.append(opens[1:], len(order))
        own = keys[order]
        if len(opens):
            shared = np.minimum.reduceat(own, opens) != np.maximum.reduceat(own, opens)
            order = order[np.repeat(shared, ends - opens)]
        anchors, names, keys = anchors[order], names[order], keys[order]
        order, earlier = _earlier(names, keys)
        anchors, names, keys = anchors[order], names[order], keys[order]
        # An anchor whose runs all have one name needs no closer look.
        distinct = np.unique(np.stack([anchors.astype(np.uint64), names], axis=1), axis=0)[:, 0] if len(names) else anchors
        several, n = np.unique(distinct, return_counts=True)
        open_run = ~earlier & np.isin(anchors, several[n > 1])
        told = earlier | open_run
        return _by_group(groups, keys[told], names=names[told], earlier=earlier[told])

    return work


def _lookup(table: pa.Table, columns: dict[str, type]) -> dict[int, tuple]:
    """Answers of a group by document."""
    found = [buckets.gather(table[name], kind) for name, kind in columns.items()]
    order = np.argsort(found[0], kind="stable")
    found = [column[order] for column in found]
    keys, first = np.unique(found[0], return_index=True)
    return {int(key): tuple(column[a:b] for column in found[1:])
            for key, a, b in zip(keys, first, np.append(first[1:], len(order)), strict=True)}


#: For a group of documents: keys, names of runs or of single strings, and whether an earlier document has them.
ANSWERS = "group_id bigint, keys binary, names binary, earlier binary"


def _covering(rows: pa.Table, answers: pa.Table):
    """Key, bytes, runs and answers of each text of a group that has answers."""
    told = _lookup(answers, {"keys": np.int64, "names": np.uint64, "earlier": np.bool_})
    for batch in rows.to_batches():
        for row, data in _texts_of(batch["text"]):
            if (key := batch["key"][row].as_py()) in told:
                yield key, data, find_runs(data), *told[key]


def _open_starts(runs: Runs, names: np.ndarray) -> np.ndarray:
    """All starts of the runs that have one of the names."""
    chosen = np.isin(runs.name, names)
    sizes = (runs.last - runs.first + 1)[chosen]
    return np.repeat(runs.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _start_names(count: int):
    """Packed (name, document) of the starts that need a closer look."""
    def work(rows: pa.Table, answers: pa.Table) -> pa.Table:
        names, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for key, _, runs, known, earlier in _covering(rows, answers):
            names.append(np.unique(runs.starts[_open_starts(runs, known[~earlier])]))
            keys.append(np.full(len(names[-1]), key))
        names = np.concatenate(names)
        packed = list(zip(*buckets.scatter(names, [names, np.concatenate(keys)], count), strict=True)) or [(), (), ()]
        return pa.table({name: pa.array(values, kind) for name, values, kind in zip(
            ("bucket", "names", "keys"), packed, (pa.int64(), pa.binary(), pa.binary()), strict=True)})

    return work


def _judge_starts(groups: int):
    """Tell documents which of their open strings an earlier one holds."""
    def work(table: pa.Table) -> pa.Table:
        names, keys = buckets.gather(table["names"], np.uint64), buckets.gather(table["keys"], np.int64)
        order, earlier = _earlier(names, keys)
        chosen = order[earlier]
        return _by_group(groups, keys[chosen], names=names[chosen], earlier=np.ones(len(chosen), bool))

    return work


def _union(spans: np.ndarray, length: int) -> np.ndarray:
    """Maximal covered runs of bytes as rows (start, end)."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, np.minimum(spans[:, 0], length), 1)
    np.add.at(edges, np.minimum(spans[:, 1], length), -1)
    inside = np.append(False, np.append(np.cumsum(edges[:-1]) > 0, False))
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


FIELDS = "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_REMOVED = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` and ``kept`` of each document.

    A byte goes if a ``LENGTH``-byte string over it also starts in a document
    with a smaller integer key. ``removed`` lists the maximal runs removed,
    in bytes of the whole UTF-8 text, end exclusive; ``kept`` has the other
    bytes. Strings are judged on the input, overlaps count, and matches never
    cross documents. Null and empty texts have no bytes. Rows with one key are
    one document and take nothing from each other. Rows with a null key come last, as one such document.
    """
    folder = work_dir(spark, "suffix-dedup")
    rows = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[key].cast("bigint"), F.lit(2**63 - 1)).alias("key"),
                       F.coalesce(docs[text], F.lit("")).alias("text"))
    groups = buckets.n_buckets(rows, "text", GROUP_BYTES) | 1
    count = buckets.n_buckets(rows, "text", BUCKET_BYTES)
    grouped = rows.withColumn("group_id", F.pmod("key", F.lit(groups)))

    of_runs = buckets.store(buckets.meet(_run_names(rows, count), _judge_runs(groups), ANSWERS), f"{folder}/runs")
    open_names = _met(grouped.drop("doc_id"), of_runs, _start_names(count), "bucket bigint, names binary, keys binary")
    of_starts = buckets.store(buckets.meet(open_names, _judge_starts(groups), ANSWERS), f"{folder}/starts")
    return _met(grouped, of_runs.unionByName(of_starts), _cut, f"doc_id {docs.schema[key].dataType.simpleString()}, {FIELDS}")


def _met(left: DataFrame, right: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to both sides' rows of each document group."""
    return left.groupBy("group_id").cogroup(right.groupBy("group_id")).applyInArrow(work, schema)


def _cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Take what earlier documents hold out of the group's texts."""
    covered: dict[tuple, list] = {}
    for key, data, runs, known, earlier in _covering(rows, answers):
        gone = known[earlier]
        whole = np.isin(runs.name, gone)
        starts = _open_starts(runs, known[~earlier])
        starts = starts[np.isin(runs.starts[starts], gone)]
        spans = np.concatenate([np.stack([runs.first[whole], runs.last[whole] + LENGTH], axis=1), np.stack([starts, starts + LENGTH], axis=1)])
        covered[key, len(data)] = _union(spans, len(data)).tolist()
    sizes, removed, kept = [], [], []
    for batch in rows.to_batches():
        for key, text in zip(batch["key"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            places = covered.get((key, len(text)), [])
            edges = [0, *(edge for span in places for edge in span), len(text)]
            sizes.append(len(text))
            removed.append([{"start": start, "end": end} for start, end in places])
            kept.append(b"".join(text[first:last] for first, last in zip(edges[::2], edges[1::2], strict=True)))
    return pa.Table.from_arrays([rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, _REMOVED), pa.array(kept, pa.binary())],
                                names=["doc_id", "n_bytes", "removed", "kept"])
