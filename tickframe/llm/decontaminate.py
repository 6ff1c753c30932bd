"""Finds passages of benchmark items in documents by winnowed word fingerprints.

An item and a document share a passage if ``WINDOW`` consecutive words are
equal. Of the ``GRAM``-word hashes in each such window only the smallest is a
fingerprint, and equal windows have equal smallest hashes, so every shared
passage has a fingerprint in common. Documents look up their fingerprints
among the benchmark's and extend each hit to the whole windows around it.

The benchmark is held in blocks of bounded size; every document meets every
block inside its own scan task, so no document text is ever shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import texts

WINDOW = 10
GRAM = 5
#: Bytes of benchmark text whose fingerprints are sent to the executors at once.
BLOCK_BYTES = 16 << 20

FIELDS = "n_words bigint, leaks array<struct<start: int, end: int>>, items array<string>"
_LEAKS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def fingerprints(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gram hashes of all words, and the positions of those that are the smallest of a window."""
    grams = texts.grams(hashes, GRAM)
    starts = np.flatnonzero(texts.inside_texts(bounds, WINDOW))
    if not len(starts):
        return grams, starts
    span = WINDOW - GRAM + 1
    smallest = np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1)
    return grams, np.unique(starts + smallest[starts])


def benchmark_index(items: list[tuple[str, str]]) -> dict:
    """Fingerprints of the items, and per window length the sorted window hashes with their items."""
    found: dict[int, list] = {}
    prints = [np.zeros(0, np.uint64)]
    for chunk in texts.chunks(pa.array([text for _, text in items], pa.string())):
        words = texts.words(chunk, texts.IS_WORD)
        grams, chosen = fingerprints(words.hash, words.bounds)
        prints.append(grams[chosen])
        for row, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            if length := min(WINDOW, int(last - first)):
                windows = np.unique(texts.grams(words.hash[first:last], length))
                found.setdefault(length, []).append((windows, np.full(len(windows), chunk.first + row)))
    windows = {}
    for length, parts in found.items():
        hashes, owners = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        windows[length] = hashes[order], owners[order]
    return {"ids": [item for item, _ in items], "prints": np.unique(np.concatenate(prints)), "windows": windows}


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values the sorted table holds."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _scan(chunk: texts.Chunk, index: dict) -> tuple[np.ndarray, list, list]:
    """Words of each text, its word spans that benchmark windows cover, and the items they come from."""
    words = texts.words(chunk, texts.IS_WORD)
    covered = np.zeros(len(words.hash) + 1, np.int64)
    pairs = set()
    for length, (table, owners) in index["windows"].items():
        inside = texts.inside_texts(words.bounds, length)
        if length == WINDOW:
            grams, chosen = fingerprints(words.hash, words.bounds)
            hits = chosen[_among(grams[chosen], index["prints"])]
            starts = np.unique(hits[:, None] - np.arange(WINDOW - GRAM + 1))
            starts = starts[(starts >= 0) & (starts < len(inside))]
            starts = starts[inside[starts]]
        else:
            starts = np.flatnonzero(inside)
        hashes = texts.grams_at(words.hash, length, starts)
        known = _among(hashes, table)
        starts, hashes = starts[known], hashes[known]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + length, -1)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        low, high = np.searchsorted(table, hashes), np.searchsorted(table, hashes, "right")
        for row, first, last in np.unique(np.stack([rows, low, high], axis=1), axis=0).tolist():
            pairs.update((row, int(owner)) for owner in owners[first:last])
    leaks, items = [[] for _ in range(chunk.rows)], [set() for _ in range(chunk.rows)]
    if pairs:
        start, end = texts.runs(np.cumsum(covered[:-1]) > 0, words.bounds)
        rows = np.searchsorted(words.bounds, start, "right") - 1
        base = words.bounds[rows]
        for row, first, last in zip(rows.tolist(), (start - base).tolist(), (end - base).tolist(), strict=True):
            leaks[row].append({"start": first, "end": last})
        for row, owner in pairs:
            items[row].add(index["ids"][owner])
    return np.diff(words.bounds), leaks, [sorted(found) for found in items]


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text",
               item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with the benchmark passages that they contain.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. An item of fewer than ``WINDOW`` words, but not none, is
    sought as a whole. Adds ``n_words``, ``leaks`` (maximal spans of word
    numbers, end exclusive, covered by shared windows) and ``items`` (distinct
    ids of the items found, as strings, sorted). Null and empty texts have no
    words and no leaks, and null or empty items are found nowhere; an item
    without an id is reported as ``null``. Repeated rows give repeated results.
    Input columns named like a result give way to it; ``keep`` limits the rest.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("id"),
                             F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    kept = [name for name in (docs.columns if keep is None else keep) if name not in ("n_words", "leaks", "items")]
    found = docs.select(*dict.fromkeys([*kept, text]))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(benchmark_index([tuple(row) for row in part.collect()]))

        def compute(column: pa.Array, index=index) -> list:
            parts = [_scan(chunk, index.value) for chunk in texts.chunks(column)]
            n_words, leaks, ids = ([value for part in parts for value in part[i]] for i in range(3))
            return [pa.array(n_words, pa.int64()), pa.array(leaks, _LEAKS), pa.array(ids, pa.list_(pa.string()))]

        last = block == blocks - 1
        earlier = {"leaks": F.col("leaks"), "items": F.col("items")} if block else {}
        found = found.withColumnsRenamed({name: f"earlier_{name}" for name in earlier})
        carried = [name for name in found.columns if name in kept or name.startswith("earlier_") or not last]
        found = texts.add_columns(found, FIELDS, compute, text, carried)
        if earlier:
            found = found.withColumns({
                "leaks": _joined(F.concat("earlier_leaks", "leaks")),
                "items": F.array_sort(F.array_union("earlier_items", "items")),
            }).drop("earlier_leaks", "earlier_items")
    return found


def _joined(spans):
    """Sorted spans with overlapping and touching ones made one."""
    def add(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(joins, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))) \
            .otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<start: int, end: int>>)"), add)


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found, with the columns of ``docs``."""
    marked = find_leaks(spark, texts.set_apart(docs), benchmark, text="doc_text")
    return texts.restored(marked.where(F.size("items") == 0), docs.columns)
