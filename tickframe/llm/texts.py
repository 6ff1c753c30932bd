"""Whole texts as numpy arrays: the tokeniser that the text operators share.

Spark hands Arrow batches of rows to Python workers. A batch's texts lie in
one buffer, so words are found and hashed for about a megabyte of texts at a
time, without a Python object per word. A text is never cut: one that is
longer than the chunk size is a chunk of its own.

Words are told apart by a 64-bit hash of their bytes. Two different words
share a hash with probability 2**-64, which the operators accept as equality.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE_CODES = _RANDOM.integers(0, 2**64, 1 << 16, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Bytes between words: ASCII white space, as in the pattern [^\x20\x09-\x0D]+.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of letters, digits and everything beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Chunk(NamedTuple):
    """Consecutive rows of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a chunk in order; those of text i are bounds[i] to bounds[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The UTF-8 bytes of a string or binary column in chunks of whole texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, values = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes; no run crosses a text's border."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    opens[borders] = inside[borders]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[borders - 1] = inside[borders - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each non-empty, disjoint, ascending span of bytes."""
    if not len(start):
        return np.zeros(0, np.uint64)
    lengths = end - start
    first = np.cumsum(lengths) - lengths
    shift = np.repeat(start - first, lengths)
    place = np.arange(len(shift))
    codes = _BYTE_CODES[data[place + shift]]
    place -= np.repeat(first, lengths)
    codes *= _PLACE_CODES[place & 0xFFFF]
    if lengths.max() > 0xFFFF:
        codes += mix((place >> 16).astype(np.uint64)) * codes
    return mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))


def words(chunk: Chunk, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Words of a chunk: maximal runs of the marked bytes, A-Z lower-cased if asked."""
    start, end = runs(word_bytes[chunk.data], chunk.offsets)
    hashes = hash_spans(LOWER[chunk.data] if lower else chunk.data, start, end)
    return Words(start, end, hashes, np.searchsorted(start, chunk.offsets))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive word hashes, borders of texts ignored."""
    return grams_at(hashes, n, np.arange(max(0, len(hashes) - n + 1)))


def grams_at(hashes: np.ndarray, n: int, starts: np.ndarray) -> np.ndarray:
    """The grams() of n words that begin at the given words."""
    total = np.zeros(len(starts), np.uint64)
    for i in range(n):
        total = total * _STEP + hashes[starts + i]
    return mix(total + np.uint64(n))


def inside_texts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Which of the grams() of n words lie within one text."""
    count = max(0, int(bounds[-1]) - n + 1)
    inside = np.ones(count, bool)
    for border in range(1, n):
        at = bounds[1:-1] - border
        inside[at[(at >= 0) & (at < count)]] = False
    return inside


def counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the flags between neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def add_columns(docs: DataFrame, fields: str, compute: Callable[[pa.Array], list], text: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` with columns computed from whole texts, in the scan's own tasks.

    ``compute`` gets a batch's texts and returns the new columns in the order
    of ``fields`` (a DDL string). ``keep`` names the input columns that the
    result carries, all by default; an input column that shares its name with
    a new one gives way.
    """
    new = StructType.fromDDL(fields)
    kept = [name for name in (docs.columns if keep is None else keep) if name not in new.names]
    rows = docs.select(*[docs[name] for name in dict.fromkeys([*kept, text])])
    schema = StructType([rows.schema[name] for name in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            columns = [batch.column(batch.schema.get_field_index(name)) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, compute(texts))], names=schema.names)

    return rows.mapInArrow(run, schema)


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc_`` before each column's name, so that no result takes the place of one."""
    return docs.withColumnsRenamed({name: f"doc_{name}" for name in docs.columns})


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that set_apart() renamed, under their own names."""
    return rows.select(*[F.col(f"doc_{name}").alias(name) for name in columns])
