"""Quality rules: repetition counts, and how far a text's make-up is from its language's.

Two histograms describe a text: its characters by class, and its words by
common function word. All documents of a language together give the
reference. A text far from every language's reference in Jensen-Shannon
distance is not running prose, whatever its words are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Shorter texts are not judged by their histograms, which chance would move too far.
MIN_HISTOGRAM_WORDS = 100
MAX_CHARACTER_DISTANCE = 0.27
MAX_WORD_DISTANCE = 0.50

#: Frequent function words of four languages.
COMMON_WORDS = (
    "the of and to in is that for it was on are as with by at from this have not be or an they which "
    "der die und das den von zu mit sich des ist ein nicht auf für dem eine auch als werden "
    "le de la les et en un une que est du pour dans qui par sur pas au avec ce "
    "el y los se las con no su lo como más pero sus"
).split()

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"[#*$%&|<>]")] = True

#: Class of each byte: lower-case, upper-case, digit, blank, line end, punctuation, symbol, beyond ASCII.
_CLASSES = np.full(256, 6, np.uint8)
for _class, _bytes in enumerate([range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), b" \t", b"\r\n", b".,;:!?'\"()-"]):
    _CLASSES[list(_bytes)] = _class
_CLASSES[0x80:] = 7
N_CLASSES = 8


def _common_table() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words, and each one's place in the histogram."""
    listed = list(dict.fromkeys(COMMON_WORDS))
    chunk = next(texts.chunks(pa.array([" ".join(listed)])))
    hashes = texts.words(chunk, texts.IS_WORD).hash
    order = np.argsort(hashes)
    return hashes[order], order + 1


_HASHES, _PLACES = _common_table()
N_WORDS = len(_HASHES) + 1


def _histogram(rows: np.ndarray, values: np.ndarray, n_rows: int, n_values: int) -> np.ndarray:
    return np.bincount(rows * n_values + values, minlength=n_rows * n_values).reshape(n_rows, n_values)


def histograms(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Per text: characters by class, and words by common word, all others first."""
    rows = np.arange(chunk.rows)
    starts_char = (chunk.data & 0xC0) != 0x80
    by_class = _histogram(np.repeat(rows, np.diff(chunk.offsets))[starts_char], _CLASSES[chunk.data[starts_char]],
                          chunk.rows, N_CLASSES)
    words = texts.words(chunk, texts.IS_WORD)
    at = np.minimum(np.searchsorted(_HASHES, words.hash), len(_HASHES) - 1)
    common = np.where(_HASHES[at] == words.hash, _PLACES[at], 0)
    return by_class, _histogram(np.repeat(rows, np.diff(words.bounds)), common, chunk.rows, N_WORDS)


def references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[list, list]]:
    """Both histograms of each language, summed over all its documents; rows without a language don't count."""
    def sums(batches):
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for chunk in texts.chunks(batch.column(1)):
                own = languages[chunk.first:chunk.first + chunk.rows]
                both = np.concatenate(histograms(chunk), axis=1)
                names = sorted(set(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array([both[own == name].sum(axis=0).tolist() for name in names])],
                    names=["lang", "counts"])

    parts = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string"), text) \
        .mapInArrow(sums, "lang string, counts array<bigint>")
    cells = parts.select("lang", F.posexplode("counts").alias("place", "n")).groupBy("lang", "place").agg(F.sum("n").alias("n"))
    found: dict[str, np.ndarray] = {}
    for name, place, n in cells.collect():
        found.setdefault(name, np.zeros(N_CLASSES + N_WORDS))[place] = n
    return {name: (counts[:N_CLASSES], counts[N_CLASSES:]) for name, counts in sorted(found.items())}


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row's distribution to the reference; 1 for a row without counts."""
    total = counts.sum(axis=1, keepdims=True)
    p, q = counts / np.maximum(total, 1), reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1)), 1.0)


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once in their text, and which of them are not the first there."""
    both = texts.mix(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    again, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, again


def base_counts(chunk: texts.Chunk) -> list[np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, words in repeated three-word windows."""
    data, rows = chunk.data, np.arange(chunk.rows)
    words = texts.words(chunk, ~texts.IS_SPACE, lower=False)
    in_words = ~texts.IS_SPACE[data] & ((data & 0xC0) != 0x80)
    start, end = texts.runs(data != 0x0A, chunk.offsets)
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[worded], end[worded]
    again = _repeats(texts.hash_spans(data, start, end), np.searchsorted(chunk.offsets, start, "right"))[1]
    windows = np.flatnonzero(texts.inside_texts(words.bounds, 3))
    repeated = windows[_repeats(texts.grams_at(words.hash, 3, windows),
                                np.repeat(rows, np.diff(words.bounds))[windows])[0]]
    covered = np.zeros(len(words.hash), bool)
    for i in range(3):
        covered[repeated + i] = True
    return [np.diff(words.bounds), texts.counts(in_words, chunk.offsets), texts.counts(_SYMBOLS[data], chunk.offsets),
            texts.counts(again, np.searchsorted(start, chunk.offsets)), texts.counts(covered, words.bounds)]


FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "char_distance double, word_distance double, nearest_lang string, base_failed boolean, kept boolean")


def judge(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang",
          keep: list[str] | None = None) -> DataFrame:
    """Documents with their counts, distances and verdict.

    ``base_failed``: fewer than 50 words, or over half of the words lie in
    three-word windows that the text repeats. ``kept``: not failed, and no
    distance to the nearest language's references above its limit; texts under
    100 words are judged by the base rules alone, as are all if no document
    has a language. Null and empty texts have no words and fail. Input columns
    named like a result give way to it; ``keep`` limits the rest.
    """
    known = spark.sparkContext.broadcast(references(docs, text, lang))

    def compute(column: pa.Array) -> list:
        parts = []
        for chunk in texts.chunks(column):
            base = base_counts(chunk)
            failed = (base[0] < MIN_WORDS) | (100 * base[4] > MAX_REPEATED_PERCENT * base[0])
            by_class, by_word = histograms(chunk)
            distances = np.zeros((2, max(1, len(known.value)), chunk.rows))
            for i, (classes, common) in enumerate(known.value.values()):
                distances[:, i] = js_distance(by_class, classes), js_distance(by_word, common)
            nearest = distances.sum(axis=0).argmin(axis=0)
            character, word = distances[:, nearest, np.arange(chunk.rows)]
            far = (character > MAX_CHARACTER_DISTANCE) | (word > MAX_WORD_DISTANCE)
            names = np.array([*known.value, None], object)[nearest] if known.value else np.full(chunk.rows, None)
            parts.append([*base, character, word, names, failed, ~failed & ~(far & (base[0] >= MIN_HISTOGRAM_WORDS))])
        types = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.string()] + [pa.bool_()] * 2
        return [pa.array(np.concatenate([part[i] for part in parts]) if parts else [], kind, from_pandas=False)
                for i, kind in enumerate(types)]

    return texts.add_columns(docs, FIELDS, compute, text, keep)
