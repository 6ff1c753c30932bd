"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The likelihood of a word is the sum over all ways to cut it into pieces,
found by the forward algorithm; that of a text is the product over its words.
Piece probabilities are learned by expectation maximisation, whose expected
counts come from the same forward pass and its mirror image.

Words are scored once per Arrow batch, however often they occur in it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm import texts

VOCABULARY_FILE = "piece_bpe_32k.model"
#: The model is fitted on at most so many documents and distinct words of each language.
TRAIN_DOCS = 1000
TRAIN_WORDS = 30_000
SAMPLE_PARTS = 20
ROUNDS = 4
#: Longer pieces are left out; longer words are scored in parts of so many bytes.
PIECE_BYTES = 12
WORD_BYTES = 40
UNKNOWN = "und"

_WORDS_AT_ONCE = 1 << 15
_START = 0x20
_CODES = np.random.default_rng(7).integers(0, 2**64, (PIECE_BYTES, 256), dtype=np.uint64)

#: Letters of words: A-Z lower-cased, and every byte beyond ASCII.
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def read_pieces(folder: str) -> np.ndarray:
    """Sorted hashes of the vocabulary's pieces, with every single byte; a word begins with a blank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARY_FILE))
    pieces = {bytes([byte]) for byte in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").lower().encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and len(piece) <= PIECE_BYTES:
            pieces.add(piece)
    return np.unique(np.array([_hash(piece) for piece in pieces], np.uint64))


def _hash(piece: bytes) -> int:
    """Sum of a code for each byte by its distance from the end, so that a piece grows to the left."""
    return sum(int(_CODES[i, byte]) for i, byte in enumerate(reversed(piece))) % 2**64


def _blocks(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words as rows of bytes after a blank, shortest first: their numbers, the bytes, the lengths."""
    lengths = end - start
    order = np.argsort(lengths, kind="stable")
    for first in range(0, len(order), _WORDS_AT_ONCE):
        chosen = order[first:first + _WORDS_AT_ONCE]
        places = start[chosen][:, None] + np.arange(lengths[chosen[-1]])
        letters = texts.LOWER[data[np.minimum(places, len(data) - 1)]]
        yield chosen, np.concatenate([np.full((len(chosen), 1), _START, np.uint8), letters], axis=1), lengths[chosen] + 1


def _pieces_in(letters: np.ndarray, lengths: np.ndarray, pieces: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Every occurrence of a piece: its start and end in the word, the words, the pieces."""
    for end in range(1, letters.shape[1] + 1):
        rows = np.arange(np.searchsorted(lengths, end), len(lengths))
        hashes = np.zeros(len(rows), np.uint64)
        for size in range(1, min(end, PIECE_BYTES) + 1):
            hashes = hashes + _CODES[size - 1][letters[rows, end - size]]
            at = np.minimum(np.searchsorted(pieces, hashes), len(pieces) - 1)
            known = pieces[at] == hashes
            yield end - size, end, rows[known], at[known]


def word_likelihoods(data: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: np.ndarray,
                     chances: np.ndarray) -> np.ndarray:
    """Log likelihood of each word (rows) in each language (columns), over all its segmentations."""
    result = np.zeros((len(start), chances.shape[1]))
    for chosen, letters, lengths in _blocks(data, start, end):
        forward = np.zeros((letters.shape[1] + 1, len(chosen), chances.shape[1]))
        forward[0] = 1
        for first, last, rows, found in _pieces_in(letters, lengths, pieces):
            forward[last, rows] += forward[first, rows] * chances[found]
        result[chosen] = np.log(forward[lengths, np.arange(len(chosen))])
    return result


def fit_pieces(words: list[bytes], counts: np.ndarray, pieces: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities that make the counted words likely, by expectation maximisation."""
    ends = np.cumsum([len(word) for word in words])
    data, starts = np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], ends[:-1]])
    chances = np.full(len(pieces), 1 / len(pieces))
    for _ in range(rounds):
        expected = np.full(len(pieces), 0.1)
        for chosen, letters, lengths in _blocks(data, starts, ends):
            found = list(_pieces_in(letters, lengths, pieces))
            forward, backward = np.zeros((2, letters.shape[1] + 1, len(chosen)))
            forward[0] = 1
            backward[lengths, np.arange(len(chosen))] = 1
            for first, last, rows, at in found:
                forward[last, rows] += forward[first, rows] * chances[at]
            for first, last, rows, at in reversed(found):
                backward[first, rows] += backward[last, rows] * chances[at]
            weight = counts[chosen] / backward[0]
            for first, last, rows, at in found:
                share = forward[first, rows] * chances[at] * backward[last, rows] * weight[rows]
                expected += np.bincount(at, share, len(pieces))
        chances = expected / expected.sum()
    return chances


def fit(docs: DataFrame, tokenizer_dir: str, text: str = "text", lang: str = "lang") -> dict:
    """A model of every language in ``docs``, from a bounded sample of its documents and of their words.

    A hash deals the texts of each language to ``SAMPLE_PARTS`` parts. The
    sample takes from each the documents with the smallest hashes, together
    ``TRAIN_DOCS``, and of their words the ``TRAIN_WORDS`` most frequent.
    """
    pieces = read_pieces(tokenizer_dir)
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(lang).cast("string").alias("lang"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    smallest = Window.partitionBy("lang", F.pmod("key", F.lit(SAMPLE_PARTS))).orderBy("key")
    chosen = rows.select("lang", "key").withColumn("place", F.row_number().over(smallest)) \
        .where(F.col("place") <= TRAIN_DOCS // SAMPLE_PARTS).select("lang", "key").distinct()
    word = F.explode(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                             r"[\x00-\x60\x7B-\x7F]+")).alias("word")
    counted = rows.join(F.broadcast(chosen), ["lang", "key"]).select("lang", word).where("word != ''") \
        .groupBy("lang", "word").agg(F.count("*").alias("n"))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    by_lang: dict[str, tuple[list, list]] = {}
    for name, value, n in counted.withColumn("place", F.row_number().over(frequent)) \
            .where(F.col("place") <= TRAIN_WORDS).select("lang", "word", "n").collect():
        words, counts = by_lang.setdefault(name, ([], []))
        words.append(value.encode()[:WORD_BYTES])
        counts.append(n)
    languages = sorted(by_lang)
    chances = [fit_pieces(by_lang[name][0], np.array(by_lang[name][1], float), pieces) for name in languages]
    return {"languages": languages, "pieces": pieces, "chances": np.stack(chances, axis=1) if chances else None}


def _parts(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words, with long ones cut into parts of ``WORD_BYTES``."""
    if not len(start) or (end - start).max() <= WORD_BYTES:
        return start, end
    times = -(-(end - start) // WORD_BYTES)
    first = np.repeat(np.cumsum(times) - times, times)
    begin = np.repeat(start, times) + (np.arange(len(first)) - first) * WORD_BYTES
    return begin, np.minimum(begin + WORD_BYTES, np.repeat(end, times))


def _scores(column: pa.Array, model: dict) -> np.ndarray:
    """Log likelihood of every text in each language."""
    found, letters, distinct, place = [], [], np.zeros(0, np.uint64), 0
    for chunk in texts.chunks(column):
        start, end = _parts(*texts.runs(IS_LETTER[chunk.data], chunk.offsets))
        hashes = texts.hash_spans(texts.LOWER[chunk.data], start, end)
        unique, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        rows = np.repeat(np.arange(chunk.rows), np.diff(np.searchsorted(start, chunk.offsets)))
        found.append((chunk, unique, which, rows))
        new = first[~np.isin(unique, distinct, assume_unique=True)]
        spans = start[new], end[new]
        lengths = spans[1] - spans[0]
        bytes_at = np.repeat(spans[0] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        letters.append((chunk.data[bytes_at], lengths, hashes[new]))
        distinct = np.union1d(distinct, unique)
    data = np.concatenate([part[0] for part in letters])
    ends = np.cumsum(np.concatenate([part[1] for part in letters]))
    hashes = np.concatenate([part[2] for part in letters])
    order = np.argsort(hashes)
    likely = np.zeros((0, len(model["languages"])))
    if len(hashes):
        likely = word_likelihoods(data, np.concatenate([[0], ends[:-1]]), ends, model["pieces"], model["chances"])[order]
    result = np.zeros((len(column), len(model["languages"])))
    for chunk, unique, which, rows in found:
        at = np.searchsorted(hashes[order], unique)[which]
        for i in range(result.shape[1]):
            result[chunk.first:chunk.first + chunk.rows, i] = np.bincount(rows, likely[at, i], chunk.rows)
    return result


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify(spark: SparkSession, docs: DataFrame, model: dict, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Documents with ``lang_pred`` and ``score``, the language's share of the text's total likelihood.

    Null, empty and letterless texts are ``und`` with score 0, as is every
    text if the model knows no language. All words of a text count. Equal
    likelihoods go to the first language by name. Input columns named like a
    result give way to it; ``keep`` limits the rest.
    """
    shared = spark.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list:
        known = shared.value
        if not known["languages"] or not len(column):
            return [pa.array([UNKNOWN] * len(column), pa.string()), pa.array(np.zeros(len(column)))]
        scores = _scores(column, known)
        best = scores.argmax(axis=1)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        plain = np.zeros(len(column), bool)
        for chunk in texts.chunks(column):
            plain[chunk.first:chunk.first + chunk.rows] = texts.counts(IS_LETTER[chunk.data] & (chunk.data < 0x80),
                                                                       chunk.offsets) > 0
        for row in np.flatnonzero(~plain).tolist():
            plain[row] = _has_letter(column[row].as_py())
        names = np.where(plain, np.array(known["languages"], object)[best], UNKNOWN)
        return [pa.array(names, pa.string()), pa.array(np.where(plain, share, 0.0))]

    return texts.add_columns(docs, "lang_pred string, score double", compute, text, keep)


def in_known_language(spark: SparkSession, docs: DataFrame, model: dict, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is told with at least ``min_score``, with the columns of ``docs``."""
    named = identify(spark, texts.set_apart(docs), model, "doc_text")
    return texts.restored(named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)), docs.columns)
