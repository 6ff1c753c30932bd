"""Finds paragraphs that state a licence, by a trained classifier and a comparison with templates.

A multinomial logistic regression over hashed word and word-pair counts
scores lines of text for each licence family and for ``none``. It is fitted
on notices made from the templates and on a bounded sample of the corpus's own
lines. Lines of a paragraph count as a licence only if enough of a template
notice stands in them, however it is wrapped, and if their score passes a
threshold calibrated on held-out lines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import texts

_GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
               "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version")
_GNU_TERMS = "under the terms of the GNU {}General Public License as published by the Free Software Foundation"

#: Notices by which works state their licence.
TEMPLATES = {
    "agpl": ["licensed under the GNU Affero General Public License, version 3", _GNU_TERMS.format("Affero "), _GNU_HEADER.format("Affero ", "3")],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD License"],
    "cc0": ["dedicated to the public domain under the CC0 1.0 Universal dedication"],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["licensed under the GNU General Public License, version 3", "licensed under the GNU General Public License, version 2",
            _GNU_TERMS.format(""), _GNU_HEADER.format("", "3"), _GNU_HEADER.format("", "2")],
    "lgpl": ["licensed under the GNU Lesser General Public License, version 3", _GNU_TERMS.format("Lesser "),
             _GNU_HEADER.format("Lesser ", "3"), _GNU_HEADER.format("Lesser ", "2.1")],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
}
FAMILIES = ["none", *sorted(TEMPLATES)]

BUCKETS = 1 << 16
#: Documents whose lines are examples of text without a licence.
TRAIN_DOCS = 400
#: Share of a template's word pairs that its lines must hold.
MIN_TEMPLATE_SHARE = 0.8
#: Share of held-out lines without a licence that may pass the threshold.
MAX_FALSE_SHARE = 0.001

FIELDS = "licences array<string>, notices array<struct<start: int, end: int, family: string, score: double>>"
_NOTICES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("family", pa.string()), ("score", pa.float64())]))


def features(chunk: texts.Chunk) -> tuple[np.ndarray, ...]:
    """Lines (start, end) that have a word, their first features, and all word and word-pair hashes in order.

    Each word gives two features, itself and the pair that it begins; the
    last word of a line pairs with an end mark.
    """
    start, end = texts.runs(chunk.data != 0x0A, chunk.offsets)
    words = texts.words(chunk, texts.IS_WORD)
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    worded = last > first
    following = np.append(words.hash[1:], np.uint64(0))
    following[last[worded] - 1] = 0
    pairs = texts.mix(words.hash * np.uint64(3) + following)
    return start[worded], end[worded], 2 * first[worded], np.stack([words.hash, pairs], axis=1).ravel()


class Stated(NamedTuple):
    """A template found in lines ``first`` to ``last`` of a chunk: the share of its word pairs there, how many, and its family."""

    share: float
    pairs: int
    owner: int
    first: int
    last: int


def _stated(chunk: texts.Chunk, lines: tuple[np.ndarray, ...], known: list[np.ndarray], owners: list[int]) -> list[Stated]:
    """Templates that stand in paragraphs, wrapped in any way.

    A paragraph is a block of lines with words; between them, line breaks and
    the marks of comments count as white space, as all marks do.
    """
    start, end, first, hashes = lines
    if not len(start):
        return []
    words = hashes[::2]
    line = np.repeat(np.arange(len(start)), np.diff(np.append(first, len(hashes))) // 2)
    row = np.searchsorted(chunk.offsets, start, "right")
    paragraph = np.cumsum(np.append(True, (start[1:] != end[:-1] + 1) | (row[1:] != row[:-1])))[line]
    pairs = texts.mix(words[:-1] * np.uint64(3) + words[1:])
    every = np.unique(np.concatenate(known))
    hits = np.flatnonzero((every[np.minimum(np.searchsorted(every, pairs), len(every) - 1)] == pairs) & (paragraph[1:] == paragraph[:-1]))
    found = []
    for notice, owner in zip(known, owners, strict=True):
        at = hits[np.isin(pairs[hits], notice)]
        apart = (paragraph[at[1:]] != paragraph[at[:-1]]) | ((line[at[1:]] != line[at[:-1]]) & (np.diff(at) > len(notice)))
        groups = np.split(at, np.flatnonzero(apart) + 1)
        while groups:
            group = groups.pop()
            if len(group) < MIN_TEMPLATE_SHARE * len(notice):
                continue
            names = pairs[group]
            n = len(np.unique(names))
            if n < MIN_TEMPLATE_SHARE * len(notice):
                continue
            # The last place from which all pairs follow, and where they are complete.
            begin = len(group) - 1 - np.unique(names[::-1], return_index=True)[1].max()
            stop = begin + np.unique(names[begin:], return_index=True)[1].max()
            top, bottom = int(line[group[begin]]), int(line[group[stop] + 1])
            found.append(Stated(n / len(notice), n, owner, top, bottom))
            groups += [group[line[group] < top], group[line[group] > bottom]]
    return found


def _best(found: list[Stated]) -> list[Stated]:
    """The most complete of templates that share lines, in order of place."""
    chosen: list[Stated] = []
    for one in sorted(found, reverse=True):
        if all(one.last < other.first or one.first > other.last for other in chosen):
            chosen.append(one)
    return sorted(chosen, key=lambda one: one.first)


def _scores(first: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class probabilities of each line; features count by their mean."""
    if not len(first):
        return np.zeros((0, len(FAMILIES)))
    at = (hashes >> np.uint64(48)).astype(np.int64)
    lengths = np.diff(np.append(first, len(hashes)))
    raw = np.empty((len(first), len(FAMILIES)))
    for i in range(len(FAMILIES)):
        raw[:, i] = np.add.reduceat(weights[i, at], first)
    raw /= np.sqrt(lengths)[:, None]
    raw = np.exp(raw - raw.max(axis=1, keepdims=True))
    return raw / raw.sum(axis=1, keepdims=True)


def _sample(docs: DataFrame, text: str) -> list[str]:
    """The ``TRAIN_DOCS`` different texts with the smallest hashes; only hashes are ranked, so few texts travel."""
    rows = docs.where(F.length(text) > 0).select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    keys = [row.key for row in rows.select("key").distinct().orderBy("key").limit(TRAIN_DOCS).collect()]
    if not keys:
        return []
    chosen = rows.where(F.col("key") <= keys[-1]).distinct().collect()
    return [row.text for row in sorted(chosen)]


def fit(docs: DataFrame, text: str = "text", rounds: int = 60, rate: float = 4.0) -> dict:
    """Weights, threshold and template word pairs; the examples from ``docs`` are ``TRAIN_DOCS`` whole texts."""
    random = np.random.default_rng(5)
    plain = _sample(docs, text)
    known = [np.unique(features(next(texts.chunks(pa.array([notice]))))[3][1:-1:2])
             for family in FAMILIES[1:] for notice in TEMPLATES[family]]
    owners = [i for i, family in enumerate(FAMILIES) if i for _ in TEMPLATES[family]]
    background = [word for value in plain[:50] for word in value.split()[:200]] or ["text"]
    examples, labels = [], []
    for i, family in enumerate(FAMILIES[1:], 1):
        for notice in TEMPLATES[family]:
            for _ in range(40):
                around = random.choice(background, random.integers(0, 12)).tolist()
                cut = random.integers(0, len(around) + 1)
                examples.append(" ".join([*around[:cut], notice, *around[cut:]]))
                labels.append(i)
    for chunk in texts.chunks(pa.array(plain, pa.string())):
        lines = features(chunk)
        stated = {one.first: one for one in _best(_stated(chunk, lines, known, owners))}  # the corpus may state licences itself
        i = 0
        while i < len(lines[0]):
            last, owner = (stated[i].last, stated[i].owner) if i in stated else (i, 0)
            examples.append(chunk.data[lines[0][i]:lines[1][last]].tobytes().decode().replace("\n", " "))
            labels.append(owner)
            i = last + 1
    column = pa.array(examples, pa.string())
    parts = [features(chunk)[2:] for chunk in texts.chunks(column)]
    first = np.concatenate([part[0] + sum(len(p[1]) for p in parts[:i]) for i, part in enumerate(parts)])
    hashes, target = np.concatenate([part[1] for part in parts]), np.array(labels)
    held = np.arange(len(target)) % 5 == 0
    at, row = (hashes >> np.uint64(48)).astype(np.int64), np.repeat(np.arange(len(target)), np.diff(np.append(first, len(hashes))))
    scale = 1 / np.sqrt(np.bincount(row))
    truth = np.eye(len(FAMILIES))[target]
    share = np.where(held, 0, 1 / np.bincount(target, minlength=len(FAMILIES))[target])[:, None] / len(FAMILIES)
    weights = np.zeros((len(FAMILIES), BUCKETS))
    for _ in range(rounds):
        error = (truth - _scores(first, hashes, weights)) * share * scale[:, None]
        for i in range(len(FAMILIES)):
            weights[i] += rate * len(FAMILIES) * np.bincount(at, error[row, i], BUCKETS)
    scores = _scores(first, hashes, weights)
    false = np.sort(1 - scores[held & (target == 0), 0])[::-1]
    threshold = max(0.5, float(false[int(MAX_FALSE_SHARE * len(false))])) if len(false) else 0.5
    return {"weights": weights.astype(np.float32), "threshold": threshold, "templates": known, "owners": owners}


def _notices(chunk: texts.Chunk, model: dict) -> list[list[dict]]:
    """Licence notices of each text, their places counted in code points."""
    found: list[list[dict]] = [[] for _ in range(chunk.rows)]
    start, end, first, hashes = lines = features(chunk)
    last = np.append(first[1:], len(hashes))
    for one in _best(_stated(chunk, lines, model["templates"], model["owners"])):
        scores = _scores(np.zeros(1, np.int64), hashes[first[one.first]:last[one.last]], model["weights"])[0]
        if 1 - scores[0] >= model["threshold"]:
            opens, closes = start[one.first], end[one.last]
            row = int(np.searchsorted(chunk.offsets, opens, "right")) - 1
            before = chunk.data[chunk.offsets[row]:opens]
            begin = int(np.count_nonzero((before & 0xC0) != 0x80))
            length = int(np.count_nonzero((chunk.data[opens:closes] & 0xC0) != 0x80))
            found[row].append({"start": begin, "end": begin + length, "family": FAMILIES[one.owner], "score": float(scores[one.owner])})
    return found


def scan(spark: SparkSession, docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Documents with ``licences`` (families stated, sorted) and ``notices`` (the lines that state them).

    A notice is one or more whole lines of a paragraph; its place is given in
    code points, end exclusive. If several templates stand in a line, the one
    most complete wins, then the longer one. Null, empty and wordless texts state
    no licence. Input columns named like a result give way to it; ``keep``
    limits the rest.
    """
    model = spark.sparkContext.broadcast(fit(docs, text))

    def compute(column: pa.Array) -> list:
        notices = [found for chunk in texts.chunks(column) for found in _notices(chunk, model.value)]
        families = [sorted({notice["family"] for notice in found}) for found in notices]
        return [pa.array(families, pa.list_(pa.string())), pa.array(notices, _NOTICES)]

    return texts.add_columns(docs, FIELDS, compute, text, keep)
