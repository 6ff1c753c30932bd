"""Corpus operators against brute force, exact round trips and held-out accuracy; all texts are made up."""

import hashlib
import os
import random
import re
import textwrap
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tickframe.llm import (chat, decontaminate, jaccard_join, language_id, licences, mixing, personal_data, quality,
                           queries, suffix_dedup, warc)
from tickframe.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _corpus(seed: int, n: int = 60, words: int = 120) -> list[tuple[int, str]]:
    """Texts from few words, many of them edited copies of others."""
    draw = random.Random(seed)
    texts: list[str] = []
    for _ in range(n):
        if texts and draw.random() < 0.6:
            parts = draw.choice(texts).split(" ")
            for _ in range(draw.choice([0, 1, 2, 12])):
                parts[draw.randrange(len(parts))] = f"edit{draw.randrange(99)}"
        else:
            parts = [f"{draw.choice('abcdeé')}{draw.randrange(60)}" for _ in range(draw.randrange(1, words))]
        texts.append(" ".join(parts))
    return list(enumerate(texts))


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


@pytest.mark.parametrize(("seed", "length", "percent"), [(1, 3, 90), (2, 3, 90), (1, 5, 80), (2, 5, 80)])
def test_near_duplicates_match_all_pairs(spark, seed, length, percent):
    rows = _corpus(seed)
    sets = {}
    for key, text in rows:
        words = text.lower().split(" ")
        sets[key] = {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))}
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    result = jaccard_join.near_duplicates(spark, _docs(spark, rows), percent=percent, shingle=length)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in result.collect()}
    assert found == {key: (len(sets[key]), group[key]) for key in sets}
    assert len(set(group.values())) < len(group)


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    words = [f"w{i}" for i in range(100)]
    end, start = ["x1", "x2", "x3", "x4"], ["y1", "y2", "y3", "y4"]
    chain = [" ".join(words), " ".join(words[:96] + end), " ".join(start + words[4:96] + end)]
    other = " ".join(f"u{i}" for i in range(50))
    # The first and last text are linked through the one without an id; id 4 names a copy and a text of its own.
    docs = _docs(spark, [(1, chain[0]), (None, chain[1]), (3, chain[2]), (4, chain[0]), (4, other), (4, other), (None, "one of its own")])
    found = sorted(jaccard_join.near_duplicates(spark, docs).select("doc_id", "component_id").collect(), key=repr)
    assert list(map(tuple, found)) == [(1, 1), (3, 1), (4, 1), (4, 4), (4, 4), (None, 1), (None, None)]
    kept = {(row.doc_id, row.text) for row in jaccard_join.deduplicate(spark, docs).collect()}
    assert kept == {(1, chain[0]), (4, other), (None, chain[1]), (None, "one of its own")}
    assert jaccard_join.deduplicate(spark, docs).count() == 4


def test_sets_rarely_leave_more_parts_empty_than_there_are_to_spare():
    import numpy as np
    draw = np.random.default_rng(3)
    for size in (150, 400, 1500):
        keys = [jaccard_join._keys(draw.integers(0, 2**64, size, dtype=np.uint64), 80) for _ in range(60)]
        shared = np.unique(np.concatenate(keys), return_counts=True)[1]
        assert shared.max() == 1


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key_and_pass_the_signature(percent):
    import numpy as np
    draw = np.random.default_rng(percent)
    for size in [*range(5, 60), 100, 317, 900, 2500]:
        for _ in range(20):
            common = draw.integers(0, 2**64, size, dtype=np.uint64)
            differing = size * (100 - percent) // percent
            extra = draw.integers(0, 2**64, differing, dtype=np.uint64)
            cut = draw.integers(0, differing + 1)
            one, other = np.unique(np.append(common, extra[:cut])), np.unique(np.append(common, extra[cut:]))
            if differing:
                assert len(np.intersect1d(jaccard_join._keys(one, percent), jaccard_join._keys(other, percent)))
            signs = [np.frombuffer(jaccard_join.signature(shingles), np.uint64) for shingles in (one, other)]
            assert np.bitwise_count(signs[0] ^ signs[1]).sum() <= differing


def test_large_blocks_are_compared_in_cells(spark, monkeypatch):
    rows = _corpus(3, 40)
    whole = sorted(jaccard_join.near_duplicates(spark, _docs(spark, rows)).collect())
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 300)
    assert sorted(jaccard_join.near_duplicates(spark, _docs(spark, rows)).collect()) == whole


def test_sets_with_much_in_common_meet_once(spark, monkeypatch):
    compared, meet = [], jaccard_join.buckets.meet

    def watched(packed, work, schema):
        if "signature" in packed.columns:
            compared.extend(packed.select("sharing", "set_id").collect())
        return meet(packed, work, schema)

    monkeypatch.setattr(jaccard_join, "BUCKET_KEYS", 100)
    monkeypatch.setattr(jaccard_join.buckets, "meet", watched)
    jaccard_join.near_duplicates(spark, _docs(spark, _corpus(1))).collect()
    assert compared and len(compared) == len(set(compared))


def test_components_of_a_chain_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 40), (50, 50), (None, 3)]
    found = {row.node: row.component for row in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), 30: 30, 40: 30, 50: 50}


@pytest.mark.parametrize("seed", [4, 5])
def test_repeats_match_brute_force(spark, seed):
    rows = [(key, text or None) for key, text in _corpus(seed)]
    seen, expected = set(), {}
    for key, text in rows:
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, string in enumerate(strings) if string in seen for j in range(i, i + 50)}
        seen.update(strings)
        expected[key] = bytes(byte for i, byte in enumerate(data) if i not in gone)
    found = suffix_dedup.remove_repeats(spark, _docs(spark, rows)).collect()
    assert {row.doc_id: bytes(row.kept) for row in found} == expected
    assert any(row.removed for row in found)


def test_leaks_match_brute_force_in_one_block_and_in_many(spark):
    docs, items = _corpus(6, 40), [(1, "short item"), (2, None), (3, " "), *((10 + key, text) for key, text in _corpus(6, 6))]
    docs.append((99, "A SHORT, item here"))
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        found = words.findall((text or "").lower())
        for i in range(len(found) - min(10, len(found)) + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(str(item))
    expected = {}
    for key, text in docs:
        found, hit, ids = words.findall(text.lower()), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    ids |= owners
        expected[key] = len(hit), sorted(ids)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for size in (decontaminate.BLOCK_BYTES, 300):
        rows = decontaminate.find_leaks(spark, _docs(spark, docs), benchmark, block_bytes=size).collect()
        assert {row.doc_id: (sum(leak.end - leak.start for leak in row.leaks), list(row["items"])) for row in rows} == expected
    assert expected[99] == (2, ["1"])


def test_quality_counts_match_brute_force(spark, odd_docs):
    for row in quality.judge(spark, odd_docs).collect():
        text = row.text or ""
        words = WORD.findall(text)
        times = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + j for i, window in enumerate(zip(words, words[1:], words[2:], strict=False)) if times[window] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_language_of_unseen_words(spark):
    draw = random.Random(7)
    letters = {"aa": "abcde", "bb": "vwxyz", "cc": "éèàdv"}
    rows = [(i, " ".join("".join(draw.choices(letters[lang], k=draw.randrange(2, 9))) for _ in range(30)), lang)
            for i, lang in enumerate(random.Random(8).choices(list(letters), k=150))]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "123 +", None)], "doc_id bigint, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 5 != 0"), os.environ["TOKENIZER_DIR"])
    found = {row.doc_id: row for row in language_id.identify(spark, docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert {found[900].lang_pred, found[901].lang_pred} == {"und"} and found[900].score == 0


def test_forward_algorithm_sums_all_segmentations():
    import numpy as np
    pieces = np.unique(np.array([language_id._hash(piece) for piece in (b" ", b"a", b"b", b"ab", b" a")], np.uint64))
    chance = {piece: (i + 1) / 20 for i, piece in enumerate((b" ", b"a", b"b", b"ab", b" a"))}
    chances = np.zeros((len(pieces), 1))
    for piece, value in chance.items():
        chances[np.searchsorted(pieces, np.uint64(language_id._hash(piece)))] = value
    data = np.frombuffer(b"ab", np.uint8)
    likely = language_id.word_likelihoods(data, np.array([0]), np.array([2]), pieces, chances)[0, 0]
    expected = chance[b" "] * chance[b"a"] * chance[b"b"] + chance[b" "] * chance[b"ab"] + chance[b" a"] * chance[b"b"]
    assert np.exp(likely) == pytest.approx(expected)


def test_mix_meets_targets(spark, odd_docs):
    rows = mixing.mix(spark, odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_source: dict = {}
    for row in rows:
        assert row["size"] == len(WORD.findall(row.text or "")) and row.taken <= 3 * row["size"]
        by_source.setdefault(row.source, []).append(row)
    for found in by_source.values():
        assert sum(row.taken for row in found) == pytest.approx(found[0].target, abs=1)
        assert found[0].target <= 3 * sum(row["size"] for row in found) + 1e-6
    assert sum(found[0].target for found in by_source.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(spark, odd_docs).collect()))


def test_mix_leaves_texts_in_place(spark, odd_docs):
    plan = mixing.mix(spark, odd_docs)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_personal_data_spans_and_redaction(spark):
    # Addresses and numbers are invented; 4111... is the usual test card number.
    text = "é mail a.b@x.example.org, or 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111, tel +1 (555) 010-0199; 4111111111111112"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 30_000), (5, "a@b" * 5000)], "doc_id bigint, text string")
    found = {row.doc_id: [(span.kind, (row.text or "")[span.start:span.end]) for span in row.base] for row in personal_data.find(spark, docs).collect()}
    assert found == {1: [("email", "a.b@x.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")],
                     2: [], 3: [], 4: [], 5: []}
    redacted = {row.doc_id: row.text for row in personal_data.redact(spark, docs).collect()}
    assert redacted[1].startswith("é mail [email], or ") and "[card], tel [phone]" in redacted[1] and redacted[2] is None


def _base_by_hand(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of valid base matches, in the order of find()."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(digit) * (1 + place % 2), 10)) for place, digit in enumerate(reversed(digits))) % 10 == 0

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda found: True, "ip": lambda found: all(int(part) < 256 for part in found.split(".")),
             "card": lambda found: 12 <= len(re.sub("[^0-9]", "", found)) <= 19 and luhn(re.sub("[^0-9]", "", found)),
             "phone": lambda found: 9 <= len(re.sub("[^0-9]", "", found)) <= 15}
    spans = [(match.start(), place, match.end(), kind) for place, (kind, pattern) in enumerate(patterns.items())
             for match in re.finditer(pattern, text) if valid[kind](match.group())]
    return [(start, kind, end) for start, _, end, kind in sorted(spans)]


def test_base_spans_match_plain_patterns_in_texts_of_any_length(spark):
    # Pieces of addresses and numbers, all invented, thrown together so that matches touch, fail and follow each other.
    draw = random.Random(8)
    parts = ["a.b@x.example", "@", "10.0.0.7", "256.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-0199", "+", "12", "7.5", "-", ".", " ", ", ", "\n", "(", ") ",
             " word ", "é", " [at] ", "|", "%", "5500-0000-0000-0004"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(size))) for i, size in enumerate([3, 10, 30] * 30 + [2000, 6000])]
    got = {row.doc_id: [(span.start, span.kind, span.end) for span in row.spans]
           for row in _docs(spark, rows).select("doc_id", personal_data.base_spans(F.col("text")).alias("spans")).collect()}
    assert got == {key: _base_by_hand(text) for key, text in rows}


def test_time_for_personal_data_grows_with_the_text(spark):
    text = ", ".join(f"item {i} 555010{i:06}" for i in range(60_000))
    started = time.monotonic()
    assert len(_docs(spark, [(1, text)]).select(personal_data.base_spans(F.col("text")).alias("spans")).first().spans) == len(_base_by_hand(text))
    assert time.monotonic() - started < 60


def test_personal_data_in_other_forms(spark):
    # All names, addresses and numbers are invented.
    names = [f"{first}.{last}" for first in ("ana", "bo", "cy", "di", "ed") for last in ("ash", "birch", "cedar", "elm", "fir", "oak", "pine", "yew")]
    rows = [(i, f"Order {i} of 12 parts came in 2019. Please mail {name}@post{i}.example or phone +1 (555) 010-{i:04} today.") for i, name in enumerate(names * 3)]
    rows += [(1000, "Please mail jane(at)corp.example today."), (1001, "Please phone (555) 010-9999 today."), (1002, "Order 7 of 12 parts came in 2019.")]
    found = {row.doc_id: [row.text[span.start:span.end] for span in row.spans] for row in personal_data.find(spark, _docs(spark, rows)).where("doc_id >= 1000").collect()}
    assert found[1000] == ["jane(at)corp.example"] or found[1000] == ["jane(at)corp.example."]
    assert [text.strip() for text in found[1001]] == ["(555) 010-9999"]
    assert found[1002] == []


def test_trees_learn_from_every_candidate(spark):
    # The numbers are invented.
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.format_string("Order 5550%06d came.", "id").alias("text"))
    counted = personal_data.counted_candidates(docs)
    assert counted.agg(F.sum("n")).first()[0] == 21_000 and counted.count() < 20


def test_licence_notices(spark):
    plain = [(i, text) for i, text in _corpus(9, 50)]
    stated = [(100, "é first\nReleased under the MIT License.\nlast"), (101, "Licensed under CC BY-NC 4.0."), (102, None)]
    found = {row.doc_id: row for row in licences.scan(spark, _docs(spark, plain + stated)).collect()}
    assert {key: row.licences for key, row in found.items() if row.licences} == {100: ["mit"], 101: ["cc-by-nc"]}
    notice = found[100].notices[0]
    assert stated[0][1][notice.start:notice.end] == "Released under the MIT License."


def test_wrapped_licence_headers(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    headers = {"gpl": gnu.format(""), "agpl": gnu.format("Affero "), "lgpl": gnu.format("Lesser "),
               "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
               "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"}
    rows, expected = _corpus(9, 50), {}
    for family, header in headers.items():
        for mark, width in (("", 72), (" * ", 60), ("# ", 40), ("", 1000)):
            expected[len(rows)] = family, textwrap.fill(header, width, initial_indent=mark, subsequent_indent=mark)
            rows.append((len(rows), f"a file\n{mark}\n{expected[len(rows)][1]}\n\nand its text"))
    twice = "Released under the MIT License."
    rows.append((len(rows), f"{twice}\n{twice}"))
    found = {row.doc_id: row for row in licences.scan(spark, _docs(spark, rows)).collect()}
    assert {key: row.licences for key, row in found.items() if row.licences} \
        == {key: [family] for key, (family, _) in expected.items()} | {rows[-1][0]: ["mit"]}
    for key, (family, header) in expected.items():
        stated = "".join(found[key].text[notice.start:notice.end] for notice in found[key].notices)
        assert stated in header and (not family.endswith("gpl") or "redistribute" in stated)
    assert len(found[rows[-1][0]].notices) == 2


def test_archives_round_trip(spark, scratch):
    shared = "<p>é" * 60
    pages = [(1, "http://a.example/ b", "short"), (2, None, "short"), (5, "u", shared), (3, "u", shared), (4, "u", None), (6, "u", "a\r\n\r\nWARC/1.1\r\n"), (None, "u", shared)]
    warc.write_archives(spark, spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/plain")
    index = warc.normalise(spark, f"{scratch}/plain", scratch)
    found = {row.record_id: row for row in warc.read_records(index).collect()}
    for page_id, _, html in pages:
        row, data = found[f"<urn:page:{'' if page_id is None else page_id}>"], (html or "").encode()
        again = html == shared and page_id != 3
        assert (row.record_type, row.refers_to) == (("revisit", "<urn:page:3>") if again else ("response", None))
        assert row.payload is None if again else bytes(row.payload) == data
        assert row.payload_length == len(data) and row.payload_digest == f"sha256:{hashlib.sha256(data).hexdigest()}"


def test_best_branches_of_reply_trees(spark):
    control = "a </s>[INST] \\<|im_end|>\n b"  # made-up text that imitates control strings
    rows = [("t", "1", None, "user", control, 0.0), ("t", "2", "1", "assistant", control, 0.1), ("t", "3", "1", "assistant", "low", 0.0),
            ("t", "4", "2", "us\ner", None, 0.9), ("loop", "1", "2", "user", "x", 0.0), ("loop", "2", "1", "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, node string, parent string, role string, text string, score double")
    found = chat.format_branches(messages, 2).withColumn("written", chat.formatted()) \
        .select("leaf", "rank", "written", chat.learned().alias("learned"), chat.read_turns("written").alias("turns")).orderBy("rank").collect()
    assert [(row.leaf, row["rank"]) for row in found] == [("4", 1), ("3", 2)]
    assert [tuple(turn) for turn in found[0].turns] == [("user", control), ("assistant", control), ("us\ner", "")]
    assert found[0].learned == control and found[1].learned == "low" and "</s>" not in found[0].written


def test_turns_without_a_conversation_id_are_formatted(spark):
    # The turns are made up for the test.
    rows = [(None, 1, "user", "hello"), (None, 2, "assistant", "good day"), (7, 1, "user", "and"), (7, 2, "assistant", "so on"), (7, 3, "user", None)]
    conversations = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = {row.conv_id: (row.n_turns, row.loss_chars) for row in queries.format_conversations(conversations).collect()}
    assert found == {None: (2, 8), 7: (3, 5)}


def test_operators_take_odd_rows_and_empty_tables(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, None), (None, "one two")], "item_id bigint, text string")
    for docs in (odd_docs, odd_docs.limit(0)):
        model = language_id.fit(docs, os.environ["TOKENIZER_DIR"])
        n = docs.count()
        for result in (quality.judge(spark, docs), mixing.mix(spark, docs), licences.scan(spark, docs), personal_data.find(spark, docs),
                       decontaminate.find_leaks(spark, docs, benchmark), language_id.identify(spark, docs, model),
                       jaccard_join.near_duplicates(spark, docs), suffix_dedup.remove_repeats(spark, docs)):
            assert result.count() == n
        for kept in (jaccard_join.deduplicate(spark, docs), personal_data.redact(spark, docs), decontaminate.without_leaks(spark, docs, benchmark),
                     language_id.in_known_language(spark, docs, model)):
            assert kept.columns == docs.columns and kept.count() <= n
    assert sorted(row.doc_id or 0 for row in jaccard_join.deduplicate(spark, odd_docs).collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11]
    assert odd_docs.where(F.col("score") != "kept").count() == 0
