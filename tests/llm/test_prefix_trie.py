"""The prefix trie against one built with dictionaries; all turns are made up for the tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tickframe.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string"


def _nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """What build() returns, from the turns of each conversation; -1 stands for a missing id, which sorts last."""
    def order(conv_id: int) -> tuple:
        return conv_id == -1, conv_id

    members: dict[tuple, list] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [other for other in below if not any(len(longer) > len(other) and longer[:len(other)] == other for longer in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = sorted(conv_id for conv_id in inside if len(conversations[conv_id]) == len(node) and conv_id != -1)
        name = min(inside, key=order)
        above = min(members[node[:-1]], key=order) if node else None
        found.add((None if name == -1 else name, len(node), None if above == -1 else above, len(inside),
                   sum(len(other) == len(node) + 1 for other in below), len(leaves), saved,
                   hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return found


def test_trie_matches_dictionaries(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_BITS", 3)
    draw = random.Random(3)
    conversations: dict[int, list[tuple[str, str]]] = {}
    for conv_id in [*range(150), 7_000_000_000, -1]:
        start = draw.choice(list(conversations.values())) if conversations else []
        more = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "a", "é", "long " * 9])) for _ in range(draw.randrange(1, 4))]
        conversations[conv_id] = start[:draw.randrange(5)] + more
    conversations |= dict.fromkeys(range(200, 240), conversations[0])
    rows = [(None if conv_id == -1 else conv_id, place or None, role or None, text or None)
            for conv_id, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    conversations |= {300: [], 301: []}
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("kept"))
    got = prefix_trie.build(turns, spark.createDataFrame([(300,), (301,), (5,)], "conv_id bigint")).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == _nodes(conversations)


def test_long_conversation_and_none(spark):
    turns = [(1, place, "user", f"turn {place}") for place in range(3000)]
    got = prefix_trie.build(spark.createDataFrame(turns, SCHEMA)).agg(F.count("*"), F.max("depth"), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    assert tuple(got) == (3001, 3000, 3001, 0)
    assert prefix_trie.build(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_perfect():
    draw = np.random.default_rng(4)
    high, low = draw.integers(0, 40, 5000).astype(np.uint64), draw.integers(0, 40, 5000).astype(np.uint64)
    slot, count = prefix_trie.slots(high, low)
    digests = set(zip(high.tolist(), low.tolist(), strict=True))
    assert count == len(digests) == len(set(zip(high.tolist(), low.tolist(), slot.tolist(), strict=True)))
    assert set(slot.tolist()) == set(range(count))
