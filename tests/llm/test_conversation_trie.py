"""The conversation trie against one built turn by turn; all turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from marketlens.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth int, node string"


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        here, below = members[node], children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(here) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in below)
        ended = ",".join(str(c) for c in sorted(here) if len(conversations[c]) == len(node))
        found.add((min(here), len(node), min(members[node[:-1]]) if node else None, len(here), len(below), leaves[node],
                   saved[node], sha256(ended.encode()).hexdigest()))
    return found


def conversations(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "bé", "\U0001f600" * 3, "c" * 50]))
    shared = [say() for _ in range(40)]
    found = {i: shared[:rng.choice([0, 1, 3, 40])] + [say() for _ in range(rng.randint(0, 4))] for i in range(300)}
    found |= {i: found[7] for i in range(300, 450)} | {500_000: found[7], -3: shared, 9_000: [say() for _ in range(700)]}
    return found


@pytest.mark.parametrize("stretches", [1, 3, 20])
def test_equals_a_plain_trie(spark, monkeypatch, stretches):
    monkeypatch.setattr(trie, "STRETCHES_TOGETHER", 4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", stretches)
    try:
        told = conversations(stretches)
        rows = [(c, i or None, role or None, text or None, 1, "x") for c, said in told.items() for i, (role, text) in enumerate(said)]
        random.Random(1).shuffle(rows)
        ids = spark.createDataFrame([(c,) for c in told] + [(None,)], "conv_id long")
        found = trie.conversation_trie(spark.createDataFrame(rows + [(None, 1, "user", "x", 1, "x")], TURNS), ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(told)


def test_repeated_turns_and_empty_table(spark):
    rows = [(1, 1, "user", "a", 1, "x"), (1, 1, "user", "a", 1, "x"), (2, 1, "user", "a", 1, "x")]
    found = trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {(r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in found} == {(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 0)}
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
