"""The prefix tree of conversations against one built from plain prefixes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ragloom.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, head long"


def brute_trie(rows, silent=()):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    # Equal turn numbers do not occur here with different contents.
    convs = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in convs.items()} | {conv: [] for conv in silent}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    result = []
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [other for other in below if not any(len(more) == len(other) + 1 and more[:len(other)] == other for more in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        result.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                       sum(len(other) == len(node) + 1 for other in below), len(leaves), saved, sorted(ends[node])))
    return sorted(result, key=repr)


def found_rows(spark, rows, silent=None, **options):
    turns = spark.createDataFrame([(*row, "x", 3) for row in rows], SCHEMA)
    names = None if silent is None else spark.createDataFrame([(conv,) for conv in silent], "conv_id long")
    return sorted((tuple(row) for row in prefix_trie(turns, names, **options).collect()), key=repr)


@pytest.mark.parametrize("container_turns", [0, 5, 40, 200_000])
def test_random_conversations(spark, container_turns):
    """Made-up chats with common openings, copies, null roles and texts and a very long chat."""
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        length = 45 if conv == 7 else rng.randint(1, 6)
        for turn in range(length):
            role = rng.choice(["user", "user", None]) if turn % 2 == 0 else "assistant"
            rows.append((conv, turn if turn else None, role, rng.choice(["hé", "hi", "", None]) if turn < 4 else f"turn {turn}"))
    rows += [(100 + copy, turn, "user", "the same") for copy in range(20) for turn in range(12)]
    rng.shuffle(rows)
    assert found_rows(spark, rows, silent=[500, 501], container_turns=container_turns) == brute_trie(rows, [500, 501])


def test_clashing_texts_and_missing_ids(spark):
    rows = [(1, 0, "a", "b"), (2, 0, "ab", ""), (3, 0, None, "ab"), (None, 0, "a", "b"), (None, 1, "a", "c")]
    found = found_rows(spark, rows)
    assert (1, 0, None, 4, 3, 3, 1, []) in found
    assert (1, 1, 1, 2, 1, 1, 1, [1]) in found
    assert (None, 2, 1, 1, 0, 1, 0, []) in found
    assert len(found) == 5


def test_empty_table(spark):
    assert found_rows(spark, []) == []
    assert found_rows(spark, [], silent=[9, 4]) == [(4, 0, None, 2, 0, 1, 0, [4, 9])]
