"""Keyword search against scoring every document in plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from ragloom.plans import keyword
from tests.conftest import folder


def words(text):
    return [word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", text or "")]


def brute_search(searches, docs, k):
    """Scores every document for every search; pairs of id and text on both sides."""
    counts = {doc: Counter(words(text)) for doc, text in docs}
    counts = {doc: count for doc, count in counts.items() if count}
    n_docs, holders = len(counts), Counter(word for count in counts.values() for word in count)
    mean = sum(sum(count.values()) for count in counts.values()) / max(n_docs, 1)
    rows = []
    for key, text in searches:
        scored = []
        asked = sorted(set(words(text)) & set(holders))
        for doc, count in counts.items():
            if any(word in count for word in asked):
                slow = 1.2 * (0.25 + 0.75 * sum(count.values()) / mean)
                scored.append((-round(sum(math.log(1 + (n_docs - holders[word] + 0.5) / (holders[word] + 0.5)) * count[word] * 2.2 / (count[word] + slow)
                                          for word in asked if word in count), 6), doc))
        rows += [(key, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


def assert_hits(got, want):
    assert [row[:3] for row in got] == [row[:3] for row in want]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in want], abs=1.1e-6)


def read_pairs(tables, name, key):
    return [(row[key], row["text"]) for row in pq.read_table(os.path.join(folder(tables), f"{name}.parquet")).to_pylist()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_benchmark_texts(spark, tables):
    got = sorted(map(tuple, keyword.keyword_search(spark, folder(tables)).collect()))
    assert_hits(got, brute_search(read_pairs(tables, "benchmark", "item_id"), read_pairs(tables, "documents", "doc_id"), 10))
