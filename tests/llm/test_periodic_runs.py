"""Periodic runs of words against a search of every start and period."""

from __future__ import annotations

import re

import numpy as np
import pytest

from ragloom.llm.periodic_runs import collapse_runs, find_runs


def brute_runs(words, least_words=6, least_repeats=4):
    n, found = len(words), {}
    for period in range(1, n // least_repeats + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def brute_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def as_rows(runs):
    return [tuple(row) for row in runs.tolist()]


@pytest.mark.parametrize("letters", [1, 2, 3])
@pytest.mark.parametrize("least_repeats", [3, 4])
def test_random_sequences(letters, least_repeats):
    rng = np.random.default_rng(letters)
    for trial in range(300):
        docs = [rng.integers(0, letters, rng.integers(0, 60)) for _ in range(4)]
        if trial % 3 == 0:  # a planted period with a few changes
            docs.append(np.resize(rng.integers(0, 9, rng.integers(1, 14)), rng.integers(20, 90)))
            docs[-1][rng.integers(0, len(docs[-1]))] = 5
        ends = np.cumsum([len(doc) for doc in docs])
        want, before = [], 0
        for doc in docs:
            want += [(start + before, length, period) for start, length, period in brute_runs(doc.tolist(), 6, least_repeats)]
            before += len(doc)
        got = find_runs(np.concatenate(docs), np.repeat(ends, [len(doc) for doc in docs]), 6, least_repeats)
        assert as_rows(got) == want


def test_collapsed_texts(make_docs, odd_rows):
    rows = odd_rows + [(60, "no no no no no no yes"), (61, " x\ty\n" * 40), (62, "a b c " * 3 + "a b"), (63, "a b c " * 4),
                       (64, "say it say it say it say it again " * 5), (65, "long " * 70_000)]
    docs = make_docs(rows)
    found = collapse_runs(docs)
    assert found.columns == [name for name in docs.columns if name != "text"] + ["n_words", "runs", "collapsed"]
    want = []
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [(0, 70_000, 1)] if i == 65 else brute_runs(words) if len(words) < 4000 else as_rows(find_runs(
            np.unique(words, return_inverse=True)[1], np.full(len(words), len(words))))
        want.append((i, len(words), runs, brute_collapse(words, runs)))
    got = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(make_docs):
    assert collapse_runs(make_docs([])).count() == 0
