"""Rows gained and lost between two tables, against counting them in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ragloom.operators.differences import multiset_difference

SCHEMA = "id long, text string, other string, v array<float>"


def test_copies_are_counted(spark):
    rng = random.Random(2)
    values = [(i % 40, rng.choice(["a", "", None]), rng.choice(["a", "", None]), rng.choice([None, [], [1.0], [1.0, None], [None, 1.0], [0.0], [-0.0]]))
              for i in range(600)]
    left, right = values[:500], values[60:]

    def key(row) -> tuple:
        return (*row[:3], None if row[3] is None else tuple(x if x is None else x + 0.0 for x in row[3]))

    a, b = Counter(map(key, left)), Counter(map(key, right))
    want = {row: (a[row], b[row]) for row in a | b if a[row] != b[row]}
    saved = spark.createDataFrame(left, SCHEMA)
    rebuilt = spark.createDataFrame(right, SCHEMA).repartition(3).select("v", "other", "text", "id")
    got = multiset_difference(saved, rebuilt).collect()
    assert {key(row): (row["saved_copies"], row["rebuilt_copies"]) for row in got} == want
    assert len(got) == len(want)
    assert multiset_difference(saved, saved.repartition(5)).count() == 0
    assert multiset_difference(saved, saved.limit(0)).count() == len(a)


def test_tables_with_different_columns(spark):
    with pytest.raises(ValueError, match="extra"):
        multiset_difference(spark.range(2), spark.range(2).selectExpr("id", "1 AS extra"))
