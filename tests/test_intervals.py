"""Overlapping periods and spells of events, against comparing all pairs."""

from __future__ import annotations

import random

from ragloom.operators.intervals import overlapping, spells


def test_overlapping_periods_of_all_lengths(spark):
    rng = random.Random(4)

    def periods(n: int) -> list[tuple]:
        rows = []
        for i in range(n):
            start = rng.randint(-300, 5000)
            rows.append((i, rng.choice(["hot", "hot", "a", "b"]), start, start + rng.choice([-1, 0, 0, 1, 3, 17, 250, 4000])))
        return [*rows, rows[0], (n, "hot", None, 9), (n + 1, None, 0, 9)]

    left, right = periods(150), periods(200)
    a = spark.createDataFrame(left, "a long, title string, since long, last long")
    b = spark.createDataFrame(right, "b long, title string, start long, end long")
    got = overlapping(a, b, "title", ("since", "last"), ("start", "end")).select("left.a", "right.b").collect()
    want = [(x[0], y[0]) for x in left for y in right
            if x[1] is not None and x[1] == y[1] and None not in (x[2], y[2]) and max(x[2], y[2]) <= min(x[3], y[3])]
    assert sorted(map(tuple, got)) == sorted(want)
    assert overlapping(a.limit(0), b, "title", ("since", "last"), ("start", "end")).count() == 0


def test_spells_end_after_a_long_pause(spark):
    rng = random.Random(9)
    events = [(rng.choice(["hot", "hot", "hot", "x", "y"]), rng.randint(0, 3000)) for _ in range(400)]
    want = []
    for title, at in sorted(events):
        if want and want[-1][0] == title and at - want[-1][2] <= 12:
            want[-1][2] = at
        else:
            want.append([title, at, at])
    frame = spark.createDataFrame(events, "title string, at long").repartition(5)
    assert sorted(map(list, spells(frame, "title", "at", 12).select("title", "start", "end").collect())) == want
    assert spells(frame.limit(0), "title", "at", 12).count() == 0
