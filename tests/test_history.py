"""Periods of validity and searches in the past, against plain Python."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from ragloom.operators.versions import current_periods
from ragloom.plans.history import knn_as_of

START = datetime(2024, 1, 1)


def test_periods_of_one_large_group(spark):
    rows = [(i, "hot" if i % 3 else f"t{i % 7}", START + timedelta(hours=(i * 37) % 200)) for i in range(900)]
    versions = spark.createDataFrame(rows, "doc_id long, title string, fetched_at timestamp")
    got = {r["doc_id"]: r["until"] for r in current_periods(versions, "title", "fetched_at", "doc_id").collect()}
    order = sorted(rows, key=lambda row: (row[1], row[2], row[0]))
    assert got == {row[0]: after[2] if after and after[1] == row[1] else None for row, after in zip(order, [*order[1:], None])}


def test_nearest_rows_of_the_time(spark):
    rng = np.random.default_rng(8)
    x, q = rng.integers(-3, 4, (400, 4)), rng.integers(-3, 4, (25, 4))
    since = [START + timedelta(days=int(d)) for d in rng.integers(0, 30, 400)]
    until = [None if i % 5 == 0 else s + timedelta(days=int(rng.integers(0, 9))) for i, s in enumerate(since)]
    store = spark.createDataFrame([(i, x[i].astype(float).tolist(), since[i], until[i]) for i in range(400)] * 2,
                                  "chunk_id long, embedding array<float>, since timestamp, until timestamp").repartition(5)
    asked = [START + timedelta(days=int(d)) for d in rng.integers(-2, 35, 25)]
    queries = spark.createDataFrame([(i, q[i].astype(float).tolist(), asked[i]) for i in range(25)] + [(99, None, START)],
                                    "query_id long, embedding array<float>, asked_at timestamp")
    want = []
    for i in range(25):
        seen = [j for j in range(400) if since[j] <= asked[i] and (until[j] is None or asked[i] < until[j])]
        best = sorted((int(((x[j] - q[i]) ** 2).sum()), j) for j in seen)[:6]
        want += [(i, rank + 1, j, float(distance)) for rank, (distance, j) in enumerate(best)]
    assert sorted(map(tuple, knn_as_of(queries, store, 6, 4)[0].collect())) == want
