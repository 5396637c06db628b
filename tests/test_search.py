"""Exact nearest neighbours: the worked example, and random stores against NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ragloom.operators import cells, knn as search
from ragloom.operators.knn import block_candidates, knn, query_cells, sample_limits, tightened
from ragloom.plans.search import contexts

Q_SCHEMA = "query_id long, embedding array<float>"
S_SCHEMA = "chunk_id long, embedding array<float>"


def test_worked_example(spark):
    store = spark.createDataFrame([(0, [10.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, [1.0, 0.0]),
                                   (4, [-1.0, 0.0]), (3, [1.0, 0.0])], S_SCHEMA)
    queries = spark.createDataFrame([(7, [1.0, 0.0]), (8, None), (9, [1.0])], Q_SCHEMA)
    hits = knn(queries, store, 10, 2).orderBy("rank").collect()
    assert [(h.rank, h.chunk_id, h.distance) for h in hits] == [(1, 3, 0.0), (2, 1, 1.0), (3, 2, 1.0),
                                                                 (4, 4, 4.0), (5, 0, 81.0)]
    top4 = knn(queries, store, 4, 2)
    texts = spark.createDataFrame([(0, "far."), (1, "b."), (2, "c"), (3, "a."), (4, "d.")], "chunk_id long, text string")
    ctx = contexts(top4.join(texts, "chunk_id")).collect()
    assert [(c.context, c.n_hits) for c in ctx] == [("a.. b.. c. d.", 4)]


def _brute(q, x, ids, k):
    out = []
    for qi, qv in enumerate(q):
        d = ((x.astype(np.float64) - qv.astype(np.float64)) ** 2).sum(axis=1)
        best = {}
        for i, dist in zip(ids, d):
            best[int(i)] = float(dist)
        order = sorted(best.items(), key=lambda kv: (kv[1], kv[0]))[:k]
        out += [(qi, r + 1, cid) for r, (cid, _) in enumerate(order)]
    return out


@pytest.mark.parametrize("group_rows", [3, 1000])
def test_random_store_matches_numpy(spark, group_rows):
    rng = np.random.default_rng(5)
    x = rng.integers(-3, 4, size=(300, 8)).astype(np.float32)
    x[50:60] = x[10]
    ids = np.arange(300)
    ids[200:210] = ids[0:10]
    x[200:210] = x[0:10]
    q = rng.integers(-3, 4, size=(11, 8)).astype(np.float32)
    store = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], S_SCHEMA).repartition(5)
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q)], Q_SCHEMA)
    got = sorted((h.query_id, h.rank, h.chunk_id) for h in knn(queries, store, 6, 8, group_rows=group_rows).collect())
    assert got == sorted(_brute(q, x, ids, 6))


@pytest.mark.parametrize("element", ["float", "double"])
def test_arranged_store_is_compared_in_part_and_loses_no_neighbour(spark, monkeypatch, element):
    rng = np.random.default_rng(3)
    # Far from the origin, where single precision alone could not tell neighbours apart.
    middles = 5000 + 20 * rng.standard_normal((12, 8))
    x = (middles[np.arange(1200) % 12] + rng.standard_normal((1200, 8))).astype(np.float32 if element == "float" else np.float64)
    q = (middles[np.arange(40) % 12] + rng.standard_normal((40, 8))).astype(x.dtype)
    monkeypatch.setattr(cells, "CELL_ROWS", 50)
    store = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"chunk_id long, embedding array<{element}>")
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q)], f"query_id long, embedding array<{element}>")
    got = sorted((h.query_id, h.rank, h.chunk_id) for h in knn(queries, store, 5, 8, group_rows=25).collect())
    assert got == sorted(_brute(q, x, np.arange(1200), 5))

    # With limits, blocks of other groups are passed over: no pair of them is even a candidate.
    x, q = x.astype(np.float64), q.astype(np.float64)
    near, norms = np.flatnonzero(np.arange(40) % 12 == 0), np.einsum("ij,ij->i", q, q)
    found = block_candidates(q, norms, x[::12], np.arange(0, 1200, 12), 5, limit=np.full(40, 40.0))
    assert set(found[0]) <= set(near) and len(found[0])


def test_large_cell_is_dealt_to_several_tasks_and_keeps_every_row(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = np.concatenate([np.ones((600, 4)), rng.standard_normal((600, 4)), np.full((40, 4), np.nan)])
    monkeypatch.setattr(cells, "CELL_ROWS", 50)
    store = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "chunk_id long, embedding array<double>")
    arranged, sample = cells.arrange(store, 4)
    rows = arranged.select("chunk_id", "embedding", "cell", F.spark_partition_id().alias("task")).toArrow()
    order = np.argsort(rows.column("chunk_id").to_numpy())
    np.testing.assert_array_equal(cells.vectors_of(rows.column("embedding").combine_chunks(), 4)[order], x)
    task = rows.column("task").to_numpy()[order]
    assert len(set(task[:600])) > 3 and len(set(task[1200:])) > 3
    assert len(sample) and np.isfinite(sample).all()


def test_sample_limit_is_never_below_the_kth_distance():
    rng = np.random.default_rng(6)
    x, q = 3000 + rng.standard_normal((500, 8)), 3000 + rng.standard_normal((150, 8))
    q[3, 2], q[4, 0], x[7, 1] = np.nan, np.inf, np.inf
    limit = sample_limits(q, x, 5)
    with np.errstate(invalid="ignore"):
        kth = np.sort(((q[:, None] - x[None]) ** 2).sum(axis=2), axis=1)[:, 4]
    plain = np.isfinite(q).all(axis=1)
    assert (limit[plain] >= kth[plain]).all() and (limit[plain] <= kth[plain] + 0.1).all()
    assert np.isinf(limit[~plain]).all() and np.isinf(sample_limits(q, x[:5], 6)).all()


def test_queries_in_cells_find_the_same_rows():
    rng = np.random.default_rng(8)
    middles = 5000 + 20 * rng.standard_normal((6, 8))
    x, q = (middles[np.arange(n) % 6] + rng.standard_normal((n, 8)) for n in (900, 3000))
    x[5, 1], x[6, 2], q[7, 3], q[8, 0] = np.nan, np.inf, np.nan, 1e20
    order, cells = query_cells(q)
    q = q[order]
    assert sorted(order) == list(range(3000)) and cells.ends[-1] == 2998 and len(cells.starts) > 2
    with np.errstate(invalid="ignore", over="ignore"):
        norms, exact = np.einsum("ij,ij->i", q, q), ((q[:, None] - x[None]) ** 2).sum(axis=2)
    limit = np.sort(exact, axis=1)[:, 4] * (1 + 1e-12)
    limit[2998:] = np.inf
    found = block_candidates(q, norms, x, np.arange(900), 5, limit=limit, cells=cells)
    pairs = set(zip(*found[:2]))
    assert {(a, b) for a, b in zip(*np.nonzero(exact[:2998] <= limit[:2998, None]))} <= pairs
    assert {a for a, _ in pairs} == set(range(3000))


def test_candidates_of_a_block_are_scored_together(monkeypatch):
    rng = np.random.default_rng(10)
    x, q = rng.standard_normal((2000, 8)), rng.standard_normal((3000, 8))
    order, cells = query_cells(q)
    q = q[order]
    exact = ((q[:, None] - x[None]) ** 2).sum(axis=2)
    limit = np.sort(exact, axis=1)[:, 4] * (1 + 1e-12)
    scored, calls = search._scored, []
    monkeypatch.setattr(search, "_scored", lambda *args: calls.append(len(args[3])) or scored(*args))
    found = block_candidates(q, np.einsum("ij,ij->i", q, q), x, np.arange(2000), 5, limit=limit, cells=cells)
    assert sorted(zip(*found[:2])) == sorted(zip(*np.nonzero(exact <= limit[:, None])))
    # Pairs of all cells of queries and shells of rows wait for one another: 15,000 of them need no second call.
    assert len(calls) == 1 and calls[0] >= 15_000


def test_nearest_cells_lower_the_limits_to_the_kth_distance(spark, monkeypatch):
    rng = np.random.default_rng(9)
    middles = 30 * rng.standard_normal((12, 8))
    x, q = (middles[np.arange(n) % 12] + rng.standard_normal((n, 8)) for n in (1200, 60))
    monkeypatch.setattr(cells, "CELL_ROWS", 100)
    store = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "chunk_id long, embedding array<double>")
    fitted = cells.fit_cells(store, 8)
    arranged, sample = cells.arrange(store, 8, fitted)
    before = sample_limits(q, sample[::4], 5)
    group = pa.table({"query_id": np.arange(60), "embedding": pa.array(q.tolist()), "limit": before})
    limit = tightened(arranged, group, fitted[1], 5, 8).column("limit").to_numpy()
    kth = np.sort(((q[:, None] - x[None]) ** 2).sum(axis=2), axis=1)[:, 4]
    assert (limit >= kth * (1 - 1e-12)).all() and (limit <= before).all()
    assert np.median(limit / kth) < 1.2 < np.median(before / kth)


def test_store_smaller_than_k(spark):
    store = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 2.0])], S_SCHEMA)
    queries = spark.createDataFrame([(1, [0.0, 0.0])], Q_SCHEMA)
    assert knn(queries, store, 4, 2).count() == 2


def test_attach_columns_gives_one_row_per_hit_when_a_chunk_has_many_copies(spark):
    from ragloom.operators.knn import attach_columns

    hits = spark.createDataFrame([(q, r, c, float(r)) for q in range(3) for r, c in ((1, 5), (2, 7), (3, 9))],
                                 "query_id long, rank int, chunk_id long, distance double")
    # Chunk 5 is stored 2,000 times; chunk 9 is missing from the table.
    table = spark.createDataFrame([(5, "five")] * 2000 + [(7, "seven"), (8, "eight")], "chunk_id long, text string")
    rows = attach_columns(hits, table, bound=9).collect()
    assert sorted((r.query_id, r.rank, r.text) for r in rows) == [
        (q, r, t) for q in range(3) for r, t in ((1, "five"), (2, "seven"))]
