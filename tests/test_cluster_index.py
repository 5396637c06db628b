"""The approximate vector index against exact search."""

from __future__ import annotations

import numpy as np
import pytest

from ragloom.operators.cluster_index import ClusterIndex, fit_centres, save_index
from ragloom.plans import approximate, search
from ragloom.session import scratch_path
from tests.conftest import folder

SCHEMA = "chunk_id long, embedding array<float>"


@pytest.fixture(scope="module")
def clustered(spark):
    """Vectors around 30 places, a third of them around one place, some equal; and queries near them."""
    rng = np.random.default_rng(3)
    places = rng.normal(0, 6, (30, 8))
    of = np.where(rng.random(3000) < 0.35, 0, rng.integers(0, 30, 3000))
    vectors = (places[of] + rng.normal(0, 1, (3000, 8))).astype(np.float32)
    vectors[100:130] = vectors[99]
    queries = (places[rng.integers(0, 30, 80)] + rng.normal(0, 1, (80, 8))).astype(np.float32)
    store = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA).repartition(6)
    asked = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(queries)], "query_id long, embedding array<float>")
    return store, asked, vectors.astype(float), queries.astype(float)


def exact(vectors, query, k):
    distance = ((vectors - query) ** 2).sum(axis=1)
    return [(int(i), float(distance[i])) for i in np.lexsort((np.arange(len(vectors)), distance))[:k]]


def test_recall_and_share(spark, clustered):
    store, asked, vectors, queries = clustered
    path = scratch_path(spark, "test-index")
    save_index(store, path, 8)
    index = ClusterIndex(spark, path)
    assert sorted(r["chunk_id"] for r in index.rows.select("chunk_id").collect()) == list(range(3000))
    trial = index.try_out(asked, 10, 8)
    assert trial.recall >= 0.97 and trial.compared < 0.5
    rows = index.search(asked, 10, 8, trial.probes)[0].collect()
    assert len(rows) == 800 and len({(r["query_id"], r["chunk_id"]) for r in rows}) == 800
    true = 0
    for row in rows:
        assert row["distance"] == pytest.approx(((vectors[row["chunk_id"]] - queries[row["query_id"]]) ** 2).sum(), rel=1e-12)
        true += row["distance"] <= exact(vectors, queries[row["query_id"]], 10)[-1][1]
    assert true / 800 >= 0.95


def test_all_lists_give_the_exact_answer(spark, clustered):
    store, asked, vectors, queries = clustered
    path = scratch_path(spark, "test-index")
    save_index(store, path, 8, centres=20)
    rows = ClusterIndex(spark, path).search(asked, 7, 8, probes=20)[0].orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["chunk_id"]) for r in rows] == [
        (q, rank + 1, chunk) for q in range(80) for rank, (chunk, _) in enumerate(exact(vectors, queries[q], 7))]


def test_few_and_odd_vectors(spark):
    nan, path = float("nan"), scratch_path(spark, "test-index")
    store = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(9)] + [(20, [nan, 1.0]), (21, [float("inf"), 1.0])], SCHEMA)
    save_index(store, path, 2)
    queries = spark.createDataFrame([(1, [0.0, 0.0]), (2, None), (3, [1.0]), (4, [nan, 0.0])], "query_id long, embedding array<float>")
    rows = ClusterIndex(spark, path).search(queries, 15, 2, probes=1)[0].orderBy("query_id", "rank").collect()
    assert [r["chunk_id"] for r in rows if r["query_id"] == 1] == [*range(9), 21, 20]
    assert {r["query_id"] for r in rows} == {1, 4}
    save_index(store.limit(0), path, 2)
    assert ClusterIndex(spark, path).search(queries, 3, 2, probes=1)[0].count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_logged_searches(spark, tables):
    got = approximate.approximate_search(spark, folder(tables)).collect()
    want = search.semantic_search(spark, folder(tables)).collect()
    assert len(got) == len(want)
    limits = {r["query_id"]: r["distance"] for r in want if r["rank"] == 10}
    assert sum(r["distance"] <= limits[r["query_id"]] for r in got) >= 0.9 * len(want)
    titles = {(r["query_id"], r["chunk_id"]): (r["distance"], r["title"]) for r in want}
    assert all(titles.get((r["query_id"], r["chunk_id"]), (r["distance"], r["title"])) == (r["distance"], r["title"]) for r in got)


def test_centres_are_fitted_on_a_sample_that_is_sent_once(spark):
    rng = np.random.default_rng(2)
    middles = np.array([[0.0, 0.0], [50.0, 0.0], [0.0, 50.0]])
    rows = [(i, (middles[i % 3] + rng.standard_normal(2)).tolist()) for i in range(300)]
    vectors = spark.createDataFrame(rows, "chunk_id long, embedding array<float>")
    context = spark.sparkContext
    context.setJobGroup("fit-centres", "centres of a sample")
    centres = fit_centres(vectors, 12)
    jobs = context.statusTracker().getJobIdsForGroup("fit-centres")
    context.setJobGroup("other tests", "")
    assert 0 < len(jobs) <= 3
    # Every group has a centre of its own.
    assert all(np.linalg.norm(centres - middle, axis=1).min() < 3 for middle in middles)
