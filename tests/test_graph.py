"""Crawling: the worked example, and whole tables against a plain-Python queue."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ragloom.operators import graph
from ragloom.plans import graph as graph_jobs
from tests import brute
from tests.conftest import folder

EDGE_SCHEMA = "category string, pos int, member string, ns int"
# root: A, x, y, B; x: C, A, root; y: D, E (categories in lower case).
SMALL = [("root", 0, "A", 0), ("root", 1, "x", 14), ("root", 2, "y", 14), ("root", 3, "B", 0),
         ("x", 0, "C", 0), ("x", 1, "A", 0), ("x", 2, "root", 14), ("y", 0, "D", 0), ("y", 1, "E", 0),
         ("y", 1, "E", 0)]


def test_small_crawl(spark):
    edges = spark.createDataFrame(SMALL, EDGE_SCHEMA)
    rows = graph.crawl(edges, "root").orderBy("ord").collect()
    assert [r.title for r in rows] == ["A", "B", "C", "A", "D", "E"]
    assert [r.ord for r in rows] == list(range(6))
    budget = graph.crawl_budget(edges, 5, "root").orderBy("ord").collect()
    assert [r.title for r in budget] == ["A", "B", "C", "A", "D"]
    firsts = graph.first_occurrences(graph.crawl(edges, "root")).orderBy("ord").collect()
    assert [r.title for r in firsts] == ["A", "B", "C", "D", "E"]


def test_cycle_without_pages_ends(spark):
    edges = spark.createDataFrame([("r", 0, "s", 14), ("s", 0, "r", 14), ("s", 1, "s", 14)], EDGE_SCHEMA)
    assert graph.crawl(edges, "r").count() == 0
    depths = {r.category: r.depth for r in graph.reachable_categories(edges, "r").collect()}
    assert depths == {"r": 0, "s": 1}


@pytest.mark.parametrize("table_folder", ["sf0.01", "odd"])
def test_crawl_matches_queue(spark, table_folder):
    path = folder(table_folder)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    edges = graph_jobs.edges(spark, path)
    rows = [tuple(r) for r in edges.collect()]
    want = brute.crawl(rows, graph.ROOT_CATEGORY)
    got = [tuple(r) for r in graph_jobs.category_crawl(spark, path).orderBy("ord").collect()]
    assert got == want
    budget = graph_jobs.crawl_budget(spark, path, max_pages=7).orderBy("ord").collect()
    assert [(r.ord, r.title, r.depth) for r in budget] == [(o, t, d) for o, t, _, d in want[:7]]


def test_crawl_and_shard_pages(spark):
    path = folder("sf0.01")
    rows = [tuple(r) for r in graph_jobs.edges(spark, path).collect()]
    occ = brute.crawl(rows, graph.ROOT_CATEGORY)
    first = {}
    for o, title, _, _ in occ:
        first.setdefault(title, o)
    kept = sorted(first.items(), key=lambda kv: kv[1])
    n, size = len(kept), len(kept) // 4
    articles = graph_jobs.read_table(spark, path, "article_dumps").collect()
    latest = {}
    for a in articles:
        key = (a.fetched_at, a.doc_id)
        if a.title not in latest or key > latest[a.title][0]:
            latest[a.title] = (key, a.doc_id, a.text)
    want = sorted((t, o, 0 if n < 4 else min(i // size, 3),
                   latest.get(t, (None, None, None))[1], latest.get(t, (None, None, None))[2])
                  for i, (t, o) in enumerate(kept))
    got = sorted(tuple(r) for r in graph_jobs.crawl_and_shard_pages(spark, path).collect())
    assert got == want


def test_members_kind(spark):
    edges = spark.createDataFrame([("c", 0, "Category:x", 14), ("c", 1, "File:y", 6), ("c", 1, "File:y", 6)],
                                  EDGE_SCHEMA)
    kinds = {r.member: r.kind for r in graph.member_kinds(edges).collect()}
    assert kinds == {"Category:x": "category", "File:y": "page"}
    assert graph.member_kinds(edges).where(F.col("member") == "File:y").count() == 1


def test_revisiting_crawl_keeps_last_pages(spark):
    edges = spark.createDataFrame(SMALL, EDGE_SCHEMA)
    five = graph.crawl_budget(edges, 5, "root", keep="last", revisit=True, max_depth=10).orderBy("ord").collect()
    assert [r.title for r in five] == ["B", "C", "A", "D", "E"]
    eight = graph.crawl_budget(edges, 8, "root", keep="last", revisit=True, max_depth=10).orderBy("ord").collect()
    assert [r.title for r in eight] == ["A", "B", "C", "A", "D", "E", "A", "B"]
    with pytest.raises(ValueError):
        graph.crawl(edges, "root", revisit=True)


def test_revisit_needs_a_depth_limit(spark):
    # A two-category cycle that lists no pages: only a depth limit ends it.
    edges = spark.createDataFrame([("root", 0, "a", 14), ("a", 0, "root", 14)], EDGE_SCHEMA)
    with pytest.raises(ValueError):
        graph.crawl_budget(edges, 5, "root", keep="last", revisit=True)
    assert graph.crawl_budget(edges, 5, "root", keep="last", revisit=True, max_depth=6).count() == 0
