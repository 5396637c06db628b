"""Plan shapes: native jobs run no Python, and no job windows a whole table in one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from ragloom.plans import classify, corpus, graph, search, store
from tests.conftest import folder

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

NATIVE_JOBS = [
    corpus.filter_min_length, corpus.chunk_text, corpus.flatten_chunks, corpus.corpus_stats, corpus.article_url,
    corpus.dedup_first, corpus.shard_equal, corpus.shard_contiguous, corpus.take_per_shard,
    graph.category_crawl, graph.crawl_budget, graph.category_depths, graph.crawl_back_edges,
    store.assign_chunk_ids, store.tokenize_chunks, store.store_quality_report, store.duplicate_vector_groups,
    store.title_chunk_share, classify.parse_label, classify.evaluate_classifier, classify.confusion_matrix,
    classify.stratified_split, classify.run_agreement, classify.encode_prompt_batches, search.query_text_groups,
]

# Jobs with a window: none may feed it from a single partition holding the table.
WINDOWED_JOBS = [
    search.semantic_search, search.fetch_neighbors, classify.encode_prompt_batches, corpus.take_per_shard,
    store.assign_chunk_ids, classify.stratified_split, store.title_chunk_share,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda j: j.__name__)
def test_native_jobs_run_no_python(spark, job):
    plan = plan_text(job(spark, folder("sf0.01")))
    assert not [node for node in PYTHON_NODES if node in plan]


@pytest.mark.parametrize("job", WINDOWED_JOBS, ids=lambda j: j.__name__)
def test_no_window_over_a_single_partition(spark, job):
    plan = plan_text(job(spark, folder("sf0.01")))
    assert "SinglePartition" not in plan


def test_head_window_sees_only_the_head(spark):
    head = corpus.head_articles(spark, folder("sf0.01"), n=50)
    plan = plan_text(head)
    # The one-task window only sees rows up to the n-th id, cut at the scan.
    assert "LessThanOrEqual(doc_id," in plan
    assert head.count() == 50


def test_spread_scan_spreads_only_scans_with_few_partitions(spark):
    import tempfile

    from ragloom.session import spread_scan

    cores = spark.sparkContext.defaultParallelism
    root = tempfile.mkdtemp(prefix="ragloom-test-spread-")
    spark.range(100).coalesce(1).write.parquet(f"{root}/one")
    spark.range(100).repartition(4 * cores).write.parquet(f"{root}/many")
    one, many = spark.read.parquet(f"{root}/one"), spark.read.parquet(f"{root}/many")
    assert many.rdd.getNumPartitions() * 2 > cores
    spread = spread_scan(one)
    assert "RoundRobinPartitioning" in plan_text(spread)
    assert spread.rdd.getNumPartitions() == cores
    assert "Exchange" not in plan_text(spread_scan(many))
    assert sorted(r.id for r in spread.collect()) == list(range(100))
