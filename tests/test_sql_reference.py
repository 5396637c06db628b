"""Each job against its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from ragloom.plans import classify, corpus, graph, history, refresh, search, store
from ragloom.plans import sql
from ragloom.streaming import alerts
from ragloom.streaming import jobs as streaming
from tests.conftest import duck, duck_rows, folder, spark_rows

JOBS = {
    "filter_min_length": corpus.filter_min_length,
    "article_url": corpus.article_url,
    "dedup_first": corpus.dedup_first,
    "head_articles": corpus.head_articles,
    "shard_equal": corpus.shard_equal,
    "shard_contiguous": corpus.shard_contiguous,
    "take_per_shard": corpus.take_per_shard,
    "scan_article_shards": corpus.scan_article_shards,
    "write_article_shards": corpus.write_article_shards,
    "category_members": graph.category_members,
    "count_distinct_titles": graph.count_distinct_titles,
    "category_depths": graph.category_depths,
    "crawl_back_edges": graph.crawl_back_edges,
    "unreached_categories": graph.unreached_categories,
    "crawl_fetch_coverage": graph.crawl_fetch_coverage,
    "assign_chunk_ids": store.assign_chunk_ids,
    "store_quality_report": store.store_quality_report,
    "duplicate_vector_groups": store.duplicate_vector_groups,
    "title_chunk_share": store.title_chunk_share,
    "write_embedding_store": store.write_embedding_store,
    "scan_embedding_store": store.scan_embedding_store,
    "knn_search": search.knn_search,
    "knn_join": search.knn_join,
    "search_as_of": history.search_as_of,
    "version_demand": history.version_demand,
    "semantic_search": search.semantic_search,
    "fetch_neighbors": search.fetch_neighbors,
    "concat_context": search.concat_context,
    "hit_title_distribution": search.hit_title_distribution,
    "augment_prompt": search.augment_prompt,
    "rag_prompt_context": search.rag_prompt_context,
    "query_text_groups": search.query_text_groups,
    "render_prompt": classify.render_prompt,
    "expand_query": classify.expand_query,
    "format_training_text": classify.format_training_text,
    "parse_label": classify.parse_label,
    "scan_labeled_examples": classify.scan_labeled_examples,
    "label_conflicts": classify.label_conflicts,
    "accuracy": classify.accuracy,
    "weighted_f1": classify.weighted_f1,
    "confusion_matrix": classify.confusion_matrix,
    "evaluate_classifier": classify.evaluate_classifier,
    "stratified_split": classify.stratified_split,
    "evaluate_test_split": classify.evaluate_test_split,
    "run_agreement": classify.run_agreement,
    "context_effect": classify.context_effect,
    "retrieval_title_match": search.retrieval_title_match,
    "refresh_store_upsert": refresh.refresh_store_upsert,
    "chunk_overflow": store.chunk_overflow,
    "completion_echo_leak": classify.completion_echo_leak,
    "streaming_article_ingest": streaming.streaming_article_ingest,
    "streaming_hourly_searches": streaming.streaming_hourly_searches,
    "streaming_label_scoring": streaming.streaming_label_scoring,
    "streaming_article_alerts": alerts.streaming_article_alerts,
    "streaming_search_hits": streaming.streaming_search_hits,
}

FOLDERS = ["sf0.01", "odd"]


def test_every_statement_has_a_job():
    assert set(sql.available()) <= set(JOBS)


@pytest.mark.parametrize("table_folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, table_folder):
    path = folder(table_folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {table_folder} tables")
    if name not in sql.available():
        pytest.skip("no reference statement")
    got_cols, got = spark_rows(JOBS[name](spark, path))
    want_cols, want = duck_rows(duck(path), sql.load(name))
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
