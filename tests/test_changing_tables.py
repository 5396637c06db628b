"""Jobs over tables that change, come in several files, are empty or hold unusual values."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ragloom.operators import graph
from ragloom.operators.chunking import flatten_chunks
from ragloom.operators.html import extract_articles
from ragloom.operators.knn import knn
from ragloom.operators.models import HashAttentionEncoder
from ragloom.operators.split import stratified_split
from ragloom.plans import classify, corpus, models, refresh, saved_search
from ragloom.sources import store as store_io
from ragloom.sources.tables import SCHEMAS, read_table
from ragloom.streaming import jobs as streaming
from ragloom.streaming.changelog import current, upsert_sink
from tests.conftest import folder


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ragloom-test-")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", [streaming.streaming_article_ingest, streaming.streaming_hourly_searches,
                                 streaming.streaming_label_scoring, streaming.streaming_search_hits], ids=lambda job: job.__name__)
def test_streams_read_tables_of_several_files(spark, job):
    source = scratch()
    for name in ("article_dumps", "search_queries", "completions", "ingredient_examples", "chunk_store"):
        data = pq.read_table(os.path.join(folder("sf0.001"), f"{name}.parquet"))
        os.mkdir(os.path.join(source, f"{name}.parquet"))
        for part in range(2):
            half = data.slice(part * (data.num_rows // 2), data.num_rows if part else data.num_rows // 2)
            pq.write_table(half, os.path.join(source, f"{name}.parquet", f"part-{part}.parquet"))
    got = rows(job(spark, source))
    assert got and got == rows(job(spark, folder("sf0.001")))


def test_merged_log_reads_like_all_changes(spark):
    path, want = os.path.join(scratch(), "log"), {}
    sink = upsert_sink(path, ["key"], merge_every=3)
    for batch in range(8):
        changed = {key: batch * 10 + key for key in range(batch % 4, 5)}
        want.update(changed)
        sink(spark.createDataFrame(list(changed.items()), "key long, value long"), batch)
    assert rows(current(spark, path, ["key"])) == sorted(want.items())
    # A replayed batch changes nothing, also when it merges.
    sink(spark.createDataFrame([(key, 50 + key) for key in range(1, 5)], "key long, value long"), 5)
    assert rows(current(spark, path, ["key"])) == sorted(want.items())


def test_non_finite_vectors_come_last_and_hide_no_others(spark):
    schema = "long, embedding array<float>"
    vectors = {1: [0.0, 1.0], 2: [float("nan"), 0.0], 3: [0.0, 3.0], 4: [float("inf"), 0.0], 5: [0.0, 2.0], 6: [float("nan"), 1.0]}
    store = spark.createDataFrame(list(vectors.items()), f"chunk_id {schema}").coalesce(1)
    queries = spark.createDataFrame([(1, [0.0, 0.0]), (2, [float("nan"), 0.0])], f"query_id {schema}")
    for group_rows in (1, 10):
        hits = {}
        for hit in knn(queries, store, 6, 2, group_rows=group_rows).orderBy("query_id", "rank").collect():
            hits.setdefault(hit.query_id, []).append(hit.chunk_id)
        assert hits == {1: [1, 5, 3, 4, 2, 6], 2: [1, 2, 3, 4, 5, 6]}


def test_encoder_reads_whole_texts():
    start = "word " * 600
    whole, cut = HashAttentionEncoder(), HashAttentionEncoder(max_tokens=512)
    assert not np.array_equal(*whole.encode([start + "salt", start + "pepper"]))
    assert np.array_equal(*cut.encode([start + "salt", start + "pepper"]))
    assert whole.name != cut.name


def test_replaced_tables_change_the_next_answer(spark):
    source = scratch()
    for name in ("completions", "ingredient_examples"):
        shutil.copyfile(os.path.join(folder("sf0.001"), f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    before = sum(r.n for r in classify.accuracy(spark, source).collect())
    shutil.copyfile(os.path.join(folder("sf0.01"), "completions.parquet"), os.path.join(source, "completions.parquet"))
    after = sum(r.n for r in classify.accuracy(spark, source).collect())
    assert after == read_table(spark, folder("sf0.01"), "completions").select("completion_id").distinct().count() != before


def test_refreshed_store_has_each_chunk_once_and_one_embedder(spark):
    source, path = folder("sf0.01"), os.path.join(scratch(), "refreshed")
    plan = refresh.refresh_store_upsert(spark, source, path)
    store = store_io.read_store(spark, path)
    assert store.count() == store.select("doc_id", "chunk_no").distinct().count() == store.select("chunk_id").distinct().count()
    encoder = HashAttentionEncoder()
    assert store_io.store_embedder(spark, path) == (encoder.name, encoder.width)
    assert [r.model for r in store.select("model").distinct().collect()] == [encoder.name]
    # A chunk that the refresh added is found by its own text.
    fresh = store.join(plan.where("action IN ('insert', 'replace')"), "title", "left_semi").where("text <> ''").orderBy("chunk_id").first()
    query = spark.createDataFrame([(1, encoder.encode([fresh.text])[0].tolist())], "query_id long, embedding array<float>")
    best = knn(query, store, 1, encoder.width).first()
    assert best.distance == 0 and store.where(F.col("chunk_id") == best.chunk_id).first().text == fresh.text


def test_chunks_of_a_long_text_concatenate_to_it(spark):
    text = "".join(f"Sentence {i} has some words. " for i in range(40_000))
    chunks = flatten_chunks(spark.createDataFrame([(1, text)], "doc_id long, text string"), ["doc_id"]).orderBy("chunk_no")
    assert "".join(r.text for r in chunks.collect()) == text
    # The text itself does not travel with its chunks.
    assert "substring" not in chunks._jdf.queryExecution().optimizedPlan().toString()


def test_saved_store_answers_new_texts(spark):
    path, encoder = os.path.join(scratch(), "saved"), HashAttentionEncoder()
    chunks = read_table(spark, folder("odd"), "chunk_store")
    saved_search.save_store(chunks, path, encoder)
    for other in (HashAttentionEncoder(width=32), HashAttentionEncoder(max_tokens=512)):
        with pytest.raises(ValueError):
            saved_search.open_store(spark, path, other)
    texts = {r.chunk_id: r.text for r in chunks.collect()}
    known = next(text for text in texts.values() if text)
    asked = {1: known, 2: "salt health effects", 3: "salt health effects", 4: "", 5: None}
    hits = saved_search.open_store(spark, path, encoder).search(
        spark.createDataFrame(list(asked.items()), "query_id long, text string")).orderBy("query_id", "rank").collect()
    ids = np.array(sorted(texts))
    vectors = encoder.encode([texts[i] for i in ids]).astype(np.float64)
    for query in (1, 2, 3):
        distance = ((vectors - encoder.encode([asked[query]])[0].astype(np.float64)) ** 2).sum(axis=1)
        want = ids[np.lexsort((ids, distance.round(9)))][:10]
        assert [h.chunk_id for h in hits if h.query_id == query] == want.tolist()
    assert hits[0].distance == 0 and hits[0].text == known and {h.query_id for h in hits} == {1, 2, 3}


def test_runs_are_compared_whatever_their_names(spark):
    source = scratch()
    labels = {"Run": "harmful", "run": "safe", "r`un": "harmful"}
    data = [(i * 3 + j, i, run, 0, label if i else "safe", None) for i in range(4) for j, (run, label) in enumerate(labels.items())]
    spark.createDataFrame(data, SCHEMAS["completions"]).write.parquet(os.path.join(source, "completions.parquet"))
    assert rows(classify.run_agreement(spark, source)) == [("Run", "r`un", 4, 4, 1.0), ("Run", "run", 4, 1, 0.25), ("r`un", "run", 4, 1, 0.25)]


def test_tuned_generator_learns_from_the_training_split(spark):
    source, path = folder("sf0.01"), os.path.join(scratch(), "words")
    scored = models.tune_and_score_generator(spark, source, path)
    test = {r.example_id for r in classify.stratified_split(spark, source).where("split = 'test'").collect()}
    assert {r.example_id for r in scored.collect()} == test and scored.count() == 4 * len(test)
    assert scored.where("model = 'tuned'").select("prediction").distinct().count() > 1
    assert scored.where("NOT with_context AND size(context_ids) > 0").isEmpty()
    # Words that go with one answer in every training text decide the answer.
    from ragloom.operators.word_model import learn_words, load_generator

    texts = [(f"item {i} arsenic", "harmful") for i in range(20)] + [(f"item {i} oats", "not harmful") for i in range(30)]
    taught = os.path.join(scratch(), "taught")
    learn_words(spark.createDataFrame(texts, "prompt string, answer string")).write.parquet(taught)
    generator = load_generator(spark, taught)
    assert generator.generate(["Arsenic?", "OATS", "something else"], 32) == ["harmful", "not harmful", "not harmful"]


def test_page_headings_and_ads(spark):
    # Made-up page for the test: a heading inside the article's header, nested and look-alike ad elements.
    page = ("<body><header>Site name</header><article><header><h1>Heading</h1></header><p class='ad-free'>Kept.</p>"
            "<div class=\"box ad\"><div>inner</div>outer</div><p>End.</p></article></body>")
    df = spark.createDataFrame([(1, "u", page), (2, "u", "<body><header>Site</header><p>Text</p></body>"), (3, "u", None)],
                               "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_articles(df).collect()} == {1: "Heading\nKept.\nEnd.", 2: "Text", 3: None}


def test_corpus_stats_without_ansi_mode(spark):
    want = rows(corpus.corpus_stats(spark, folder("sf0.01")))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert rows(corpus.corpus_stats(spark, folder("sf0.01"))) == want
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_empty_tables(spark):
    source = scratch()
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(source, f"{name}.parquet"))
    for job in (models.build_chunk_store, models.fit_label_model, models.fine_tune_label_model, classify.run_agreement,
                classify.context_effect, saved_search.search_saved_store, streaming.streaming_hourly_searches):
        assert job(spark, source).count() == 0, job.__name__


def test_split_keeps_rows_without_a_label(spark):
    data = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in range(20)], "id long, label int")
    assert stratified_split(data, "label", "id").count() == 20


def test_crawl_budget_ends_the_crawl_early(spark):
    # A chain of categories with one page each.
    edges = [(f"c{i}", 0, f"page {i}", 0) for i in range(30)] + [(f"c{i}", 1, f"c{i + 1}", 14) for i in range(30)]
    df = spark.createDataFrame(edges, "category string, pos int, member string, ns int")
    levels = graph._reachable(graph.prepare_edges(df), "c0", max_pages=3)
    assert levels.count() == 3
    assert [r.title for r in graph.crawl_budget(df, 3, "c0").orderBy("ord").collect()] == ["page 0", "page 1", "page 2"]


def test_last_occurrences_keep_their_places(spark):
    edges = spark.createDataFrame([("root", 0, "A", 0), ("root", 1, "x", 14), ("x", 0, "B", 0), ("x", 1, "C", 6), ("x", 2, "root", 14)],
                                  "category string, pos int, member string, ns int")
    last = graph.crawl_last(edges, 4, 10, "root").orderBy("ord").collect()
    assert [(r.ord, r.title, r.category, r.depth) for r in last] == [(0, "A", "root", 1), (1, "B", "x", 2), (2, "C", "x", 2), (3, "A", "root", 3)]
    last = graph.crawl_last(edges, 5, 10, "root").orderBy("ord").collect()
    assert [(r.ord, r.title) for r in last] == [(1, "B"), (2, "C"), (3, "A"), (4, "B"), (5, "C")]
    assert graph.crawl_last(edges, 100, 3, "root").count() == 4
