"""How well searches find the documents that quote a text."""

from __future__ import annotations

import logging

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.keyword_index import KeywordIndex, save_index
from ragloom.operators.knn import knn
from ragloom.operators.models import HashAttentionEncoder, embed
from ragloom.operators.retrieval_metrics import mean_intervals, score_hits
from ragloom.session import scratch_path, ship_package, spread_scan
from ragloom.sources.tables import read_table

log = logging.getLogger(__name__)

SEARCH_K = 10
MEASURES = ["recall", "reciprocal_rank", "ndcg"]
# Most characters of quoted texts that one pass over the documents looks for.
PASS_CHARACTERS = 20_000_000


def quoting_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id`` and ``doc_id`` wherever a document contains the whole text of an item, character for character.

    All texts are looked for in one pass over the documents, or in several where
    they are too many for a task's memory. Null and empty texts are quoted by none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = spread_scan(docs.select("doc_id", "text"))
    found = spark.createDataFrame([], "item_id long, doc_id long")
    wanted: dict[str, list[int]] = {}
    size = 0

    def one_pass(texts: dict[str, list[int]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(texts)

        def look(batches):
            automaton = ahocorasick.Automaton()
            for text, ids in shared.value.items():
                automaton.add_word(text, ids)
            automaton.make_automaton()
            for batch in batches:
                pairs = [(item, doc) for doc, text in zip(*[column.to_pylist() for column in batch.columns])
                         for item in {i for _, ids in automaton.iter(text or "") for i in ids}]
                yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)], names=["item_id", "doc_id"])

        return rows.mapInArrow(look, "item_id long, doc_id long")

    for item in items.where("text <> ''").select("item_id", "text").toLocalIterator():
        if size > PASS_CHARACTERS:
            found, wanted, size = found.unionByName(one_pass(wanted)), {}, 0
        wanted.setdefault(item["text"], []).append(item["item_id"])
        size += len(item["text"])
    return (found.unionByName(one_pass(wanted)) if wanted else found).distinct()


def retrieval_quality(spark: SparkSession, folder: str, k: int = SEARCH_K, encoder: HashAttentionEncoder | None = None, path: str | None = None) -> DataFrame:
    """Recall, reciprocal rank and discounted gain of keyword and vector search, for every benchmark text that a document quotes.

    Mean values with their 95% intervals are logged. The word index is saved to ``path``.
    """
    encoder, path = encoder or HashAttentionEncoder(), path or scratch_path(spark, "word-index")
    docs, items = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark").select("item_id", "text")
    relevant = quoting_documents(docs, items).checkpoint()
    asked = items.join(relevant, "item_id", "left_semi").checkpoint()
    save_index(docs, path)
    by_word = KeywordIndex(spark, path).search(asked, k, key="item_id").select("item_id", "rank", F.col("doc").alias("doc_id"))
    vectors = embed(spread_scan(docs.where("text <> ''")), "text", encoder).select("doc_id", "embedding").checkpoint()
    questions = embed(asked, "text", encoder).select("item_id", "embedding").checkpoint()
    by_vector = knn(questions, vectors, k, encoder.width, query_key="item_id", store_key="doc_id").select(
        F.col("query_id").alias("item_id"), "rank", F.col("chunk_id").alias("doc_id"))
    hits = by_word.withColumn("method", F.lit("keyword")).unionByName(by_vector.withColumn("method", F.lit("vector")))
    scores = score_hits(hits, relevant, ["keyword", "vector"], k).checkpoint()
    for row in mean_intervals(scores, ["method"], MEASURES).orderBy("method", "measure").collect():  # one row per method and measure
        log.info("%s search: %s %.3f (%.3f to %.3f)", *row)
    return scores
