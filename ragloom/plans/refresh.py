"""Refreshing a saved store from newer fetches.

Per title, the current article is the fetch with the latest ``fetched_at``
(ties: larger doc_id). The plan says for each title whether its stored
chunks stay (``keep``), are added (``insert``), dropped (``delete``) or
swapped for chunks of the current article (``replace``). Applying it
writes a new store: chunks of other doc_ids are dropped and the current
articles of inserted or replaced titles are chunked, embedded and given
ids after the largest existing one, so no chunk_id appears twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.chunking import chunk_keys, flatten_chunks, longer_than
from ragloom.operators.models import HashAttentionEncoder, embed
from ragloom.operators.ordinals import dense_ordinal
from ragloom.session import checkpoint_root, scratch_path
from ragloom.sources import store as store_io
from ragloom.sources.store import distinct_chunks
from ragloom.sources.tables import read_table

log = logging.getLogger(__name__)

MIN_CHARS = 100


def current_fetches(articles: DataFrame) -> DataFrame:
    """Per exact title, the doc_id of the latest fetch: ``title, current_doc_id``."""
    latest = F.max(F.struct("fetched_at", "doc_id"))
    return articles.groupBy("title").agg(latest.alias("l")).select("title", F.col("l.doc_id").alias("current_doc_id"))


def refresh_plan(articles: DataFrame, chunks: DataFrame) -> DataFrame:
    """One row per title in either table: current doc, stored docs, stale chunks and the action."""
    cur = current_fetches(articles)
    stored = distinct_chunks(chunks.select("chunk_id", "doc_id", "title"))
    per_title = (stored.join(cur, "title", "left")
                 .groupBy("title")
                 .agg(F.sort_array(F.collect_set("doc_id")).alias("stored_doc_ids"),
                      F.count_if(~F.col("doc_id").eqNullSafe(F.col("current_doc_id"))).alias("stale_chunks")))
    plan = cur.join(per_title, "title", "full").select(
        "title", "current_doc_id",
        F.coalesce("stored_doc_ids", F.array().cast("array<bigint>")).alias("stored_doc_ids"),
        F.coalesce("stale_chunks", F.lit(0)).cast("long").alias("stale_chunks"))
    action = (F.when(F.col("stored_doc_ids") == F.array(F.col("current_doc_id")), F.lit("keep"))
              .when(F.size("stored_doc_ids") == 0, F.lit("insert"))
              .when(F.col("current_doc_id").isNull(), F.lit("delete"))
              .otherwise(F.lit("replace")))
    return plan.withColumn("action", action)


def apply_refresh(articles: DataFrame, chunks: DataFrame, plan: DataFrame, path: str,
                  encoder: HashAttentionEncoder | None = None) -> DataFrame:
    """Write the refreshed store to ``path`` and return it read back.

    All chunks, kept ones too, get vectors of ``encoder``, which is recorded
    with the store: a search compares its vector with every chunk.
    """
    encoder = encoder or HashAttentionEncoder()
    unchanged = plan.where(F.col("action") == "keep").select("title")
    kept = distinct_chunks(chunks).join(unchanged, "title", "left_semi")
    wanted = plan.where(F.col("action").isin("insert", "replace")).select(F.col("current_doc_id").alias("doc_id"))
    long_enough = longer_than(F.col("text"), MIN_CHARS)
    # New chunks are numbered on narrow keys; each article then needs only the
    # id of its first chunk, joined on the key its copies were merged by.
    keys = chunk_keys(articles.join(wanted, "doc_id", "left_semi").where(long_enough))
    ids, n_new = dense_ordinal(keys, ["doc_id", "chunk_no"], "_n")
    base = chunks.agg(F.max("chunk_id")).first()[0]
    start = (base + 1) if base is not None else 0
    firsts = ids.where(F.col("chunk_no") == F.lit(0)).select("doc_id", (F.col("_n") + F.lit(start)).alias("_first"))
    fresh_articles = articles.dropDuplicates(["doc_id"]).join(wanted, "doc_id", "left_semi").where(long_enough)
    fresh = flatten_chunks(fresh_articles.join(firsts, "doc_id"), ["doc_id", "title", "site", "_first"])
    numbered = fresh.withColumn("chunk_id", F.col("_first") + F.col("chunk_no")).drop("_first")
    texts = ["chunk_id", "doc_id", "chunk_no", "title", "site", "text", F.col("tokens_len").cast("int").alias("tokens_len")]
    merged = embed(kept.select(*texts).unionByName(numbered.select(*texts)), "text", encoder)
    written = store_io.write_embedding_store(merged.withColumn("model", F.lit(encoder.name)), path, encoder.name,
                                             encoder.width, deduplicate=False)
    log.info("store refresh: %d chunks written to %s, %d of them new", written.written, path, n_new)
    return written.rows


def refresh_store_upsert(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Plan a store refresh from the latest fetches, apply it to a new store folder, return the plan."""
    articles = read_table(spark, folder, "article_dumps")
    chunks = read_table(spark, folder, "chunk_store")
    checkpoint_root(spark)
    plan = refresh_plan(articles, chunks).checkpoint()
    apply_refresh(articles, chunks, plan, out_path or scratch_path(spark, "refreshed-store"))
    return plan
