"""Jobs over the category graph: members, crawls and reachability reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators import graph
from ragloom.operators.ordinals import dense_ordinal
from ragloom.session import scratch_path
from ragloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Page occurrences a crawl may collect before it stops.
DEFAULT_MAX_PAGES = 500_000
N_SHARDS = 4
# Depth at which a crawl that revisits categories stops following cycles.
REVISIT_DEPTH = 20


def edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_edges").select("category", "pos", "member", "ns")


def category_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed member of every category, as ``category`` or ``page``."""
    return graph.member_kinds(edges(spark, folder))


def category_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Page occurrences under the root in first-in first-out crawl order."""
    return graph.crawl(edges(spark, folder))


def crawl_budget(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The crawl stopped after ``max_pages`` page occurrences."""
    return graph.crawl_budget(edges(spark, folder), max_pages)


def crawl_revisit(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES,
                  max_depth: int = REVISIT_DEPTH) -> DataFrame:
    """The last occurrences of a crawl that expands categories every time it reaches them."""
    return graph.crawl_last(edges(spark, folder), max_pages, max_depth)


def count_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Page occurrences reached from the root and the distinct titles among them."""
    return graph.reachable_page_counts(edges(spark, folder))


def category_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Breadth-first depth of every reachable category and its direct member counts."""
    return graph.category_depths(edges(spark, folder))


def crawl_back_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-category links pointing to a category no deeper than the listing one."""
    return graph.back_edges(edges(spark, folder))


def unreached_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories with listed members that the root cannot reach."""
    return graph.unreached_categories(edges(spark, folder))


def crawl_fetch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled titles against fetched ones: crawled but never fetched, fetched but never crawled."""
    crawled = graph.crawled_titles(edges(spark, folder)).withColumn("in_crawl", F.lit(True))
    fetched = (read_table(spark, folder, "article_dumps").groupBy("title")
               .agg(F.count_distinct("doc_id").alias("n_fetches")))
    return (crawled.join(fetched, "title", "full")
            .select("title", F.coalesce("in_crawl", F.lit(False)).alias("in_crawl"),
                    F.coalesce("n_fetches", F.lit(0)).cast("long").alias("n_fetches")))


def latest_fetch(articles: DataFrame) -> DataFrame:
    """Per exact title, the fetch with the latest ``fetched_at`` (ties: larger doc_id)."""
    best = F.max(F.struct("fetched_at", "doc_id", "text")).alias("best")
    return articles.groupBy("title").agg(best).select("title", "best.doc_id", "best.text", "best.fetched_at")


def crawl_and_shard_pages(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Crawl, keep first occurrences, cut into four shards with fetched text, write per shard.

    Returns the rows read back from the written folder.
    """
    occurrences, n_occurrences = graph.crawl_with_count(edges(spark, folder))
    kept, n = dense_ordinal(graph.first_occurrences(occurrences), ["ord"], "_rank")
    log.info("crawl: %d page occurrences, %d distinct titles", n_occurrences, n)
    size = n // N_SHARDS
    if n < N_SHARDS or size == 0:
        shard = F.lit(0)
    else:
        shard = F.least(F.floor(F.col("_rank") / F.lit(size)), F.lit(N_SHARDS - 1))
    kept = kept.select("title", "ord", shard.cast("int").alias("shard"))
    fetched = latest_fetch(read_table(spark, folder, "article_dumps").select("title", "doc_id", "text", "fetched_at"))
    rows = kept.join(fetched.select("title", "doc_id", "text"), "title", "left")
    path = out_path or scratch_path(spark, "crawl-shards")
    rows.write.mode("overwrite").partitionBy("shard").parquet(path)
    back = spark.read.schema("title string, ord long, doc_id long, text string, shard int").parquet(path)
    return back.select("title", "ord", "shard", "doc_id", "text")
