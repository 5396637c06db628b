"""Keyword search: the documents that match the words of a text best."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.keyword_index import KeywordIndex, save_index
from ragloom.session import scratch_path
from ragloom.sources.tables import read_table

SEARCH_K = 10


def keyword_search(spark: SparkSession, folder: str, k: int = SEARCH_K, path: str | None = None) -> DataFrame:
    """The ``k`` documents that match the words of each benchmark text best, from a word index saved to ``path``.

    ``KeywordIndex(spark, path)`` opens the index again for later searches.
    """
    path = path or scratch_path(spark, "word-index")
    save_index(read_table(spark, folder, "documents"), path)
    hits = KeywordIndex(spark, path).search(read_table(spark, folder, "benchmark"), k, key="item_id")
    return hits.select("item_id", "rank", F.col("doc").alias("doc_id"), "score")
