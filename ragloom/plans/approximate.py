"""Approximate search: a saved cluster index that compares each search with a small part of the store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ragloom.operators.cluster_index import ClusterIndex, save_index
from ragloom.plans.search import SEARCH_K, query_vectors, with_chunk_columns
from ragloom.session import scratch_path
from ragloom.sources.store import STORE_MODEL, STORE_WIDTH, distinct_chunks, searchable
from ragloom.sources.tables import read_table

log = logging.getLogger(__name__)


def searchable_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """``chunk_id`` and ``embedding`` of every searchable chunk, copies once."""
    rows = read_table(spark, folder, "chunk_store").select("chunk_id", "model", "embedding")
    return distinct_chunks(searchable(rows, STORE_MODEL, STORE_WIDTH)).select("chunk_id", "embedding")


def approximate_search(spark: SparkSession, folder: str, k: int = SEARCH_K, path: str | None = None) -> DataFrame:
    """The ``k`` nearest chunks of every logged search, from an index saved to ``path`` and opened again.

    How many lists a search compares follows from a trial on some of the
    searches; its recall, and the share of the store compared, are logged.
    """
    path = path or scratch_path(spark, "cluster-index")
    save_index(searchable_chunks(spark, folder).checkpoint(), path, STORE_WIDTH)
    index, queries = ClusterIndex(spark, path), query_vectors(spark, folder)
    trial = index.try_out(queries, k, STORE_WIDTH)
    log.info("%d lists per search find %.3f of the true neighbours and compare %.3f of the store", trial.probes, trial.recall, trial.compared)
    hits, n_queries = index.search(queries, k, STORE_WIDTH, trial.probes)
    return with_chunk_columns(hits, n_queries * k, spark, folder, ["title"]).select("query_id", "rank", "chunk_id", "distance", "title")
