"""Searches and the article versions of their time: past answers, and who searched while a version was current."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.vectors import valid_vector
from ragloom.operators.cells import vectors_of
from ragloom.operators.knn import HITS_SCHEMA, Nearest, attach_columns, group_arrays, search_in_groups
from ragloom.operators.intervals import overlapping, spells
from ragloom.operators.versions import current_periods
from ragloom.plans.search import nearest, query_vectors, with_chunk_columns
from ragloom.session import checkpoint_root, ship_package
from ragloom.sources.store import STORE_MODEL, STORE_WIDTH, searchable
from ragloom.sources.tables import read_table

SEARCH_K = 10
# Longest pause within one spell of searches.
SPELL_GAP_DAYS = 7
_DAY = 24 * 3600 * 1_000_000
_ROWS_AT_ONCE = 1024
_FOR_EVER = np.iinfo(np.int64).max


def article_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched version of an article (``doc_id``, ``title``, ``fetched_at``) and ``until`` when it was current."""
    fetched = read_table(spark, folder, "article_dumps").select("doc_id", "title", "fetched_at").dropDuplicates(["doc_id"])
    return current_periods(fetched, "title", "fetched_at", "doc_id")


def knn_as_of(queries: DataFrame, store: DataFrame, k: int, width: int) -> tuple[DataFrame, int]:
    """Exact ``k`` nearest store rows per query among those valid when it was asked, and the number of queries.

    ``queries`` has ``query_id``, ``embedding`` and ``asked_at``; ``store`` has
    ``chunk_id``, ``embedding``, ``since`` and ``until`` (null: for ever), as
    timestamps. Store rows are compared where they lie, as in the plain search.
    """
    ship_package(queries.sparkSession)
    rows = store.where(valid_vector(F.col("embedding"), width)).select(
        "chunk_id", "embedding", F.unix_micros("since").alias("since"), F.coalesce(F.unix_micros("until"), F.lit(int(_FOR_EVER))).alias("until"))

    def hits_of(group: pa.Table) -> tuple[DataFrame, Broadcast]:
        asked = group.column("asked_at").to_numpy()
        shared = store.sparkSession.sparkContext.broadcast((*group_arrays(group, width), asked))

        def scan(batches):
            ids, vectors, moments = shared.value
            nearest = Nearest(vectors, k)
            for batch in batches:
                chunks, since, until = (batch.column(name).to_numpy() for name in ("chunk_id", "since", "until"))
                stored = vectors_of(batch.column("embedding"), width)
                for start in range(0, len(chunks), _ROWS_AT_ONCE):
                    # Copies of a row would take the place of others among the candidates.
                    first = np.unique(chunks[start:start + _ROWS_AT_ONCE], return_index=True)[1] + start
                    nearest.add(stored[first], chunks[first],
                                lambda q, x: (since[first[x]] <= moments[q]) & (moments[q] < until[first[x]]))
            best = nearest.rows()
            yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "chunk_id", "distance"])

        return rows.mapInArrow(scan, HITS_SCHEMA), shared

    asked = queries.select("query_id", "embedding", F.unix_micros("asked_at").alias("asked_at"))
    return search_in_groups(asked, k, width, hits_of)


def search_as_of(spark: SparkSession, folder: str, k: int = SEARCH_K) -> DataFrame:
    """The ``k`` nearest chunks of every logged search among the article versions current when it was asked.

    A version without stored chunks gives none, even if an older one has. Later
    fetches do not change an answer.
    """
    versions = article_versions(spark, folder)
    rows = searchable(read_table(spark, folder, "chunk_store").select("chunk_id", "doc_id", "model", "embedding"), STORE_MODEL, STORE_WIDTH)
    chunks = (rows.select("chunk_id", "doc_id", "embedding")
              .join(versions.select("doc_id", "title", F.col("fetched_at").alias("since"), "until"), "doc_id").checkpoint())
    hits, n_queries = knn_as_of(read_table(spark, folder, "search_queries"), chunks, k, STORE_WIDTH)
    found = attach_columns(hits, chunks.select("chunk_id", "title", "doc_id", F.col("since").alias("fetched_at")), n_queries * k)
    return found.select("query_id", "rank", "chunk_id", "distance", "title", "doc_id", "fetched_at")


def version_demand(spark: SparkSession, folder: str, gap_days: int = SPELL_GAP_DAYS) -> DataFrame:
    """Article versions and the spells of searches for their subject that they were current in.

    A search's subject is the title of its nearest chunk; searches of one subject
    with at most ``gap_days`` between them form a spell. A faulty version
    reached the searches counted here.
    """
    checkpoint_root(spark)
    hits, bound = nearest(query_vectors(spark, folder), spark, folder, 1)
    asked = read_table(spark, folder, "search_queries").select("query_id", F.unix_micros("asked_at").alias("at"))
    searches = with_chunk_columns(hits, bound, spark, folder, ["title"]).join(asked, "query_id").select("title", "at").checkpoint()
    demand = spells(searches, "title", "at", gap_days * _DAY).checkpoint()

    # A version that was never replaced lasts as long as there are searches.
    last = searches.agg(F.max("at")).first()[0] or 0
    versions = article_versions(spark, folder).select(
        "doc_id", "title", F.unix_micros("fetched_at").alias("since"),
        F.coalesce(F.unix_micros("until") - 1, F.lit(last)).alias("last"))
    met = overlapping(versions, demand, "title", ("since", "last"), ("start", "end")).select(
        "left.doc_id", "left.title", F.col("right.start").alias("spell_start"), F.col("right.end").alias("spell_end"),
        F.greatest("left.since", "right.start").alias("first"), F.least("left.last", "right.end").alias("last"),
        # A version replaced within the spell lasts up to the moment of its replacement.
        (F.least(F.col("left.last") + 1, F.col("right.end")) - F.greatest("left.since", "right.start")).alias("shared")).checkpoint()
    counts = (overlapping(searches, met, "title", ("at", "at"), ("first", "last"))
              .groupBy("right.doc_id", "right.spell_start").agg(F.count("*").alias("searches")))
    return met.join(counts, ["doc_id", "spell_start"], "left").select(
        "doc_id", "title", F.timestamp_micros("spell_start").alias("spell_start"), F.timestamp_micros("spell_end").alias("spell_end"),
        F.coalesce("searches", F.lit(0)).alias("searches"), (F.col("shared") / 1e6).alias("shared_seconds"))
