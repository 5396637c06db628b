"""An approximate nearest-neighbour index: vectors in lists around cluster centres.

Centres are fitted by k-means on a bounded sample of the vectors. Every vector,
sampled or not, goes to the list of its nearest centre. A search compares a
query only with the lists whose centres are nearest to it, so it may miss a
neighbour that lies in another list, but every distance it reports is exact.

Saved rows are sorted by list, so the lists a search does not need are skipped
in the files. A list is never gathered in one task: rows are range-partitioned
by list and id, and each task keeps its own best hits per query. Vectors with
NaN or infinity have no nearest centre; they form a list of their own that
every search compares.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.vectors import valid_vector
from ragloom.operators.cells import ODD_LIST, assign_lists, centres_of, finite_vector, vectors_of
from ragloom.operators.knn import HITS_SCHEMA, block_candidates, group_arrays, knn, search_in_groups, top_k_rows
from ragloom.session import ship_package

log = logging.getLogger(__name__)

# The sample that centres are fitted on: rows per centre, and centres at most.
SAMPLE_PER_CENTRE = 64
MOST_CENTRES = 4096
# Queries whose exact neighbours are computed to choose how many lists a search compares.
TRIAL_QUERIES = 200
# Share of true neighbours that the trial must find.
TARGET_RECALL = 0.97
# Lists named one by one in the filter on the saved rows; more are read without a filter.
FILTERED_LISTS = 1000

_ROWS_AT_ONCE = 4096


def fit_centres(vectors: DataFrame, centres: int, seed: int = 11, key: str = "chunk_id") -> np.ndarray:
    """At most ``centres`` cluster centres of ``embedding``, from a sample chosen by a hash of ``key``.

    The sample has ``SAMPLE_PER_CENTRE`` rows per centre at most, so the same
    vectors give the same centres again and the cost does not grow with the table.
    """
    sample = (vectors.where(finite_vector(F.col("embedding")))
              .orderBy(F.xxhash64(F.lit(seed), F.col(key)), key).limit(centres * SAMPLE_PER_CENTRE).select("embedding").toArrow())
    if not sample.num_rows:
        return np.zeros((0, 0))
    # The sample is sent once; fitting on the executors would send tables of all pairs of centres in every step.
    column = sample.column("embedding").combine_chunks()
    return centres_of(vectors_of(column, len(column[0])), centres, steps=10, seed=seed)


def save_index(vectors: DataFrame, path: str, width: int, centres: int | None = None) -> None:
    """Write an index of ``chunk_id`` and ``embedding`` (valid vectors, each id once) to ``path``.

    By default there are about as many centres as a list has rows, up to
    ``MOST_CENTRES``. An index already at ``path`` is replaced.
    """
    spark = vectors.sparkSession
    if centres is None:
        centres = min(MOST_CENTRES, max(1, round(vectors.count() ** 0.5)))
    fitted = fit_centres(vectors, centres)
    (assign_lists(vectors.withColumn("embedding", F.col("embedding").cast("array<float>")), fitted, width).repartitionByRange("list", "chunk_id").sortWithinPartitions("list", "chunk_id")
     .write.mode("overwrite").parquet(f"{path}/rows"))
    sizes = {row["list"]: row["count"] for row in spark.read.parquet(f"{path}/rows").groupBy("list").count().collect()}
    table = [(i, fitted[i].tolist() if i >= 0 else None, sizes.get(i, 0)) for i in range(ODD_LIST, len(fitted))]
    spark.createDataFrame(table, "list int, centre array<double>, n_rows long").coalesce(1).write.mode("overwrite").parquet(f"{path}/centres")


@dataclass
class Trial:
    """How a search with ``probes`` lists per query did on some queries: share of true neighbours found, and of the index compared."""

    probes: int
    recall: float
    compared: float


class ClusterIndex:
    """An opened index: its rows stay in the files, its centres (at most ``MOST_CENTRES``) are held."""

    def __init__(self, spark: SparkSession, path: str):
        table = spark.read.parquet(f"{path}/centres").orderBy("list").collect()
        self.rows = spark.read.parquet(f"{path}/rows")
        self.centres = np.array([row["centre"] for row in table if row["centre"] is not None])
        self.sizes = np.array([row["n_rows"] for row in table if row["centre"] is not None], np.int64)
        self.odd_rows = sum(row["n_rows"] for row in table if row["centre"] is None)

    def order(self, queries: np.ndarray) -> np.ndarray:
        """For each query all lists, nearest centre first."""
        if not len(self.centres):
            return np.zeros((len(queries), 0), np.int64)
        with np.errstate(invalid="ignore"):
            return np.argsort((self.centres ** 2).sum(axis=1) - 2 * queries @ self.centres.T, axis=1, kind="stable")

    def compared_share(self, queries: np.ndarray, probes: int) -> float:
        """Mean share of the indexed vectors that a search compares with a query."""
        total = self.sizes.sum() + self.odd_rows
        return float((self.sizes[self.order(queries)[:, :probes]].sum(axis=1) + self.odd_rows).mean() / total) if total and len(queries) else 0.0

    def try_out(self, queries: DataFrame, k: int, width: int, target: float = TARGET_RECALL, trials: int = TRIAL_QUERIES) -> Trial:
        """The fewest lists per query that find ``target`` of the true neighbours of some ``queries``.

        At most ``trials`` queries, chosen by a hash of their id, are answered exactly for this.
        """
        some = (queries.where(valid_vector(F.col("embedding"), width) & finite_vector(F.col("embedding")))
                .orderBy(F.xxhash64("query_id"), "query_id").limit(trials).select("query_id", "embedding").checkpoint())
        asked = {row["query_id"]: row["embedding"] for row in some.collect()}
        hits = knn(some, self.rows, k, width).join(self.rows.select("chunk_id", "list"), "chunk_id").select("query_id", "list").collect()
        if not hits or not len(self.centres):
            return Trial(1, 1.0, 1.0)
        at = {query: place for place, query in enumerate(asked)}
        vectors = np.array(list(asked.values()), np.float64)
        places = np.argsort(self.order(vectors), axis=1)
        needed = np.sort([places[at[hit["query_id"]], hit["list"]] + 1 if hit["list"] != ODD_LIST else 1 for hit in hits])
        probes = int(needed[min(len(needed) - 1, int(np.ceil(target * len(needed))) - 1)])
        return Trial(probes, float((needed <= probes).mean()), self.compared_share(vectors, probes))

    def search(self, queries: DataFrame, k: int, width: int, probes: int) -> tuple[DataFrame, int]:
        """``query_id, rank, chunk_id, distance`` of the ``k`` nearest vectors in ``probes`` lists, and the number of queries.

        Where these lists hold fewer than ``k`` vectors, more are compared. Queries
        without a valid vector have no hits.
        """
        return search_in_groups(queries, k, width, lambda group: self._hits(*group_arrays(group, width), k, width, probes))

    def _hits(self, query_ids: np.ndarray, queries: np.ndarray, k: int, width: int, probes: int) -> tuple[DataFrame, Broadcast]:
        spark = self.rows.sparkSession
        ship_package(spark)
        order = self.order(queries)
        held = np.cumsum(self.sizes[order], axis=1)
        wanted = (np.arange(order.shape[1]) < probes) | (held - self.sizes[order] < k)
        wanted |= ~np.isfinite(queries).all(axis=1)[:, None]
        at, place = np.nonzero(wanted)
        lists = order[at, place]
        by_list = np.argsort(lists, kind="stable")
        asking = dict(zip(*_groups(lists[by_list], at[by_list]))) | {ODD_LIST: np.arange(len(queries))}
        rows = self.rows.where(F.col("list").isin(list(map(int, asking)))) if len(asking) <= FILTERED_LISTS else self.rows
        shared = spark.sparkContext.broadcast((query_ids, queries, asking))

        def scan(batches):
            ids, vectors, asked = shared.value
            norms = np.einsum("ij,ij->i", vectors, vectors)
            best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
            for batch in batches:
                chunks = batch.column(0).to_numpy()
                stored = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                found = [best]
                for number, members in zip(*_groups(batch.column(2).to_numpy(), np.arange(len(chunks)))):
                    who = asked.get(number)
                    for start in range(0, len(members) if who is not None else 0, _ROWS_AT_ONCE):
                        part = members[start:start + _ROWS_AT_ONCE]
                        near, chunk, distance = block_candidates(vectors[who], norms[who], stored[part], chunks[part], k)
                        found.append((who[near], chunk, distance))
                best = top_k_rows(*[np.concatenate(columns) for columns in zip(*found)], k)
            yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "chunk_id", "distance"])

        return rows.select("chunk_id", "embedding", "list").mapInArrow(scan, HITS_SCHEMA), shared


def _groups(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The neighbouring equal ``keys`` and the ``values`` beside them."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[starts].tolist(), np.split(values, starts[1:]) if len(keys) else []
