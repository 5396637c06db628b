"""Saving a chunk store with its vector index, and answering any text from it.

A saved store is a folder with the chunks (``chunks``) and their vectors in
blocks of ascending chunk id (``index``). Both were made by one embedder, whose
name and width are recorded with them. Opening the store with another embedder
is refused, as its vectors could not be compared. A search embeds only the
searched texts and reads the index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.knn import attach_columns, knn_with_count
from ragloom.operators.models import HashAttentionEncoder, embed
from ragloom.plans.store import write_vector_index
from ragloom.session import scratch_path, spread_scan
from ragloom.sources import store as store_io
from ragloom.sources.store import distinct_chunks
from ragloom.sources.tables import read_table

SEARCH_K = 10


@dataclass
class SavedStore:
    """An opened store: its chunks, its vector index and the embedder both were made with."""

    chunks: DataFrame
    index: DataFrame
    encoder: HashAttentionEncoder

    def search(self, texts: DataFrame, k: int = SEARCH_K, columns: tuple[str, ...] = ("title", "text")) -> DataFrame:
        """The ``k`` nearest chunks of every text (``query_id``, ``text``), with ``columns`` of the chunks.

        Null and empty texts have no hits.
        """
        asked = spread_scan(texts.where(F.col("text") != "").select("query_id", "text"))
        # Written down once: the search reads the vectors more than once.
        queries = embed(asked, "text", self.encoder).select("query_id", "embedding").checkpoint()
        hits, n_queries = knn_with_count(queries, self.index, k, self.encoder.width)
        return attach_columns(hits, self.chunks.select("chunk_id", *columns), n_queries * k).select(
            "query_id", "rank", "chunk_id", "distance", *columns)


def save_store(chunks: DataFrame, path: str, encoder: HashAttentionEncoder | None = None) -> None:
    """Embed the text of every chunk (copies once) and write store and index to ``path``."""
    encoder = encoder or HashAttentionEncoder()
    rows = spread_scan(distinct_chunks(chunks).drop("embedding", "model"))
    vectors = embed(rows, "text", encoder).withColumn("model", F.lit(encoder.name))
    store = store_io.write_embedding_store(vectors, f"{path}/chunks", encoder.name, encoder.width, deduplicate=False)
    write_vector_index(store.rows.select("chunk_id", "embedding"), f"{path}/index")


def open_store(spark: SparkSession, path: str, encoder: HashAttentionEncoder | None = None) -> SavedStore:
    """Open a store saved by ``save_store``; raises ValueError when another embedder made it."""
    encoder = encoder or HashAttentionEncoder()
    made_with = store_io.store_embedder(spark, f"{path}/chunks")
    if made_with != (encoder.name, encoder.width):
        raise ValueError(f"the store was made with {made_with}, not with {(encoder.name, encoder.width)}")
    return SavedStore(store_io.read_store(spark, f"{path}/chunks"), spark.read.parquet(f"{path}/index"), encoder)


def search_saved_store(spark: SparkSession, folder: str, path: str | None = None,
                       encoder: HashAttentionEncoder | None = None) -> DataFrame:
    """Save the stored chunks with new vectors, reopen the store and answer all logged search texts."""
    path = path or scratch_path(spark, "saved-store")
    save_store(read_table(spark, folder, "chunk_store"), path, encoder)
    return open_store(spark, path, encoder).search(read_table(spark, folder, "search_queries"))
