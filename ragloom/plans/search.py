"""Search jobs: nearest chunks for logged searches, their texts and contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragloom.functions.prompts import CONTEXT_SEPARATOR, augment_prompt as augment_expr, expand_query
from ragloom.functions.text import collapse_space
from ragloom.functions.vectors import valid_vector
from ragloom.operators.knn import attach_columns, knn_with_count
from ragloom.session import spread_scan
from ragloom.sources.store import STORE_MODEL, STORE_WIDTH, searchable
from ragloom.sources.tables import read_table

SEARCH_K = 10
CONTEXT_K = 4


def store_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows searchable with the store's embedder (copies are merged by the search)."""
    rows = read_table(spark, folder, "chunk_store").select("chunk_id", "model", "embedding")
    return spread_scan(searchable(rows, STORE_MODEL, STORE_WIDTH).select("chunk_id", "embedding"))


def query_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Logged searches with a valid vector."""
    rows = read_table(spark, folder, "search_queries").select("query_id", "embedding")
    return rows.where(valid_vector(F.col("embedding"), STORE_WIDTH))


def nearest(queries: DataFrame, spark: SparkSession, folder: str, k: int) -> tuple[DataFrame, int]:
    """Exact k nearest store chunks per query, and the bound on the number of hit rows."""
    hits, n_queries = knn_with_count(queries, store_vectors(spark, folder), k, STORE_WIDTH)
    return hits, n_queries * k


def with_chunk_columns(hits: DataFrame, bound: int, spark: SparkSession, folder: str,
                       columns: list[str]) -> DataFrame:
    """Attach store columns to hits; copies of a chunk give one row per hit."""
    chunks = read_table(spark, folder, "chunk_store").select("chunk_id", *columns)
    return attach_columns(hits, chunks, bound)


def knn_search(spark: SparkSession, folder: str, k: int = SEARCH_K) -> DataFrame:
    """The k nearest chunks to the first logged search that has a valid vector."""
    queries = query_vectors(spark, folder)
    first = queries.agg(F.min("query_id")).first()[0]
    if first is None:
        return spark.createDataFrame([], "rank int, chunk_id long, distance double")
    hits, _ = nearest(queries.where(F.col("query_id") == F.lit(first)), spark, folder, k)
    return hits.select("rank", "chunk_id", "distance")


def knn_join(spark: SparkSession, folder: str, k: int = CONTEXT_K) -> DataFrame:
    """The four nearest chunks of every logged search with a valid vector."""
    hits, _ = nearest(query_vectors(spark, folder), spark, folder, k)
    return hits


def semantic_search(spark: SparkSession, folder: str, k: int = SEARCH_K) -> DataFrame:
    """Ten nearest chunks of every logged search, with their title and text."""
    hits, bound = nearest(query_vectors(spark, folder), spark, folder, k)
    return with_chunk_columns(hits, bound, spark, folder, ["title", "text"]).select(
        "query_id", "rank", "chunk_id", "distance", "title", "text")


def fetch_neighbors(spark: SparkSession, folder: str, k: int = CONTEXT_K) -> DataFrame:
    """Four nearest chunks per search with article and text, and hits sharing the article."""
    hits, bound = nearest(query_vectors(spark, folder), spark, folder, k)
    rows = with_chunk_columns(hits, bound, spark, folder, ["doc_id", "title", "text"])
    same = Window.partitionBy("query_id", "doc_id")
    return rows.select("query_id", "rank", "chunk_id", "doc_id", "title", "text",
                       F.count("*").over(same).cast("int").alias("same_doc_hits"))


def contexts(hits: DataFrame) -> DataFrame:
    """Per query: hit texts joined nearest first with ``'. '``, and the hit count."""
    ordered = F.sort_array(F.collect_list(F.struct("rank", "text")))
    return hits.groupBy("query_id").agg(ordered.alias("_h")).select(
        "query_id",
        F.array_join(F.transform("_h", lambda h: h["text"]), CONTEXT_SEPARATOR).alias("context"),
        F.size("_h").cast("int").alias("n_hits"))


def concat_context(spark: SparkSession, folder: str, k: int = CONTEXT_K) -> DataFrame:
    """Each search's four nearest chunk texts joined into one context string."""
    hits, bound = nearest(query_vectors(spark, folder), spark, folder, k)
    return contexts(with_chunk_columns(hits, bound, spark, folder, ["text"]))


def hit_title_distribution(spark: SparkSession, folder: str, k: int = SEARCH_K) -> DataFrame:
    """How often each title appears among the ten nearest chunks over all searches."""
    hits, bound = nearest(query_vectors(spark, folder), spark, folder, k)
    rows = with_chunk_columns(hits, bound, spark, folder, ["title"])
    return rows.groupBy("title").agg(F.count("*").alias("hits"), F.count_distinct("query_id").alias("queries"))


def example_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Each example's search: the logged query with exactly its search text and a valid vector.

    When several match, the smallest query_id is used.
    """
    examples = read_table(spark, folder, "ingredient_examples").select("example_id", "item", "prompt")
    logged = (read_table(spark, folder, "search_queries")
              .where(valid_vector(F.col("embedding"), STORE_WIDTH))
              .groupBy("text").agg(F.min("query_id").alias("query_id")))
    return examples.join(logged, expand_query(F.col("item")) == logged["text"], "left").select(
        "example_id", "prompt", "query_id")


def example_contexts(spark: SparkSession, folder: str, k: int = CONTEXT_K) -> DataFrame:
    """Examples with the retrieved context of their search (null when there is none)."""
    examples = example_queries(spark, folder)
    wanted = examples.where(F.col("query_id").isNotNull()).select("query_id")
    queries = query_vectors(spark, folder).join(wanted, "query_id", "left_semi")
    hits, bound = nearest(queries, spark, folder, k)
    ctx = contexts(with_chunk_columns(hits, bound, spark, folder, ["text"]))
    return examples.join(ctx, "query_id", "left").select("example_id", "prompt", "context")


def augment_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored prompt with a context line; the context is empty without a search vector."""
    rows = example_contexts(spark, folder)
    return rows.select("example_id", augment_expr(F.col("prompt"), F.col("context")).alias("prompt_out"))


def rag_prompt_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each example's prompt followed by the texts of the four chunks nearest its search."""
    rows = example_contexts(spark, folder)
    out = F.when(F.col("context").isNull(), F.col("prompt")).otherwise(
        augment_expr(F.col("prompt"), F.col("context")))
    return rows.select("example_id", "context", out.alias("prompt_out"))


def item_hits(items: DataFrame, spark: SparkSession, folder: str, k: int = CONTEXT_K) -> tuple[DataFrame, int]:
    """The chunks nearest the search vector of each item (``example_id`` as ``query_id``), and their bound."""
    return nearest(items.select(F.col("example_id").alias("query_id"), "embedding"), spark, folder, k)


def retrieval_title_match(spark: SparkSession, folder: str) -> DataFrame:
    """How many examples find a chunk of the article about their item among the four nearest."""
    items = read_table(spark, folder, "item_articles").where(F.col("title").isNotNull())
    hits, bound = item_hits(items, spark, folder)
    titles = with_chunk_columns(hits, bound, spark, folder, ["title"]).select(
        F.col("query_id").alias("example_id"), "title")
    matched = items.select("example_id", "title").join(titles, ["example_id", "title"], "left_semi").count()
    return items.agg(F.count("*").alias("scored")).select(
        "scored", F.lit(matched).cast("long").alias("matched"),
        F.when(F.col("scored") > 0, F.lit(float(matched)) / F.col("scored")).alias("match_share"))


def query_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Logged searches grouped by normalised text, with the first arrival of each."""
    rows = read_table(spark, folder, "search_queries").select("query_id", "text", "asked_at")
    norm = rows.select("query_id", "asked_at", collapse_space(F.col("text")).alias("text_norm"))
    first = F.min(F.struct("asked_at", "query_id"))
    return (norm.where(F.col("text_norm").isNotNull() & (F.col("text_norm") != F.lit("")))
            .groupBy("text_norm").agg(F.count("*").alias("n_queries"), first.alias("f"))
            .select("text_norm", "n_queries", F.col("f.query_id").alias("first_query_id"),
                    F.col("f.asked_at").alias("first_asked_at")))
