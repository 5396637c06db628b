"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema means no inference pass over the files and
a clear error when a file does not carry the expected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ragloom.session import table_path

VECTOR = T.ArrayType(T.FloatType(), containsNull=True)

CATEGORY_EDGES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
])

ARTICLE_DUMPS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CHUNK_STORE = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tokens_len", T.IntegerType()),
    T.StructField("embedding", VECTOR),
    T.StructField("model", T.StringType()),
])

SEARCH_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", VECTOR),
    T.StructField("asked_at", T.TimestampType()),
])

INGREDIENT_EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("int_label", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

COMPLETIONS = T.StructType([
    T.StructField("completion_id", T.LongType()),
    T.StructField("example_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("max_new_tokens", T.IntegerType()),
    T.StructField("completion", T.StringType()),
    T.StructField("generated_at", T.TimestampType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

ITEM_ARTICLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("embedding", VECTOR),
])

SCHEMAS: dict[str, T.StructType] = {
    "category_edges": CATEGORY_EDGES,
    "article_dumps": ARTICLE_DUMPS,
    "chunk_store": CHUNK_STORE,
    "search_queries": SEARCH_QUERIES,
    "ingredient_examples": INGREDIENT_EXAMPLES,
    "completions": COMPLETIONS,
    "pages": PAGES,
    "item_articles": ITEM_ARTICLES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
