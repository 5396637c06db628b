"""Jobs over fetched articles: filtering, chunking, URLs, ordering and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragloom.functions.text import article_url as url_expr
from ragloom.operators.chunking import chunk_text as chunk_articles
from ragloom.operators.chunking import flatten_chunks as flatten_articles
from ragloom.operators.chunking import chunk_spans, longer_than
from ragloom.operators import split, subword
from ragloom.operators.html import extract_articles as extract_pages
from ragloom.session import scratch_path, spread_scan, table_path
from ragloom.sources.articles import distinct_articles, scan_article_shards as scan_shards
from ragloom.sources.articles import write_article_shards as write_shards
from ragloom.sources.tables import read_table

MIN_CHARS = 100
HEAD_ROWS = 1000
N_SHARDS = 4


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_dumps")


def filter_min_length(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose text has more than 100 code points, with that count."""
    rows = articles(spark, folder).where(longer_than(F.col("text"), MIN_CHARS))
    # Filter and measure per row; only the narrow result is deduplicated.
    return rows.select("doc_id", "title", F.length("text").cast("int").alias("n_chars")).dropDuplicates(["doc_id"])


def chunk_text(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk boundaries of every article: end offsets and token counts per chunk."""
    rows = spread_scan(articles(spark, folder).select("doc_id", "text"))
    chunked = chunk_articles(rows).select("doc_id", F.col("n_chunks").cast("int").alias("n_chunks"), "ends", "tokens")
    # Copies chunk identically, so deduplicating the small result is enough.
    return chunked.dropDuplicates(["doc_id"])


def chunk_text_subword(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Chunk boundaries of every article with tokens counted by a subword vocabulary.

    The cut rule is that of ``chunk_text``; the counts are those of the
    tokenizer file (by default the installed word-level BPE vocabulary),
    plus the two markers a model adds around each text, as a model's own
    tokenizer counts them.
    """
    path = tokenizer_path or subword.default_tokenizer_path()
    rows = spread_scan(articles(spark, folder).select("doc_id", "text"))
    chunked = subword.chunk_text_subword(rows, path).select(
        "doc_id", F.col("n_chunks").cast("int").alias("n_chunks"), "ends", "tokens")
    # Copies chunk identically, so deduplicating the small result is enough.
    return chunked.dropDuplicates(["doc_id"])


def flatten_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per chunk of every article longer than 100 characters."""
    rows = distinct_articles(articles(spark, folder).select("doc_id", "title", "site", "text"))
    rows = rows.where(longer_than(F.col("text"), MIN_CHARS))
    return flatten_articles(rows, ["doc_id", "title", "site"]).select(
        "doc_id", "chunk_no", "title", "site", "text", "tokens_len")


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after each build stage (articles, filtered, chunks) and mean chunk tokens.

    One pass: each distinct article is chunked once and all counts are
    aggregated together.
    """
    rows = spread_scan(articles(spark, folder).select("doc_id", "text"))
    keep = longer_than(F.col("text"), MIN_CHARS)
    tokens = F.when(keep, chunk_spans(F.col("text"))["tokens"])
    # Chunk every row, then merge copies on the narrow per-article result.
    per_article = rows.select("doc_id", keep.alias("keep"), tokens.alias("tokens")).dropDuplicates(["doc_id"])
    stats = per_article.agg(
        F.count("*").alias("articles"),
        F.count_if(F.col("keep")).alias("filtered"),
        F.sum(F.when(F.col("tokens").isNotNull(), F.size("tokens"))).alias("chunks"),
        F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, t: a + t)).alias("tokens"))
    stage = F.array(
        F.struct(F.lit("articles").alias("stage"), F.col("articles").cast("long").alias("n_rows"),
                 F.lit(None).cast("double").alias("mean_tokens")),
        F.struct(F.lit("filtered").alias("stage"), F.col("filtered").cast("long").alias("n_rows"),
                 F.lit(None).cast("double").alias("mean_tokens")),
        F.struct(F.lit("chunks").alias("stage"), F.coalesce(F.col("chunks"), F.lit(0)).cast("long").alias("n_rows"),
                 (F.col("tokens") / F.col("chunks")).cast("double").alias("mean_tokens")))
    return stats.select(F.explode(stage).alias("s")).select("s.*")


def article_url(spark: SparkSession, folder: str) -> DataFrame:
    """Each article's URL rebuilt from language and title, and whether it equals the stored one."""
    rows = articles(spark, folder).select("doc_id", "lang", "title", "site").dropDuplicates(["doc_id"])
    url = url_expr(F.col("lang"), F.col("title"))
    return rows.select("doc_id", url.alias("url"), (url == F.col("site")).alias("matches"))


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact title: the first fetch (smallest doc_id) and the number of fetches."""
    return (articles(spark, folder).groupBy("title")
            .agg(F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias("n_fetches")))


def head_articles(spark: SparkSession, folder: str, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` articles by doc_id, before any filter, numbered from 0."""
    rows = articles(spark, folder)
    cutoff = rows.select("doc_id").distinct().orderBy("doc_id").limit(n).agg(F.max("doc_id")).first()[0]
    if cutoff is None:
        return spark.createDataFrame([], "doc_id long, pos int, title string, text string")
    head = rows.where(F.col("doc_id") <= F.lit(cutoff)).select("doc_id", "title", "text").dropDuplicates(["doc_id"])
    # At most n rows remain, so one ordered window over them is cheap.
    return head.select("doc_id", (F.row_number().over(Window.orderBy("doc_id")) - 1).cast("int").alias("pos"),
                       "title", "text")


def shard_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Articles in doc_id order cut into four equal runs; the remainder joins the last."""
    return split.shard_equal(articles(spark, folder).select("doc_id"), "doc_id", N_SHARDS)


def shard_contiguous(spark: SparkSession, folder: str) -> DataFrame:
    """Articles in doc_id order cut into four runs differing by at most one row."""
    return split.shard_contiguous(articles(spark, folder).select("doc_id"), "doc_id", N_SHARDS)


def take_per_shard(spark: SparkSession, folder: str) -> DataFrame:
    """The first floor(n/4) articles of every stored shard, by doc_id."""
    rows = articles(spark, folder).select("doc_id", "shard").dropDuplicates(["doc_id"])
    size = rows.count() // N_SHARDS
    return split.take_per_shard(rows, size).select("doc_id", "shard", "pos")


def scan_article_shards(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Fetched articles with usable text; null and empty texts go to quarantine."""
    return scan_shards(spark, table_path(folder, "article_dumps"),
                       quarantine_path or scratch_path(spark, "article-quarantine"))


def write_article_shards(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the articles one sub-folder per shard and read them back."""
    return write_shards(articles(spark, folder), out_path or scratch_path(spark, "article-shards"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored web pages turned into title, URL and plain text."""
    return extract_pages(spread_scan(read_table(spark, folder, "pages")))
