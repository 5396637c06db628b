"""Fetched articles: reading shard files and writing them back per shard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.sources.tables import ARTICLE_DUMPS

log = logging.getLogger(__name__)

ARTICLE_COLUMNS = ["doc_id", "shard", "title", "site", "lang", "text", "fetched_at"]


# JSON lines keep fetch times to the microsecond, as Parquet does.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _format_options(fmt: str) -> dict[str, str]:
    return _JSON_OPTIONS if fmt == "json" else {}


def distinct_articles(articles: DataFrame) -> DataFrame:
    """Rows that share a ``doc_id`` are copies; keep one of each."""
    return articles.dropDuplicates(["doc_id"])


def scan_article_shards(spark: SparkSession, path: str, quarantine_path: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Read article shard files (``fmt`` ``parquet`` or ``json`` lines) with the declared schema.

    Rows whose text is null or empty are set aside with a reason
    (``null_text`` / ``empty_text``) and written to ``quarantine_path`` when
    given; the rest are returned: ``doc_id, shard, title, site, text``.
    White space is kept exactly; a text of spaces only is kept.
    """
    reader = spark.read.schema(ARTICLE_DUMPS).format(fmt).options(**_format_options(fmt))
    rows = distinct_articles(reader.load(path))
    reason = (F.when(F.col("text").isNull(), F.lit("null_text"))
              .when(F.col("text") == F.lit(""), F.lit("empty_text")))
    tagged = rows.withColumn("reason", reason)
    if quarantine_path:
        bad = tagged.where(F.col("reason").isNotNull())
        bad.write.mode("overwrite").parquet(quarantine_path)
        log.info("quarantined article rows written to %s", quarantine_path)
    return tagged.where(F.col("reason").isNull()).select("doc_id", "shard", "title", "site", "text")


def write_article_shards(articles: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace ``path`` with the distinct articles, one sub-folder per shard.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines). Returns the rows read
    back from ``path``.
    """
    spark = articles.sparkSession
    (distinct_articles(articles).select(*ARTICLE_COLUMNS)
     .write.mode("overwrite").format(fmt).options(**_format_options(fmt)).partitionBy("shard").save(path))
    return read_article_shards(spark, path, fmt)


def read_article_shards(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by ``write_article_shards``."""
    reader = spark.read.schema(ARTICLE_DUMPS).option("basePath", path).format(fmt).options(**_format_options(fmt))
    return reader.load(path).select(*ARTICLE_COLUMNS)
