"""How many articles were fetched per month and language, from saved summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.session import scratch_path
from ragloom.sources.tables import read_table

# Log2 of the titles a summary holds before it begins to estimate; the standard error is then 0.8%.
SUMMARY_SIZE = 14
SUMMARY_SCHEMA = "month string, lang string, titles binary"


def add_fetches(fetches: DataFrame, path: str) -> None:
    """Add one summary of the titles in ``fetches`` per month and language to those at ``path``.

    Only the new fetches are read. Adding a fetch again, or a month in parts, changes no later count.
    """
    utc = F.to_utc_timestamp("fetched_at", F.current_timezone())
    (fetches.groupBy(F.date_format(utc, "yyyy-MM").alias("month"), "lang")
     .agg(F.theta_sketch_agg("title", SUMMARY_SIZE).alias("titles"))
     .write.mode("append").parquet(path))


def coverage(spark: SparkSession, path: str) -> DataFrame:
    """Distinct titles per month and language, per month, per language and in all, from the summaries at ``path``."""
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    titles = F.theta_sketch_estimate(F.theta_union_agg("titles", SUMMARY_SIZE)).alias("titles")
    parts = summaries.cube("month", "lang").agg(titles, F.grouping_id().alias("level")).where("level < 3").drop("level")
    # Kept apart, as an empty table has a total but no groups.
    total = summaries.agg(titles).select(F.lit(None).cast("string").alias("month"), F.lit(None).cast("string").alias("lang"),
                                         F.coalesce("titles", F.lit(0)).alias("titles"))
    return parts.unionByName(total)


def fetch_coverage_rollup(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Summarise all fetched articles at ``path`` (default: a new folder) and report their coverage."""
    path = path or scratch_path(spark, "fetch-summaries")
    add_fetches(read_table(spark, folder, "article_dumps"), path)
    return coverage(spark, path)
