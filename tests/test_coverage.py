"""Saved summaries of fetched titles: added in parts, against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ragloom.plans import coverage
from ragloom.session import scratch_path
from ragloom.sources.tables import read_table
from tests.conftest import folder


def _rows(frame) -> dict:
    rows = frame.collect()
    found = {(r["month"], r["lang"]): r["titles"] for r in rows}
    assert len(found) == len(rows)
    return found


def _exact(fetches) -> dict:
    seen = fetches.withColumn("month", F.date_format("fetched_at", "yyyy-MM"))
    return _rows(seen.cube("month", "lang").agg(F.count_distinct("title").alias("titles")))


def test_given_tables(spark):
    for name in ("sf0.01", "odd"):
        if os.path.isdir(folder(name)):
            assert _rows(coverage.fetch_coverage_rollup(spark, folder(name))) == _exact(read_table(spark, folder(name), "article_dumps"))


def test_months_added_in_any_order(spark):
    """Enough titles that summaries estimate; 90,000 fetches in three months."""
    fetches = spark.range(90_000, numPartitions=6).select(
        F.concat(F.lit("t"), F.pmod(F.col("id") * 7, F.lit(61_001)).cast("string")).alias("title"),
        F.when(F.col("id") % 5 == 0, "de").otherwise("en").alias("lang"),
        F.timestamp_seconds(F.lit(1_704_100_000) + F.col("id") % 3 * 31 * 86_400).alias("fetched_at"))
    whole, parts = scratch_path(spark, "whole"), scratch_path(spark, "parts")
    coverage.add_fetches(fetches, whole)
    for month in (3, 1, 2, 1):
        coverage.add_fetches(fetches.where(F.month("fetched_at") == month).repartition(3), parts)
    got = _rows(coverage.coverage(spark, whole))
    assert got == _rows(coverage.coverage(spark, parts))
    exact = _exact(fetches)
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - exact[key]) <= 0.05 * exact[key] for key in exact)


def test_no_fetches(spark):
    path = scratch_path(spark, "none")
    coverage.add_fetches(read_table(spark, folder("sf0.001"), "article_dumps").limit(0), path)
    assert _rows(coverage.coverage(spark, path)) == {(None, None): 0}
