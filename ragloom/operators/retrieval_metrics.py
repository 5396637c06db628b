"""How well ranked hits match the relevant documents, with intervals for the means."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLICATES = 400
# Cumulative Poisson probabilities of 0, 1, 2, ... with mean 1, as far as a double can tell.
_POISSON = [sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) for n in range(18)]


def _gain(length: Column) -> Column:
    """The gain of relevant hits on all places from 1 to ``length``."""
    return F.aggregate(F.sequence(F.lit(1), length), F.lit(0.0), lambda total, place: total + 1 / F.log2(place + 1.0))


def score_hits(hits: DataFrame, relevant: DataFrame, methods: list[str], k: int) -> DataFrame:
    """Recall, reciprocal rank and discounted gain of the first ``k`` hits, for each of the ``methods`` and each item.

    ``hits`` has ``method``, ``item_id``, ``rank`` and ``doc_id``; ``relevant`` has ``item_id``
    and ``doc_id``, each pair once. Only items with a relevant document are scored; one without hits scores 0.
    """
    counts = relevant.groupBy("item_id").agg(F.count("*").alias("relevant"))
    marked = hits.where(F.col("rank") <= k).join(relevant.withColumn("right", F.lit(True)), ["item_id", "doc_id"], "left")
    found = marked.groupBy("method", "item_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "doc_id"))).alias("ranked"), F.count("right").alias("right"),
        F.min(F.when(F.col("right"), F.col("rank"))).alias("first"), F.sum(F.when(F.col("right"), 1 / F.log2(F.col("rank") + 1.0))).alias("gain"))
    scored = counts.withColumn("method", F.explode(F.array(*map(F.lit, methods)))).join(found, ["method", "item_id"], "left")
    most = F.least(F.col("relevant"), F.lit(k)).cast("int")
    return scored.select("method", "item_id", "relevant", F.coalesce("ranked.doc_id", F.array().cast("array<long>")).alias("hits"),
                         (F.coalesce("right", F.lit(0)) / most).alias("recall"), F.coalesce(1 / F.col("first"), F.lit(0.0)).alias("reciprocal_rank"),
                         (F.coalesce("gain", F.lit(0.0)) / _gain(most)).alias("ndcg"))


def mean_intervals(scores: DataFrame, by: list[str], measures: list[str], key: str = "item_id", replicates: int = REPLICATES) -> DataFrame:
    """Mean of each measure with a 95% bootstrap interval: ``by``, ``measure``, ``mean``, ``low``, ``high``.

    In each replicate every item counts as often as a Poisson number hashed
    from it says, so all replicates are summed in one pass and come out the same again.
    """
    at = F.shiftrightunsigned(F.xxhash64(F.col(key), F.col("replicate")), 11) / F.lit(float(2 ** 53))
    times = F.size(F.filter(F.array(*map(F.lit, _POISSON)), lambda step: step <= at))
    long = scores.select(*by, key, F.explode(F.create_map(*[part for name in measures for part in (F.lit(name), F.col(name))])).alias("measure", "value"))
    # Replicate 0 counts every item once.
    drawn = long.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("replicate")).withColumn("times", F.when(F.col("replicate") == 0, 1).otherwise(times))
    means = (drawn.groupBy(*by, "measure", "replicate").agg(F.sum(F.col("value") * F.col("times")).alias("total"), F.sum("times").alias("n"))
             .where("n > 0").withColumn("mean", F.col("total") / F.col("n")))
    others = F.when(F.col("replicate") > 0, F.col("mean"))
    return means.groupBy(*by, "measure").agg(F.max(F.when(F.col("replicate") == 0, F.col("mean"))).alias("mean"),
                                             F.percentile(others, 0.025).alias("low"), F.percentile(others, 0.975).alias("high"))
