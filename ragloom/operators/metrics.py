"""Scoring predicted labels against the truth.

All metrics come from one small table of (group, truth, prediction, n)
pair counts, so the labelled rows are read once however many metrics are
reported. F1 counts every row: a row whose prediction is ``unknown`` is a
miss for its true label. The confusion matrix keeps only rows whose truth
and prediction are both scored labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.labels import SCORED_LABELS, parse_label, truth_label


def labelled_completions(completions: DataFrame, examples: DataFrame) -> DataFrame:
    """Completions (copies once) with ``truth`` from their example and parsed ``prediction``."""
    truth = examples.select("example_id", truth_label(F.col("class")).alias("truth"))
    # Copies label identically, so only the narrow labelled rows are deduplicated.
    labelled = completions.select(
        "completion_id", "example_id", "run_id",
        parse_label(F.col("completion"), F.col("max_new_tokens")).alias("prediction"))
    return (labelled.dropDuplicates(["completion_id"])
            .join(truth, "example_id", "left")
            .select("completion_id", "example_id", "run_id",
                    F.coalesce(F.col("truth"), F.lit("unknown")).alias("truth"), "prediction"))


def pair_counts(labelled: DataFrame, group: str = "run_id") -> DataFrame:
    """Rows per (group, truth, prediction)."""
    return labelled.groupBy(group, "truth", "prediction").agg(F.count("*").alias("n"))


def accuracy(pairs: DataFrame, group: str = "run_id") -> DataFrame:
    """``n``, ``correct`` and ``accuracy`` per group over every row."""
    return (pairs.groupBy(group).agg(
        F.sum("n").cast("long").alias("n"),
        F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n")).otherwise(0)).cast("long").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("n")))


def per_label_f1(pairs: DataFrame, group: str = "run_id", labels: list[str] | None = None) -> DataFrame:
    """Support, predictions, hits and F1 per group and scored label, zeros included."""
    labels = labels or SCORED_LABELS
    sums = []
    for i, label in enumerate(labels):
        is_truth = F.col("truth") == F.lit(label)
        is_pred = F.col("prediction") == F.lit(label)
        sums += [F.sum(F.when(is_truth, F.col("n")).otherwise(0)).alias(f"s{i}"),
                 F.sum(F.when(is_pred, F.col("n")).otherwise(0)).alias(f"p{i}"),
                 F.sum(F.when(is_truth & is_pred, F.col("n")).otherwise(0)).alias(f"t{i}")]
    wide = pairs.groupBy(group).agg(*sums)
    rows = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(i).alias("label_order"),
                              F.col(f"s{i}").cast("long").alias("support"),
                              F.col(f"p{i}").cast("long").alias("predicted"),
                              F.col(f"t{i}").cast("long").alias("tp")) for i, label in enumerate(labels)])
    long = wide.select(group, F.explode(rows).alias("r")).select(group, "r.*")
    denom = F.col("support") + F.col("predicted")
    return long.withColumn("f1", F.when(denom == 0, F.lit(0.0)).otherwise(2.0 * F.col("tp") / denom))


def weighted_f1(f1: DataFrame, group: str = "run_id") -> DataFrame:
    """Support-weighted mean of per-label F1; 0 when no scored label has support."""
    return (f1.groupBy(group).agg(F.sum(F.col("f1") * F.col("support")).alias("_num"),
                                  F.sum("support").alias("_den"))
            .select(group, F.when(F.col("_den") == 0, F.lit(0.0))
                    .otherwise(F.col("_num") / F.col("_den")).alias("weighted_f1")))


def confusion_matrix(pairs: DataFrame, group: str = "run_id", labels: list[str] | None = None) -> DataFrame:
    """Truth-by-prediction counts over the scored labels per group, zero cells included."""
    labels = labels or SCORED_LABELS
    cells = F.array(*[F.struct(F.lit(t).alias("truth"), F.lit(p).alias("prediction"))
                      for t in labels for p in labels])
    grid = pairs.select(group).distinct().select(group, F.explode(cells).alias("c")).select(group, "c.*")
    scored = (pairs.where(F.col("truth").isin(*labels) & F.col("prediction").isin(*labels))
              .groupBy(group, "truth", "prediction").agg(F.sum("n").alias("n")))
    return (grid.join(scored, [group, "truth", "prediction"], "left")
            .select(group, "truth", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def evaluation(pairs: DataFrame, group: str = "run_id", labels: list[str] | None = None) -> DataFrame:
    """``n``, ``accuracy`` and ``weighted_f1`` per group, in one aggregation over pair counts."""
    labels = labels or SCORED_LABELS
    n = F.sum("n")
    correct = F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n")).otherwise(0))
    weighted, support_total = F.lit(0.0), F.lit(0)
    for label in labels:
        is_truth = F.col("truth") == F.lit(label)
        is_pred = F.col("prediction") == F.lit(label)
        support = F.sum(F.when(is_truth, F.col("n")).otherwise(0))
        predicted = F.sum(F.when(is_pred, F.col("n")).otherwise(0))
        tp = F.sum(F.when(is_truth & is_pred, F.col("n")).otherwise(0))
        f1 = F.when(support + predicted == 0, F.lit(0.0)).otherwise(2.0 * tp / (support + predicted))
        weighted = weighted + f1 * support
        support_total = support_total + support
    return pairs.groupBy(group).agg(
        n.cast("long").alias("n"),
        (correct / n).alias("accuracy"),
        F.when(support_total == 0, F.lit(0.0)).otherwise(weighted / support_total).alias("weighted_f1"))
