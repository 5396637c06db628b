"""Jobs over labelled ingredients and generated answers: prompts, labels, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragloom.functions.labels import SCORED_LABELS, clean_class, label_name, parse_label as parse_expr
from ragloom.functions.prompts import expand_query as expand_expr
from ragloom.functions.prompts import render_prompt as render_expr
from ragloom.functions.prompts import training_text
from ragloom.functions.text import collapse_space, token_count
from ragloom.operators import metrics
from ragloom.operators.ordinals import dense_ordinal
from ragloom.operators.split import stratified_split as split_rows
from ragloom.plans.store import PAD_ID, encode_tokens
from ragloom.session import checkpoint_root
from ragloom.sources.tables import read_table

PROMPT_BATCH = 8
MAX_PROMPT_TOKENS = 8192
# What a run's name ends in when its prompts had retrieved context.
CONTEXT_RUN = "-ctx"


def examples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingredient_examples")


def completions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "completions")


def render_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Each ingredient put into the classification instruction."""
    return examples(spark, folder).select("example_id", render_expr(F.col("item")).alias("prompt"))


def expand_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each example's search text: the item followed by ' health effects'."""
    return examples(spark, folder).select("example_id", expand_expr(F.col("item")).alias("query_text"))


def format_training_text(spark: SparkSession, folder: str) -> DataFrame:
    """One training text per example: prompt, answer marker, class, end marker."""
    return examples(spark, folder).select("example_id", training_text(F.col("prompt"), F.col("class")).alias("text"))


def parse_label(spark: SparkSession, folder: str) -> DataFrame:
    """The label read from each generated text by the keyword rules."""
    rows = completions(spark, folder)
    labels = rows.select("completion_id", parse_expr(F.col("completion"), F.col("max_new_tokens")).alias("label"))
    return labels.dropDuplicates(["completion_id"])


def scan_labeled_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled examples with a cleaned class and whether it agrees with the label number."""
    rows = examples(spark, folder)
    cleaned = clean_class(F.col("class"))
    ok = F.coalesce(cleaned == label_name(F.col("int_label")), F.lit(False))
    return rows.select("example_id", "item", "prompt", cleaned.alias("clean_class"), "int_label",
                       ok.alias("label_ok"))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredients listed more than once whose examples disagree on the label."""
    rows = examples(spark, folder).select("example_id", collapse_space(F.col("item")).alias("item_norm"), "int_label")
    grouped = rows.groupBy("item_norm").agg(
        F.count("*").alias("n_examples"),
        F.sort_array(F.collect_set("int_label")).alias("labels"),
        F.sort_array(F.collect_list("example_id")).alias("example_ids"))
    return grouped.where(F.size("labels") > 1)


def labelled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts (run, truth, prediction) over all completions, counted anew on every call."""
    labelled = metrics.labelled_completions(completions(spark, folder), examples(spark, folder))
    return materialised(metrics.pair_counts(labelled))


def materialised(pairs: DataFrame) -> DataFrame:
    """The pair counts written to the checkpoint folder; a cache could outlive a change of the tables."""
    checkpoint_root(pairs.sparkSession)
    return pairs.checkpoint()


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: completions, correct labels and their share."""
    return metrics.accuracy(labelled_pairs(spark, folder))


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and scored label: support, predictions, hits and F1."""
    return metrics.per_label_f1(labelled_pairs(spark, folder)).select(
        "run_id", "label", "support", "predicted", "tp", "f1")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: truth by prediction counts over the three scored labels."""
    return metrics.confusion_matrix(labelled_pairs(spark, folder))


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: accuracy and support-weighted F1 from one table of pair counts."""
    return metrics.evaluation(labelled_pairs(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 80/20 split of the examples that keeps each label's share."""
    rows = examples(spark, folder).select("example_id", "int_label")
    return split_rows(rows, "int_label", "example_id").select("example_id", "int_label", "split")


def evaluate_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: accuracy and weighted F1 on the held-out 20% of examples only."""
    ex = examples(spark, folder)
    test = (split_rows(ex.select("example_id", "int_label"), "int_label", "example_id")
            .where(F.col("split") == F.lit("test")).select("example_id"))
    rows = completions(spark, folder).join(test, "example_id", "left_semi")
    pairs = materialised(metrics.pair_counts(metrics.labelled_completions(rows, ex)))
    return metrics.evaluation(pairs)


def run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of runs: shared examples, how many got the same label, and the rate.

    An example's labels are gathered, one per run, and paired there; the pairs
    are then summed over all examples. Run ids are data, whatever they hold.
    """
    rows = completions(spark, folder).select(
        "run_id", "example_id", "completion_id",
        parse_expr(F.col("completion"), F.col("max_new_tokens")).alias("label"))
    # Copies share completion_id and label, so the minimum by completion_id needs no deduplication.
    first = rows.groupBy("run_id", "example_id").agg(F.min_by("label", "completion_id").alias("label"))
    runs = first.groupBy("example_id").agg(F.sort_array(F.collect_list(F.struct("run_id", "label"))).alias("runs"))
    one = runs.select("runs", F.posexplode("runs").alias("i", "a"))
    pairs = one.select("a", F.explode(F.slice("runs", F.col("i") + 2, F.size("runs"))).alias("b"))
    return (pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"))
            .agg(F.count("*").alias("n_shared"), F.count_if(F.col("a.label") == F.col("b.label")).alias("agree"))
            .withColumn("rate", F.col("agree") / F.col("n_shared")))


def context_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: answers that retrieved context corrects, spoils or leaves as they were.

    A run's answers with context are those of the run named like it with
    ``-ctx`` at the end.
    """
    labelled = completions(spark, folder).select(
        "run_id", "example_id", "completion_id",
        parse_expr(F.col("completion"), F.col("max_new_tokens")).alias("label"))
    first = labelled.groupBy("run_id", "example_id").agg(F.min_by("label", "completion_id").alias("label"))
    truth = (examples(spark, folder).select("example_id", clean_class(F.col("class")).alias("truth"))
             .where(F.col("truth").isin(*SCORED_LABELS)))
    right = first.join(truth, "example_id").select("run_id", "example_id", (F.col("label") == F.col("truth")).alias("right"))
    with_context = right.select(F.col("run_id").alias("context_run"), "example_id", F.col("right").alias("context_right"))
    shared = right.join(with_context, (right["example_id"] == with_context["example_id"])
                        & (F.concat("run_id", F.lit(CONTEXT_RUN)) == F.col("context_run")))
    plain, context = F.col("right"), F.col("context_right")
    return shared.groupBy("run_id").agg(
        F.count("*").alias("n"), F.count_if(plain & context).alias("both_right"),
        F.count_if(~plain & context).alias("corrected"), F.count_if(plain & ~context).alias("spoiled"),
        F.count_if(~plain & ~context).alias("both_wrong"))


def encode_prompt_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts in example order, in batches of eight, encoded and padded per batch."""
    rows = examples(spark, folder).where(F.col("prompt").isNotNull()).select("example_id", "prompt")
    numbered, _ = dense_ordinal(rows, ["example_id"], "_pos")
    n_tokens = F.least(token_count(F.col("prompt")), F.lit(MAX_PROMPT_TOKENS))
    enc = numbered.select("example_id", "prompt", F.floor(F.col("_pos") / F.lit(PROMPT_BATCH)).alias("batch_id"),
                          n_tokens.cast("int").alias("n_tokens"))
    enc = enc.withColumn("padded_len", F.max("n_tokens").over(Window.partitionBy("batch_id")))
    pad = F.col("padded_len") - F.col("n_tokens")
    mask = F.concat(F.array_repeat(F.lit(1), F.col("n_tokens")), F.array_repeat(F.lit(0), pad))
    ids = F.concat(encode_tokens(F.col("prompt"), MAX_PROMPT_TOKENS), F.array_repeat(F.lit(PAD_ID), pad))
    return enc.select("example_id", F.col("batch_id").cast("long").alias("batch_id"), "n_tokens",
                      F.col("padded_len").cast("int").alias("padded_len"), mask.alias("attention_mask"),
                      ids.alias("input_ids"))


def completion_echo_leak(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: completions whose label changes when the prompt is echoed in front of them.

    A decoder that returns prompt and answer together lets the instruction's
    own words reach the inspected tail; this measures how often that would
    change the label.
    """
    prompts = examples(spark, folder).select("example_id", render_expr(F.col("item")).alias("prompt"))
    rows = completions(spark, folder).select("completion_id", "example_id", "run_id", "completion", "max_new_tokens")
    echoed = F.concat(F.col("prompt"), F.coalesce(F.col("completion"), F.lit("")))
    labelled = rows.join(prompts, "example_id", "left").select(
        "completion_id", "run_id",
        parse_expr(F.col("completion"), F.col("max_new_tokens")).alias("alone"),
        parse_expr(echoed, F.col("max_new_tokens")).alias("echoed")).dropDuplicates(["completion_id"])
    return labelled.groupBy("run_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("alone") != F.col("echoed")).alias("changed"))
