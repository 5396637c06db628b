"""The registered text-preparation jobs: each reads its tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.llm import exact_dedup, marked_words, mixing, page_language, quality_sampling, repeated_passages, rule_cascade, secret_scan, simhash, token_store, word_table
from ragloom.llm.frames import read_table
from ragloom.llm.tokens import vocabulary_path
from ragloom.session import scratch_path

# The id that ends every stored document.
END_ID = 2


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return (exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))
            .withColumnRenamed("digest", "text_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents replicated so that every source is equally frequent, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as compressed token ids, reads the file back and sums up each document."""
    path = scratch_path(spark, "token-ids")
    token_store.write_token_ids(read_table(spark, folder, "documents"), path, vocabulary_path(), END_ID)
    return token_store.read_token_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes it again and returns checksums of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return word_table.round_trip(docs, vocabulary_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document with a ``sentencepiece`` vocabulary, decodes it again and returns checksums of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return marked_words.encode_texts(docs, marked_words.vocabulary_path(), decoded_col="decoded").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sampled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether the sample of good-looking text keeps it."""
    found = quality_sampling.resample(read_table(spark, folder, "documents").select("doc_id", "text"),
                                      read_table(spark, folder, "labels"))
    return found.select("doc_id", "log_weight", "sample_key", "kept")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether all quality rules let it pass."""
    return rule_cascade.judge(read_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with text models fitted on the labelled documents."""
    return page_language.identify_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and where all of them are."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    kinds = F.col("known.kind")
    counts = [F.size(F.filter(kinds, lambda kind: kind == F.lit(k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.written("known"), 256).alias("base_sha256"),
                        secret_scan.written("spans").alias("spans"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one has."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
