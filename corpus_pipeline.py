"""A training corpus from raw documents, in five stages.

Documents that do not read like good text go, then exact copies, then all but
one of each group of near copies. What is left is mixed so that every source is
equally frequent, and encoded as token ids. Each stage is written to Parquet
and read again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragloom.llm import exact_dedup, mixing, quality_sampling, simhash, word_table
from ragloom.llm.frames import read_table
from ragloom.llm.tokens import vocabulary_path
from ragloom.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling towards the text labelled good keeps."""
    return quality_sampling.resample(docs, read_table(spark, folder, "labels")).where("kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that differs at most in white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, at most two differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out at random so that every source is equally frequent, shuffled."""
    return mixing.mix_sources(docs, copy_col=None)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture with every text exchanged for its token ids."""
    return word_table.encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir`` and return the encoded mixture."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
