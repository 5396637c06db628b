"""Choosing documents that read like good ones: importance resampling with Gumbel top-k.

Two bag-of-n-grams models are estimated over hashed words and word pairs: one
of the raw collection (all documents) and one of the target text (documents
labelled good). A document's log weight is the mean log ratio of the two over
its n-grams, pulled towards zero for short texts. Adding Gumbel noise and
keeping the ``k`` largest keys draws documents without replacement with
probabilities that grow with their weights.

``k`` follows from the data: it is the number of documents whose weight reaches
that of nearly all good documents held out from the target model.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ragloom.llm.frames import prepare_workers
from ragloom.operators.ordinals import dense_ordinal
from ragloom.session import checkpoint_root

log = logging.getLogger(__name__)

BUCKETS = 1 << 16
# Most labelled documents used: half fits the target model, half sets how many documents to draw.
LABELLED_DOCUMENTS = 20_000
# Share of held-out good documents whose weight the drawn number must reach.
TARGET_RECALL = 0.997
# Log weights are divided by this before Gumbel noise (of spread 1.3) is added.
TEMPERATURE = 0.002
# N-grams of ratio one that are added to every text.
PRIOR_NGRAMS = 12
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of all words and neighbouring word pairs of a whole text, repeats included."""
    words = np.fromiter(map(zlib.crc32, (text or "").encode().split()), np.uint64)
    hashed = np.concatenate([words * _MIX[0], words[:-1] * _MIX[0] + words[1:] * _MIX[1]])
    return (hashed >> np.uint64(48)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
            found = ngram_buckets(text.as_py())
            np.add.at(raw, found, 1)
            if good:
                np.add.at(target, found, 1)
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log of target over raw probability for each hash bucket; ``good(good_id)`` is a bounded list of target documents."""
    marked = docs.join(F.broadcast(good.withColumn("good", F.lit(True))), F.col(f"`{id_col}`") == F.col("good_id"), "left")
    counts = (marked.select(F.col(f"`{text_col}`").alias("text"), F.coalesce("good", F.lit(False)).alias("good"))
              .mapInArrow(_count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts.collect():  # one row per bucket
        raw[row["bucket"]], target[row["bucket"]] = row["raw"], row["target"]
    if not target.sum():
        return np.zeros(BUCKETS)
    prior = (raw + 1) / (raw.sum() + BUCKETS)
    # The target model is smoothed towards the raw one, so a bucket it has hardly seen stays near ratio one.
    return np.log((target + BUCKETS * prior / 2) / (target.sum() + BUCKETS / 2)) - np.log(prior)


def with_log_weights(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", weight_col: str = "log_weight") -> DataFrame:
    """``docs`` with the log weight of every whole text; one without words weighs zero."""
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for text in batch.column(text_col):
                found = ngram_buckets(text.as_py())
                weights.append(float(table.value[found].sum()) / (len(found) + PRIOR_NGRAMS))
            names = [n for n in batch.schema.names if n != weight_col]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(weights, pa.float64())],
                                             names=[*names, weight_col])

    fields = [f for f in docs.schema.fields if f.name != weight_col]
    return docs.mapInArrow(score, StructType([*fields, StructField(weight_col, DoubleType())]))


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 5,
             recall: float = TARGET_RECALL) -> DataFrame:
    """``docs`` with ``log_weight``, ``sample_key`` and ``kept`` (true for the k largest keys).

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Columns of ``docs`` with
    the three names are replaced. Rows that tie with the last one kept stay
    too, so repeated rows share their fate; null and empty texts weigh zero.
    Without good labels, or with so few that one half has none, every row is kept and a
    warning logged; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    checkpoint_root(spark)
    order = F.xxhash64(F.lit(seed), "doc_id")
    good = (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct().orderBy(order, "doc_id")
            .limit(LABELLED_DOCUMENTS).select(F.col("doc_id").alias("good_id"), (F.pmod(order, F.lit(2)) == 0).alias("fits")).checkpoint())
    halves = [good.where("fits"), good.where("NOT fits")]
    if any(half.isEmpty() for half in halves):
        log.warning("too few documents are labelled good to tell others apart: all are kept")
    ratios = log_ratios(docs, halves[0].select("good_id"), id_col, text_col)
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), 11) + 0.5) / float(2 ** 53)
    weighed = (with_log_weights(docs, ratios, text_col)
               .withColumn("sample_key", F.col("log_weight") / TEMPERATURE - F.log(-F.log(drawn))))

    keys = weighed.select(F.col(f"`{id_col}`").alias("id"), "log_weight", "sample_key").checkpoint()
    held_out = keys.join(F.broadcast(halves[1]), F.col("id") == F.col("good_id"), "left_semi")
    least = held_out.agg(F.percentile("log_weight", F.lit(1 - recall))).first()[0]
    k = keys.where(F.col("log_weight") >= least).count() if least is not None else 0
    if not k:
        return weighed.withColumn("kept", F.lit(True))
    ranked, _ = dense_ordinal(keys.select("sample_key", "id"), [F.desc("sample_key"), F.col("id")])
    last = ranked.where(F.col("ord") == k - 1).first()["sample_key"]
    return weighed.withColumn("kept", F.col("sample_key") >= last)
