"""Ordered cuts of a table: shards, heads and a stratified split.

Positions come from ``dense_ordinal``, so no cut needs a one-task window.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators.ordinals import dense_ordinal, rank_within_groups

SPLIT_SEED = 2024
TEST_FRACTION = 0.2


def shard_equal(keys: DataFrame, key: str = "doc_id", n_shards: int = 4,
                drop_remainder: bool = False) -> DataFrame:
    """Cut distinct keys, in order, into runs of ``floor(n / n_shards)``.

    The remainder goes to the last run unless ``drop_remainder`` is set,
    which drops it instead. With fewer keys than shards all go to shard 0.
    """
    numbered, n = dense_ordinal(keys.select(key).distinct(), [key], "_r")
    size = n // n_shards
    if n < n_shards or size == 0:
        return numbered.select(key, F.lit(0).alias("shard"))
    shard = F.least(F.floor(F.col("_r") / F.lit(size)), F.lit(n_shards - 1)).cast("int")
    out = numbered.withColumn("shard", shard)
    if drop_remainder:
        out = out.where(F.col("_r") < F.lit(size * n_shards))
    return out.select(key, "shard")


def shard_contiguous(keys: DataFrame, key: str = "doc_id", n_shards: int = 4) -> DataFrame:
    """Cut distinct keys, in order, into runs whose sizes differ by at most one, larger first."""
    numbered, n = dense_ordinal(keys.select(key).distinct(), [key], "_r")
    q, m = divmod(n, n_shards)
    r = F.col("_r")
    big = F.lit(m * (q + 1))
    if q == 0:
        shard = r
    else:
        shard = F.when(r < big, F.floor(r / F.lit(q + 1))).otherwise(F.lit(m) + F.floor((r - big) / F.lit(q)))
    return numbered.select(key, shard.cast("int").alias("shard"))


def take_per_shard(rows: DataFrame, size: int, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """The first ``size`` rows of each shard in key order, with ``pos`` from 0."""
    ranked = rank_within_groups(rows, [shard], [key], "pos")
    return ranked.where(F.col("pos") < F.lit(size)).withColumn("pos", F.col("pos").cast("int"))


def split_hash(key, seed: int = SPLIT_SEED):
    """Lower-case hex MD5 of ``'<seed>:<key>'``: the repeatable shuffle order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def stratified_split(rows: DataFrame, label: str, key: str, test_fraction: float = TEST_FRACTION,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` = ``test`` / ``train``, keeping each label's share in the test part.

    The test part has ``ceil(test_fraction * n)`` rows. Each label gets the
    floor of its share plus one more for the largest remainders (ties by
    label, null first) until the total is reached; within a label, rows are taken in
    the order of ``split_hash`` then key. Quotas use exact integer arithmetic.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(label).count().collect()
    n = sum(r["count"] for r in counts)
    total = math.ceil(Fraction(str(test_fraction)) * n)
    quotas = []
    for r in counts:
        whole, rem = divmod(total * r["count"], n)
        quotas.append([r[label], whole, rem])
    left = total - sum(q[1] for q in quotas)
    order = sorted(quotas, key=lambda q: (-q[2], q[0] is not None, q[0] if q[0] is not None else 0))
    for q in order[:left]:
        q[1] += 1
    label_type = rows.schema[label].dataType.simpleString()
    quota_df = spark.createDataFrame([(q[0], q[1]) for q in quotas], f"{label} {label_type}, _quota long")
    ranked = rank_within_groups(rows.withColumn("_h", split_hash(F.col(key), seed)), [label], ["_h", key], "_rank")
    return (ranked.join(F.broadcast(quota_df), ranked[label].eqNullSafe(quota_df[label]))
            .drop(quota_df[label])
            .withColumn("split", F.when(F.col("_rank") < F.col("_quota"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_h", "_rank", "_quota"))
