"""Gap-free numbering of rows in a total order, without a one-task window.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task. Here the rows are range-partitioned on the order key instead, each
partition numbers its rows locally, and a table with one row per partition
supplies the offsets. The numbered rows are checkpointed first, so the
counts and the numbers come from the same materialised partitions even if
an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.session import BROADCAST_ROW_LIMIT, checkpoint_root

_PART = "_ord_part"
_LOCAL = "_ord_local"
_OFFSET = "_ord_offset"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_ordinal(df: DataFrame, order_by: list[str | Column], name: str = "ord",
                  partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``name`` = 0, 1, 2, ... in ``order_by`` order; return it and the row count.

    ``order_by`` must be a unique key of ``df`` for the numbering to be
    repeatable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(_partitions(df, partitions), *order_by).sortWithinPartitions(*order_by)
    part = F.spark_partition_id()
    tagged = (ranged.withColumn(_PART, part)
              .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
              .checkpoint(eager=True))
    counts = sorted((r[_PART], r["count"]) for r in tagged.groupBy(_PART).count().collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    if not offsets:
        return tagged.drop(_PART, _LOCAL).withColumn(name, F.lit(None).cast("long")), 0
    offset_df = spark.createDataFrame(offsets, f"{_PART} int, {_OFFSET} long")
    numbered = (tagged.join(F.broadcast(offset_df), _PART)
                .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL))
                .drop(_PART, _LOCAL, _OFFSET))
    return numbered, running


def rank_within_groups(df: DataFrame, group_by: list[str], order_by: list[str | Column],
                       name: str = "rank0", partitions: int | None = None) -> DataFrame:
    """Number rows from 0 within each group, in ``order_by`` order.

    Meant for few, large groups (labels, shards): a window partitioned by the
    group would give each group a single task. ``group_by + order_by`` must
    be a unique key.
    """
    numbered, _ = dense_ordinal(df, [*group_by, *order_by], "_global_ord", partitions)
    starts = numbered.groupBy(*group_by).agg(F.min("_global_ord").alias("_group_start")).withColumnsRenamed(
        {column: f"_group_{column}" for column in group_by})
    # One row per group: a broadcast keeps the rows of a large group spread over all tasks.
    side = F.broadcast(starts) if starts.count() <= BROADCAST_ROW_LIMIT else starts
    same = [F.col(column).eqNullSafe(F.col(f"_group_{column}")) for column in group_by]
    return (numbered.join(side, same)
            .withColumn(name, F.col("_global_ord") - F.col("_group_start"))
            .drop("_global_ord", "_group_start", *[f"_group_{column}" for column in group_by]))
