"""From when until when each version of something was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators.ordinals import dense_ordinal


def current_periods(versions: DataFrame, group: str, since: str, key: str, until: str = "until") -> DataFrame:
    """``versions`` with ``until``: when the next version of the same ``group`` replaced it (null: never).

    A version is current from ``since`` until just before ``until``. Of versions with
    one ``since``, only the one with the largest ``key`` ever is; the others get an
    empty period. ``key`` is unique.

    The next version is found by number: versions are numbered in order of
    group and time, and each is joined to the one numbered after it. So a
    group with any share of the rows is spread over all tasks.
    """
    numbered, _ = dense_ordinal(versions, [group, since, key], "_n")
    following = numbered.select((F.col("_n") - 1).alias("_n"), F.col(group).alias("_next_group"), F.col(since).alias("_next_since"))
    replaced = F.when(F.col("_next_group").eqNullSafe(F.col(group)), F.col("_next_since"))
    return numbered.join(following, "_n", "left").withColumn(until, replaced).drop("_n", "_next_group", "_next_since")
