"""Joining periods of time that overlap, and joining events into spells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.operators.ordinals import dense_ordinal


def _bucket(moment: str | Column, level: str) -> Column:
    """Number of the bucket of ``moment``; a bucket of level n is 4 to the power n long."""
    return F.call_function("shiftright", F.col(moment) if isinstance(moment, str) else moment, F.col(level) * 2)


def _with_level(periods: DataFrame, group: str, start: str, end: str, side: str) -> DataFrame:
    """``periods`` (all columns in one) with the smallest level whose buckets are no shorter than the period."""
    digits = F.length(F.bin(F.col(end) - F.col(start)))
    return periods.where(F.col(start) <= F.col(end)).select(
        F.col(group).alias("group"), F.struct(*periods.columns).alias(side), F.col(start).alias(f"{side}_start"),
        F.col(end).alias(f"{side}_end"), F.ceil(digits / 2).cast("int").alias("own_level"))


def _in_buckets(periods: DataFrame, levels: Column, side: str) -> DataFrame:
    """One row for each bucket that a period touches at ``levels``: one or two at each."""
    return (periods.withColumn("level", F.explode(levels))
            .withColumn("bucket", F.explode(F.array_distinct(F.array(_bucket(f"{side}_start", "level"), _bucket(f"{side}_end", "level")))))
            .drop("own_level"))


def overlapping(left: DataFrame, right: DataFrame, group: str, left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """Pairs of rows of one ``group`` whose periods share a moment, as the structs ``left`` and ``right``.

    A span names the columns with the first and the last moment, both whole
    numbers and both part of the period; a row that ends before it starts, or has a
    null there, has no partners. Repeated rows each have their own.

    A condition on ranges alone would compare all pairs of a group. Here each
    period lies in one or two buckets about as long as itself, and meets there
    the other side's periods that are no longer. So rows are compared only with
    others nearby, and a large group is spread over as many tasks as it has buckets.
    """
    sides = {"left": _with_level(left, group, *left_span, "left"), "right": _with_level(right, group, *right_span, "right")}
    found = []
    for longer, shorter in (("left", "right"), ("right", "left")):
        # At most 32 levels are in use.
        used = sorted(row["own_level"] for row in sides[longer].select("own_level").distinct().collect())
        levels = F.array(*[F.lit(level) for level in used]).cast("array<int>")
        # Periods of one level meet in the first pass only.
        smaller = (lambda x: x >= F.col("own_level")) if longer == "left" else (lambda x: x > F.col("own_level"))
        home = _in_buckets(sides[longer], F.array("own_level"), longer)
        guests = _in_buckets(sides[shorter], F.filter(levels, smaller), shorter)
        # A pair may meet in two buckets; the one with the first common moment counts.
        first = F.greatest("left_start", "right_start")
        found.append(home.join(guests, ["group", "level", "bucket"])
                     .where((first <= F.least("left_end", "right_end")) & (F.col("bucket") == _bucket(first, "level")))
                     .select("left", "right"))
    return found[0].unionByName(found[1])


def spells(events: DataFrame, group: str, at: str, gap: int) -> DataFrame:
    """``group``, ``start`` and ``end`` of each run of events that follow one another within ``gap``.

    ``at`` is a whole number. Events are numbered in order of group and time, and
    compared with the one numbered next, so a group with any share of the rows
    is spread over all tasks. The end of a run belongs to the start before it.
    """
    numbered = dense_ordinal(events.select(F.col(group).alias("group"), F.col(at).alias("at")), ["group", "at"], "n")[0]
    following = numbered.select((F.col("n") - 1).alias("n"), F.col("group").alias("next_group"), F.col("at").alias("next_at"))
    goes_on = (F.col("group") == F.col("next_group")) & (F.col("next_at") - F.col("at") <= gap)
    breaks = numbered.join(following, "n", "full").where(~F.coalesce(goes_on, F.lit(False)))
    counted = dense_ordinal(breaks, ["n"], "spell")[0]
    starts = counted.select("spell", F.col("next_group").alias(group), F.col("next_at").alias("start"))
    return starts.join(counted.select((F.col("spell") - 1).alias("spell"), F.col("at").alias("end")), "spell").drop("spell")
