"""Mixing sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson variable says whose mean is
the repetition rate its source needs: the target size of the source over its
size now. The variable is the inverse of the Poisson distribution at a number
hashed from the document and a seed, so a retried task draws the same counts.
A large rate is drawn as the sum of many Poisson variables of a small one, which has
the same distribution, so work grows with the number of copies and no faster.
No source is ever gathered in one place, whatever its size: sizes are counted
with map-side aggregation and the copies go to random places in one shuffle.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.frames import whole_row

# Most sources whose rates are sent to every task, under 1 KB each; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000
# Largest rate drawn at once, and most copies of a document that one task makes.
RATE_AT_ONCE = 16
COPIES_AT_ONCE = 1000


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... as an array, far into the upper tail, for rates up to ``RATE_AT_ONCE``."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_term"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_term = state["log_term"] + F.log(rate / k)
        total = state["total"] + F.exp(log_term)
        return F.struct(log_term.alias("log_term"), total.alias("total"),
                        F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(2.0)))


def uniform(*cols: Column) -> Column:
    """A number in [0, 1) hashed from ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(2 ** 53))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
                 total: int | None = None) -> tuple[DataFrame, int, float]:
    """``source``, ``n_docs`` and ``rate`` per source, the number of sources and the largest rate.

    ``weights`` names the target share of each source, in any unit; sources it
    leaves out get none, and None weighs all sources alike. ``total`` is the
    expected size of the mixture, by default that of ``docs``.
    """
    sizes = docs.groupBy(F.col(f"`{source_col}`").alias("source")).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()],
                                                  "name string, weight double")
        weighted = (sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
                    .fillna(0.0, ["weight"]))
    sums = weighted.agg(F.count("*").alias("sources"), F.sum("n_docs").alias("docs"), F.sum("weight").alias("weight"),
                        F.max(F.col("weight") / F.col("n_docs")).alias("most")).first()
    size = total if total is not None else (sums["docs"] or 0)
    share = F.col("weight") / F.lit(sums["weight"] or 1.0)
    rates = weighted.select("source", "n_docs", (share * size / F.col("n_docs")).alias("rate"))
    return rates, sums["sources"], (sums["most"] or 0.0) * size / (sums["weight"] or 1.0)


def poisson_count(draw: Column, parts: Column, steps: Column) -> Column:
    """The sum of ``parts`` Poisson variables, each the inverse of ``steps`` at a number hashed from ``draw``."""
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0).cast("long"),
                       lambda count, part: count + F.size(F.filter(steps, lambda step: step <= uniform(draw, part))))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", total: int | None = None, seed: int = 17,
                copy_col: str | None = "copy_no") -> DataFrame:
    """``docs`` with every row repeated by its Poisson count, in random order.

    ``copy_col`` numbers the copies of a row from 1 (None leaves it out; an
    input column of that name is replaced). A null source is a source of its
    own. Rows repeated with one id and text get the same count each. An empty
    table gives an empty result.
    """
    rates, n_sources, most = source_rates(docs, weights, source_col, total)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / RATE_AT_ONCE)).cast("int")
    rates = rates.select(F.col("source").alias("rated"), parts.alias("parts"), poisson_steps(F.col("rate") / parts).alias("steps"))
    if n_sources <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    skip = [copy_col] if copy_col else []
    rows = docs.select(whole_row(docs, *skip).alias("row"), F.col(f"`{source_col}`").alias("source"),
                       F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("draw"))
    counted = (rows.join(rates, F.col("source").eqNullSafe(F.col("rated")))
               .withColumn("copies", poisson_count(F.col("draw"), F.col("parts"), F.col("steps"))).where("copies > 0"))
    spans = counted.select("row", "draw", "copies", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"), F.lit(COPIES_AT_ONCE).cast("long"))).alias("first"))
    if most > COPIES_AT_ONCE / 2:
        # Some document may have more copies than one task should make, so its spans are dealt out first.
        spans = spans.where(F.col("copies") <= COPIES_AT_ONCE).union(spans.where(F.col("copies") > COPIES_AT_ONCE).repartition("draw", "first"))
    last = F.least(F.col("first") + (COPIES_AT_ONCE - 1), F.col("copies"))
    copies = (spans.select("row", "draw", F.explode(F.sequence("first", last)).alias("copy"))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "draw", "copy")))
    # One exchange on a hashed place, then the same order within each partition, is a global shuffle.
    shuffled = copies.repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
