"""Connected components of a link table by alternating star contraction.

Each pass first points every node's larger neighbours, then its smaller ones,
to the smallest node around. The longest path shrinks by a constant factor per
pass and no step gathers the neighbours of a node in one place: minima are
aggregated map-side and joined back. Each pass is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of ``links(a, b)`` but the roots.

    Links to oneself and repeated links do no harm; nodes may be of any ordered type, not null.
    """
    checkpoint_root(links.sparkSession)
    edges, state = _settled(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, now = _settled(smaller.union(low))
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct edges, written down, and what tells them from another set of edges."""
    edges = edges.distinct().checkpoint()
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return edges, tuple(row)
