"""Vector checks and distances as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_vector(vec: Column, width: int) -> Column:
    """True when the vector is non-null, has ``width`` elements, none null."""
    return (vec.isNotNull() & (F.size(vec) == F.lit(width))
            & F.forall(vec, lambda x: x.isNotNull()))


def squared_l2(a: Column, b: Column) -> Column:
    """Sum of squared differences in double, added left to right."""
    diffs = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, d: acc + d)
