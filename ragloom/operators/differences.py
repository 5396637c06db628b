"""What two versions of a table have that the other has not, repeated rows counted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from ragloom.session import BROADCAST_ROW_LIMIT, checkpoint_root

# Ranges of row hashes whose sums are compared first.
HASH_RANGES = 1 << 16
_HALF = 0xFFFFFFFF


def _content(column: Column, kind: DataType) -> Column:
    """``column`` with its nulls written out, as hashing passes over them, and zeros of one sign, as in grouping."""
    if isinstance(kind, ArrayType):
        inner = F.struct(F.size(column), F.transform(column, lambda x: _content(x, kind.elementType)))
    elif isinstance(kind, StructType):
        inner = F.struct(*[_content(column.getField(field.name), field.dataType) for field in kind.fields])
    else:
        inner = column + F.lit(0.0).cast(kind) if isinstance(kind, FloatType | DoubleType) else column
    return F.struct(column.isNull(), inner)


def _hashed(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` (all columns in one) with 128 bits of hash."""
    values = [_content(F.col(f"`{name}`"), rows.schema[name].dataType) for name in columns]
    return rows.select(F.struct(*[F.col(f"`{name}`") for name in columns]).alias("row"),
                       F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit("second"), *values).alias("h2"))


def _range_sums(hashed: DataFrame) -> DataFrame:
    """Rows and sums of hashes of each range: equal for equal contents, whatever their order."""
    halves = [F.sum(half).alias(f"s{i}") for i, half in enumerate(
        part for name in ("h1", "h2") for part in (F.col(name).bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(name, 32)))]
    return hashed.groupBy(F.pmod("h1", F.lit(HASH_RANGES)).alias("range")).agg(F.struct(F.count("*"), *halves).alias("content"))


def _among(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    side = F.broadcast(keys) if keys.count() <= BROADCAST_ROW_LIMIT else keys
    return rows.join(side, on, "left_semi")


def multiset_difference(saved: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with ``saved_copies`` and ``rebuilt_copies``.

    The tables have the same columns, in any order; none is named like the two
    counts. Nulls equal nulls. The tables are compared in three steps, each on
    less: sums over ranges of row hashes, then the hashes in ranges that differ,
    then whole rows whose hashes differ in number. So equal tables move only the
    sums, and a few changes move little more than themselves.
    """
    if set(saved.columns) != set(rebuilt.columns):
        raise ValueError(f"the tables have different columns: {sorted(set(saved.columns) ^ set(rebuilt.columns))}")
    checkpoint_root(saved.sparkSession)
    names = saved.columns
    old, new = _hashed(saved, names), _hashed(rebuilt, names)
    before, after = _range_sums(old), _range_sums(new).withColumnRenamed("content", "other")
    ranges = before.join(after, "range", "full").where(~F.col("content").eqNullSafe(F.col("other"))).select("range").checkpoint()

    def counted(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("in_saved").alias("saved_copies"), F.sum(1 - F.col("in_saved")).alias("rebuilt_copies")).where(
            "saved_copies != rebuilt_copies")

    both = reduce(DataFrame.unionByName, [side.withColumn("in_saved", F.lit(here).cast("long")) for side, here in ((old, 1), (new, 0))])
    hashes = counted(_among(both.select("h1", "h2", "in_saved", F.pmod("h1", F.lit(HASH_RANGES)).alias("range")), ranges, ["range"]), ["h1", "h2"])
    changed = _among(both, hashes.select("h1", "h2").checkpoint(), ["h1", "h2"])
    return counted(changed.select("row.*", "in_saved"), [f"`{name}`" for name in names])
