"""Small DataFrame helpers shared by the text-preparation operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.session import ship_package, table_path

# The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


# Most bytes of rows sent to a Python worker at once; texts can be long.
BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package and receive batches bounded in bytes, not only in rows."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    given = spark.conf.get(setting, None)
    if not (given and given.isdigit() and int(given) <= BATCH_BYTES):
        spark.conf.set(setting, str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def whole_row(df: DataFrame, *skip: str) -> Column:
    """All columns of ``df`` (but ``skip``) as one struct.

    Operators that hand rows on carry them in this struct, so no column of
    the input can clash with a column the operator adds for itself.
    """
    return F.struct(*[F.col(f"`{name}`") for name in df.columns if name not in skip])


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(f"`{name}`"), F.lit(""))
