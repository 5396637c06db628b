"""Change-log tables: idempotent per-batch upserts, merged now and then, and their current view.

A log folder holds the rows each micro-batch changed (``kind=changes``) and,
every ``MERGE_EVERY`` batches, one row per key as of that batch
(``kind=merged``). Readers take the newest merged rows and the changes after
them, so reading does not slow down with the age of the stream. Older rows are
left for the owner of the folder to remove.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COL = "batch_id"
KIND_COL = "kind"
CHANGES, MERGED = "changes", "merged"
MERGE_EVERY = 20


def write_batch(rows: DataFrame, batch_id: int, path: str, kind: str = CHANGES) -> None:
    """Write one micro-batch's changed rows; a replay of the batch replaces them."""
    (rows.withColumn(KIND_COL, F.lit(kind)).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(KIND_COL, BATCH_COL).parquet(path))


def create_log(spark: SparkSession, path: str, schema: str) -> StructType:
    """Make an empty log at ``path``; returns its full schema."""
    rows = spark.createDataFrame([], schema)
    full = StructType([*rows.schema.fields, StructField(KIND_COL, StringType()), StructField(BATCH_COL, LongType())])
    spark.createDataFrame([], full).write.mode("append").partitionBy(KIND_COL, BATCH_COL).parquet(path)
    return full


def upsert_sink(path: str, keys: list[str], merge_every: int = MERGE_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that records each batch's rows under ``path`` and merges them by ``keys``."""
    def sink(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, batch_id, path)
        if (batch_id + 1) % merge_every == 0:
            merged = current(rows.sparkSession, path, keys, before=batch_id)
            write_batch(merged, batch_id, path, MERGED)
    return sink


def _log(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def current(spark: SparkSession, path: str, keys: list[str], schema: StructType | None = None,
            before: int | None = None) -> DataFrame:
    """The newest row per key (the one from the highest batch id).

    ``before`` leaves out rows merged in that batch or later, for the merge itself.
    """
    rows = _log(spark, path, schema)
    merges = rows.where(F.col(KIND_COL) == MERGED)
    if before is not None:
        merges = merges.where(F.col(BATCH_COL) < before)
    last = merges.agg(F.max(BATCH_COL)).first()[0]
    changes = F.col(KIND_COL) == CHANGES
    wanted = changes if last is None else ((changes & (F.col(BATCH_COL) > last))
                                           | ((F.col(KIND_COL) == MERGED) & (F.col(BATCH_COL) == last)))
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return (rows.where(wanted).withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
            .drop("_n", BATCH_COL, KIND_COL))


def appended(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows of an append-only change log."""
    return _log(spark, path, schema).drop(BATCH_COL, KIND_COL)


def file_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``source``: a folder, or a pattern of files and folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
