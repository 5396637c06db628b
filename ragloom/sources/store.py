"""The embedding store: chunks with one vector each, saved as Parquet.

A store folder holds the chunk rows and, in ``_embedder``, the name and
width of the embedder that made the vectors, so a reader can refuse
vectors it cannot compare with its queries.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions.vectors import valid_vector
from ragloom.sources.tables import CHUNK_STORE

log = logging.getLogger(__name__)

STORE_MODEL = "hashenc-64"
STORE_WIDTH = 64
STORE_COLUMNS = ["chunk_id", "doc_id", "chunk_no", "title", "site", "text", "tokens_len", "embedding", "model"]
_META = "_embedder"


def distinct_chunks(store: DataFrame) -> DataFrame:
    """Rows that share a ``chunk_id`` are copies; keep one of each."""
    return store.dropDuplicates(["chunk_id"])


def vector_problem(vec, width: int):
    """``null_vector``, ``bad_width`` or null for a usable vector."""
    return (F.when(vec.isNull(), F.lit("null_vector"))
            .when(~valid_vector(vec, width), F.lit("bad_width")))


def searchable(store: DataFrame, model: str = STORE_MODEL, width: int = STORE_WIDTH) -> DataFrame:
    """Rows of the store made by ``model`` whose vectors have ``width`` elements, none null."""
    return store.where((F.col("model") == F.lit(model)) & valid_vector(F.col("embedding"), width))


@dataclass
class StoreWrite:
    """What a store write produced: the rows read back and the row counts."""
    rows: DataFrame
    written: int
    quarantined: int


def write_embedding_store(store: DataFrame, path: str, model: str, width: int,
                          quarantine_path: str | None = None, deduplicate: bool = True,
                          partition_by: list[str] | None = None) -> StoreWrite:
    """Write distinct chunks with a usable vector to ``path`` and record the embedder.

    Rows whose vector is null or of another width go to ``quarantine_path``
    with a reason instead. ``deduplicate=False`` skips merging copies when
    the caller knows every ``chunk_id`` is unique. ``partition_by`` names
    columns of ``store`` (such as a worker's shard) that get one sub-folder
    per value; reading the store back merges them again.
    """
    spark = store.sparkSession
    parts = list(partition_by or [])
    rows = distinct_chunks(store) if deduplicate else store
    tagged = rows.withColumn("reason", vector_problem(F.col("embedding"), width))
    good = tagged.where(F.col("reason").isNull()).select(*STORE_COLUMNS, *parts)
    good.write.mode("overwrite").partitionBy(*parts).parquet(path)
    meta = spark.createDataFrame([(model, width)], "model string, width int")
    meta.coalesce(1).write.mode("overwrite").json(f"{path.rstrip('/')}/{_META}")
    quarantined = 0
    if quarantine_path:
        bad = tagged.where(F.col("reason").isNotNull())
        bad.write.mode("overwrite").parquet(quarantine_path)
        quarantined = spark.read.schema(bad.schema).parquet(quarantine_path).count()
    # Counting written rows reads only the files' footers.
    written = read_store(spark, path)
    return StoreWrite(written, written.count(), quarantined)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store folder with the declared chunk schema."""
    return spark.read.schema(CHUNK_STORE).parquet(path).select(*STORE_COLUMNS)


def store_embedder(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """The (model, width) recorded with a store, or None for a bare table."""
    try:
        row = spark.read.schema("model string, width int").json(f"{path.rstrip('/')}/{_META}").first()
    except Exception:  # a store written elsewhere has no record
        return None
    return (row["model"], row["width"]) if row else None


@dataclass
class StoreScan:
    """Rows of a store usable for search, and the observation of rejected rows."""
    rows: DataFrame
    observation: Observation

    def rejected(self) -> int:
        return self.observation.get["rejected"]


def check_store_schema(df: DataFrame) -> None:
    """Raise when the store lacks a column or carries a wrong type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in CHUNK_STORE.fields:
        if field.name not in have:
            raise ValueError(f"store has no column {field.name!r}")
        want, got = field.dataType, have[field.name]
        if isinstance(want, T.ArrayType):
            if not isinstance(got, T.ArrayType) or not isinstance(got.elementType, (T.FloatType, T.DoubleType)):
                raise ValueError(f"store column {field.name!r} has type {got.simpleString()}")
        elif want != got:
            raise ValueError(f"store column {field.name!r} has type {got.simpleString()}")


def scan_embedding_store(store: DataFrame, model: str = STORE_MODEL, width: int = STORE_WIDTH) -> StoreScan:
    """Open a store for search: distinct chunks of ``model`` with valid vectors of ``width``.

    The schema is checked at once; rejected rows are counted as the rows are
    read, and a store where nothing matches yields no rows with a warning.
    """
    check_store_schema(store)
    rows = distinct_chunks(store)
    ok = (F.col("model") == F.lit(model)) & valid_vector(F.col("embedding"), width)
    obs = Observation("store_scan")
    observed = rows.withColumn("_ok", ok).observe(
        obs, F.count_if(~F.coalesce(F.col("_ok"), F.lit(False))).alias("rejected"),
        F.count_if(F.coalesce(F.col("_ok"), F.lit(False))).alias("accepted"))
    return StoreScan(observed.where(F.col("_ok")).drop("_ok"), obs)


def count_usable(store: DataFrame, model: str = STORE_MODEL, width: int = STORE_WIDTH) -> tuple[int, int]:
    """How many distinct chunks of a store a search with ``model`` can and cannot use; both are logged."""
    ok = F.coalesce((F.col("model") == F.lit(model)) & valid_vector(F.col("embedding"), width), F.lit(False))
    # Checked where the rows are read, so no vector is shuffled to merge copies.
    flags = distinct_chunks(store.select("chunk_id", ok.alias("ok")))
    row = flags.agg(F.count_if("ok").alias("usable"), F.count_if(~F.col("ok")).alias("rejected")).first()
    if not row["usable"]:
        log.warning("store holds no usable rows for embedder %s of width %d", model, width)
    log.info("store scan rejects %d rows", row["rejected"])
    return row["usable"], row["rejected"]
