"""Vectors dealt to the nearest of some centres, and a store sorted by such cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.session import checkpoint_root, ship_package

# Rows of a cell, cells at most, and rows per cell that the centres are fitted on.
CELL_ROWS = 1024
MOST_CELLS = 2048
SAMPLE_PER_CELL = 32
# The list of vectors without a nearest centre.
ODD_LIST = -1

# Few enough that their distances to all centres stay in the processor's cache.
_ROWS_AT_ONCE = 512


def vectors_of(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column, arrays or packed numbers, as rows of doubles."""
    if pa.types.is_binary(column.type):
        packed = b"".join(column.to_pylist())
        return np.frombuffer(packed, f"f{len(packed) // (width * len(column)) if len(column) else 8}").astype(np.float64).reshape(-1, width)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def finite_vector(vector):
    """True when no element is NaN or infinite."""
    return F.forall(vector, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def centres_of(sample: np.ndarray, centres: int, steps: int = 5, seed: int = 11) -> np.ndarray:
    """At most ``centres`` different centres of a bounded sample, by ``steps`` steps of k-means from random rows."""
    found = np.unique(sample[np.random.default_rng(seed).permutation(len(sample))[:centres]], axis=0)
    for _ in range(steps if len(found) else 0):
        near = np.concatenate([nearest_centre(sample[start:start + _ROWS_AT_ONCE], found) for start in range(0, len(sample), _ROWS_AT_ONCE)])
        order = np.argsort(near, kind="stable")
        kept, starts, sizes = np.unique(near[order], return_index=True, return_counts=True)
        found[kept] = np.add.reduceat(sample[order], starts, axis=0) / sizes[:, None]
    return np.unique(found, axis=0)


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Position of each row's nearest centre; ``ODD_LIST`` for rows with NaN or infinity."""
    plain = np.isfinite(rows).all(axis=1)
    found = np.full(len(rows), ODD_LIST, np.int32)
    if plain.any() and len(centres):
        found[plain] = np.argmin((centres ** 2).sum(axis=1) - 2 * rows[plain] @ centres.T, axis=1)
    return found


def assign_lists(vectors: DataFrame, centres: np.ndarray, width: int, key: str = "chunk_id", packed: bool = False) -> DataFrame:
    """``chunk_id``, ``embedding`` and ``list``, the position of the nearest centre.

    ``packed`` vectors are one binary value each, which is moved and sorted faster than an array.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(centres)

    def assign(batches):
        for batch in batches:
            rows = vectors_of(batch.column(1), width)
            lists = [nearest_centre(rows[start:start + _ROWS_AT_ONCE], shared.value) for start in range(0, len(rows), _ROWS_AT_ONCE)]
            stored = pa.array([row.tobytes() for row in rows.astype(number)], pa.binary()) if packed else batch.column(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), stored, pa.array(np.concatenate(lists or [np.empty(0, np.int32)]))],
                                             names=["chunk_id", "embedding", "list"])

    rows = vectors.select(F.col(key).cast("long").alias("chunk_id"), "embedding")
    kind = rows.schema["embedding"].dataType.simpleString()
    number = np.float32 if kind == "array<float>" else np.float64
    return rows.mapInArrow(assign, f"chunk_id long, embedding {'binary' if packed else kind}, list int")


def _share(store: DataFrame, rows: int, n_rows: int) -> DataFrame:
    """About ``rows`` of the ``n_rows`` rows, chosen by a hash of ``chunk_id``."""
    return store.where(F.pmod(F.xxhash64("chunk_id"), F.lit(max(1, n_rows // max(rows, 1)))) == 0)


def fit_cells(store: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Some of the vectors, each id once, and the centres of cells fitted on them; None for a store too small for two cells."""
    n_rows = store.count()
    cells = min(MOST_CELLS, n_rows // CELL_ROWS)
    if cells < 2:
        return None
    sample = (_share(store, cells * SAMPLE_PER_CELL, n_rows).where(finite_vector(F.col("embedding")))
              .select("chunk_id", "embedding").limit(cells * SAMPLE_PER_CELL).toArrow())
    vectors = vectors_of(sample.column("embedding").combine_chunks(), width)
    vectors = vectors[np.unique(sample.column("chunk_id").to_numpy(), return_index=True)[1]]
    return vectors, centres_of(vectors, cells)


def arrange(store: DataFrame, width: int, fitted: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[DataFrame | None, np.ndarray]:
    """``chunk_id`` and ``embedding`` (packed) sorted by ``cell``, as a checkpoint; also some of the vectors, each id once.

    Rows of a cell have the same nearest centre, so they lie close together.
    The centres only decide how the rows are sorted; every row is kept, copies
    next to one another. A store too small for two cells is not arranged.
    ``fitted`` may give what ``fit_cells`` found; ``cell`` is a position in its centres.
    """
    fitted = fitted or fit_cells(store, width)
    if fitted is None:
        return None, np.empty((0, width))
    vectors, centres = fitted
    # Several tasks for every core: those with many near rows take longer. A checkpoint keeps them apart, where files would be read together.
    parts = 4 * store.sparkSession.sparkContext.defaultParallelism
    # A cell goes to one task, except where it holds more than a task's share of the rows.
    near = [nearest_centre(vectors[start:start + _ROWS_AT_ONCE], centres) for start in range(0, len(vectors), _ROWS_AT_ONCE)]
    pieces = 1 + np.bincount(np.concatenate(near), minlength=len(centres)) * parts // len(vectors) if len(vectors) else np.ones(0, int)
    piece = F.when(F.col("cell") == ODD_LIST, F.pmod(F.xxhash64("chunk_id"), F.lit(parts))).otherwise(F.lit(0))
    for cell in np.flatnonzero(pieces > 1).tolist():
        piece = F.when(F.col("cell") == cell, F.pmod(F.xxhash64("chunk_id"), F.lit(int(pieces[cell])))).otherwise(piece)
    checkpoint_root(store.sparkSession)
    arranged = assign_lists(store, centres, width, packed=True).withColumnRenamed("list", "cell")
    return arranged.repartition(parts, "cell", piece).sortWithinPartitions("cell", "chunk_id").checkpoint(), vectors
