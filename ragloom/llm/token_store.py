"""A file format for the token ids of a document collection.

The collection is one long sequence of ids in ascending document order. Spark
deals the documents to range shards; every task writes its shard as blocks of
about a million ids, each compressed on its own (``repair``), so memory stays
bounded and any document can be read without the others. The file is Parquet,
written through Spark's committer: a lost executor only repeats its tasks.

A block row holds: ``shard``, ``block``, the ``doc_id`` and number of ids
(``sizes``) of its documents, ``start`` (ids of the shard before the block) and
the grammar (``base``, ``symbols``, ``rules``, ``rounds``, ``lengths``; little-endian
unsigned integers of 4 bytes, ``lengths`` of 8).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.llm import repair
from ragloom.llm.frames import prepare_workers
from ragloom.llm.tokens import worker_encoder

BLOCK_IDS = 1_000_000
BLOCK_SCHEMA = ("shard int, block int, start long, doc_id array<long>, sizes array<long>, base int, "
                "symbols binary, rules binary, rounds binary, lengths binary")
DOCUMENT_SCHEMA = "shard int, doc_id long, start long, ids binary"


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Encode whole texts, end each with ``end_id`` and write them to ``path`` in ascending id order.

    A null text counts as empty and leaves only its end id. Null ids come
    first; rows repeated with one id are all written, in the order of their
    texts. An empty table writes an empty file. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    spark.sparkContext.addFile(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        base = max(end_id + 1, encoder.tokenizer.get_vocab_size(with_added_tokens=True))
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        texts: list[bytes] = []
        held = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                texts.append(encoder.encode(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield _block(shard, block, start, names, texts, base)
                    block, start, names, texts, held = block + 1, start + held, [], [], 0
        if names:
            yield _block(shard, block, start, names, texts, base)

    (docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, BLOCK_SCHEMA).write.parquet(path))


def _block(shard: int, block: int, start: int, names: list, texts: list[bytes], base: int) -> pa.RecordBatch:
    grammar = repair.compress(np.frombuffer(b"".join(texts), "<u4"), base)
    row = {"shard": shard, "block": block, "start": start, "doc_id": names, "sizes": [len(t) // 4 for t in texts],
           "base": base, "symbols": grammar.symbols.tobytes(), "rules": grammar.rules.tobytes(),
           "rounds": grammar.rounds.tobytes(), "lengths": grammar.lengths.tobytes()}
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))


def read_token_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of the documents stored at ``path``.

    ``start`` is the number of ids of all documents before; ``ids`` holds
    little-endian unsigned 32-bit integers. With ``doc_ids`` only the blocks and
    symbols that hold these documents are decoded.
    """
    prepare_workers(spark)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shard: ids in the shards before it.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before, offsets = 0, []
    for shard, n in sorted((row["shard"], row["n"]) for row in sizes.collect()):
        offsets.append((shard, before))
        before += n
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_id", F.lit(sorted(wanted)).cast("array<long>")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = repair.Grammar(row["base"], np.frombuffer(row["symbols"], "<u4"),
                                         np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
                                         np.frombuffer(row["rounds"], "<u4"), np.frombuffer(row["lengths"], "<u8"))
                expander = repair.Expander(grammar)
                ends = np.cumsum(row["sizes"]).tolist()
                held = expander.read(0, ends[-1]) if wanted is None else None
                picked = [(name, end - size, end) for name, size, end in zip(row["doc_id"], row["sizes"], ends)
                          if wanted is None or name in wanted]
                ids = [(expander.read(a, b) if held is None else held[a:b]).astype("<u4").tobytes() for _, a, b in picked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(picked), pa.int32()), pa.array([name for name, _, _ in picked], pa.int64()),
                     pa.array([row["start"] + a for _, a, _ in picked], pa.int64()), pa.array(ids, pa.binary())],
                    names=["shard", "doc_id", "start", "ids"])

    shards = spark.createDataFrame(offsets, "shard int, before long")
    return (blocks.mapInArrow(read, DOCUMENT_SCHEMA).join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))
