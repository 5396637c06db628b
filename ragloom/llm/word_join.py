"""Encoding texts through one table of all distinct words.

A vocabulary whose pieces never cross a word border gives a word the same ids
wherever it stands, so each distinct word of a collection needs encoding only
once. Joining the ids back by position, row by row, would move every
word of every text through a shuffle. Instead a block of documents (one Arrow
batch, bounded in bytes) is first rewritten as numbers into the list of its own
distinct words, and that list is cut into slices by a hash of the word. Then

1. equal slices of all blocks meet, so equal words do,
2. each distinct word is encoded once and its ids go back to all its blocks, and
3. each block takes, position by position, the ids of its word numbers.

A word is moved once per block that has it, not once per occurrence. All words
are treated alike, frequent or not, and nothing is broadcast or collected. Numbers,
words and ids travel as compressed lists, a few bytes each.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from ragloom.llm.frames import prepare_workers

Batches = Iterator[pa.RecordBatch]
# The columns added to texts and word lists on their way to the tasks that join them.
_DEALT = pa.schema({"to": pa.int64(), "place": pa.int32(), "n_words": pa.int32(),
                    "content": pa.struct({"numbers": pa.binary(), "slice_of": pa.binary()}),
                    "listed_in": pa.int64(), "check": pa.int64(), "words": pa.binary()})


def _pack_numbers(values: np.ndarray) -> bytes:
    """Numbers below 2 to the power 32, all lowest bytes first: small numbers leave long runs of zeros."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _pack_values(values: list[bytes]) -> bytes:
    sizes = np.fromiter(map(len, values), "<u4", len(values))
    return zstandard.compress(np.uint32(len(values)).tobytes() + sizes.tobytes() + b"".join(values))


def _unpack_values(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    n = int(np.frombuffer(data, "<u4", 1)[0])
    ends = (4 + 4 * n + np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64)).tolist()
    return [data[begin:end] for begin, end in zip([4 + 4 * n, *ends], ends)]


def _number_words(slices: int) -> Callable[[Batches], Batches]:
    """Exchanges the column ``words`` for their count, and adds rows with the word list, one for each slice.

    The first row of a block carries all its word numbers. ``to`` is the block of a text, and negative for a slice.
    """
    def run(batches: Batches) -> Batches:
        partition = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            if not len(batch):
                continue
            words = batch.column("words")
            coded = words.flatten().dictionary_encode()
            listed = coded.dictionary.cast(pa.binary()).to_pylist()
            slice_of = np.fromiter((zlib.crc32(word) % slices for word in listed), np.int64, len(listed))
            lists: dict[int, list[bytes]] = {}
            for part, word in zip(slice_of.tolist(), listed):
                lists.setdefault(part, []).append(word)
            block, check = partition + number, zlib.crc32(b"\n".join(listed))
            first = {"numbers": _pack_numbers(coded.indices.to_numpy()), "slice_of": _pack_numbers(slice_of)}
            n = len(batch)
            names = [name for name in batch.schema.names if name != "words"]
            kept = [batch.column(name) for name in names]
            for columns in (
                [*kept, np.full(n, block), np.arange(n), pc.list_value_length(words), [first] + [None] * (n - 1), [None] * n, [check] * n, [None] * n],
                [*[pa.nulls(len(lists), column.type) for column in kept], [-1 - part for part in lists], *[[None] * len(lists)] * 3,
                 [block] * len(lists), [check] * len(lists), [_pack_values(found) for found in lists.values()]],
            ):
                if len(columns[-1]):
                    made = [pa.array(column, field.type) for column, field in zip(columns[len(kept):], _DEALT)]
                    yield pa.RecordBatch.from_arrays([*columns[:len(kept)], *made], names=[*names, *_DEALT.names])

    return run


def _word_ids(encode: Callable[[list[str]], list[bytes]]) -> Callable[[Batches], Batches]:
    """Exchanges packed words for their packed ids; rows come sorted by slice, and words of one slice are remembered."""
    def run(batches: Batches) -> Batches:
        current, known = None, {}
        for batch in batches:
            ids = []
            for part, packed in zip(batch.column("to").to_pylist(), batch.column("words").to_pylist()):
                if part != current:
                    current, known = part, {}
                words = _unpack_values(packed)
                new = [word for word in words if word not in known]
                known.update(zip(new, encode([word.decode() for word in new]) if new else []))
                ids.append(_pack_values([known[word] for word in words]))
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in ("listed_in", "to", "check")], pa.array(ids, pa.binary())],
                                             names=["listed_in", "to", "check", "word_ids"])

    return run


def encode_by_word(docs: DataFrame, words: Column, encode: Callable[[list[str]], list[bytes]], text_col: str, ids_col: str,
                   finish: Callable[[pa.Array], list[pa.Array]] | None = None, added: StructType | None = None) -> DataFrame:
    """``docs`` with ``text_col`` exchanged for ``ids_col``: the ids of its ``words``, one after another.

    ``words`` is an array column, never null. ``encode`` turns distinct words
    into their ids as bytes. ``finish`` may turn the joined ids of a block of
    documents into the values of ``ids_col`` and of the columns ``added``.
    Other columns stay, but for those that the new ones replace. ``docs`` is best a
    saved table: if a lost task ran again on rows in another order, the job would end with an error.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    added = added or StructType()
    new = [StructField(ids_col, BinaryType()), *added.fields]
    kept = [f for f in docs.schema.fields if f.name not in (text_col, *[field.name for field in new])]
    # Kept columns go by position, so that none clashes with a column made here.
    places = [f"kept_{k}" for k in range(len(kept))]
    inner = StructType([StructField(place, field.dataType) for place, field in zip(places, kept)])
    numbered = StructType([*inner.fields, *from_arrow_schema(_DEALT).fields])
    # Twice as many slices as tasks, so that hashing deals them evenly.
    slices = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (docs.select(*[F.col(f"`{field.name}`").alias(place) for place, field in zip(places, kept)], words.alias("words"))
             .mapInArrow(_number_words(slices), numbered).repartition("to"))
    # Texts and word lists are dealt by one shuffle, read twice. A plain filter would be moved
    # in front of it and make two of it; one that names the partition stays behind.
    to = F.when(F.spark_partition_id() >= 0, F.col("to"))
    encoded = (dealt.where(to < 0).sortWithinPartitions("to")
               .mapInArrow(_word_ids(encode), "listed_in long, to long, check long, word_ids binary"))

    def join_positions(texts: pa.Table, table: pa.Table) -> pa.Table:
        texts = texts.sort_by("place").combine_chunks()
        if pc.count_distinct(pa.chunked_array([*texts.column("check").chunks, *table.column("check").chunks])).as_py() != 1:
            raise RuntimeError("the texts came in another order when a lost task ran again; save them as a table first")
        content = texts.column("content")[0].as_py()
        ends = np.concatenate([[0], np.cumsum(texts.column("n_words").to_numpy())]).astype(np.int32)
        # Ids come in order of slice, and within one in the order of the word list.
        order = np.argsort(_unpack_numbers(content["slice_of"]), kind="stable")
        at = np.empty(len(order), np.int64)
        at[order] = np.arange(len(order))
        found = pa.array([value for packed in table.sort_by([("to", "descending")]).column("word_ids").to_pylist() for value in _unpack_values(packed)], pa.binary())
        by_position = found.take(pa.array(at[_unpack_numbers(content["numbers"])]))
        ids = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), by_position), b"")
        return pa.Table.from_arrays([*[texts.column(place) for place in places], *(finish(ids) if finish else [ids])],
                                    names=[*places, *[f"new_{k}" for k in range(len(new))]])

    outer = StructType([*inner.fields, *[StructField(f"new_{k}", field.dataType) for k, field in enumerate(new)]])
    found = dealt.where(to >= 0).groupBy("to").cogroup(encoded.groupBy("listed_in")).applyInArrow(join_positions, outer)
    return found.toDF(*[field.name for field in [*kept, *new]])
