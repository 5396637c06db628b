"""Encoding and decoding with a table of distinct words.

Spark splits the texts into words and counts the distinct ones. The frequent
words, which make up most of any text, are encoded once each and sent to all
tasks; their number has a fixed bound. A task looks up the words of its
documents in that table and puts the ids back in the words' places. A rare
word outside the table is encoded by the task that meets it: joining the rare
words by a shuffle would move more bytes than the texts have. Decoding joins
ids to the written pieces of the vocabulary, which is bounded by the
vocabulary's size. Text is never shuffled or cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from ragloom.llm.frames import prepare_workers
from ragloom.llm.tokens import REMEMBERED_LENGTH, worker_encoder, written_pieces

# Most words that the table sent to every task holds.
TABLE_WORDS = 120_000

Batches = Iterator[pa.RecordBatch]

def frequent_words(docs: DataFrame, text_col: str = "text", most: int = TABLE_WORDS) -> DataFrame:
    """The most frequent distinct ``word``s of all texts, at most ``most`` of them."""
    words = (docs.select(F.explode(F.split(F.col(f"`{text_col}`"), "[ \n]")).alias("word"))
             .groupBy("word").agg(F.count("*").alias("n"))
             .where(f"n > 1 AND length(word) BETWEEN 1 AND {REMEMBERED_LENGTH}")
             .withColumn("level", F.floor(F.log2("n") * 4).cast("int")).checkpoint())
    # A few hundred levels of frequency say from where on the words fit.
    room, least = most, None
    for level, n in sorted(((r["level"], r["count"]) for r in words.groupBy("level").count().collect()), reverse=True):
        room -= n
        if room < 0:
            break
        least = level
    return words.where(F.col("level") >= F.lit(least).cast("int")).select("word")


def encode_words(words: DataFrame, tokenizer_path: str) -> DataFrame:
    """``word`` and its ``ids``; each distinct word is encoded once."""
    def encode(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            ids = [encoder[word] for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["word", "ids"])

    return words.select("word").mapInArrow(encode, "word string, ids binary")


def _replaced(schema: StructType, column: str, name: str, kind: DataType) -> StructType:
    """``schema`` with ``column`` exchanged for ``name``."""
    kept = [field for field in schema.fields if field.name not in (column, name)]
    return StructType([*kept, StructField(name, kind)])


def _exchange(batch: pa.RecordBatch, column: str, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in (column, name)]
    return pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], values], names=[*kept, name])


def _encoder(docs: DataFrame, tokenizer_path: str, text_col: str, ids_col: str, table_words: int) -> Callable[[Batches], Batches]:
    """Exchanges texts for ids in batches, with the table of distinct words at hand."""
    spark = docs.sparkSession
    prepare_workers(spark)
    spark.sparkContext.addFile(tokenizer_path)
    table = encode_words(frequent_words(docs, text_col, table_words), tokenizer_path).collect()
    known = spark.sparkContext.broadcast({row["word"]: bytes(row["ids"]) for row in table})

    def encode(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_path, known.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch.column(text_col)]
            yield _exchange(batch, text_col, ids_col, pa.array(ids, pa.binary()))

    return encode


def _decoder(spark: SparkSession, tokenizer_path: str, ids_col: str, text_col: str) -> Callable[[Batches], Batches]:
    """Adds the text of ids in batches, by taking each id's piece from the table of pieces."""
    prepare_workers(spark)
    table = spark.sparkContext.broadcast(written_pieces(tokenizer_path))

    def decode(batches: Batches) -> Batches:
        pieces = pa.array(table.value, pa.string())
        for batch in batches:
            texts = []
            for ids in batch.column(ids_col):
                numbers = pa.Array.from_buffers(pa.uint32(), len(ids.as_buffer()) // 4, [None, ids.as_buffer()])
                texts.append(pc.binary_join(pa.ListArray.from_arrays([0, len(numbers)], pieces.take(numbers)), " ")[0].as_py())
            yield _exchange(batch, text_col, text_col, pa.array(texts, pa.string()))

    return decode


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids",
                 table_words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with the text exchanged for its ids (little-endian unsigned 32-bit integers).

    A null text has no ids, like an empty one. Other columns stay; one named
    ``ids_col`` is replaced. Rows are neither dropped nor merged.
    """
    encode = _encoder(docs, tokenizer_path, text_col, ids_col, table_words)
    return docs.mapInArrow(encode, _replaced(docs.schema, text_col, ids_col, BinaryType()))


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``text_col`` added: the pieces of its ids, special ones too, joined by spaces."""
    decode = _decoder(encoded.sparkSession, tokenizer_path, ids_col, text_col)
    return encoded.mapInArrow(decode, _replaced(encoded.schema, text_col, text_col, StringType()))


def round_trip(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids",
               decoded_col: str = "decoded", table_words: int = TABLE_WORDS) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one pass, which needs half the Python workers."""
    encode = _encoder(docs, tokenizer_path, text_col, ids_col, table_words)
    decode = _decoder(docs.sparkSession, tokenizer_path, ids_col, decoded_col)
    schema = _replaced(_replaced(docs.schema, text_col, ids_col, BinaryType()), decoded_col, decoded_col, StringType())
    return docs.mapInArrow(lambda batches: decode(encode(batches)), schema)
