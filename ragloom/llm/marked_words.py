"""Encoding and decoding with a ``sentencepiece`` vocabulary, each distinct marked word once.

The vocabulary writes a space as a mark in front of the word it precedes. No
piece has a mark behind another character, so a run of marks with the word
after it is encoded alike in every text, and texts are encoded through the
table of distinct marked words (``word_join``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ragloom.llm.frames import prepare_workers, text_or_empty
from ragloom.llm.tokens import local_file
from ragloom.llm.word_join import encode_by_word

# The vocabulary used by default, in the folder TOKENIZER_DIR names.
VOCABULARY = "piece_bpe_32k.model"
# How the vocabulary writes a space.
MARK = "▁"

_PROCESSORS: dict[str, object] = {}


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the default vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _processor(path: str):
    """The vocabulary at ``path``, loaded once per Python worker."""
    if path not in _PROCESSORS:
        from sentencepiece import SentencePieceProcessor

        _PROCESSORS[path] = SentencePieceProcessor(model_file=local_file(path))
    return _PROCESSORS[path]


def check_vocabulary(path: str) -> None:
    """Raise ValueError where a word's ids could depend on the words around it.

    That is so if a piece has a mark behind another character, or if the
    vocabulary changes texts before it encodes them.
    """
    processor = _processor(path)
    crossing = re.compile(f"[^{MARK}]{MARK}")
    if any(crossing.search(processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        raise ValueError(f"{path} has pieces that cross the border between words")
    sample = "  ﬁ ½　é\tA  "
    if processor.normalize(sample) != MARK + sample.replace(" ", MARK):
        raise ValueError(f"{path} changes white space or letters before encoding")


def marked_words(text: Column) -> Column:
    """The marked words of a text in order: each run of marks with what follows it. An empty text has none."""
    marked = F.concat(F.lit(MARK), F.translate(text, " ", MARK))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(marked, f"(?<!{MARK})(?={MARK})"))


def _encode(path: str) -> Callable[[list[str]], list[bytes]]:
    def encode(words: list[str]) -> list[bytes]:
        processor = _processor(path)
        # The library puts a mark in front of every text but the empty one, so the first mark is left out.
        found = processor.encode([word[1:] for word in words], num_threads=1)
        alone = [processor.piece_to_id(MARK)]
        return [np.array(ids if word != MARK else alone, "<u4").tobytes() for word, ids in zip(words, found)]

    return encode


def _texts(path: str, ids: pa.Array) -> pa.Array:
    """The decoded text of each value of ``ids``; null stays null."""
    processor = _processor(path)
    numbers = (None if value is None else np.frombuffer(value, "<u4").tolist() for value in ids.to_pylist())
    return pa.array([None if value is None else processor.decode(value) for value in numbers], pa.string())


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids", ends: bool = True,
                 decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the text exchanged for its ids (little-endian unsigned 32-bit integers).

    The ids are those that the ``sentencepiece`` library gives the whole text,
    with the begin and end ids around them if ``ends``. A null text counts as
    empty. With ``decoded_col`` the ids are decoded again in the same pass.
    Rows are neither dropped nor merged; other columns stay, but for those
    named like a new one. An empty table gives an empty result.
    """
    check_vocabulary(model_path)
    docs.sparkSession.sparkContext.addFile(model_path)

    def finish(ids: pa.Array) -> list[pa.Array]:
        if ends:
            processor = _processor(model_path)
            begin, end = (np.array([i], "<u4").tobytes() for i in (processor.bos_id(), processor.eos_id()))
            ids = pa.array([begin + value + end for value in ids.to_pylist()], pa.binary())
        return [ids, _texts(model_path, ids)] if decoded_col else [ids]

    added = StructType([StructField(decoded_col, StringType())] if decoded_col else [])
    return encode_by_word(docs, marked_words(text_or_empty(text_col)), _encode(model_path), text_col, ids_col, finish, added)


def decode_ids(encoded: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``text_col`` added (or replaced): the text of its ids, null for null."""
    prepare_workers(encoded.sparkSession)
    encoded.sparkSession.sparkContext.addFile(model_path)
    names = [name for name in encoded.columns if name != text_col]

    def decode(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _texts(model_path, batch.column(len(names)))], names=[*names, text_col])

    schema = StructType([*[encoded.schema[name] for name in names], StructField(text_col, StringType())])
    ids = F.col(f"`{ids_col}`").cast(BinaryType()).alias(text_col)
    return encoded.select(*[F.col(f"`{name}`") for name in names], ids).mapInArrow(decode, schema)
