"""Chunking at full stops with a subword tokenizer loaded from a file.

The cut rule is the one of ``chunking``: a chunk ends at the first full stop by
which it holds more than ``threshold`` tokens. With a subword tokenizer the
count of a span is not the sum of its sentences' counts, as words may run across
a full stop. Each article is tokenized once, and the tokens of its whole words
bound the count of any span from above. Only full stops whose bound passes the
threshold are candidates; there the span is counted exactly.

The tokenizer runs inside Arrow-batched Python tasks, loaded once per
worker process; Spark spreads the articles over the tasks.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ragloom.functions.text import SPECIAL_TOKENS
from ragloom.operators.chunking import CHUNK_THRESHOLD, chunk_keys, flatten_chunks
from ragloom.session import ship_package

SPANS_TYPE = "struct<ends: array<int>, tokens: array<int>>"
CHUNKS_TYPE = "array<struct<text: string, tokens: int>>"

# The vocabulary used when none is given: word-level BPE, in the folder that
# the environment variable TOKENIZER_DIR names.
DEFAULT_VOCABULARY = "word_bpe_49k.json"

_FULL_STOP = re.compile(r"\.")
# Most tokens that one character of a cut word can give: one per byte.
_TOKENS_PER_CHAR = 4

_LOADED: dict[str, object] = {}
_SHIPPED: set[tuple[str, str]] = set()


def default_tokenizer_path() -> str:
    """Path of the default vocabulary file; raises when TOKENIZER_DIR is not set."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("TOKENIZER_DIR names no folder with vocabularies; pass tokenizer_path")
    return os.path.join(folder, DEFAULT_VOCABULARY)


def ship_tokenizer(spark, path: str) -> None:
    """Send the vocabulary file to every executor with ``addFile`` (once per application)."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _SHIPPED:
        spark.sparkContext.addFile(path)
        _SHIPPED.add(key)


def load_tokenizer(path: str):
    """The ``tokenizers`` tokenizer stored at ``path``, once per process.

    On an executor without that path the copy sent by ``ship_tokenizer`` is
    used. Special-token strings inside a text are read as ordinary text, and
    the library's own thread pool is left off, as Spark already runs one
    task per core.
    """
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from pyspark import SparkFiles
        from tokenizers import Tokenizer

        local = path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))
        tokenizer = Tokenizer.from_file(local)
        tokenizer.encode_special_tokens = True
        _LOADED[path] = tokenizer
    return _LOADED[path]


def cut_text(text: str, tokenizer, threshold: int = CHUNK_THRESHOLD,
             special_tokens: int = SPECIAL_TOKENS) -> tuple[list[int], list[int]]:
    """End offsets (code points, exclusive) and token counts of the chunks of ``text``, special tokens included."""
    def count(begin: int, end: int) -> int:
        return len(tokenizer.encode(text[begin:end], add_special_tokens=False).ids) + special_tokens

    whole = tokenizer.encode(text, add_special_tokens=False)
    offsets = np.array(whole.offsets, np.int64).reshape(-1, 2)
    firsts = np.flatnonzero(np.diff(np.array(whole.word_ids, np.int64), prepend=-1))
    tokens_at = np.append(firsts, len(offsets))  # tokens before each word
    word_starts = np.append(offsets[firsts, 0], len(text))
    word_ends = offsets[tokens_at[1:] - 1, 1]

    stops = np.array([match.end() for match in _FULL_STOP.finditer(text)], np.int64)
    complete = np.searchsorted(word_ends, stops, "right")
    # Most tokens before each stop: those of complete words and what a cut word can give.
    reach = np.maximum.accumulate(tokens_at[complete] + _TOKENS_PER_CHAR * np.maximum(stops - word_starts[complete], 0))

    ends, tokens, start, at = [], [], 0, 0
    while at < len(stops):
        # The first word of a chunk may be cut, or be read differently at the start of a text.
        word = int(np.searchsorted(word_ends, start, "right"))
        cut_word = _TOKENS_PER_CHAR * int(word_ends[word] - start) if word < len(word_ends) else 0
        spare = threshold - special_tokens - cut_word
        if spare >= 0:
            at = max(at, int(np.searchsorted(reach, tokens_at[min(word + 1, len(word_ends))] + spare, "right")))
        sizes = ((i, count(start, int(stops[i]))) for i in range(at, len(stops)))
        at, size = next(((i, n) for i, n in sizes if n > threshold), (len(stops), 0))
        if size:
            start = int(stops[at])
            ends.append(start)
            tokens.append(size)
            at += 1
    if start < len(text):
        ends.append(len(text))
        tokens.append(count(start, len(text)))
    return ends, tokens


def subword_spans(text: Column, tokenizer_path: str, threshold: int = CHUNK_THRESHOLD,
                  special_tokens: int = SPECIAL_TOKENS) -> Column:
    """Struct of chunk ``ends`` and ``tokens`` counted by the tokenizer at ``tokenizer_path``.

    ``special_tokens`` is added to every count, for the start and end
    markers a model puts around each text; a null text gives null fields.
    """
    @pandas_udf(SPANS_TYPE)
    def spans(texts: pd.Series) -> pd.DataFrame:
        tokenizer = load_tokenizer(tokenizer_path)
        ends, toks = [], []
        for value in texts:
            if value is None:
                ends.append(None)
                toks.append(None)
            else:
                e, t = cut_text(value, tokenizer, threshold, special_tokens)
                ends.append(e)
                toks.append(t)
        return pd.DataFrame({"ends": ends, "tokens": toks})

    # Non-deterministic only so that Catalyst never inlines the struct into
    # each field it is read by, which would run the tokenizer once per field.
    return spans.asNondeterministic()(text)


def subword_chunks(text: Column, tokenizer_path: str, threshold: int = CHUNK_THRESHOLD,
                   special_tokens: int = SPECIAL_TOKENS) -> Column:
    """Array of the chunks of ``text`` with their ``text`` and ``tokens``, counted by the tokenizer."""
    @pandas_udf(CHUNKS_TYPE)
    def chunks(texts: pd.Series) -> pd.Series:
        tokenizer = load_tokenizer(tokenizer_path)
        found = []
        for value in texts:
            ends, tokens = cut_text(value or "", tokenizer, threshold, special_tokens)
            found.append([{"text": value[a:b], "tokens": n} for a, b, n in zip([0, *ends], ends, tokens)])
        return pd.Series(found, dtype=object)

    return chunks.asNondeterministic()(text)


def chunk_text_subword(articles: DataFrame, tokenizer_path: str, text_col: str = "text",
                       threshold: int = CHUNK_THRESHOLD, special_tokens: int = SPECIAL_TOKENS) -> DataFrame:
    """Add ``n_chunks``, ``ends`` and ``tokens`` per article; null text gives no row."""
    ship_package(articles.sparkSession)
    ship_tokenizer(articles.sparkSession, tokenizer_path)
    spans = subword_spans(F.col(text_col), tokenizer_path, threshold, special_tokens)
    staged = articles.where(F.col(text_col).isNotNull()).withColumn("_spans", spans)
    return (staged.withColumn("ends", F.col("_spans.ends"))
            .withColumn("tokens", F.col("_spans.tokens"))
            .withColumn("n_chunks", F.size("ends"))
            .drop("_spans"))


def flatten_chunks_subword(articles: DataFrame, keep: list[str], tokenizer_path: str, text_col: str = "text",
                           threshold: int = CHUNK_THRESHOLD, special_tokens: int = SPECIAL_TOKENS) -> DataFrame:
    """One row per chunk (``keep``, ``chunk_no``, ``text``, ``tokens_len``), counted by the tokenizer."""
    ship_package(articles.sparkSession)
    ship_tokenizer(articles.sparkSession, tokenizer_path)
    def chunks(text: Column) -> Column:
        return subword_chunks(text, tokenizer_path, threshold, special_tokens)

    return flatten_chunks(articles, keep, text_col, threshold, chunks)


def chunk_keys_subword(articles: DataFrame, tokenizer_path: str, key: str = "doc_id", text_col: str = "text",
                       threshold: int = CHUNK_THRESHOLD, special_tokens: int = SPECIAL_TOKENS) -> DataFrame:
    """Distinct ``key, chunk_no`` of every chunk counted by the tokenizer, without the texts."""
    ship_package(articles.sparkSession)
    ship_tokenizer(articles.sparkSession, tokenizer_path)
    return chunk_keys(articles, key, text_col, threshold,
                      spans=lambda text: subword_spans(text, tokenizer_path, threshold, special_tokens))
