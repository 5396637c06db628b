"""Cutting texts into token-bounded chunks at full stops.

From the last cut, each full stop is considered in turn; once the text from
the cut through that full stop holds more than ``threshold`` tokens (special
tokens included), it becomes a chunk and the next cut follows it. Whatever
remains at the end, if not empty, is the last chunk. Nothing is trimmed, so
the chunks of a text concatenate back to it. Only ``.`` cuts.

The count restarts after each cut, so this is a fold along the text. It runs
as a native ``aggregate`` over the text's sentence pieces: token counts add
up across pieces because a piece always ends at a full stop, which is a
token of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.text import SPECIAL_TOKENS, token_count, token_marks

CHUNK_THRESHOLD = 300
_AFTER_STOP = r"(?<=\.)"


def chunk_spans(text: Column, threshold: int = CHUNK_THRESHOLD) -> Column:
    """Struct of ``ends`` (exclusive end offsets, in code points), ``tokens`` and ``pieces``.

    ``pieces`` counts the sentence pieces of the text up to the end of each chunk.
    """
    pieces = F.split(text, _AFTER_STOP, -1)
    marks = F.split(token_marks(text), _AFTER_STOP, -1)
    # Both arrays are arguments of zip_with, so each is computed once per text.
    steps = F.zip_with(pieces, marks, lambda p, m: F.struct(
        F.length(p).alias("c"),
        F.length(m).alias("t"),
        F.endswith(p, F.lit(".")).alias("stop"),
    ))
    special = F.lit(SPECIAL_TOKENS)
    empty = F.array().cast("array<int>")
    start = F.struct(F.lit(0).alias("acc"), F.lit(0).alias("pos"), F.lit(0).alias("start"),
                     empty.alias("ends"), empty.alias("toks"), F.lit(0).alias("read"), empty.alias("pieces"))

    def step(state, piece):
        pos = state["pos"] + piece["c"]
        acc = state["acc"] + piece["t"]
        cut = piece["stop"] & (acc + special > F.lit(threshold))
        return F.when(cut, F.struct(
            F.lit(0).alias("acc"), pos.alias("pos"), pos.alias("start"),
            F.array_append(state["ends"], pos).alias("ends"),
            F.array_append(state["toks"], acc + special).alias("toks"),
            (state["read"] + 1).alias("read"), F.array_append(state["pieces"], state["read"] + 1).alias("pieces"),
        )).otherwise(F.struct(
            acc.alias("acc"), pos.alias("pos"), state["start"].alias("start"),
            state["ends"].alias("ends"), state["toks"].alias("toks"),
            (state["read"] + 1).alias("read"), state["pieces"].alias("pieces"),
        ))

    def finish(state):
        rest = state["pos"] > state["start"]
        return F.struct(
            F.when(rest, F.array_append(state["ends"], state["pos"])).otherwise(state["ends"]).alias("ends"),
            F.when(rest, F.array_append(state["toks"], state["acc"] + special)).otherwise(state["toks"]).alias("tokens"),
            F.when(rest, F.array_append(state["pieces"], state["read"])).otherwise(state["pieces"]).alias("pieces"),
        )

    return F.aggregate(steps, start, step, finish)


def chunk_texts(text: Column, threshold: int = CHUNK_THRESHOLD) -> Column:
    """Array of the chunks of ``text``, each with its ``text`` and ``tokens``.

    A chunk is joined from its own sentence pieces, so it is never searched
    for in the whole text. The one-element array binds pieces and cuts once
    for all chunks.
    """
    parts = F.array(F.struct(F.split(text, _AFTER_STOP, -1).alias("pieces"), chunk_spans(text, threshold).alias("cut")))

    def chunks(part):
        stops, tokens = part["cut"]["pieces"], part["cut"]["tokens"]

        def chunk(stop, i):
            start = F.when(i == 0, F.lit(0)).otherwise(F.get(stops, i - 1))
            return F.struct(F.array_join(F.slice(part["pieces"], start + 1, stop - start), "").alias("text"),
                            F.get(tokens, i).alias("tokens"))

        return F.transform(stops, chunk)

    return F.get(F.transform(parts, chunks), F.lit(0))


def chunk_text(articles: DataFrame, text_col: str = "text", threshold: int = CHUNK_THRESHOLD) -> DataFrame:
    """Add ``n_chunks``, ``ends`` and ``tokens`` per article; null text gives no row."""
    spans = chunk_spans(F.col(text_col), threshold)
    return (articles.where(F.col(text_col).isNotNull())
            .withColumn("_spans", spans)
            .withColumn("ends", F.col("_spans.ends"))
            .withColumn("tokens", F.col("_spans.tokens"))
            .withColumn("n_chunks", F.size("ends"))
            .drop("_spans"))


def flatten_chunks(articles: DataFrame, keep: list[str], text_col: str = "text",
                   threshold: int = CHUNK_THRESHOLD, chunks: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per chunk: ``keep`` columns, ``chunk_no``, chunk ``text`` and ``tokens_len``.

    ``chunks`` maps the text column to an array of chunks with ``text`` and
    ``tokens``, by default that of ``chunk_texts`` with ``threshold``. Only the
    chunks travel on, not the text they were cut from.
    """
    cut = chunks(F.col(text_col)) if chunks is not None else chunk_texts(F.col(text_col), threshold)
    exploded = (articles.where(F.col(text_col).isNotNull())
                .select(*keep, F.posexplode(cut).alias("chunk_no", "_c")))
    return exploded.select(*keep, F.col("chunk_no").cast("int").alias("chunk_no"),
                           F.col("_c.text").alias("text"), F.col("_c.tokens").alias("tokens_len"))


def chunk_keys(articles: DataFrame, key: str = "doc_id", text_col: str = "text",
               threshold: int = CHUNK_THRESHOLD, spans: Callable[[Column], Column] | None = None) -> DataFrame:
    """Distinct ``key, chunk_no`` of every chunk, without the chunk texts.

    Copies of an article cut alike, so the result is the same with or
    without them; only these narrow rows are shuffled.
    """
    cut = spans(F.col(text_col)) if spans is not None else chunk_spans(F.col(text_col), threshold)
    ends = articles.where(F.col(text_col).isNotNull()).select(key, cut["ends"].alias("_ends"))
    return (ends.select(key, F.posexplode("_ends").alias("chunk_no", "_end"))
            .select(key, F.col("chunk_no").cast("int").alias("chunk_no")).distinct())


def longer_than(text: Column, min_chars: int = 100) -> Column:
    """Texts with strictly more than ``min_chars`` code points."""
    return F.length(text) > F.lit(min_chars)


__all__ = ["CHUNK_THRESHOLD", "chunk_keys", "chunk_spans", "chunk_text", "chunk_texts", "flatten_chunks", "longer_than",
           "token_count"]
