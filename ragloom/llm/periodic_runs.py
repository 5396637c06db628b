"""Stretches of text that repeat themselves: runs of words with a period.

A run is a maximal stretch in which every word equals the one a period later.
They are found with a dictionary of basic factors. For every power of two, equal
stretches of that many words get equal names, made from the names of their two
halves. Where a stretch comes again so soon that both fit in twice its
length, the distance is a possible period. Neighbouring starts that propose the
same distance are steps of one arithmetic progression; joined, they
reach exactly as far as the period holds, so they are the run. A period is read at the
shortest length that covers it, which gives each run once.

Names are kept only for stretches that occur again in their document, so work
falls quickly with the length. All documents of an Arrow batch are treated
together, and a document never leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ragloom.llm.frames import prepare_workers

# A run has at least this many words, and at least this many times its period.
LEAST_WORDS = 6
LEAST_REPEATS = 4

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _progressions(starts: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the neighbouring ``starts`` (ascending) with equal ``periods``."""
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(periods) != 0))
    return np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(starts) - 1]])


def find_runs(words: np.ndarray, ends: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` holds the word numbers of several documents one after another,
    ``ends`` for each word where its document ends. ``least_repeats`` is 3 or
    more: the power of two that covers a period is less than two periods
    long, so it and its next occurrence fit in three.
    """
    if least_repeats < 3:
        raise ValueError("a run must hold its period at least three times")
    found = []
    at = np.arange(len(words))
    names = np.asarray(words, np.int64)
    length = 1
    while len(at):
        # Equal stretches of one document in order of place; sorting is stable and documents do not overlap.
        order = np.argsort(names, kind="stable")
        here, there = at[order[:-1]], at[order[1:]]
        again = (names[order[:-1]] == names[order[1:]]) & (ends[here] == ends[there])
        gap = there - here
        close = again & (gap <= length) & (2 * gap > length)
        if close.any():
            by_place = np.argsort(here[close])
            starts, periods = here[close][by_place], gap[close][by_place]
            first, last = _progressions(starts, periods)
            sizes = starts[last] - starts[first] + length + periods[first]
            enough = sizes >= np.maximum(least_words, least_repeats * periods[first])
            found.append(np.stack([starts[first], sizes, periods[first]], axis=1)[enough])
        # A stretch twice as long can only occur again if both of its halves do.
        repeated = np.zeros(len(at), bool)
        repeated[order[:-1]] |= again
        repeated[order[1:]] |= again
        rank = np.zeros(len(at), np.int64)
        rank[order[1:]] = np.cumsum(names[order[:-1]] != names[order[1:]])
        at, rank = at[repeated], rank[repeated]
        second = np.searchsorted(at, at + length)
        second[second == len(at)] = 0
        whole = (at[second] == at + length) & (at + 2 * length <= ends[at]) if len(at) else np.zeros(0, bool)
        names = rank[whole] * (rank.max(initial=0) + 1) + rank[second[whole]]
        at = at[whole]
        length *= 2
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _texts_without(words: pa.Array, bounds: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The words of each document joined by a space, without the repeats of the runs."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(depth[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(stays)])[bounds].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(stays))), " ")


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", words_col: str = "n_words",
                  collapsed_col: str = "collapsed", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """``docs`` with the text exchanged for its periodic runs and the text without their repeats.

    Words are separated by white space (space, tab, line ends). ``runs_col``
    lists start (number of the first word, from 0), length and smallest
    period of every run, in words, by start and period. ``collapsed_col``
    joins by a space the words that no run has after its first period.
    ``words_col`` counts the words before.
    A null or blank text has no words. Repeated rows and
    ids are judged row by row; other columns stay, but for those named like a
    new one. An empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    new = StructType([StructField(words_col, LongType()), StructField(runs_col, RUNS), StructField(collapsed_col, StringType())])
    names = [name for name in docs.columns if name not in (text_col, *new.names)]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pc.ascii_split_whitespace(batch.column(text_col).fill_null(""))
            words = parts.flatten()
            written = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            edges = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
            bounds = np.concatenate([[0], np.cumsum(written)])[edges]
            words = words.filter(pa.array(written))
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), np.repeat(bounds[1:], np.diff(bounds)), least_words, least_repeats)
            of_doc = np.searchsorted(runs[:, 0], bounds).astype(np.int32)
            from_start = runs[:, 0] - np.repeat(bounds[:-1], np.diff(of_doc))
            listed = pa.StructArray.from_arrays([pa.array(from_start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in names], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(of_doc), listed),
                 _texts_without(words, bounds, runs)], names=[*names, *new.names])

    return docs.mapInArrow(collapse, StructType([*[docs.schema[name] for name in names], *new.fields]))
