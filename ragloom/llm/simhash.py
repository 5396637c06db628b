"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Equal fingerprints collapse first, so a group of thousands of copies is one
fingerprint. If two 64-bit fingerprints differ in at most ``radius`` bits, then
at least one of ``radius + 1`` bit blocks is the same in both. Spark groups the
fingerprints by block value; inside a group they are sorted by their number of
set bits and compared exactly, tile against tile, with NumPy's exclusive-or and
bit count. Two tiles whose bit counts differ by more than the radius cannot
hold a link and are skipped. No pairs are listed: a group gives at most one
link per fingerprint, which keeps what is connected connected.

A group too large for one task is linked without comparing pairs: two
fingerprints are within two bits exactly when some 64-bit value is within one
bit of both, and at most 65 fingerprints are within one bit of a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragloom.llm.components import connected_components
from ragloom.llm.frames import prepare_workers, whole_row
from ragloom.session import checkpoint_root

SHINGLE_WORDS = 3
RADIUS = 2
TILE = 2048
# Largest group of different fingerprints with one block value that a single task compares.
GROUP_LIMIT = 50_000
_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit integer.

    A bit is set if over half of the shingles' hashes have it. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8)
        set_bits += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and a hash of the text (``text_hash``) of every row."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marks, pa.int64())],
                                             names=["doc_id", "text_hash", "fingerprint"])

    text = F.col(f"`{text_col}`")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after linking the rows ``a[i]`` and ``b[i]``; a label is the smallest row of its part."""
    while True:
        one, two = labels[a], labels[b]
        apart = one != two
        if not apart.any():
            return labels
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def link_group(marks: np.ndarray, radius: int = RADIUS, tile: int = TILE) -> np.ndarray:
    """For each of the distinct ``marks`` the position of a mark that stands for all it is linked to."""
    weight = np.bitwise_count(marks)
    order = np.argsort(weight, kind="stable")
    marks, weight = marks[order], weight[order].astype(np.int64)
    labels = np.arange(len(marks))
    for i in range(0, len(marks), tile):
        rows = marks[i:i + tile]
        highest = weight[min(i + tile, len(marks)) - 1]
        for j in range(i, len(marks), tile):
            if weight[j] - highest > radius:
                break
            near = np.bitwise_count(rows[:, None] ^ marks[None, j:j + tile]) <= radius
            a, b = np.nonzero(near)
            labels = _merge(labels, a + i, b + j)
    found = np.empty(len(marks), np.int64)
    found[order] = order[labels]
    return found


def _links(radius: int):
    """Compares the fingerprints of each run of equal (block, value) in sorted batches."""
    def linked(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1), [True]))) if len(keys) else np.zeros(1, int)
        a, b = [], []
        for at in np.flatnonzero(np.diff(edges) > 1):
            group = marks[edges[at]:edges[at + 1]]
            root = group[link_group(group, radius)]
            a.append(group[root != group])
            b.append(root[root != group])
        empty = [np.empty(0, np.uint64)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or empty).view(np.int64)) for x in (a, b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, marks = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            new = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            keys, marks = np.concatenate([keys, new]), np.concatenate([marks, batch.column(2).to_numpy().view(np.uint64)])
            # The last group may go on in the next batch.
            own = (keys == keys[-1]).all(axis=1) if len(keys) else np.empty(0, bool)
            yield linked(keys[~own], marks[~own])
            keys, marks = keys[own], marks[own]
        yield linked(keys, marks)

    return run


def near_links(marks: DataFrame, radius: int = RADIUS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints within ``radius`` (0 to 2) bits of each other.

    ``marks`` holds distinct values in a column ``fingerprint``.
    """
    if not 0 <= radius <= 2:
        raise ValueError("radius must be 0, 1 or 2")
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:])]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    blocks = F.array(*[F.struct(F.lit(i).cast("long").alias("block"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
                       for i, mask in enumerate(signed)])
    keyed = marks.select(F.explode(blocks).alias("key"), "fingerprint").select("key.block", "key.value", "fingerprint")
    large = keyed.groupBy("block", "value").agg(F.count("*").alias("n")).where(F.col("n") > group_limit).drop("n").checkpoint()
    some_large = not large.isEmpty()
    small = keyed.join(large, ["block", "value"], "left_anti") if some_large else keyed
    links = (small.repartition("block", "value").sortWithinPartitions("block", "value")
             .mapInArrow(_links(radius), "a long, b long"))
    if some_large:
        links = links.union(_links_by_middle(keyed.join(large, ["block", "value"], "left_semi").select("fingerprint").distinct(), radius))
    return links


def _links_by_middle(marks: DataFrame, radius: int) -> DataFrame:
    """The links of any number of fingerprints, through the values within one bit of them."""
    flips = [F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)]
    near = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(flip) for flip in flips])
    around = marks.select("fingerprint", F.explode(near if radius else F.array("fingerprint")).alias("middle"))
    same = Window.partitionBy("middle")
    other = F.min("fingerprint") if radius != 1 else F.max(F.when(F.col("fingerprint") == F.col("middle"), F.col("fingerprint")))
    return (around.select(F.col("fingerprint").alias("a"), other.over(same).alias("b")).where("a <> b").distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int, group_limit: int) -> DataFrame:
    """Fingerprints of all rows with ``root``, a fingerprint that names the group, and ``component_id``."""
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    marks = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(marks.select("fingerprint"), radius, group_limit))
    rooted = (marks.join(roots, marks["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest id reachable over links) of every row.

    Null and empty texts have fingerprint zero and are linked like any other.
    A group without any id has a null ``component_id``. Repeated rows are all
    returned. An empty table gives an empty result; other columns are ignored.
    """
    return (_grouped(docs, id_col, text_col, shingle_words, radius, group_limit)
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of near duplicates: that of the smallest id.

    A null id comes last. Of rows repeated with the same id and text one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    kept = (_grouped(docs, id_col, text_col, shingle_words, radius, GROUP_LIMIT).groupBy("root").agg(first)
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")))
    rows = docs.select(whole_row(docs).alias("row"), F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("hash"))
    matched = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash")), "left_semi")
    repeats = Window.partitionBy("id", "hash").orderBy(F.xxhash64("row"))
    return matched.withColumn("copy", F.row_number().over(repeats)).where("copy = 1").select("row.*")
