"""Removing passages that an earlier document already has, found with suffix arrays.

A byte goes if it lies in a ``width``-byte string that also starts in a document
with a smaller id. Two equal strings must meet in one task to be found, without
moving the text of all documents or gathering a common passage in one place:

1. Each string belongs to an anchor: the smallest hash of the ``ANCHOR_BYTES``
   long strings inside it. Equal strings have equal anchors. Neighbouring strings
   with one anchor form a piece of text.
2. Copies of a piece are merged as early as possible, first within each input
   chunk, then by anchor. Only the smallest document keeps a copy; in the
   others the piece is covered as a whole. For this only hashes move.
3. Different pieces with one anchor can still share strings. Their texts are
   fetched and dealt to shards. Each shard builds a suffix array by induced
   sorting and the permuted common prefixes (``suffix_array``); neighbouring
   suffixes with ``width`` bytes in common are equal strings.
4. Around a very common passage an anchor has more different pieces than one
   suffix array can take. Each string in them becomes a piece of its own, with
   its hash as anchor, and goes through step 2 again.
5. The covered ranges of a document are united and cut out of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.frames import prepare_workers
from ragloom.llm.suffix_array import common_prefixes, suffix_array
from ragloom.session import checkpoint_root

WIDTH = 50
ANCHOR_BYTES = 24
# Strings per piece at most; a piece of a periodic text would have no end otherwise.
PIECE_STRINGS = 64
# Text whose pieces are merged before they are shuffled, and text of one suffix array.
CHUNK_BYTES = 12 << 20
SHARD_BYTES = 2 << 20
# Single strings that are merged before they are shuffled.
CHUNK_STRINGS = 1 << 20
# Largest table of byte ranges sent to every task; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], np.uint64)
Batches = Iterator[pa.RecordBatch]
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
SPANS_TYPE = "array<struct<start: long, stop: long>>"


def string_anchors(data: np.ndarray, width: int = WIDTH, size: int = ANCHOR_BYTES) -> np.ndarray:
    """For every ``width``-byte string of ``data`` the smallest hash of a ``size``-byte string inside it."""
    hashes = {1: data.astype(np.uint64) + np.uint64(1)}
    length = 1
    while 2 * length <= size:
        half = hashes[length]
        double = half[:-length] * _ODD[length.bit_length() % 4] + half[length:]
        hashes[2 * length] = double ^ (double >> np.uint64(29))
        length *= 2
    joined = hashes[length]
    for part in sorted(hashes, reverse=True)[1:]:
        if length + part <= size:
            joined = joined[:len(data) - length - part + 1] * _ODD[part.bit_length() % 4] + hashes[part][length:]
            length += part
    joined = (joined ^ (joined >> np.uint64(32))) * _ODD[4]
    lowest = joined ^ (joined >> np.uint64(31))
    span, reach = width - size + 1, 1
    while 2 * reach <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    return np.minimum(lowest[:len(lowest) - (span - reach)], lowest[span - reach:]) if reach < span else lowest


def pieces_of(text: bytes, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings, anchor and content hash of each piece of ``text`` (at least ``width`` bytes)."""
    anchors = string_anchors(np.frombuffer(text, np.uint8), width)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    counts = np.diff(np.append(starts, len(anchors)))
    if counts.max() > PIECE_STRINGS:
        parts = -(-counts // PIECE_STRINGS)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        left = np.repeat(counts, parts) - within * PIECE_STRINGS
        starts, counts = np.repeat(starts, parts) + within * PIECE_STRINGS, np.minimum(left, PIECE_STRINGS)
    ends = (starts + counts + width - 1).tolist()
    content = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends)], np.uint64)
    content[content == 0] = 1
    return starts, counts, anchors[starts], content


def first_copies(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pieces by anchor and content, and which of them are in the smallest document with that piece."""
    doc, anchor, content = (np.ascontiguousarray(pieces[name]) for name in ("doc", "anchor", "content"))
    # One number holds the anchor and half of the content hash, which sorts much faster than both in full.
    key = (anchor.astype(np.uint64) << np.uint64(32)) | (content >> np.uint64(32))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    if (same & (content[order][1:] != content[order][:-1])).any():
        order = np.lexsort((content, anchor))
        same = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
    new = np.concatenate(([True], ~same))
    doc = doc[order]
    return order, doc == np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]


# A piece of text: its document, a hash of its text, which tells apart texts stored under one id, where it starts,
# its number of strings, and hashes of its anchor and content. Anchors only need to differ within a group.
PIECE = np.dtype([("doc", "<i8"), ("mark", "<i8"), ("start", "<u4"), ("count", "u1"), ("anchor", "<u4"), ("content", "<u8")])
PACKED = "part int, first long, " + ", ".join(f"{name} binary" for name in PIECE.names)


def _mark(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _packed(part: int, pieces: np.ndarray) -> pa.RecordBatch:
    """Pieces as one row of binary columns; document ids are written as offsets from the smallest."""
    first = int(pieces["doc"].min())
    offsets = pieces["doc"] - first
    columns = [offsets.astype("<u4") if offsets.max() < 1 << 32 else offsets,
               *[np.ascontiguousarray(pieces[name]) for name in PIECE.names[1:]]]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                                       *[pa.array([column.tobytes()], pa.binary()) for column in columns]],
                                      names=["part", "first", *PIECE.names])


def _unpacked(row: dict) -> np.ndarray:
    pieces = np.empty(len(row["count"]), PIECE)
    pieces["doc"] = np.frombuffer(row["doc"], "<u4" if len(row["doc"]) == 4 * len(pieces) else "<i8")
    pieces["doc"] += row["first"]
    for name in PIECE.names[1:]:
        pieces[name] = np.frombuffer(row[name], PIECE[name])
    return pieces


def _dealt(pieces: np.ndarray, part: np.ndarray, parts: int) -> Batches:
    """One packed row for each value of ``part``."""
    order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
    pieces, cuts = pieces[order], np.append(0, np.cumsum(np.bincount(part, minlength=parts)))
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        yield _packed(i, pieces[cuts[i]:cuts[i + 1]])


def _parts(batches: Batches) -> Iterator[np.ndarray]:
    """All pieces of each part, from rows sorted by part."""
    part, found = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part and found:
                yield np.concatenate(found)
                found = []
            part = row["part"]
            found.append(_unpacked(row))
    if found:
        yield np.concatenate(found)


def _merged(found: list[np.ndarray], anchors: list[np.ndarray], parts: int) -> Batches:
    """The pieces of one chunk, dealt by anchor; those covered within the chunk have content zero and are dealt by document."""
    if not found:
        return
    pieces, anchor = np.concatenate(found), np.concatenate(anchors)
    pieces["anchor"] = anchor & np.uint64(0xFFFFFFFF)
    part = ((anchor >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    order, first = first_copies(pieces)
    pieces, part = pieces[order], part[order]
    pieces["content"][~first] = 0
    pieces["anchor"][~first] = 0
    part[~first] = pieces["doc"][~first] % parts
    yield from _dealt(pieces, part, parts)


def _hash_pieces(parts: int, width: int):
    """The pieces of all texts, merged by chunks of documents."""
    def run(batches: Batches) -> Batches:
        found, anchors, held = [], [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = (value.as_py() or "").encode()
                if doc is None or len(text) < width:
                    continue
                starts, counts, anchor, content = pieces_of(text, width)
                pieces = np.empty(len(starts), PIECE)
                pieces["doc"], pieces["mark"], pieces["start"], pieces["count"], pieces["content"] = doc, _mark(text), starts, counts, content
                found.append(pieces)
                anchors.append(anchor)
                held += len(text)
                if held >= CHUNK_BYTES:
                    yield from _merged(found, anchors, parts)
                    found, anchors, held = [], [], 0
        yield from _merged(found, anchors, parts)

    return run


def _hash_strings(parts: int, width: int):
    """Every string that starts in a ``crowded`` range of a text as a piece of its own, merged by chunks."""
    def run(batches: Batches) -> Batches:
        found, anchors, held = [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"].encode()
                if row["mark"] != _mark(text):
                    continue
                starts = np.concatenate([np.arange(s["start"], s["stop"]) for s in row["crowded"]])
                hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(text[i:i + width]) for i in starts.tolist()]), np.uint64).reshape(-1, 2)
                pieces = np.empty(len(starts), PIECE)
                pieces["doc"], pieces["mark"], pieces["start"], pieces["count"] = row["doc_id"], row["mark"], starts, 1
                pieces["content"] = np.maximum(hashes[:, 0], np.uint64(1))
                found.append(pieces)
                anchors.append(hashes[:, 1])
                held += len(starts)
                if held >= CHUNK_STRINGS:
                    yield from _merged(found, anchors, parts)
                    found, anchors, held = [], [], 0
        yield from _merged(found, anchors, parts)

    return run


def _match_pieces(parts: int, width: int, shard_bytes: int):
    """Pieces covered by a copy in a smaller document and pieces to compare, dealt by document.

    Content is zero for covered pieces, one for those to compare, and two for
    those to compare whose anchor has over ``shard_bytes`` of different text.
    """
    def run(batches: Batches) -> Batches:
        for pieces in _parts(batches):
            settled, pieces = pieces[pieces["content"] == 0], pieces[pieces["content"] != 0]
            found = [settled]
            if len(pieces):
                order, first = first_copies(pieces)
                covered, kept = pieces[order[~first]], pieces[order[first]]
                starts = np.flatnonzero(np.concatenate(([True], kept["anchor"][1:] != kept["anchor"][:-1])))
                several = np.minimum.reduceat(kept["doc"], starts) != np.maximum.reduceat(kept["doc"], starts)
                crowded = np.add.reduceat(kept["count"].astype(np.int64) + width - 1, starts) > shard_bytes
                sizes = np.diff(np.append(starts, len(kept)))
                covered["content"], kept["content"] = 0, np.repeat(1 + crowded, sizes)
                compare = kept[np.repeat(several, sizes)]
                found += [covered, compare]
            found = np.concatenate(found)
            if len(found):
                yield from _dealt(found, found["doc"] % parts, parts)

    return run


def _by_document(width: int):
    """One row per text: its covered ranges, united, the pieces to compare, and where strings of crowded anchors start."""
    def run(batches: Batches) -> Batches:
        for pieces in _parts(batches):
            pieces = pieces[np.lexsort((pieces["start"], pieces["mark"], pieces["doc"]))]
            new = (pieces["doc"][1:] != pieces["doc"][:-1]) | (pieces["mark"][1:] != pieces["mark"][:-1])
            cuts = np.concatenate(([0], np.flatnonzero(new) + 1, [len(pieces)]))
            rows = []
            for own in (pieces[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                covered, compare, crowded = (own[own["content"] == kind] for kind in range(3))
                spans = united(covered["start"], covered["count"].astype(np.int64) + width - 1)
                strings = united(crowded["start"], crowded["count"].astype(np.int64))
                rows.append((int(own["doc"][0]), int(own["mark"][0]), *[[{"start": a, "stop": b} for a, b in found.tolist()] for found in (spans, strings)],
                             [np.ascontiguousarray(compare[name]).tobytes() for name in ("start", "count", "anchor")]))
            docs, marks, ranges, crowded, compare = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(marks, pa.int64()), pa.array(ranges, SPANS), pa.array(crowded, SPANS),
                 *[pa.array(column, pa.binary()) for column in zip(*compare)]],
                names=["doc_id", "mark", "covered", "crowded", "start", "count", "anchor"])

    return run


def united(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pairs of start and stop of the ranges, in order, with touching ones made one."""
    if not len(starts):
        return np.empty((0, 2), np.int64)
    order = np.argsort(starts, kind="stable")
    starts = starts[order].astype(np.int64)
    stops = np.maximum.accumulate(starts + lengths[order])
    new = np.concatenate(([True], starts[1:] > stops[:-1]))
    return np.stack([starts[new], stops[np.append(np.flatnonzero(new)[1:] - 1, len(stops) - 1)]], axis=1)


def _fetch_pieces(width: int):
    """Exchanges the places wanted from each text for the pieces found there."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["text"].encode()
                if row["mark"] != _mark(text):
                    continue
                columns = [np.frombuffer(row[name], PIECE[name]).tolist() for name in ("start", "count", "anchor")]
                rows += [(anchor, row["doc_id"], row["mark"], start, text[start:start + count + width - 1])
                         for start, count, anchor in zip(*columns)]
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["anchor", "doc_id", "mark", "start", "piece"])

    return run


def covered_strings(docs: np.ndarray, pieces: list[bytes], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, offset and number of the neighbouring strings that a piece of a smaller document has as well."""
    lengths = np.array([len(piece) for piece in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    ends = np.cumsum(lengths + 1) - 1
    text[ends] = 0
    index = np.int32 if len(text) < 1 << 31 else np.int64
    owner = np.repeat(np.arange(len(pieces), dtype=index), lengths + 1)
    room = ends.astype(index)[owner] - np.arange(len(text), dtype=index)
    order = suffix_array(text)
    new = common_prefixes(text, order, room)[order] < width
    new[0] = True
    doc = docs[owner[order]]
    smallest = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
    covered = np.zeros(len(text) + 1, bool)
    covered[order] = (doc > smallest) & (room[order] >= width)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], covered))))
    starts, stops = edges[::2], edges[1::2]
    return owner[starts], starts - (ends - lengths)[owner[starts]], stops - starts


def _compare_pieces(width: int):
    """Suffix arrays over the pieces of whole anchors, about ``SHARD_BYTES`` at a time; gives covered ranges."""
    def compared(rows: list[tuple]) -> pa.RecordBatch:
        _, docs, marks, starts, pieces = zip(*rows)
        piece, offset, count = covered_strings(np.array(docs), list(pieces), width)
        first = np.array(starts)[piece] + offset
        return pa.RecordBatch.from_arrays([pa.array(np.array(docs)[piece]), pa.array(np.array(marks)[piece]),
                                           pa.array(first), pa.array(first + count + width - 1)], names=["doc_id", "mark", "start", "stop"])

    def run(batches: Batches) -> Batches:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                if held >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield compared(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield compared(rows)

    return run


def _cut(batches: Batches) -> Batches:
    """Unites the covered ranges of each text and cuts them out."""
    for batch in batches:
        kept, spans = [], []
        for row in batch.to_pylist():
            text = (row["text"] or "").encode()
            mark = _mark(text)
            spans_found = [(s["start"], s["stop"]) for r in row["ranges"] or [] if r["mark"] == mark for s in r["covered"]]
            found = np.array(spans_found, np.int64).reshape(-1, 2)
            found = united(found[:, 0], found[:, 1] - found[:, 0]).tolist()
            edges = [0, *[edge for span in found for edge in span], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "stop": b} for a, b in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, SPANS)],
            names=["doc_id", "kept", "removed"])


def _joined(docs: DataFrame, ranges: DataFrame, size: Column, how: str) -> DataFrame:
    """``docs`` with the ``ranges`` of each, whose rows have ``size`` bytes; a small table is sent to all tasks."""
    total = ranges.agg(F.sum(size + 64)).first()[0] or 0
    side = ranges.withColumnRenamed("doc_id", "range_id")
    side = F.broadcast(side) if total <= BROADCAST_BYTES else side
    return docs.join(side, F.col("doc_id") == F.col("range_id"), how).drop("range_id")


def _matched(pieces: DataFrame, parts: int, width: int, shard_bytes: int) -> DataFrame:
    """The packed ``pieces`` matched by anchor and gathered by text."""
    return (pieces.repartitionById(parts, "part").sortWithinPartitions("part").mapInArrow(_match_pieces(parts, width, shard_bytes), PACKED)
            .repartitionById(parts, "part").sortWithinPartitions("part")
            .mapInArrow(_by_document(width), f"doc_id long, mark long, covered {SPANS_TYPE}, crowded {SPANS_TYPE}, "
                                             "start binary, count binary, anchor binary"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                             shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, the ``kept`` bytes and the ``removed`` byte ranges (start, stop) of every row.

    Matches never cross documents and are judged on the texts as given.
    Null and empty texts and texts under ``width`` bytes stay as they are. Rows
    repeated with one id are no earlier documents for each other. A row without
    id keeps its text and removes nothing elsewhere. An empty table gives an
    empty result; other columns are ignored. Anchors with over ``shard_bytes`` of
    different text are compared string by string, with the same result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    checkpoint_root(spark)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    # One part per shuffle partition: a chunk then gives few rows, each packed with many pieces.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = _matched(rows.mapInArrow(_hash_pieces(parts, width), PACKED), parts, width, shard_bytes).checkpoint()

    wanted = texts.where(F.octet_length("anchor") > 0).select("doc_id", "mark", "start", "count", "anchor")
    compared = (_joined(rows, wanted, 3 * F.octet_length("anchor"), "inner")
                .mapInArrow(_fetch_pieces(width), "anchor long, doc_id long, mark long, start long, piece binary")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_compare_pieces(width), "doc_id long, mark long, start long, stop long")
                .groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("covered")))
    covered = texts.where(F.size("covered") > 0).select("doc_id", "mark", "covered").unionByName(compared)
    crowded = texts.where(F.size("crowded") > 0).select("doc_id", "mark", "crowded")
    if not crowded.isEmpty():
        strings = _joined(rows, crowded, 16 * F.size("crowded"), "inner").mapInArrow(_hash_strings(parts, width), PACKED)
        covered = covered.unionByName(_matched(strings, parts, width, shard_bytes).where(F.size("covered") > 0).select("doc_id", "mark", "covered"))
    ranges = covered.groupBy("doc_id").agg(F.collect_list(F.struct("mark", "covered")).alias("ranges")).checkpoint()
    size = 16 * F.size(F.flatten("ranges.covered"))
    return _joined(rows, ranges, size, "left").mapInArrow(_cut, f"doc_id long, kept binary, removed {SPANS_TYPE}")
