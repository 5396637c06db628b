"""Exact, near and passage-level deduplication against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ragloom.llm import components, exact_dedup, repeated_passages, simhash
from ragloom.llm.suffix_array import common_prefixes, suffix_array


def squeezed(text):
    return re.sub("[\x20\x09-\x0d]", "", text or "")


def expected_groups(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(squeezed(text), []).append((-len(text or ""), i is None, i or 0, i))
    result = []
    for content, members in groups.items():
        best, seen = min(members), False
        for member in sorted(members):
            result.append((member[3], best[3], len(members), member == best and not seen))
            seen = seen or member == best
    return sorted(result, key=repr)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda content: F.length(content).cast("string")],
                         ids=["digest", "digest shared by different texts"])
def test_exact_groups(make_docs, odd_rows, digest):
    found = exact_dedup.duplicate_groups(make_docs(odd_rows), salts=3, digest=digest)
    assert sorted((tuple(r)[:4] for r in found.collect()), key=repr) == expected_groups(odd_rows)


def test_exact_drop_keeps_columns_and_one_row_per_text(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [squeezed(r["text"]) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({squeezed(t) for _, t in odd_rows})


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_rows):
    for _, text in odd_rows:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def brute_components(marks, radius):
    label = {m: m for m in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if bin((a ^ b) & (2 ** 64 - 1)).count("1") <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("radius", [0, 1, 2])
@pytest.mark.parametrize("limit", [1000, 1], ids=["tiles", "groups too large for a task"])
def test_links_connect_what_is_near(spark, radius, limit):
    rng = np.random.default_rng(radius)
    marks = set()
    for start in rng.integers(-2 ** 63, 2 ** 63, 5):
        mark = int(start)
        for _ in range(10):  # a chain of steps of one to three bits
            marks.add(mark)
            for bit in rng.integers(0, 63, rng.integers(1, 4)):
                mark ^= 1 << int(bit)
    df = spark.createDataFrame([(m,) for m in sorted(marks)], "fingerprint long")
    roots = {r["node"]: r["root"] for r in components.connected_components(simhash.near_links(df, radius, limit)).collect()}
    assert {m: roots.get(m, m) for m in marks} == brute_components(sorted(marks), radius)


def test_tiles_skip_nothing():
    rng = np.random.default_rng(1)
    marks = np.unique(rng.integers(0, 1 << 9, 200).astype(np.uint64))
    labels = brute_components([int(m) for m in marks], 1)
    found = marks[simhash.link_group(marks, 1, tile=8)]
    pairs = {(labels[int(m)], int(f)) for m, f in zip(marks, found)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_near_duplicates_of_odd_rows(make_docs, odd_rows):
    rows = simhash.near_duplicates(make_docs(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    by_mark = {}
    for i, text in odd_rows:
        by_mark.setdefault(plain_fingerprint(text), []).append(i)
    labels = brute_components(sorted(by_mark), 2)
    for row in rows:
        mine = labels[row["fingerprint"] % (1 << 64)]
        ids = [i for mark, members in by_mark.items() if labels[mark] == mine for i in members if i is not None]
        assert row["component_id"] == (min(ids) if ids else None)
    kept = simhash.drop_near_duplicates(make_docs(odd_rows)).collect()
    assert len({plain_fingerprint(r["text"]) for r in kept}) == len(kept)


def test_suffix_arrays():
    rng = np.random.default_rng(0)
    for trial in range(300):
        parts = [rng.integers(1, 4, rng.integers(1, 12)) for _ in range(4)]
        text = np.concatenate([np.append(p, 0) for p in (parts + parts[:2] if trial % 2 else parts)])
        zeros = np.flatnonzero(text == 0)
        room = zeros[np.searchsorted(zeros, np.arange(len(text)))] - np.arange(len(text))
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, order, room)
        for a, b in zip(order, order[1:]):
            same = next((d for d in range(room[b]) if a + d >= len(text) or text[a + d] != text[b + d]), room[b])
            assert shared[b] == same


def brute_passages(rows, width):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - width + 1 if i is not None else 0):
            key = data[at:at + width]
            first[key] = min(first.get(key, i), i)
    result = []
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - width + 1 if i is not None else 0):
            if first[data[at:at + width]] < i:
                gone.update(range(at, at + width))
        result.append((i, hashlib.sha256(bytes(b for at, b in enumerate(data) if at not in gone)).hexdigest(), len(gone)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("shard_bytes", [repeated_passages.SHARD_BYTES, 200], ids=["suffix arrays", "crowded anchors"])
def test_repeated_passages(make_docs, odd_rows, shard_bytes):
    shared = "A passage that many of these made-up texts quote in full, word for word, with all its commas."
    periodic = "The " * 400
    rows = odd_rows[:-1] + [(50 + i, f"{i * 7} before {shared} after {i}") for i in range(6)]
    rows += [(60, periodic), (61, "x" + periodic[:700]), (62, shared[10:59]), (63, shared[10:60]), (64, shared[:50] + shared[20:]),
             (65, "first text of an id " + shared), (65, "second text of the same id, longer " + shared)]
    found = repeated_passages.remove_repeated_passages(make_docs(rows), shard_bytes=shard_bytes).collect()
    got = sorted([(r["doc_id"], hashlib.sha256(r["kept"]).hexdigest(), sum(s["stop"] - s["start"] for s in r["removed"])) for r in found], key=repr)
    assert got == brute_passages(rows, 50)


def test_texts_of_one_id_lose_only_what_is_repeated(make_docs):
    """Two texts share an id and the low byte of their hashes; what is cut from one stays in the other."""
    shared = "A passage of a made-up earlier text, long enough to be cut out wherever it is quoted in full. "
    first = shared + "x" * 40
    low = xxhash.xxh3_64_intdigest(first.encode()) & 0xFF
    second = next(text for i in range(5000) if xxhash.xxh3_64_intdigest((text := f"{i} nothing of this text is found anywhere else, " * 3).encode()) & 0xFF == low)
    rows = [(1, shared), (7, first), (7, second)]
    found = repeated_passages.remove_repeated_passages(make_docs(rows)).collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in found) == sorted([(1, shared.encode()), (7, b"x" * 40), (7, second.encode())])


def test_common_passage_with_many_surroundings_fits_suffix_arrays():
    footer = "All rights reserved by the made-up publisher of these pages, who may be asked for copies."
    texts = [f"{hashlib.sha256(str(i).encode()).hexdigest()} {footer}" for i in range(3000)]
    docs = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array(texts)], names=["doc_id", "text"])
    pieces = repeated_passages._hash_pieces(1, 50)(iter([docs]))
    matched = np.concatenate(list(repeated_passages._parts(repeated_passages._match_pieces(1, 50, 20_000)(pieces))))
    assert (matched["content"] == 2).sum() >= 3000
    compared = matched[matched["content"] == 1]
    text_of_anchor = Counter()
    for anchor, count in zip(compared["anchor"].tolist(), compared["count"].tolist()):
        text_of_anchor[anchor] += count + 49
    assert max(text_of_anchor.values(), default=0) <= 20_000


def test_empty_tables(make_docs):
    docs = make_docs([])
    assert exact_dedup.duplicate_groups(docs).count() == exact_dedup.drop_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == simhash.drop_near_duplicates(docs).count() == 0
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
