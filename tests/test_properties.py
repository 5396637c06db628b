"""Properties over generated inputs: chunking, numbering, shards, splits and exact search."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ragloom.operators.chunking import flatten_chunks
from ragloom.operators.knn import knn
from ragloom.operators.ordinals import dense_ordinal
from ragloom.operators.split import shard_contiguous, shard_equal, stratified_split
from tests import brute
from tests.test_search import Q_SCHEMA, S_SCHEMA, _brute

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

TEXTS = st.lists(st.text(alphabet="ab1 .!?\n\té😀", max_size=60), min_size=1, max_size=6)


@SETTINGS
@given(texts=TEXTS, threshold=st.integers(min_value=2, max_value=12))
def test_chunks_concatenate_and_match_plain_python(spark, texts, threshold):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = flatten_chunks(df, ["doc_id"], threshold=threshold).collect()
    by_doc: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.chunk_no)):
        by_doc.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        chunks = by_doc.get(i, [])
        assert "".join(c.text for c in chunks) == text
        ends, toks = brute.chunk(text, threshold)
        assert [c.tokens_len for c in chunks] == toks
        assert [c.chunk_no for c in chunks] == list(range(len(ends)))


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-50, max_value=50), unique=True, max_size=40),
       parts=st.integers(min_value=1, max_value=5))
def test_ordinals_have_no_gaps_and_follow_the_key(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    numbered, n = dense_ordinal(df, ["k"], "ord", partitions=parts)
    got = sorted((r.ord, r.k) for r in numbered.collect())
    assert n == len(keys)
    assert got == list(enumerate(sorted(keys)))


@SETTINGS
@given(n=st.integers(min_value=0, max_value=40), n_shards=st.integers(min_value=1, max_value=6))
def test_shards_partition_the_keys(spark, n, n_shards):
    df = spark.createDataFrame([(k,) for k in range(n)], "doc_id long")
    contiguous = sorted((r.doc_id, r.shard) for r in shard_contiguous(df, n_shards=n_shards).collect())
    equal = sorted((r.doc_id, r.shard) for r in shard_equal(df, n_shards=n_shards).collect())
    assert [k for k, _ in contiguous] == list(range(n)) == [k for k, _ in equal]
    sizes = [sum(1 for _, s in contiguous if s == i) for i in range(n_shards)]
    if n >= n_shards:
        assert sizes == sorted(sizes, reverse=True) and max(sizes) - min(sizes) <= 1
    for rows in (contiguous, equal):
        shards = [s for _, s in rows]
        assert shards == sorted(shards)


@SETTINGS
@given(labels=st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=4))
def test_split_sizes_and_independence_from_partitioning(spark, labels, parts):
    df = spark.createDataFrame(list(enumerate(labels)), "example_id long, int_label int")
    first = {r.example_id: r.split for r in stratified_split(df, "int_label", "example_id").collect()}
    again = {r.example_id: r.split
             for r in stratified_split(df.repartition(parts), "int_label", "example_id").collect()}
    assert first == again and len(first) == len(labels)
    n, total = len(labels), math.ceil(0.2 * len(labels))
    assert sum(1 for s in first.values() if s == "test") == total
    for label in set(labels):
        count = labels.count(label)
        test = sum(1 for i, lab in enumerate(labels) if lab == label and first[i] == "test")
        assert math.floor(total * count / n) <= test <= math.floor(total * count / n) + 1


@SETTINGS
@given(seed=st.integers(min_value=0, max_value=10_000), k=st.integers(min_value=1, max_value=6),
       parts=st.integers(min_value=1, max_value=4), group_rows=st.sampled_from([2, 1000]))
def test_knn_equals_numpy_whatever_the_partitioning(spark, seed, k, parts, group_rows):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 40))
    x = rng.integers(-2, 3, size=(n, 3)).astype(np.float32)
    ids = rng.integers(0, max(n // 2, 1) + 5, size=n)
    # A repeated id carries the same vector, as copies of a stored chunk do.
    first = {}
    for i, cid in enumerate(ids):
        first.setdefault(int(cid), x[i])
        x[i] = first[int(cid)]
    q = rng.integers(-2, 3, size=(int(rng.integers(1, 6)), 3)).astype(np.float32)
    store = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], S_SCHEMA).repartition(parts)
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q)], Q_SCHEMA)
    hits = knn(queries, store, k, 3, group_rows=group_rows)
    got = sorted((h.query_id, h.rank, h.chunk_id) for h in hits.collect())
    assert got == sorted(_brute(q, x, ids, k))
    assert hits.where(F.col("rank") > F.lit(k)).count() == 0
