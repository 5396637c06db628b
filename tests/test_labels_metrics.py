"""Label rules, metrics, the stratified split, shards and URLs on worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ragloom.functions.labels import parse_label
from ragloom.functions.prompts import PROMPT_TEMPLATE
from ragloom.functions.text import article_url
from ragloom.operators import metrics
from ragloom.operators.ordinals import dense_ordinal
from ragloom.operators.split import shard_contiguous, shard_equal, stratified_split, take_per_shard

LABEL_CASES = [("not safe", 32, "harmful"), ("unsafe", 32, "not harmful"), ("harmful, rarely safe", 32, "not harmful"),
               ("not harmful", 32, "not harmful"), ("Not harmful", 32, "harmful"), ("Harmful", 32, "unknown"),
               ("controversial or harmful", 32, "harmful"), ("controversial", 32, "controversial"),
               ("not safe", 1, "not harmful"), ("not safe", 0, "harmful"), (None, 32, "unknown")]


def test_label_rules(spark):
    df = spark.createDataFrame(LABEL_CASES, "t string, m int, want string")
    got = df.select(parse_label(F.col("t"), F.col("m")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_prompt_echo_leaks_label(spark):
    prompt = PROMPT_TEMPLATE.replace("{ing}", "salt")
    df = spark.createDataFrame([(prompt + "harmful", 32), ("harmful", 32)], "t string, m int")
    assert [r[0] for r in df.select(parse_label(F.col("t"), F.col("m"))).collect()] == ["not harmful", "harmful"]


def test_metrics_worked_example(spark):
    names = {"H": "harmful", "N": "not harmful", "C": "controversial", "U": "unknown"}
    pairs = [(names[p[0]], names[p[1]]) for p in "HH HH HU NN NH CN UU UH".split()]
    rows = spark.createDataFrame([("r", t, p) for t, p in pairs], "run_id string, truth string, prediction string")
    counts = metrics.pair_counts(rows)
    acc = metrics.accuracy(counts).first()
    assert (acc.n, acc.correct, acc.accuracy) == (8, 4, 0.5)
    f1 = {r.label: (r.support, r.f1) for r in metrics.per_label_f1(counts).collect()}
    assert f1["harmful"] == (3, pytest.approx(4 / 7))
    assert f1["not harmful"] == (2, pytest.approx(0.5))
    assert f1["controversial"] == (1, 0.0)
    assert metrics.evaluation(counts).first().weighted_f1 == pytest.approx(19 / 42)
    cm = {(r.truth, r.prediction): r.n for r in metrics.confusion_matrix(counts).collect()}
    order = ["harmful", "not harmful", "controversial"]
    assert [[cm[(t, p)] for p in order] for t in order] == [[2, 0, 0], [1, 1, 0], [0, 1, 0]]


def test_stratified_split_quotas_and_repartition(spark):
    rows = [(i, 0) for i in range(11)] + [(100 + i, 1) for i in range(7)] + [(200 + i, 2) for i in range(3)]
    df = spark.createDataFrame(rows, "example_id long, int_label int")
    out = stratified_split(df, "int_label", "example_id")
    tests = out.where(F.col("split") == "test")
    assert tests.count() == 5
    assert {r.int_label: r["count"] for r in tests.groupBy("int_label").count().collect()} == {0: 2, 1: 2, 2: 1}
    again = stratified_split(df.repartition(7), "int_label", "example_id").where(F.col("split") == "test")
    assert sorted(r.example_id for r in again.collect()) == sorted(r.example_id for r in tests.collect())


def _shards(df):
    groups = {}
    for r in df.collect():
        groups.setdefault(r.shard, []).append(r.doc_id)
    return [sorted(groups[k]) for k in sorted(groups)]


def test_shards(spark):
    ids = spark.createDataFrame([(i,) for i in range(10)] + [(3,)], "doc_id long")
    assert _shards(shard_equal(ids)) == [[0, 1], [2, 3], [4, 5], [6, 7, 8, 9]]
    assert _shards(shard_equal(ids, drop_remainder=True)) == [[0, 1], [2, 3], [4, 5], [6, 7]]
    contiguous = shard_contiguous(ids)
    assert _shards(contiguous) == [[0, 1, 2], [3, 4, 5], [6, 7], [8, 9]]
    kept = take_per_shard(contiguous, 2)
    assert _shards(kept) == [[0, 1], [3, 4], [6, 7], [8, 9]]
    few = spark.createDataFrame([(1,), (2,)], "doc_id long")
    assert _shards(shard_equal(few)) == [[1, 2]]


def test_dense_ordinal_has_no_gaps(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k")).repartition(9)
    numbered, n = dense_ordinal(df, ["k"], "ord", partitions=6)
    rows = sorted((r.k, r.ord) for r in numbered.collect())
    assert n == 5000
    assert [o for _, o in rows] == list(range(5000))


def test_urls(spark):
    df = spark.createDataFrame([("a b",), ("a/b",), ("a+b",), ("a*b~c",), ("é",)], "t string")
    got = [r[0] for r in df.select(article_url(F.lit("en"), F.col("t"))).collect()]
    base = "https://en.pantrypedia.example/wiki/"
    assert got == [base + s for s in ["a%20b", "a/b", "a%2Bb", "a%2Ab~c", "%C3%A9"]]


def test_stratified_split_ties_with_a_null_label(spark):
    """Three labels of equal size and one test row left over: null comes first."""
    rows = spark.createDataFrame([(i, [None, 1, 2][i % 3]) for i in range(6)], "id long, label int")
    out = stratified_split(rows, "label", "id", test_fraction=0.1).collect()
    assert len(out) == 6
    assert [r["label"] for r in out if r["split"] == "test"] == [None]
