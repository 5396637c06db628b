"""Merged searches and retrieval measures against plain Python."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from ragloom.operators.retrieval_metrics import mean_intervals
from ragloom.plans import retrieval
from tests.conftest import folder
from tests.test_keyword_index import read_pairs


def usable(vector):
    return vector is not None and len(vector) == 64 and all(x is not None for x in vector)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_retrieval_quality(spark, tables):
    items = [(i, text) for i, text in read_pairs(tables, "benchmark", "item_id") if text]
    docs = [(i, text or "") for i, text in read_pairs(tables, "documents", "doc_id")]
    relevant = {i: {doc for doc, body in docs if text in body} for i, text in items}
    relevant = {i: found for i, found in relevant.items() if found}
    rows = retrieval.retrieval_quality(spark, folder(tables)).collect()
    assert sorted((r["method"], r["item_id"]) for r in rows) == sorted((method, i) for method in ("keyword", "vector") for i in relevant)
    for row in rows:
        right = [doc in relevant[row["item_id"]] for doc in row["hits"]]
        most = min(len(relevant[row["item_id"]]), 10)
        assert row["relevant"] == len(relevant[row["item_id"]]) and len(set(row["hits"])) == len(row["hits"]) <= 10
        assert row["recall"] == pytest.approx(sum(right) / most)
        assert row["reciprocal_rank"] == pytest.approx(1 / (right.index(True) + 1) if any(right) else 0)
        assert row["ndcg"] == pytest.approx(sum(1 / math.log2(i + 2) for i, hit in enumerate(right) if hit) / sum(1 / math.log2(i + 2) for i in range(most)))
    recalls = [row["recall"] for row in rows if row["method"] == "keyword"]
    assert sum(recalls) / len(recalls) >= 0.9


def test_intervals_of_means(spark):
    values = np.random.default_rng(2).random(400)
    scores = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate(values)], "method string, item_id long, recall double")
    row, = mean_intervals(scores, ["method"], ["recall"]).collect()
    assert row["mean"] == pytest.approx(values.mean())
    spread = 1.96 * values.std() / 20
    assert row["low"] == pytest.approx(values.mean() - spread, abs=spread / 4) and row["high"] == pytest.approx(values.mean() + spread, abs=spread / 4)
