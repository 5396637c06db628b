"""Quality rules, quality sampling, source mixing, secrets and page languages."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ragloom.llm import mixing, page_language, quality_sampling, rule_cascade, secret_scan
from ragloom.llm.frames import read_table

SPACE = "\x20\x09-\x0d"


def plain_measures(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_rule_measures(make_docs, odd_rows):
    rows = odd_rows + [(70, "a b c a b c d"), (71, "one line\n\none line\n \none line"), (72, "# * | <x> a\x85b\xa0c\x1cd"), (73, "WORD " * 80)]
    found = rule_cascade.judge(make_docs(rows)).collect()
    assert sorted((tuple(r)[:7] for r in found), key=repr) == sorted(((i, *plain_measures(t)) for i, t in rows), key=repr)
    assert not any(r["kept"] and r["base_failed"] for r in found)
    assert {r["doc_id"]: r["kept"] for r in found}[0]


def test_rules_run_by_rejections_per_cost(spark):
    measured = spark.createDataFrame([("slow", 1.0, 0.5), ("quick", 0.01, 0.4), ("idle", 0.001, 0.0), ("idle and slow", 2.0, 0.0)],
                                     "rule string, seconds double, rejected double")
    assert rule_cascade.best_order(measured) == ["quick", "slow", "idle", "idle and slow"]


def test_order_of_rules_does_not_change_verdicts(make_docs, odd_rows):
    rules = rule_cascade.RULES
    for text in (t for _, t in odd_rows):
        verdicts = {any(rules[name](rule_cascade.Text(text)) for name in order) for order in (list(rules), list(rules)[::-1])}
        assert len(verdicts) == 1


def test_sampling_keeps_clean_and_drops_junk(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = read_table(spark, folder, "labels")
    # Half of the labelled documents are held back from the classifier.
    held_back = labels.where("doc_id % 2 = 0")
    found = quality_sampling.resample(read_table(spark, folder, "documents"), labels.where("doc_id % 2 = 1"))
    rates = {r["quality"]: r["kept"] for r in found.join(held_back, "doc_id").selectExpr("quality", "double(kept) AS kept").groupBy("quality").avg("kept")
             .withColumnRenamed("avg(kept)", "kept").collect()}
    assert rates[1] > 0.97 and rates[0] < 0.15


def test_sampling_of_odd_rows(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    labels = spark.createDataFrame([(i, int(i != 23)) for i in range(30)], "doc_id long, quality int")
    found = quality_sampling.resample(docs, labels)
    assert found.columns == [*docs.columns, "log_weight", "sample_key", "kept"] and found.count() == len(odd_rows)
    assert quality_sampling.resample(docs, labels.limit(0)).where("kept").count() == len(odd_rows)
    assert quality_sampling.resample(make_docs([]), labels).count() == 0


def test_sampling_with_a_single_good_label_says_that_it_keeps_all(spark, make_docs, caplog):
    docs = make_docs([(i, f"{'good' if i % 2 else 'bad'} text {i}") for i in range(40)])
    for label in (1, 3, 5):
        caplog.clear()
        found = quality_sampling.resample(docs, spark.createDataFrame([(label, 1)], "doc_id long, quality int"))
        assert found.where("kept").count() == 40
        assert "too few" in caplog.text


def test_mixture_reaches_target_weights(spark):
    rows = [(i, f"text {i}", "large" if i % 10 else "small") for i in range(20_000)] + [(i, None, None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"small": 3, "large": 1})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(sizes) == {"small", "large"}
    assert abs(sizes["small"] / 15_750 - 1) < 0.04 and abs(sizes["large"] / 5_250 - 1) < 0.06
    # Copies follow a Poisson distribution: its variance is its mean.
    small = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    counts = small + [0] * (2000 - len(small))
    mean = sum(counts) / 2000
    assert abs(sum((c - mean) ** 2 for c in counts) / 2000 / mean - 1) < 0.15
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(map(tuple, mixing.mix_sources(docs, {"small": 3, "large": 1}).collect()), key=repr)


def test_large_rates(spark):
    """Five documents of a rare source are repeated about 200,000 times each, by many tasks."""
    rows = [(i, "rare", "rare") for i in range(5)] + [(10 + i, "common", "common") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"rare": 1000, "common": 1}, total=1_001_000).select("doc_id", "source", "copy_no")
    counts = mixed.groupBy("doc_id", "source").agg(F.count("*").alias("n"), F.count_distinct("copy_no").alias("numbers"), F.max("copy_no").alias("last")).collect()
    rare = [r["n"] for r in counts if r["source"] == "rare"]
    assert len(rare) == 5 and all(abs(n - 200_000) < 5 * 200_000 ** 0.5 for n in rare) and len(set(rare)) > 1
    assert all(r["n"] == r["numbers"] == r["last"] for r in counts)


def brute_count(rate, at):
    """Smallest number whose cumulative Poisson probability exceeds ``at``."""
    term, total, n = math.exp(-rate), math.exp(-rate), 0
    while total <= at:
        n += 1
        term *= rate / n
        total += term
    return n


def test_counts_invert_the_distribution(spark):
    rates = spark.createDataFrame([(r,) for r in (0.0, 0.01, 0.7, 3.0, 16.0)], "rate double")
    rows = (rates.select("rate", mixing.poisson_steps(F.col("rate")).alias("steps")).crossJoin(spark.range(300).withColumnRenamed("id", "draw"))
            .select("rate", mixing.uniform(F.col("draw"), F.lit(1)).alias("at"), mixing.poisson_count(F.col("draw"), F.lit(1), F.col("steps")).alias("n")))
    assert all(r["n"] == brute_count(r["rate"], r["at"]) for r in rows.collect())


def test_mixture_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    mixed = mixing.mix_sources(docs, total=50 * len(odd_rows))
    assert mixed.columns == [*docs.columns, "copy_no"]
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} == set(odd_rows)
    assert mixing.mix_sources(make_docs([])).count() == 0


def made_up_key(rng, symbols, length):
    return "".join(rng.choice(symbols) for _ in range(length))


def test_secrets(make_docs, odd_rows):
    """All credentials here are drawn at random for the test."""
    rng = random.Random(9)
    base64 = secret_scan.ENCODINGS["base64"]
    keys = [made_up_key(rng, base64, 44) for _ in range(12)]
    prose = odd_rows[0][1]
    rows = odd_rows + [(200 + i, f"{prose} {key} {prose}") for i, key in enumerate(keys)]
    rows += [(300, 'password = "hunter2hunter2" and token=abc secret:passwd:abcdefghij'), (301, "AKIA" + "Q7" * 6 + " AKIASHORT"),
             (302, "api_key: '" + "0f" * 20 + "'"), (303, "ab" * 16 + "g" + "cd" * 15), (304, "ſecret=abcdefghijk"),
             (305, "a_long_but_ordinary_identifier_name and/some/folders/in/a/path/name")]
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(make_docs(rows)).select("doc_id", "known", secret_scan.written("spans").alias("spans")).collect()}
    for i, key in enumerate(keys):
        start = rows[len(odd_rows) + i][1].index(key)
        assert found[200 + i]["spans"] == f"random:{start}:{start + 44}"
    assert found[300]["spans"] == "assign:0:26"
    assert found[301]["spans"] == "access:0:16"
    assert found[302]["spans"] == "assign:0:50,hex:10:50"
    assert found[303]["spans"] == "hex:0:32"
    assert found[304]["spans"] == found[305]["spans"] == found[20]["spans"] == found[0]["spans"] == ""
    assert secret_scan.find_secrets(make_docs([])).count() == 0


def test_few_secrets_among_many_ordinary_tokens(make_docs):
    """All credentials here are drawn at random for the test."""
    rng = random.Random(4)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "Pe", "tra") for b in ("ra", "sto", "ten", "ve", "x", "lin")]
    paths = [rng.choice("/_-").join(rng.choice(words) for _ in range(9)) for _ in range(8000)]
    keys = [made_up_key(rng, secret_scan.ENCODINGS["base64"], 44) for _ in range(3)]
    rows = [(i, " ".join(paths[i * 100:i * 100 + 100])) for i in range(80)] + [(100 + i, f"ka {key} lo") for i, key in enumerate(keys)]
    found = secret_scan.find_secrets(make_docs(rows)).select("doc_id", secret_scan.written("spans").alias("spans")).where("spans <> ''").collect()
    assert sorted(map(tuple, found)) == [(100 + i, "random:3:47") for i in range(3)]


def test_secrets_written_as_name_and_value(make_docs):
    """All credentials here are drawn at random for the test."""
    rng = random.Random(6)
    keys = [made_up_key(rng, secret_scan.ENCODINGS["base64"], 43) for _ in range(3)]
    prose = "some ordinary words around the setting " * 20
    texts = [f"sig={keys[0]}", f"AWS_SECRET_ACCESS_KEY={keys[1]}=", f"?an_ordinary_setting_name={keys[2]}&next=1"]
    rows = [(i, f"{text} {prose}") for i, text in enumerate(texts)]
    found = secret_scan.find_secrets(make_docs(rows)).select("doc_id", secret_scan.written("spans").alias("spans")).collect()
    assert sorted(map(tuple, found)) == [(0, "random:4:47"), (1, "random:22:66"), (2, "random:26:69")]


def test_secrets_joined_to_paths_and_names(make_docs):
    """All credentials here are drawn at random for the test."""
    rng = random.Random(7)
    letters = secret_scan.ENCODINGS["alphanumeric"]
    keys = [made_up_key(rng, letters, 44) for _ in range(2)]
    texts = [f"see my-folder/{keys[0]} there", f"see a/b/c/the_{keys[1]}", "see my-folder/with_an/ordinary-file-name/in-it there"]
    rows = [(i, f"{text} {'some ordinary words around the place ' * 20}") for i, text in enumerate(texts)]
    found = dict(map(tuple, secret_scan.find_secrets(make_docs(rows)).select("doc_id", secret_scan.written("spans")).collect()))
    assert found == {0: "random:14:58", 1: "random:14:58", 2: ""}


def test_time_of_a_long_list_of_hashes():
    """100,000 made-up checksums, each followed by a long name: two lists that must not be compared pair by pair."""
    rng = random.Random(1)
    text = "\n".join(f"{rng.getrandbits(160):040x} ordinary/folder/file/name" for _ in range(100_000))
    known = secret_scan.known_secrets(text)
    flat = {(name, level): (np.array([0.0]), np.array([0.0])) for name in secret_scan.ENCODINGS for level in range(len(secret_scan.LENGTHS))}
    start = time.process_time()
    assert len(known) == len(secret_scan.suspects(text, known, flat)) == 100_000
    assert time.process_time() - start < 120


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return read_table(spark, folder, "documents").where("doc_id % 2 = 0")


def test_page_languages(spark, labelled):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r["lang"]: r["text"] for r in read_table(spark, folder, "documents").where("doc_id % 2 = 1 AND length(text) > 500").collect()}
    page = "<html lang='{}'><body><p>{}</p></body></html>"
    rows = [(i, f"https://site{i % 5}.example.de/{i}", page.format("de", texts["de"][:400 + i])) for i in range(40)]
    # A wrong declaration does not outweigh a long text; a page with nothing to read follows its host.
    rows += [(50, "https://other.example.com/a", page.format("de", texts["fr"])), (51, "https://site1.example.de/empty", page.format("", "")),
             (52, None, None), (52, None, None), (53, "not an address", "<html lang=es>" + texts["es"])]
    found = page_language.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), labelled).collect()
    langs = {r["page_id"]: r["lang"] for r in found}
    assert len(found) == len(rows) and all(langs[i] == "de" for i in range(40))
    assert (langs[50], langs[51], langs[52], langs[53]) == ("fr", "de", "de", "es")
    assert all(0 < r["probability"] <= 1 for r in found)


def test_page_languages_without_rows_or_labels(spark, labelled):
    pages = spark.createDataFrame([(1, "https://a.example.com/", "<p>text</p>")], "page_id long, url string, html string")
    assert page_language.identify_languages(pages.limit(0), labelled).count() == 0
    assert page_language.identify_languages(pages, labelled.limit(0)).collect()[0]["lang"] is None
