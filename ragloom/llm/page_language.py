"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

For each language a page has the likelihood of its text (byte trigrams), of the
language its markup declares and of its address suffix, and a prior from the
other pages of its host. Declarations and suffixes are trusted as far as they
agree with the texts of the whole table. A host's prior is smoothed towards
that of its domain, and that towards the table's, so a host with few pages
borrows from its relatives. All of these are sums over groups, computed by
Spark with map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.frames import prepare_workers, text_or_empty
from ragloom.operators.html import page_text
from ragloom.session import checkpoint_root

BUCKETS = 1 << 15
# Most labelled texts that the trigram models are fitted on.
LABELLED_TEXTS = 6_000
# Neighbouring trigrams say much the same; each counts as this share of independent evidence.
TRIGRAM_WEIGHT = 0.1
# Pages' worth of the wider prior (domain for a host, table for a domain) mixed into each group.
PRIOR_PAGES = 5.0
# Most groups (hosts, domains, declarations) sent to every task; more are joined by a shuffle.
BROADCAST_GROUPS = 200_000


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the byte trigrams of a whole text, in lower case, with spaces around it."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8).astype(np.uint32)
    return ((data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D).astype(np.uint32) >> np.uint32(17)).astype(np.int64)


def trigram_models(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   most: int = LABELLED_TEXTS) -> tuple[list[str], np.ndarray]:
    """The languages of a bounded sample of labelled texts and the log probabilities of their trigrams."""
    sample = (labelled.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
              .where("lang IS NOT NULL AND text IS NOT NULL").withColumn("place", F.xxhash64("text")))
    cut = sample.select("place").orderBy("place").limit(most).agg(F.max("place")).first()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                np.add.at(sums.setdefault(lang, np.zeros(BUCKETS, np.int64)), trigram_buckets(text.as_py()), 1)
        for lang, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                             names=["lang", "bucket", "n"])

    rows = (sample.where(F.col("place") <= F.lit(cut)).select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())  # one row per language and bucket
    languages = sorted({row["lang"] for row in rows})
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for row in rows:
        counts[row["bucket"], languages.index(row["lang"])] += row["n"]
    return languages, np.log(counts / counts.sum(axis=0))


def _with_likelihoods(pages: DataFrame, models: np.ndarray) -> DataFrame:
    """``pages`` with the text exchanged for its log likelihood per language, the highest at zero."""
    table = pages.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                score = table.value[trigram_buckets(text.as_py())].sum(axis=0) * TRIGRAM_WEIGHT if text.as_py() else np.zeros(models.shape[1])
                scores.append((score - score.max()).tolist())
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], pa.array(scores, pa.list_(pa.float64()))],
                                             names=[*kept, "loglik"])

    return pages.mapInArrow(run, "page_id long, declared string, suffix string, host string, domain string, loglik array<double>")


def _sums(pages: DataFrame, key: str, n: int) -> DataFrame:
    """Pages of each value of ``key``, counted in shares of languages."""
    return pages.groupBy(key).agg(F.array(*[F.sum(F.col("share")[i]) for i in range(n)]).alias(f"{key}_sums"))


def _joined(pages: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    groups = groups.withColumnRenamed(key, f"{key}_value").checkpoint()
    side = F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups
    return pages.join(side, F.col(key) == F.col(f"{key}_value")).drop(f"{key}_value")


def identify_languages(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
                       html_col: str = "html") -> DataFrame:
    """``page_id``, ``lang``, ``probability`` and the evidence used for every page.

    ``labelled`` has texts and their languages (``text``, ``lang``). A page without
    text, address or declaration is judged by what is left, in the end by the
    table's prior; ties go to the language last in the alphabet. Repeated rows
    are all returned. Without labelled texts ``lang`` is null. Other columns are ignored.
    """
    prepare_workers(pages.sparkSession)
    checkpoint_root(pages.sparkSession)
    languages, models = trigram_models(labelled)
    html, url = text_or_empty(html_col), text_or_empty(url_col)
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"),
                        F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)).alias("declared"),
                        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"),
                        F.substring_index(host, ".", -2).alias("domain"), page_text(html).alias("text"))
    n = len(languages)
    if not n:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                           "declared", "suffix", "host")

    weights = F.transform("loglik", lambda x: F.exp(x))
    total = F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)
    read = (_with_likelihoods(rows, models).withColumn("weights", weights)
            .withColumn("share", F.transform("weights", lambda w: w / total)).drop("weights").checkpoint())
    table = read.agg(*[F.sum(F.col("share")[i]).alias(str(i)) for i in range(n)]).first()
    sizes = [(table[i] or 0.0) + 1.0 for i in range(n)]

    joined = read
    for key in ("declared", "suffix", "host", "domain"):
        joined = _joined(joined, _sums(read, key, n), key)

    def others(key: str, i: int) -> Column:
        """Pages of language ``i`` among the others of the group: a page is no evidence about itself, nor is a missing value."""
        return F.when(F.col(key) != "", F.greatest(F.col(f"{key}_sums")[i] - F.col("share")[i], F.lit(0.0))).otherwise(0.0)

    def group_size(key: str) -> Column:
        return sum((others(key, i) for i in range(n)), F.lit(0.0))

    scores = []
    for i, lang in enumerate(languages):
        wide = F.lit(sizes[i] / sum(sizes))
        domain = (others("domain", i) + PRIOR_PAGES * wide) / (group_size("domain") + PRIOR_PAGES)
        prior = (others("host", i) + PRIOR_PAGES * domain) / (group_size("host") + PRIOR_PAGES)
        # A value no other page has says the same about every language.
        told = [F.log((others(key, i) + wide) / F.lit(sizes[i])) for key in ("declared", "suffix")]
        scores.append(F.struct((F.col("loglik")[i] + F.log(prior) + told[0] + told[1]).alias("score"), F.lit(lang).alias("lang")))
    judged = joined.withColumn("scores", F.array(*scores)).withColumn("best", F.array_max("scores"))
    spread = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.col("best.score")))
    return judged.select("page_id", F.col("best.lang").alias("lang"), (1 / spread).alias("probability"), "declared", "suffix", "host")
