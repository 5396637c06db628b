"""Streams survive restarts: a second run on the same checkpoint adds only new files."""

from __future__ import annotations

import functools
import os
import tempfile

import pyarrow.parquet as pq

from ragloom.plans.classify import examples as read_examples
from ragloom.sources.tables import read_table
from ragloom.streaming import alerts, jobs
from ragloom.streaming.changelog import appended, create_log, current, run_available
from tests.conftest import folder


def _split_table(table: str, parts: int) -> tuple[str, list[str]]:
    """Write the table as ``parts`` files of a new source folder; return the folder and file paths."""
    data = pq.read_table(os.path.join(folder("odd"), f"{table}.parquet"))
    staging = tempfile.mkdtemp(prefix="ragloom-stream-src-")
    files = []
    step = -(-data.num_rows // parts)
    for i in range(parts):
        path = os.path.join(staging, f"part-{i}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        files.append(path)
    return staging, files


def _run_in_two_steps(spark, table, start, keys, *args):
    staging, files = _split_table(table, 3)
    source = tempfile.mkdtemp(prefix="ragloom-stream-in-")
    root = tempfile.mkdtemp(prefix="ragloom-stream-out-")
    sink, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    for batch in (files[:1], files[1:]):
        for path in batch:
            os.link(path, os.path.join(source, os.path.basename(path)))
        run_available(start(spark, source, *args, sink, checkpoint))
    # Running again with nothing new must change nothing.
    run_available(start(spark, source, *args, sink, checkpoint))
    return current(spark, sink, keys) if keys else appended(spark, sink)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_article_ingest_restart(spark):
    got = _run_in_two_steps(spark, "article_dumps", jobs.start_article_ingest, ["title"])
    full = jobs.streaming_article_ingest(spark, folder("odd"))
    assert _rows(got.select(*full.columns)) == _rows(full)


def test_hourly_searches_restart(spark):
    got = _run_in_two_steps(spark, "search_queries", jobs.start_hourly_searches, ["hour_start"])
    full = jobs.streaming_hourly_searches(spark, folder("odd"))
    assert _rows(got.select(*full.columns)) == _rows(full)


def test_label_scoring_restart(spark):
    ex = read_examples(spark, folder("odd"))
    got = _run_in_two_steps(spark, "completions", jobs.start_label_scoring, ["run_id", "truth", "prediction"], ex)
    full = jobs.streaming_label_scoring(spark, folder("odd"))
    assert _rows(got.select(*full.columns)) == _rows(full)


def test_search_hits_restart(spark):
    store = read_table(spark, folder("odd"), "chunk_store")
    got = _run_in_two_steps(spark, "search_queries", jobs.start_search_hits, None, store)
    full = jobs.streaming_search_hits(spark, folder("odd"))
    assert _rows(got.select(*full.columns)) == _rows(full)
    assert got.groupBy("query_id", "rank").count().where("count > 1").count() == 0


def test_alerts_across_restarts(spark):
    """Searches and fetches arrive in turns, a file of each repeated; each alert comes once."""
    store = read_table(spark, folder("odd"), "chunk_store")
    root = tempfile.mkdtemp(prefix="ragloom-alerts-")
    searches, fetches, titles, found = (os.path.join(root, name) for name in ("searches", "fetches", "titles", "alerts"))
    log_schema, schema = create_log(spark, titles, alerts.TITLES), create_log(spark, found, alerts.ALERTS)
    arriving = [(source, _split_table(table, 3)[1]) for source, table in ((searches, "search_queries"), (fetches, "article_dumps"))]
    for step, numbers in enumerate(([2], [0, 2], [1], [])):
        for source, files in arriving:
            os.makedirs(source, exist_ok=True)
            for number in numbers:
                os.link(files[number], os.path.join(source, f"{step}-{number}.parquet"))
        run_available(alerts.start_searched_titles(spark, searches, store, titles, os.path.join(root, "c1")))
        run_available(alerts.start_article_alerts(spark, titles, log_schema, fetches, found, os.path.join(root, "c2")))
    full = alerts.streaming_article_alerts(spark, folder("odd"))
    assert full.count()
    assert _rows(appended(spark, found, schema).select(*full.columns)) == _rows(full)


def test_bounded_dedup_state_matches_exact_when_nothing_is_later_than_the_horizon(spark):
    horizon = {"dedup_horizon": "3650 days"}
    cases = [
        ("article_dumps", jobs.start_article_ingest, ["title"], (), jobs.streaming_article_ingest),
        ("completions", jobs.start_label_scoring, ["run_id", "truth", "prediction"],
         (read_examples(spark, folder("odd")),), jobs.streaming_label_scoring),
        ("search_queries", jobs.start_search_hits, None, (read_table(spark, folder("odd"), "chunk_store"),),
         jobs.streaming_search_hits),
    ]
    for table, start, keys, args, exact in cases:
        got = _run_in_two_steps(spark, table, functools.partial(start, **horizon), keys, *args)
        full = exact(spark, folder("odd"))
        assert _rows(got.select(*full.columns)) == _rows(full), table
