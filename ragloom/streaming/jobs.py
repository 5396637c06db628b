"""Streaming jobs: article ingest, hourly search counts, label scoring, search hits.

Each ``start_*`` function starts a query from a source folder into a sink
folder with a checkpoint; the same call with the same checkpoint resumes
where the last run stopped. The ``(spark, folder)`` functions run one
query over a table file of ``folder`` until all of it is processed and
return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ragloom.functions.labels import parse_label, truth_label
from ragloom.functions.vectors import valid_vector
from ragloom.operators.knn import attach_columns, knn_with_count
from ragloom.session import scratch_path, table_path
from ragloom.sources.store import STORE_MODEL, STORE_WIDTH, searchable
from ragloom.sources.tables import ARTICLE_DUMPS, COMPLETIONS, SEARCH_QUERIES, read_table
from ragloom.streaming.changelog import appended, create_log, current, file_stream, run_available, upsert_sink, write_batch

SEARCH_K = 10


def distinct_keys(rows: DataFrame, keys: list[str], event_time: str, horizon: str | None) -> DataFrame:
    """Drop rows whose ``keys`` were seen before.

    Without ``horizon`` the state store keeps every key ever seen, so a repeat
    is dropped however late it arrives; that state grows with the stream.
    With ``horizon`` (e.g. ``"2 days"``) a key is kept only until the stream's
    event time passes its own by that much, so state stays bounded; the price
    is that rows arriving later than the horizon are dropped as late.
    """
    if horizon is None:
        return rows.dropDuplicates(keys)
    return rows.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(keys)


def start_query(frame: DataFrame, sink, checkpoint: str, mode: str, once: bool) -> StreamingQuery:
    """Start a query that hands each batch to ``sink``: until all rows are read (``once``) or for good."""
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_article_ingest(spark: SparkSession, source: str, sink_path: str, checkpoint: str,
                         once: bool = True,
                         dedup_horizon: str | None = None) -> StreamingQuery:
    """Keep, per title, the latest fetch and the number of distinct fetches.

    A row seen again (same doc_id) is dropped by the state store; the
    latest fetch is the largest (fetched_at, doc_id), so a late row never
    replaces a newer one.
    """
    rows = file_stream(spark, source, ARTICLE_DUMPS).select(
        "doc_id", "title", "fetched_at",
        (F.col("text").isNotNull() & (F.col("text") != F.lit(""))).alias("has_text"))
    per_title = (distinct_keys(rows, ["doc_id"], "fetched_at", dedup_horizon).groupBy("title")
                 .agg(F.max(F.struct("fetched_at", "doc_id", "has_text")).alias("latest"),
                      F.count("*").alias("n_fetches"))
                 .select("title", "latest.doc_id", "latest.fetched_at", "n_fetches", "latest.has_text"))
    return start_query(per_title, upsert_sink(sink_path, ["title"]), checkpoint, "update", once)


def start_hourly_searches(spark: SparkSession, source: str, sink_path: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Count searches per UTC hour of request time; late requests update their hour."""
    rows = file_stream(spark, source, SEARCH_QUERIES)
    hourly = (rows.groupBy(F.window("asked_at", "1 hour").alias("w"))
              .agg(F.count("*").alias("n"), F.count("embedding").alias("with_vector"))
              .select(F.col("w.start").alias("hour_start"), "n", "with_vector"))
    return start_query(hourly, upsert_sink(sink_path, ["hour_start"]), checkpoint, "update", once)


def start_label_scoring(spark: SparkSession, source: str, examples: DataFrame, sink_path: str,
                        checkpoint: str, once: bool = True,
                        dedup_horizon: str | None = None) -> StreamingQuery:
    """Label arriving completions and keep per-run (truth, prediction) counts current."""
    truth = examples.select("example_id", truth_label(F.col("class")).alias("truth"))
    rows = distinct_keys(file_stream(spark, source, COMPLETIONS), ["completion_id"], "generated_at",
                         dedup_horizon)
    scored = (rows.join(truth, "example_id", "left")
              .select("run_id", F.coalesce("truth", F.lit("unknown")).alias("truth"),
                      parse_label(F.col("completion"), F.col("max_new_tokens")).alias("prediction"))
              .groupBy("run_id", "truth", "prediction").agg(F.count("*").alias("n")))
    return start_query(scored, upsert_sink(sink_path, ["run_id", "truth", "prediction"]), checkpoint, "update", once)


def start_search_hits(spark: SparkSession, source: str, store: DataFrame, sink_path: str, checkpoint: str,
                      once: bool = True, k: int = SEARCH_K,
                      dedup_horizon: str | None = None) -> StreamingQuery:
    """Answer arriving searches with their k nearest store chunks, appended to a hit table.

    Each query id is answered once (the state store drops repeats); a
    replayed batch rewrites only its own hits.
    """
    vectors = searchable(store.select("chunk_id", "model", "embedding"), STORE_MODEL, STORE_WIDTH).select(
        "chunk_id", "embedding")
    titles = store.select("chunk_id", "title")
    arriving = (file_stream(spark, source, SEARCH_QUERIES)
                .where(valid_vector(F.col("embedding"), STORE_WIDTH))
                .select("query_id", "embedding", "asked_at"))
    rows = distinct_keys(arriving, ["query_id"], "asked_at", dedup_horizon).select("query_id", "embedding")

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        hits, n_queries = knn_with_count(batch, vectors, k, STORE_WIDTH)
        named = attach_columns(hits, titles, n_queries * k)
        write_batch(named.select("query_id", "rank", "chunk_id", "distance", "title"), batch_id, sink_path)
        batch.unpersist()

    return start_query(rows, answer, checkpoint, "append", once)


def _run(spark: SparkSession, folder: str, table: str, empty: str, starter, keys: list[str] | None,
         *args) -> DataFrame:
    root = scratch_path(spark, f"stream-{table}")
    sink, checkpoint = f"{root}/table", f"{root}/checkpoint"
    # The log exists before the stream, so a stream without rows reads back as an empty table.
    schema = create_log(spark, sink, empty)
    # Written as a pattern, the path may be one file or a folder of part files.
    source = table_path(folder, table).removesuffix(".parquet") + "[.]parquet"
    run_available(starter(spark, source, *args, sink, checkpoint))
    return current(spark, sink, keys, schema) if keys else appended(spark, sink, schema)


def streaming_article_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Articles ingested as a stream: latest fetch per title, robust to replays and restarts."""
    empty = "title string, doc_id long, fetched_at timestamp, n_fetches long, has_text boolean"
    return _run(spark, folder, "article_dumps", empty, start_article_ingest, ["title"]).select(
        "title", "doc_id", "fetched_at", "n_fetches", "has_text")


def streaming_hourly_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per hour of request time, counted as they arrive."""
    empty = "hour_start timestamp, n long, with_vector long"
    return _run(spark, folder, "search_queries", empty, start_hourly_searches, ["hour_start"]).select(
        "hour_start", "n", "with_vector")


def streaming_label_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run (truth, prediction) counts of completions labelled as they arrive."""
    examples = read_table(spark, folder, "ingredient_examples")
    empty = "run_id string, truth string, prediction string, n long"
    return _run(spark, folder, "completions", empty, start_label_scoring, ["run_id", "truth", "prediction"],
                examples).select("run_id", "truth", "prediction", "n")


def streaming_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest chunks of every arriving search, appended to a hit table."""
    store = read_table(spark, folder, "chunk_store")
    empty = "query_id long, rank int, chunk_id long, distance double, title string"
    return _run(spark, folder, "search_queries", empty, start_search_hits, None, store).select(
        "query_id", "rank", "chunk_id", "distance", "title")
