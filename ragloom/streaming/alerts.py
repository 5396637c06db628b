"""Alerts for searchers: an article behind their hits was fetched again.

Two queries run one after the other or side by side. The first finds the titles
behind each arriving search and appends them to a log. The second joins that log, read
as a stream, with arriving fetches. Both keep checkpoints, so each resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ragloom.functions.vectors import valid_vector
from ragloom.operators.knn import attach_columns, knn_with_count
from ragloom.session import scratch_path, table_path
from ragloom.sources.store import STORE_MODEL, STORE_WIDTH, searchable
from ragloom.sources.tables import ARTICLE_DUMPS, SEARCH_QUERIES, read_table
from ragloom.streaming.changelog import appended, create_log, file_stream, run_available, write_batch
from ragloom.streaming.jobs import SEARCH_K, start_query

# How long after a search a new fetch is still worth an alert.
ALERT_HOURS = 30 * 24
# How far behind the newest row a row may arrive.
LATENESS = "210 days"
TITLES = "query_id long, title string, best_rank int, asked_at timestamp"
ALERTS = "query_id long, doc_id long, title string, best_rank int, asked_at timestamp, fetched_at timestamp"


def start_searched_titles(spark: SparkSession, source: str, store: DataFrame, sink_path: str, checkpoint: str,
                          once: bool = True, k: int = SEARCH_K) -> StreamingQuery:
    """Append the titles of each arriving search's ``k`` nearest chunks, with their best rank, to a log."""
    vectors = searchable(store.select("chunk_id", "model", "embedding"), STORE_MODEL, STORE_WIDTH).select("chunk_id", "embedding")
    titles = store.select("chunk_id", "title")
    arriving = (file_stream(spark, source, SEARCH_QUERIES).where(valid_vector(F.col("embedding"), STORE_WIDTH))
                .select("query_id", "embedding", "asked_at"))

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        hits, n_queries = knn_with_count(batch.select("query_id", "embedding"), vectors, k, STORE_WIDTH)
        best = attach_columns(hits, titles, n_queries * k).groupBy("query_id", "title").agg(F.min("rank").alias("best_rank"))
        moments = batch.select("query_id", "asked_at").distinct()
        write_batch(best.join(moments, "query_id").select("query_id", "title", "best_rank", "asked_at"), batch_id, sink_path)
        batch.unpersist()

    return start_query(arriving, answer, checkpoint, "append", once)


def start_article_alerts(spark: SparkSession, titles_log: str, log_schema: StructType, source: str, sink_path: str, checkpoint: str,
                         once: bool = True, hours: int = ALERT_HOURS, lateness: str = LATENESS) -> StreamingQuery:
    """Join searched titles with fetches of the same title up to ``hours`` later, whichever arrives first.

    Repeated and replayed rows are dropped. Rows wait in the state store until the
    watermark (the newest time in both streams less ``lateness``) passes the last
    moment that could match them; then they are forgotten.
    """
    searched = (file_stream(spark, titles_log, log_schema).select("query_id", "title", "best_rank", "asked_at")
                .withWatermark("asked_at", lateness).dropDuplicates(["query_id", "title", "asked_at"]))
    fetched = (file_stream(spark, source, ARTICLE_DUMPS).select("doc_id", F.col("title").alias("fetched_title"), "fetched_at")
               .withWatermark("fetched_at", lateness).dropDuplicates(["doc_id", "fetched_at"]))
    in_time = (F.col("fetched_at") > F.col("asked_at")) & (F.col("fetched_at") <= F.col("asked_at") + F.expr(f"INTERVAL '{hours}' HOUR"))
    alerts = searched.join(fetched, (F.col("title") == F.col("fetched_title")) & in_time).select(
        "query_id", "doc_id", "title", "best_rank", "asked_at", "fetched_at")

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, sink_path)

    return start_query(alerts, append, checkpoint, "append", once)


def streaming_article_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts for the logged searches and fetched articles, both read as streams."""
    root = scratch_path(spark, "stream-alerts")
    log_schema, schema = create_log(spark, f"{root}/titles", TITLES), create_log(spark, f"{root}/alerts", ALERTS)

    def source(table: str) -> str:
        # As a pattern, the path may be one file or a folder of part files.
        return table_path(folder, table).removesuffix(".parquet") + "[.]parquet"

    run_available(start_searched_titles(spark, source("search_queries"), read_table(spark, folder, "chunk_store"),
                                        f"{root}/titles", f"{root}/titles-checkpoint"))
    run_available(start_article_alerts(spark, f"{root}/titles", log_schema, source("article_dumps"), f"{root}/alerts", f"{root}/alerts-checkpoint"))
    return appended(spark, f"{root}/alerts", schema).select(*[name.split()[0] for name in ALERTS.split(", ")])
