"""Jobs over the saved chunk store: reports, ids, tokens, sinks and the index."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.text import SPECIAL_TOKENS, token_count, token_strings
from ragloom.functions.vectors import valid_vector
from ragloom.operators.ordinals import dense_ordinal
from ragloom.session import BROADCAST_ROW_LIMIT, scratch_path
from ragloom.sources import store as store_io
from ragloom.sources.store import STORE_MODEL, STORE_WIDTH, distinct_chunks
from ragloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Largest number of token positions the encoder reads.
MAX_POSITIONS = 512
# Token ids of the start, end and padding markers; word ids start above them.
CLS_ID, SEP_ID, PAD_ID = 101, 102, 0
VOCAB_BASE, VOCAB_SIZE = 1000, 30000
# Rows per block of the vector index.
INDEX_BLOCK_ROWS = 4096


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chunk_store")


def token_ids(tokens):
    """Vocabulary-free ids: each token string hashed into a fixed id range."""
    return F.transform(tokens, lambda t: (F.pmod(F.xxhash64(t), F.lit(VOCAB_SIZE)) + F.lit(VOCAB_BASE)).cast("int"))


def encode_tokens(text, limit: int):
    """Start marker, the first ``limit - 2`` token ids, end marker."""
    body = F.slice(token_strings(text), 1, limit - SPECIAL_TOKENS)
    return F.concat(F.array(F.lit(CLS_ID)), token_ids(body), F.array(F.lit(SEP_ID)))


def assign_chunk_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number distinct (doc_id, chunk_no) pairs from 0 in that order, without gaps."""
    pairs = store(spark, folder).select("doc_id", "chunk_no").distinct()
    numbered, _ = dense_ordinal(pairs, ["doc_id", "chunk_no"], "new_id")
    return numbered.select("doc_id", "chunk_no", "new_id")


def tokenize_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Full token count, and ids and mask truncated to 512 and padded to the article's longest chunk."""
    rows = distinct_chunks(store(spark, folder).select("chunk_id", "doc_id", "text"))
    full = token_count(F.col("text"))
    kept = F.least(full, F.lit(MAX_POSITIONS))
    tok = rows.select("chunk_id", "doc_id", "text", full.alias("tokens_len"), kept.alias("kept"))
    # Longest kept length per article by partial aggregation, joined back: a very
    # long article is reduced map-side instead of landing in one window task.
    longest = tok.groupBy("doc_id").agg(F.max("kept").alias("L"))
    tok = tok.join(longest, "doc_id")
    pad = F.col("L") - F.col("kept")
    ids = F.concat(encode_tokens(F.col("text"), MAX_POSITIONS), F.array_repeat(F.lit(PAD_ID), pad))
    mask = F.concat(F.array_repeat(F.lit(1), F.col("kept")), F.array_repeat(F.lit(0), pad))
    return tok.select("chunk_id", F.col("tokens_len").cast("int").alias("tokens_len"),
                      ids.alias("input_ids"), mask.alias("attention_mask"))


def store_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedder: rows, distinct chunks, repeats, null and wrong-width vectors, empty texts."""
    rows = store(spark, folder)
    totals = rows.groupBy("model").agg(F.count("*").alias("n_rows"))
    flags = rows.select(
        "model", "chunk_id",
        F.col("embedding").isNull().alias("null_vec"),
        (F.col("embedding").isNotNull() & ~valid_vector(F.col("embedding"), STORE_WIDTH)).alias("bad"),
        (F.col("text") == F.lit("")).alias("empty"))
    # Flags are computed per row, so only narrow rows are shuffled to merge copies.
    per_chunk = distinct_chunks(flags)
    chunks = per_chunk.groupBy("model").agg(
        F.count("*").alias("n_chunks"), F.count_if("null_vec").alias("null_vectors"),
        F.count_if("bad").alias("bad_width"), F.count_if("empty").alias("empty_text"))
    return totals.join(chunks, "model").select(
        "model", "n_rows", "n_chunks", (F.col("n_rows") - F.col("n_chunks")).alias("repeated_rows"),
        "null_vectors", "bad_width", "empty_text")


def duplicate_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of distinct chunks whose vectors are identical, element by element.

    Most vectors are unique, so whole vectors are not shuffled to find the
    few that repeat. A first pass shuffles only a 64-bit hash of each
    vector with a map-side count; rows whose hash occurs once cannot be in
    a group and are dropped where they are read. The rest are grouped by
    the vector itself, so a hash collision never merges different vectors.
    The hash is taken over the vector with negative zeros made positive,
    as Spark's grouping does, so vectors that group together share a hash.
    """
    rows = store(spark, folder).where(valid_vector(F.col("embedding"), STORE_WIDTH)).select(
        "chunk_id", "embedding",
        F.xxhash64(F.transform("embedding", lambda x: x + F.lit(0.0).cast("float"))).alias("_h"))
    repeated = rows.groupBy("_h").count().where(F.col("count") >= 2).select("_h")
    n_repeated = repeated.count()
    side = F.broadcast(repeated) if n_repeated <= BROADCAST_ROW_LIMIT else repeated
    candidates = rows.join(side, "_h", "left_semi").select("chunk_id", "embedding").distinct()
    groups = candidates.groupBy("embedding").agg(
        F.min("chunk_id").alias("first_chunk_id"), F.count("*").alias("n_chunks"),
        F.sort_array(F.collect_list("chunk_id")).alias("chunk_ids"))
    return groups.where(F.col("n_chunks") >= 2).select("first_chunk_id", "n_chunks", "chunk_ids")


def title_chunk_share(spark: SparkSession, folder: str) -> DataFrame:
    """How the store's chunks spread over titles, largest first."""
    chunks = distinct_chunks(store(spark, folder).select("chunk_id", "doc_id", "title"))
    per_title = chunks.groupBy("title").agg(F.count("*").alias("n_chunks"),
                                            F.count_distinct("doc_id").alias("n_docs"))
    total = chunks.count()
    ranked, _ = dense_ordinal(per_title.withColumn("_neg", -F.col("n_chunks")), ["_neg", "title"], "_r")
    return ranked.select("title", "n_chunks", "n_docs",
                         (F.col("n_chunks") / F.lit(float(max(total, 1)))).alias("share"),
                         (F.col("_r") + 1).alias("rank"))


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles (HyperLogLog++, 1% standard error) and the exact row count."""
    return store(spark, folder).agg(
        F.approx_count_distinct("title", rsd=0.01).cast("double").alias("approx_titles"),
        F.count("*").alias("exact_rows"))


def approx_chunk_token_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of chunk token counts, rank error below 0.0001."""
    qs = [0.5, 0.9, 0.99]
    values = distinct_chunks(store(spark, folder).select("chunk_id", "tokens_len")).agg(
        F.percentile_approx("tokens_len", qs, 10000).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("int").alias("value"))


def lookup_rows(chunks: DataFrame, ids: DataFrame) -> DataFrame:
    """Chunks with the requested ids (repeats once, unknown ids give nothing)."""
    wanted = ids.select(F.col("chunk_id").cast("long").alias("chunk_id")).distinct()
    return (distinct_chunks(chunks.join(wanted, "chunk_id", "left_semi")
                            .select("chunk_id", "title", "site", "text", "tokens_len")))


def union_stores(parts: list[DataFrame]) -> DataFrame:
    """Append per-worker stores into one, keeping every row."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def copies_per_chunk(chunks: DataFrame) -> DataFrame:
    """Rows carrying each chunk_id."""
    return chunks.groupBy("chunk_id").agg(F.count("*").alias("copies"))


def write_embedding_store(spark: SparkSession, folder: str, out_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Save the store's valid rows for search, quarantine the rest, and read the store back."""
    result = store_io.write_embedding_store(
        store(spark, folder), out_path or scratch_path(spark, "store"), STORE_MODEL, STORE_WIDTH,
        quarantine_path or scratch_path(spark, "store-quarantine"))
    log.info("store written: %d rows, %d quarantined", result.written, result.quarantined)
    return result.rows


def scan_embedding_store(spark: SparkSession, folder: str, model: str = STORE_MODEL,
                         width: int = STORE_WIDTH) -> DataFrame:
    """Rows of the store usable with the given embedder; how many are not is logged on opening."""
    scan = store_io.scan_embedding_store(store(spark, folder), model, width)
    store_io.count_usable(store(spark, folder), model, width)
    return scan.rows.select("chunk_id", "doc_id", "title", "text", "embedding")


def build_vector_index(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Persist the store's usable vectors in blocks of at most 4,096 rows.

    Blocks follow the ``chunk_id`` order, so a block is a contiguous id
    range. Rejected rows are counted and logged.
    """
    rows = distinct_chunks(store(spark, folder).select("chunk_id", "model", "embedding"))
    ok = (F.col("model") == F.lit(STORE_MODEL)) & valid_vector(F.col("embedding"), STORE_WIDTH)
    flagged = rows.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    rejected = flagged.where(~F.col("_ok")).count()
    log.info("vector index rejected %d rows", rejected)
    return write_vector_index(flagged.where(F.col("_ok")), out_path or scratch_path(spark, "vector-index"))


def write_vector_index(rows: DataFrame, path: str) -> DataFrame:
    """Write ``chunk_id``, ``block_id`` and ``embedding`` to ``path`` in blocks of ascending ids; returns them read back."""
    numbered, _ = dense_ordinal(rows.select("chunk_id", "embedding"), ["chunk_id"], "_n")
    index = numbered.select("chunk_id", F.floor(F.col("_n") / F.lit(INDEX_BLOCK_ROWS)).cast("int").alias("block_id"),
                            "embedding")
    index.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def chunk_overflow(spark: SparkSession, folder: str) -> DataFrame:
    """Stored chunks longer than the encoder's 512 positions, and how many tokens it never sees.

    Chunking sets a floor of 300 tokens but no ceiling, so long sentences
    make chunks whose tail is cut before embedding; this lists them.
    """
    rows = store(spark, folder).select("chunk_id", "doc_id", "title", token_count(F.col("text")).alias("n"))
    return (rows.where(F.col("n") > F.lit(MAX_POSITIONS)).dropDuplicates(["chunk_id"])
            .select("chunk_id", "doc_id", "title", F.col("n").cast("int").alias("tokens_len"),
                    (F.col("n") - F.lit(MAX_POSITIONS)).cast("int").alias("unseen_tokens")))
