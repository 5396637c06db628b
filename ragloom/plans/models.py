"""Jobs that run models: embeddings, generation, retrieval-augmented labels, training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.labels import label_name, parse_label
from ragloom.functions.prompts import CONTEXT_SEPARATOR, augment_prompt, expand_query, render_prompt
from ragloom.functions.labels import truth_label
from ragloom.operators import label_model
from ragloom.operators.chunking import chunk_keys, flatten_chunks, longer_than
from ragloom.operators.graph import crawled_titles
from ragloom.operators.models import HashAttentionEncoder, KeywordGenerator, embed, generate
from ragloom.operators import metrics
from ragloom.operators.ordinals import dense_ordinal
from ragloom.operators.split import stratified_split
from ragloom.operators.subword import chunk_keys_subword, flatten_chunks_subword
from ragloom.operators.word_model import learn_words, load_generator
from ragloom.plans.saved_search import open_store, save_store
from ragloom.plans.search import contexts, item_hits, with_chunk_columns
from ragloom.plans.store import MAX_POSITIONS
from ragloom.session import checkpoint_root, scratch_path, spread_scan
from ragloom.sources import store as store_io
from ragloom.sources.articles import distinct_articles
from ragloom.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_NEW_TOKENS = 32
GENERATION_BATCH = 8
CONTEXT_K = 4
MIN_CHARS = 100


def embed_chunks(spark: SparkSession, folder: str, encoder: HashAttentionEncoder | None = None) -> DataFrame:
    """One vector per stored chunk from the encoder's first-token final state."""
    encoder = encoder or HashAttentionEncoder()
    chunks = spread_scan(read_table(spark, folder, "chunk_store").select("chunk_id", "text"))
    vectors = embed(chunks, "text", encoder).select("chunk_id", "embedding", F.lit(encoder.name).alias("model"))
    # Copies embed identically, so the small vector rows are deduplicated.
    return vectors.dropDuplicates(["chunk_id"])


def embed_queries(spark: SparkSession, folder: str, encoder: HashAttentionEncoder | None = None) -> DataFrame:
    """Raw search texts embedded with the store's encoder, without an instruction prefix."""
    encoder = encoder or HashAttentionEncoder()
    rows = spread_scan(read_table(spark, folder, "search_queries").where(F.col("text").isNotNull())
                       .select("query_id", "text"))
    return embed(rows, "text", encoder).select("query_id", "text", "embedding", F.lit(encoder.name).alias("model"))


def generate_batch(spark: SparkSession, folder: str, max_new_tokens: int = MAX_NEW_TOKENS,
                   generator=None) -> DataFrame:
    """A completion of up to 32 new tokens for every example prompt, in micro-batches of 8."""
    generator = generator or KeywordGenerator()
    rows = spread_scan(read_table(spark, folder, "ingredient_examples").where(F.col("prompt").isNotNull())
                       .select("example_id", "prompt"))
    out = generate(rows, "prompt", max_new_tokens, generator, GENERATION_BATCH)
    return out.select("example_id", F.lit(generator.name).alias("run_id"),
                      F.lit(max_new_tokens).alias("max_new_tokens"), "completion")


def rag_classify(spark: SparkSession, folder: str, max_new_tokens: int = MAX_NEW_TOKENS,
                 encoder: HashAttentionEncoder | None = None, generator=None,
                 retrieval: tuple[bool, ...] = (False, True), store_path: str | None = None) -> DataFrame:
    """Answer every example's prompt with and without retrieved context, then label the answer.

    With retrieval, the item's health-effects search text is searched for in
    the saved store at ``store_path``, and the texts of the four nearest chunks
    are appended to the prompt as context. Without a path the chunk store is
    embedded and saved first. One row per example and configuration.
    """
    generator = generator or KeywordGenerator()
    ex = spread_scan(read_table(spark, folder, "ingredient_examples").select(
        "example_id", render_prompt(F.col("item")).alias("prompt"), expand_query(F.col("item")).alias("query_text"),
        truth_label(F.col("class")).alias("truth")))
    outputs = []
    if False in retrieval:
        outputs.append(ex.select("example_id", "truth", F.lit(False).alias("with_context"), "prompt"))
    if True in retrieval:
        if store_path is None:
            store_path = scratch_path(spark, "saved-store")
            save_store(read_table(spark, folder, "chunk_store"), store_path, encoder)
        queries = ex.select(F.col("example_id").alias("query_id"), F.col("query_text").alias("text"))
        texts = open_store(spark, store_path, encoder).search(queries, CONTEXT_K, ("text",))
        ctx = contexts(texts).withColumnRenamed("query_id", "example_id")
        outputs.append(ex.join(ctx, "example_id", "left").select(
            "example_id", "truth", F.lit(True).alias("with_context"),
            augment_prompt(F.col("prompt"), F.col("context")).alias("prompt")))
    rows = outputs[0] if len(outputs) == 1 else outputs[0].unionByName(outputs[1])
    answered = generate(rows, "prompt", max_new_tokens, generator, GENERATION_BATCH)
    return answered.select("example_id", "with_context", "prompt", "completion",
                           parse_label(F.col("completion"), F.lit(max_new_tokens)).alias("prediction"), "truth")


def _train_and_reload(spark: SparkSession, folder: str, model_path: str | None):
    checkpoint_root(spark)
    rows = label_model.split_prompts(read_table(spark, folder, "ingredient_examples")).checkpoint()
    train = rows.where(F.col("split") == F.lit("train"))
    test = rows.where(F.col("split") == F.lit("test"))
    if train.isEmpty():
        return train, test, None
    model = label_model.fit(train)
    path = model_path or scratch_path(spark, "label-model")
    reloaded = label_model.save_and_reload(model, path)
    return train, test, reloaded


def fit_label_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train prompt-to-class on the training split, save, reload, and label the test split."""
    _, test, model = _train_and_reload(spark, folder, model_path)
    if model is None:
        return test.select("example_id", "truth", F.lit(None).cast("string").alias("prediction"))
    scored = label_model.predict(model, test.select("example_id", "prompt", "truth"))
    return scored.select("example_id", "truth", F.col("prediction_label").alias("prediction"))


def fine_tune_label_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Test answers before training (the majority class) and after (the reloaded model)."""
    train, test, model = _train_and_reload(spark, folder, model_path)
    if model is None:
        unknown = F.lit(None).cast("string")
        return test.select("example_id", "truth", unknown.alias("before"), unknown.alias("after"))
    before = label_model.majority_class(train)
    scored = label_model.predict(model, test.select("example_id", "prompt", "truth"))
    return scored.select("example_id", "truth", F.lit(before).alias("before"),
                         F.col("prediction_label").alias("after"))


def tune_and_score_generator(spark: SparkSession, folder: str, model_path: str | None = None,
                             max_new_tokens: int = MAX_NEW_TOKENS) -> DataFrame:
    """Tune a generator on the training examples and answer the held-out ones before and after, with and without context.

    The four chunks nearest an item's vector are its context. The tuned model
    learns from the training prompts with and without it, is saved, and is
    loaded again before it answers. Accuracy, weighted F1 and the confusion
    matrix of each model and context setting are logged.
    """
    checkpoint_root(spark)
    examples = read_table(spark, folder, "ingredient_examples")
    split = stratified_split(examples.select("example_id", "int_label"), "int_label", "example_id").select("example_id", "split")
    hits, bound = item_hits(read_table(spark, folder, "item_articles"), spark, folder, CONTEXT_K)
    chunks = with_chunk_columns(hits, bound, spark, folder, ["text"]).groupBy(F.col("query_id").alias("example_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "chunk_id", "text"))).alias("found"))
    plain = (examples.select("example_id", F.coalesce("prompt", F.lit("")).alias("prompt"), label_name(F.col("int_label")).alias("truth"))
             .join(split, "example_id").join(chunks, "example_id", "left"))
    context = F.array_join(F.col("found.text"), CONTEXT_SEPARATOR)
    asked = plain.withColumn("with_context", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "example_id", "truth", "split", "with_context",
        F.when(F.col("with_context") & F.col("found").isNotNull(), augment_prompt(F.col("prompt"), context))
        .otherwise(F.col("prompt")).alias("prompt"),
        F.when(F.col("with_context") & F.col("found").isNotNull(), F.col("found.chunk_id"))
        .otherwise(F.array().cast("array<bigint>")).alias("context_ids")).checkpoint()

    path = model_path or scratch_path(spark, "word-model")
    learn_words(asked.where("split = 'train'").select("prompt", F.col("truth").alias("answer"))).write.mode("overwrite").parquet(path)
    test, answered = asked.where("split = 'test'"), None
    for model, generator in (("base", KeywordGenerator()), ("tuned", load_generator(spark, path))):
        rows = generate(test, "prompt", max_new_tokens, generator, GENERATION_BATCH).withColumn("model", F.lit(model))
        answered = rows if answered is None else answered.unionByName(rows)
    scored = answered.select(
        "example_id", "model", "with_context", "truth", "context_ids", "completion",
        parse_label(F.col("completion"), F.lit(max_new_tokens)).alias("prediction")).checkpoint()
    setting = F.concat_ws(" ", "model", F.when(F.col("with_context"), "with context").otherwise("alone")).alias("setting")
    pairs = metrics.pair_counts(scored.select(setting, "truth", "prediction"), "setting")
    for row in [*metrics.evaluation(pairs, "setting").collect(), *metrics.confusion_matrix(pairs, "setting").collect()]:
        log.info("generator: %s", row.asDict())
    return scored


def build_chunk_store(spark: SparkSession, folder: str, out_path: str | None = None,
                      encoder: HashAttentionEncoder | None = None, tokenizer_path: str | None = None,
                      root_category: str | None = None) -> DataFrame:
    """Articles to a saved store: filter, chunk, number, embed, write; returns the store read back.

    With ``root_category`` only articles whose title a crawl from that
    category reaches are stored (a semi-join on the crawled titles).

    Chunks are counted with the native tokenizer, or with the subword
    vocabulary at ``tokenizer_path`` when given. Gap-free chunk ids are
    assigned to the narrow ``(doc_id, chunk_no)`` keys first, cut from the
    articles as read. An article's chunks get consecutive ids, so each
    article only needs the id of its first chunk; that narrow table is
    joined to one copy of each article on ``doc_id``, the key the copies
    were merged on, so article text is shuffled once and never written
    before the store.
    Row counts after the filter and after chunking, and the mean chunk size,
    are observed during the single write and logged.
    """
    encoder = encoder or HashAttentionEncoder(max_tokens=MAX_POSITIONS)
    articles = read_table(spark, folder, "article_dumps").select("doc_id", "title", "site", "text")
    long_enough = longer_than(F.col("text"), MIN_CHARS)
    as_read = spread_scan(articles.where(long_enough))
    if root_category is not None:
        titles = crawled_titles(read_table(spark, folder, "category_edges"), root_category)
        articles = articles.join(titles, "title", "left_semi")
        as_read = as_read.join(titles, "title", "left_semi")
    if tokenizer_path:
        keys = chunk_keys_subword(as_read, tokenizer_path)
    else:
        keys = chunk_keys(as_read)
    ids, n_chunks = dense_ordinal(keys, ["doc_id", "chunk_no"], "chunk_id")
    firsts = ids.where(F.col("chunk_no") == F.lit(0)).select("doc_id", F.col("chunk_id").alias("_first_id"))
    after_filter = Observation("after_filter")
    kept = distinct_articles(articles).where(long_enough).observe(after_filter, F.count("*").alias("articles"))
    placed = kept.join(firsts, "doc_id")
    if tokenizer_path:
        chunks = flatten_chunks_subword(placed, ["doc_id", "title", "site", "_first_id"], tokenizer_path)
    else:
        chunks = flatten_chunks(placed, ["doc_id", "title", "site", "_first_id"])
    numbered = chunks.withColumn("chunk_id", F.col("_first_id") + F.col("chunk_no")).drop("_first_id")
    chunk_stats = Observation("chunks")
    store = embed(numbered, "text", encoder).select(
        "chunk_id", "doc_id", "chunk_no", "title", "site", "text", F.col("tokens_len").cast("int").alias("tokens_len"),
        "embedding", F.lit(encoder.name).alias("model")).observe(
        chunk_stats, F.count("*").alias("chunks"), F.avg("tokens_len").alias("mean_tokens"))
    path = out_path or scratch_path(spark, "chunk-store")
    written = store_io.write_embedding_store(store, path, encoder.name, encoder.width, deduplicate=False)
    if n_chunks:
        log.info("store build: %d articles kept, %d chunks, mean %.1f tokens, %d rows written",
                 after_filter.get["articles"], n_chunks, chunk_stats.get["mean_tokens"], written.written)
    return written.rows.drop("model")
