"""Exact deduplication of texts that differ at most in white space.

A text that a third of all rows repeat would put a third of all rows into one
task if rows were simply grouped by text. The rows are combined in three
steps instead:

1. every input partition combines its own copies before anything is shuffled
   (Spark's map-side aggregation),
2. the remaining copies meet in groups of (digest, salt, content), so one text
   is merged by up to ``salts`` tasks,
3. the few salt winners of each text are combined into the global winner.

The digest only routes rows. Each step also compares the whole content, so two
texts with the same digest stay apart. Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.llm.frames import WHITE_SPACE, text_or_empty, whole_row
from ragloom.session import checkpoint_root

SALTS = 16


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs`` with the row that stays for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``. Texts
    are equal when they are identical without white space; null counts as
    empty, and all empty texts are one group. The row with the longest original
    text stays, then the smallest id; a null id comes last. Of rows repeated
    with the same id and text exactly one has ``kept`` true. An empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    text = text_or_empty(text_col)
    rows = (docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.length(text).alias("points"),
                        F.translate(text, WHITE_SPACE, "").alias("content"))
            .withColumn("digest", digest(F.col("content")))
            .withColumn("salt", F.pmod(F.xxhash64("doc_id", "points"), F.lit(salts)).cast("int")))
    best = F.struct("points", (-F.col("doc_id")).alias("minus_id"))
    salted = rows.groupBy("digest", "salt", "content").agg(F.count("*").alias("n"), F.max(best).alias("best"))

    # At most one row per text and salt is left, so a text's winners fit one task.
    same_text, same_digest = Window.partitionBy("digest", "content"), Window.partitionBy("digest")
    checkpoint_root(docs.sparkSession)
    classes = (salted.repartition("digest")
               .select("digest", "salt", "content", F.sum("n").over(same_text).alias("group_size"),
                       F.max("best").over(same_text).alias("best"))
               .withColumn("clash", F.min("content").over(same_digest) != F.max("content").over(same_digest))
               .select("digest", "salt", F.when(F.col("clash"), F.col("content")).alias("clashing"),
                       "group_size", F.col("best.points").alias("keep_points"),
                       (-F.col("best.minus_id")).alias("keep_id"))
               .checkpoint())

    found = _members(rows, classes.where("clashing IS NULL").drop("clashing"), ["digest", "salt"])
    clashing = classes.where("clashing IS NOT NULL").withColumnRenamed("clashing", "content")
    if not clashing.isEmpty():
        # Different texts share a digest: only their rows are matched on the whole content.
        found = found.unionByName(_members(rows, clashing, ["digest", "salt", "content"]))
    return found


def _members(rows: DataFrame, classes: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each class; repeated rows travel as one row with a count."""
    counted = rows.groupBy("doc_id", "points", *keys).agg(F.count("*").alias("copies"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("points") == F.col("keep_points"))
    return (counted.join(classes, keys)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("doc_id", "keep_id", "group_size", (stays & (F.col("copy") == 1)).alias("kept"), "digest"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, one per distinct text."""
    kept = (duplicate_groups(docs, id_col, text_col, salts).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")))
    content = F.translate(text_or_empty(text_col), WHITE_SPACE, "")
    rows = docs.select(whole_row(docs).alias("row"), F.col(f"`{id_col}`").alias("id"),
                       sha256(content).alias("digest"), F.length(text_or_empty(text_col)).alias("points"))
    matched = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")),
                        "left_semi")
    # The join has put equal keys together; one row of those repeated with one id stays.
    first = Window.partitionBy("digest", "id").orderBy(F.desc("points"))
    return matched.withColumn("copy", F.row_number().over(first)).where("copy = 1").select("row.*")
