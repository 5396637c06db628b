"""Category graph traversal over an edge table.

An edge row says that ``category`` lists ``member`` at position ``pos``;
namespace 14 marks a sub-category, every other namespace a page. A crawl
expands categories first-in first-out from a root, each category once, and
lists a category's members by ``pos``.

The traversal runs one join per level of the graph. A category's place in
the expansion order is its discovery path: the ``pos`` values from the root
down to it. Within a level, comparing paths compares (parent's place, pos),
which is exactly the order a first-in first-out queue gives. Every level is
checkpointed, so lineage stays flat however deep the graph is, and the
edge table is deduplicated and materialised once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators.ordinals import dense_ordinal
from ragloom.session import BROADCAST_ROW_LIMIT, checkpoint_root

# The root of the crawl and the namespace number of sub-categories.
ROOT_CATEGORY = "Category:Pantry staples"
CATEGORY_NS = 14


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per (category, pos): repeated listings count once."""
    return edges.dropDuplicates(["category", "pos"])


def prepare_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate the edge table once and materialise it for repeated traversal joins."""
    checkpoint_root(edges.sparkSession)
    return distinct_edges(edges.select("category", "pos", "member", "ns")).checkpoint(eager=True)


def member_kinds(edges: DataFrame) -> DataFrame:
    """Each listed member as ``category`` or ``page`` by its namespace."""
    return distinct_edges(edges).select(
        "category", "pos", "member",
        F.when(F.col("ns") == CATEGORY_NS, F.lit("category")).otherwise(F.lit("page")).alias("kind"))


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def reachable_categories(edges: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """Categories reachable from ``root``: ``category, depth, path``.

    ``depth`` is the breadth-first depth (root 0); ``path`` the discovery
    path of positions, which orders categories as a first-in first-out
    crawl expands them when sorted by ``(depth, path)``.
    """
    return _reachable(prepare_edges(edges), root)


def _reachable(prepared: DataFrame, root: str, revisit: bool = False, max_depth: int | None = None,
               max_pages: int | None = None) -> DataFrame:
    """Expanded categories level by level; with ``revisit`` every arrival is expanded again.

    Either way the levels end once those so far list ``max_pages`` pages.
    Re-expanding follows cycles, so it also stops at ``max_depth``. A page budget alone
    cannot end a cycle of categories that lists no pages, so ``max_depth``
    is required.
    """
    if revisit and max_depth is None:
        raise ValueError("revisiting categories needs max_depth to end on cycles")
    spark = prepared.sparkSession
    links = prepared.where(F.col("ns") == CATEGORY_NS).select("category", "pos", "member")
    page_counts = (prepared.where(F.col("ns") != CATEGORY_NS).groupBy("category").agg(F.count("*").alias("n"))
                   if max_pages is not None else None)
    pages_so_far = 0
    frontier = spark.createDataFrame([(root, 0, [])], "category string, depth int, path array<int>")
    levels = [frontier]
    frontier_rows, seen_rows, depth = 1, 1, 0
    while frontier_rows:
        if max_depth is not None and depth >= max_depth:
            break
        if page_counts is not None:
            pages_so_far += frontier.join(page_counts, "category").agg(F.sum("n")).first()[0] or 0
            if pages_so_far >= max_pages:
                break
        found = (_maybe_broadcast(frontier, frontier_rows).join(links, "category")
                 .select(F.col("member").alias("category"),
                         F.concat(F.col("path"), F.array(F.col("pos"))).alias("path")))
        if revisit:
            fresh = found.select("category", F.lit(depth + 1).alias("depth"), "path").checkpoint(eager=True)
        else:
            seen = levels[0].select("category")
            for level in levels[1:]:
                seen = seen.unionByName(level.select("category"))
            fresh = (found.join(_maybe_broadcast(seen, seen_rows), "category", "left_anti")
                     .groupBy("category").agg(F.min("path").alias("path"))
                     .select("category", F.lit(depth + 1).alias("depth"), "path")
                     .checkpoint(eager=True))
        frontier_rows = fresh.count()
        depth += 1
        if frontier_rows:
            levels.append(fresh)
            seen_rows += frontier_rows
            frontier = fresh
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


def page_occurrences(prepared: DataFrame, categories: DataFrame) -> DataFrame:
    """Pages listed by the given categories (``prepared`` edges): one row per listing.

    Returns ``category, pos, title, depth, path`` where ``depth`` is the
    page's crawl depth (its category's depth plus one).
    """
    pages = prepared.where(F.col("ns") != CATEGORY_NS).select(
        "category", "pos", F.col("member").alias("title"))
    return pages.join(categories, "category").select(
        "category", "pos", "title", (F.col("depth") + 1).alias("depth"), "path")


def _numbered_occurrences_counted(edges: DataFrame, root: str, revisit: bool, max_depth: int | None,
                                  max_pages: int | None) -> tuple[DataFrame, int]:
    prepared = prepare_edges(edges)
    cats = _reachable(prepared, root, revisit, max_depth, max_pages)
    occurrences = page_occurrences(prepared, cats)
    return dense_ordinal(occurrences, ["depth", "path", "pos"], "ord")


def _numbered_occurrences(edges: DataFrame, root: str, revisit: bool, max_depth: int | None,
                          max_pages: int | None) -> DataFrame:
    return _numbered_occurrences_counted(edges, root, revisit, max_depth, max_pages)[0]


def crawl_with_count(edges: DataFrame, root: str = ROOT_CATEGORY, revisit: bool = False,
                     max_depth: int | None = None) -> tuple[DataFrame, int]:
    """``crawl`` and its number of page occurrences."""
    numbered, n = _numbered_occurrences_counted(edges, root, revisit, max_depth, None)
    return numbered.select("ord", "title", "category", F.col("depth").cast("int").alias("depth")), n


def crawl(edges: DataFrame, root: str = ROOT_CATEGORY, revisit: bool = False,
          max_depth: int | None = None) -> DataFrame:
    """Page occurrences in crawl order: ``ord, title, category, depth``.

    ``ord`` numbers occurrences from 0: categories in expansion order, a
    category's members by ``pos``. A page listed twice occurs twice. By
    default each category is expanded once, so cycles end; ``revisit``
    expands a category every time it is reached, down to ``max_depth``.
    """
    numbered = _numbered_occurrences(edges, root, revisit, max_depth, None)
    return numbered.select("ord", "title", "category", F.col("depth").cast("int").alias("depth"))


def crawl_budget(edges: DataFrame, max_pages: int, root: str = ROOT_CATEGORY, keep: str = "first",
                 revisit: bool = False, max_depth: int | None = None) -> DataFrame:
    """The crawl stopped at ``max_pages`` page occurrences (all when fewer).

    ``keep="first"`` returns the first ``max_pages`` occurrences. ``keep="last"``
    follows a crawl that checks its budget only between categories: it ends
    with the category that reaches the budget and keeps the last
    ``max_pages`` occurrences collected by then.
    """
    if max_pages <= 0:
        raise ValueError("max_pages must be positive")
    if keep not in ("first", "last"):
        raise ValueError("keep is 'first' or 'last'")
    numbered = _numbered_occurrences(edges, root, revisit, max_depth, max_pages)
    if keep == "first":
        kept = numbered.where(F.col("ord") < F.lit(max_pages))
    else:
        ends = (numbered.groupBy("depth", "path").agg((F.max("ord") + 1).alias("end"))
                .where(F.col("end") >= F.lit(max_pages)).agg(F.min("end")).first()[0])
        end = ends if ends is not None else numbered.count()
        kept = numbered.where((F.col("ord") < F.lit(end)) & (F.col("ord") >= F.lit(end - max_pages)))
        kept = kept.withColumn("ord", F.col("ord") - F.lit(max(end - max_pages, 0)))
    return kept.select("ord", "title", F.col("depth").cast("int").alias("depth"))


def crawl_last(edges: DataFrame, max_pages: int, max_depth: int, root: str = ROOT_CATEGORY) -> DataFrame:
    """The last ``max_pages`` occurrences of a crawl that expands a category each time it is reached.

    The crawl ends with the category whose pages reach the budget; categories
    of ``max_depth`` (the root has 0) are not expanded. ``ord`` counts from the first occurrence
    found, also when that one is no longer among the last.
    """
    numbered = _numbered_occurrences(edges, root, True, max_depth - 1, max_pages)
    end = (numbered.groupBy("depth", "path").agg((F.max("ord") + 1).alias("end"))
           .where(F.col("end") >= F.lit(max_pages)).agg(F.min("end")).first()[0])
    kept = numbered if end is None else numbered.where(F.col("ord").between(end - max_pages, end - 1))
    return kept.select("ord", "title", "category", F.col("depth").cast("int").alias("depth"))


def first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Keep each title's first occurrence (smallest ``ord``); titles compare exactly."""
    return occurrences.groupBy("title").agg(F.min("ord").alias("ord"))


def category_depths(edges: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """Reachable categories with depth and their direct page and sub-category counts."""
    prepared = prepare_edges(edges)
    cats = _reachable(prepared, root).select("category", "depth")
    counts = prepared.groupBy("category").agg(
        F.count_if(F.col("ns") != CATEGORY_NS).alias("n_pages"),
        F.count_if(F.col("ns") == CATEGORY_NS).alias("n_subcats"))
    return (cats.join(counts, "category", "left")
            .select("category", "depth",
                    F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
                    F.coalesce("n_subcats", F.lit(0)).cast("long").alias("n_subcats")))


def back_edges(edges: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """Sub-category links from a reachable category to one no deeper than it."""
    prepared = prepare_edges(edges)
    cats = _reachable(prepared, root).select("category", "depth")
    links = prepared.where(F.col("ns") == CATEGORY_NS).select("category", "member").distinct()
    src = cats.select("category", F.col("depth").alias("category_depth"))
    dst = cats.select(F.col("category").alias("member"), F.col("depth").alias("member_depth"))
    return (links.join(src, "category").join(dst, "member")
            .where(F.col("member_depth") <= F.col("category_depth"))
            .select("category", "member", "category_depth", "member_depth"))


def unreached_categories(edges: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """Listing categories no link from the root reaches, with their member counts."""
    prepared = prepare_edges(edges)
    cats = _reachable(prepared, root).select("category")
    return (prepared.groupBy("category").agg(F.count("*").alias("n_members"))
            .join(cats, "category", "left_anti"))


def crawled_titles(edges: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """Distinct page titles listed by reachable categories."""
    prepared = prepare_edges(edges)
    cats = _reachable(prepared, root).select("category")
    return (prepared.where(F.col("ns") != CATEGORY_NS)
            .join(cats, "category").select(F.col("member").alias("title")).distinct())


def reachable_page_counts(edges: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """Page occurrences under reachable categories and the distinct titles among them."""
    prepared = prepare_edges(edges)
    cats = _reachable(prepared, root).select("category")
    pages = prepared.where(F.col("ns") != CATEGORY_NS).join(cats, "category")
    return pages.agg(F.count("*").alias("occurrences"), F.count_distinct("member").alias("distinct_titles"))
