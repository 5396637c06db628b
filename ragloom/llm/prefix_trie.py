"""The prefix tree of conversations: which opening turns they share, and what sharing saves.

A conversation is a sequence of turns; equal openings are one path of the tree.
The tree is built as a burst trie. All conversations start in one container
under the root. A container with too many turns is burst: its conversations
move to containers under the next turn, until every container is small. The
few burst nodes form the head of the tree. Each container then goes to
one shard, which sorts the rest of its conversations and sweeps once over them:
what two neighbours share is a path, and a node is complete when the
sweep leaves it. Sorting may spill, and the sweep remembers only open
nodes and their direct children. The nodes of the head add up what the containers
under them report.

Equal conversations are merged before anything is moved to containers, so any number of
copies, and any number of conversations with one first turn, spread over all shards.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.frames import prepare_workers, text_or_empty
from ragloom.session import scratch_path

# A container with more turns is burst.
CONTAINER_TURNS = 200_000
# How many turns further down one pass over the conversations looks for containers to burst.
LEVELS_PER_PASS = 8
OUTPUT_ROWS = 10_000

NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends array<long>, path array<struct<head: binary, size: long>>")
PLACED = "path array<struct<head: binary, size: long>>, rest array<binary>, sizes array<long>, conv_id long, n long, ends array<long>"

Batches = Iterator[pa.RecordBatch]


def turn_sequences(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Distinct conversations: ``keys`` and ``sizes`` (bytes) of their turns, smallest ``conv_id``, count ``n`` and all ids ``ends``."""
    role, text = text_or_empty(role_col), text_or_empty(text_col)
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    said = turns.select(F.col(f"`{conv_col}`").cast("long").alias("conv_id"), F.struct(
        F.col(f"`{turn_col}`").alias("turn"), F.unhex(F.substring(digest, 1, 32)).alias("key"),
        F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        silent = conversations.select(F.col(f"`{conv_col}`").cast("long").alias("conv_id"), F.lit(None).cast(said.schema["turn"].dataType).alias("turn"))
        said = said.unionByName(silent)
    # Null turn numbers sort first; a null turn (a conversation without any) is not collected.
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return (whole.groupBy(F.col("turns.key").alias("keys"))
            .agg(F.first("turns.size").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                 F.sort_array(F.collect_list("conv_id")).alias("ends")))


def _heads(keys: Iterable[bytes]) -> Iterator[bytes]:
    """The names of the nodes from the root along ``keys``."""
    name = b"root"
    yield name
    for key in keys:
        name = blake2b(name + key, digest_size=16).digest()
        yield name


def burst_heads(sequences: DataFrame, container_turns: int) -> frozenset[bytes]:
    """Names of the nodes whose containers are too large: at most one per ``container_turns`` turns and level."""
    burst: frozenset[bytes] = frozenset()
    while True:
        def count(batches: Batches, known: frozenset[bytes] = burst) -> Batches:
            for batch in batches:
                sizes: Counter[bytes] = Counter()
                for keys in batch.column(0).to_pylist():
                    names = _heads(keys)
                    below = len(keys)
                    for name in names:
                        if name not in known:
                            break
                        below -= 1
                    else:
                        continue
                    for level in range(min(LEVELS_PER_PASS, below)):
                        sizes[name] += below - level
                        name = next(names)
                yield pa.RecordBatch.from_arrays([pa.array(sizes.keys(), pa.binary()), pa.array(sizes.values(), pa.int64())], names=["head", "turns"])

        large = (sequences.select("keys").mapInArrow(count, "head binary, turns long")
                 .groupBy("head").agg(F.sum("turns").alias("turns")).where(F.col("turns") > container_turns))
        found = frozenset(bytes(row["head"]) for row in large.select("head").collect())
        if not found:
            return burst
        burst |= found


def _place(burst: frozenset[bytes]):
    """Cuts each conversation at its container: the nodes down to it, and the rest."""
    def place(batches: Batches) -> Batches:
        for batch in batches:
            paths, rests, rest_sizes = [], [], []
            for keys, sizes in zip(batch.column("keys").to_pylist(), batch.column("sizes").to_pylist()):
                names = list(_until_outside(_heads(keys), burst))
                paths.append([{"head": name, "size": size} for name, size in zip(names, [0, *sizes])])
                # A conversation that ends at a burst node is in no container.
                inside = names[-1] in burst
                rests.append(None if inside else keys[len(names) - 1:])
                rest_sizes.append(None if inside else sizes[len(names) - 1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.list_(pa.struct([("head", pa.binary()), ("size", pa.int64())]))), pa.array(rests, pa.list_(pa.binary())),
                 pa.array(rest_sizes, pa.list_(pa.int64())), *[batch.column(name) for name in ("conv_id", "n", "ends")]],
                names=["path", "rest", "sizes", "conv_id", "n", "ends"])

    return place


def _until_outside(names: Iterator[bytes], burst: frozenset[bytes]) -> Iterator[bytes]:
    """``names`` up to the first one that is not burst, with it."""
    for name in names:
        yield name
        if name not in burst:
            return


class _Node:
    """An open node of the sweep."""

    __slots__ = ("depth", "size", "conv_id", "n_convs", "leaves", "saved", "ends", "children", "path")

    def __init__(self, depth: int, size: int, path: list | None = None):
        self.depth, self.size, self.path = depth, size, path
        self.conv_id, self.n_convs, self.leaves, self.saved = None, 0, 0, 0
        self.ends, self.children = [], []

    def add(self, conv_id: int | None, n: int) -> None:
        self.n_convs += n
        if self.conv_id is None or (conv_id is not None and conv_id < self.conv_id):
            self.conv_id = conv_id

    def row(self, parent: int | None) -> tuple:
        return (self.conv_id, self.depth, parent, self.n_convs, len(self.children), self.leaves, self.saved, self.ends, self.path)


def _sweep(batches: Batches) -> Batches:
    """Nodes of all containers; conversations come container by container, in order of the rest of their turns."""
    stack: list[_Node] = []
    rows: list[tuple] = []
    before: list[bytes] = []

    def close(depth: int) -> None:
        """Complete the open nodes until ``depth`` of them are left."""
        while len(stack) > depth:
            node = stack.pop()
            node.leaves = node.leaves or 1
            node.saved += (node.n_convs - 1) * node.size
            rows.extend(child.row(node.conv_id) for child in node.children)
            if stack:
                above = stack[-1]
                above.add(node.conv_id, node.n_convs)
                above.leaves += node.leaves
                above.saved += node.saved
                above.children.append(node)
            else:
                rows.append(node.row(None))
            # What a parent still needs of its children is their row, not what is below them.
            node.children = range(len(node.children))

    def written() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(_NODE_TYPES)
        batch = pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, _NODE_TYPES)], names=_NODE_NAMES)
        rows.clear()
        return batch

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("path", "rest", "sizes", "conv_id", "n", "ends")]
        for path, rest, sizes, conv_id, n, ends in zip(*columns):
            if not stack or stack[0].path[-1]["head"] != path[-1]["head"]:
                close(0)
                stack.append(_Node(len(path) - 1, path[-1]["size"], path))
                before = []
            shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(before, rest)))
            close(shared + 1)
            for size in sizes[shared:]:
                stack.append(_Node(stack[-1].depth + 1, size))
            stack[-1].add(conv_id, n)
            stack[-1].ends = ends
            before = rest
            if len(rows) >= OUTPUT_ROWS:
                yield written()
    close(0)
    yield written()


_NODE_NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "path"]
_NODE_TYPES = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.int64()), pa.list_(pa.struct([("head", pa.binary()), ("size", pa.int64())]))]


def _head_nodes(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The burst nodes: ``head``, ``above`` (the node over it) and the columns of a node.

    ``tops`` are the top nodes of the containers, ``ended`` the
    conversations that end at a burst node; both carry their path.
    """
    reports = (tops.select(F.expr("slice(path, 1, size(path) - 1)").alias("path"), "conv_id", "n_convs", "n_leaves", "saved_tokens")
               .unionByName(ended.select("path", "conv_id", F.col("n").alias("n_convs"), F.lit(0).cast("long").alias("n_leaves"),
                                         F.lit(0).cast("long").alias("saved_tokens"))))
    heads = (reports.select("*", F.posexplode("path").alias("depth", "node"))
             .groupBy(F.col("node.head").alias("head"))
             .agg(F.first("depth").alias("depth"), F.first(F.expr("slice(path, 1, depth + 1)")).alias("path"), F.min("conv_id").alias("conv_id"),
                  F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below"))
             .withColumn("own", (F.col("n_convs") - 1) * F.element_at("path", -1)["size"])
             .withColumn("above", F.expr("if(size(path) > 1, path[size(path) - 2].head, null)")))
    own = heads.select(F.explode("path.head").alias("head"), "own").groupBy("head").agg(F.sum("own").alias("own_below"))
    children = (tops.select(F.expr("path[size(path) - 2].head").alias("head")).union(heads.where("above IS NOT NULL").select("above"))
                .groupBy("head").agg(F.count("*").alias("n_children")))
    here = ended.select(F.element_at("path", -1)["head"].alias("head"), "ends")
    return (heads.join(own, "head").join(children, "head").join(here, "head", "left")
            .select("head", "above", "conv_id", "depth", "n_convs", "n_children", "n_leaves",
                    (F.col("saved_below") + F.col("own_below")).alias("saved_tokens"), F.coalesce("ends", F.array().cast("array<long>")).alias("ends")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per node of the prefix tree of all conversations in ``turns``.

    A node stands for an opening of ``depth`` turns that one or more conversations
    have; the root is the opening without turns. ``conv_id`` is its smallest
    conversation and ``parent_conv_id`` that of the node above (null for the
    root). ``n_convs`` counts its conversations, ``n_children`` the nodes right
    below, ``n_leaves`` the nodes without children in its subtree (itself
    included), and ``saved_tokens`` the UTF-8 bytes of text that its subtree
    stores once instead of once per conversation. ``ends`` lists the
    conversations that end there, in ascending order.

    Turns are ordered by ``turn_col``, null first, ties by content. Null roles
    and texts count as empty. ``conversations`` may name conversations without
    turns; they end at the root. Rows without a conversation id form one conversation, which is
    counted but not named. Repeated rows are turns of their own. Other columns
    are ignored. An empty table has no nodes. The turn keys of one
    conversation (about 30 bytes a turn) and the ids of all equal conversations
    are held by one task at a time.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    path = scratch_path(spark, "turn-sequences")
    turn_sequences(turns, conversations, conv_col, turn_col, role_col, text_col).write.parquet(path)
    sequences = spark.read.parquet(path)
    burst = burst_heads(sequences, container_turns)
    placed = sequences.select("keys", "sizes", "conv_id", "n", "ends").mapInArrow(_place(burst), PLACED)
    container = F.element_at("path", -1)["head"]
    nodes_path = scratch_path(spark, "trie-nodes")
    (placed.where("rest IS NOT NULL").withColumn("container", container)
     .repartition("container").sortWithinPartitions("container", "rest").drop("container")
     .mapInArrow(_sweep, NODE).write.parquet(nodes_path))
    nodes = spark.read.parquet(nodes_path)
    columns = [name for name in _NODE_NAMES if name != "path"]
    tops = nodes.where("size(path) > 1")
    heads = _head_nodes(tops, placed.where("rest IS NULL")).checkpoint()
    parents = heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_id"))
    under_heads = (tops.withColumn("above", F.expr("path[size(path) - 2].head")).select("above", *columns)
                   .unionByName(heads.select("above", *columns[:2], F.lit(None).cast("long").alias("parent_conv_id"), *columns[3:])))
    joined = (under_heads.join(parents, F.col("above") == F.col("parent"), "left")
              .withColumn("parent_conv_id", F.col("parent_id")).select(columns))
    return nodes.where("path IS NULL OR size(path) = 1").select(columns).unionByName(joined)
