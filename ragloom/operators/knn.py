"""Exact k-nearest-neighbour search by squared Euclidean distance.

Queries are cut into groups of at most ``group_rows`` vectors. Each group is
broadcast, and every store partition scans its rows once per group with NumPy
inside ``mapInArrow``, keeping a running top-k per query. Only those rows are
shuffled, by query id, to pick the final k.

One group is compared with the store as it lies. For more groups the store is
first sorted by cells of vectors that lie close together, and each query gets a
limit that its k-th neighbour cannot exceed: the k-th distance in its nearest cells. The queries of a group are sorted by
cells too. For a cell of queries and a block of store rows, one number per query and
one per row tell which pairs lie beyond the limit; only the others are compared.

Distances are exact: a matrix product in single precision proposes candidates.
Every row that its rounding error may have kept from the limit is scored as the
sum of squared differences in double, added position by position, and ties go to
the smaller id. Copies of a store row (the same id) are counted once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragloom.functions.vectors import valid_vector
from ragloom.operators.cells import ODD_LIST, arrange, centres_of, fit_cells, nearest_centre, vectors_of
from ragloom.operators.ordinals import dense_ordinal
from ragloom.session import BROADCAST_ROW_LIMIT, scratch_path, ship_package

# Query vectors broadcast at once, in rows and in bytes of doubles.
QUERY_GROUP_ROWS = 50_000
QUERY_GROUP_BYTES = 32 << 20
_QUERY_BLOCK = 1024
_ROW_BLOCK = 2048
_SHELL_ROWS = 256
# Queries whose products with a shell of rows are made at once.
_TILE_QUERIES = 512
_LIMITS_AT_ONCE = 64
# Queries of a cell on average, and queries per cell that the centres are fitted on.
_CELL_QUERIES = 1024
_CELL_SAMPLE = 64
# Nearest cells of store rows that give a query its limit, and store rows that give one where these hold too few.
_FIRST_CELLS = 2
_LIMIT_ROWS = 4096
# Candidates scored at once, and the largest squared length that single precision can compare.
_PAIRS_AT_ONCE = 1 << 16
_LARGEST = 1e30
_NO_BOUND = 1e37

# Whether queries can find rows, for arrays of their positions.
Visible = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Hits of a group of queries, and the broadcast that they read.
HitsOf = Callable[[pa.Table], tuple[DataFrame, Broadcast]]

HITS_SCHEMA = "query_id long, chunk_id long, distance double"


class QueryCells(NamedTuple):
    """Queries that lie close together: those from ``starts`` to ``ends`` around ``centres``.

    ``moved`` has each query less its centre, a one and room for a bound, in single precision; ``away`` is its distance from there.
    """

    starts: np.ndarray
    ends: np.ndarray
    centres: np.ndarray
    away: np.ndarray
    moved: np.ndarray


def query_cells(queries: np.ndarray) -> tuple[np.ndarray, QueryCells]:
    """An order of the queries and the cells they form in it; queries that cannot be compared by products come last, in none."""
    with np.errstate(invalid="ignore", over="ignore"):
        plain = np.einsum("ij,ij->i", queries, queries) < _LARGEST
    at = np.flatnonzero(plain)
    cells = max(1, len(at) // _CELL_QUERIES)
    centres = centres_of(queries[at[::max(1, len(at) // (cells * _CELL_SAMPLE))]], cells)
    near = np.concatenate([nearest_centre(queries[at[start:start + _QUERY_BLOCK]], centres) for start in range(0, len(at), _QUERY_BLOCK)] or [at])
    moved = queries[at] - centres[near]
    away = np.sqrt(np.einsum("ij,ij->i", moved, moved))
    order = np.lexsort((away, near))
    near, away = near[order], away[order]
    # Large cells are cut into queries about equally far from the centre.
    first = np.searchsorted(near, near)
    starts = np.flatnonzero((np.arange(len(near)) - first) % _QUERY_BLOCK == 0)
    ends = np.append(starts[1:], len(near)).astype(np.int64)[:len(starts)]
    return np.concatenate([at[order], np.flatnonzero(~plain)]), QueryCells(starts, ends, centres[near[starts]], away,
        np.column_stack([moved[order], np.ones(len(order)), np.zeros(len(order))]).astype(np.float32))


def exact_sq_l2(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Row-wise sum of squared differences in double, added left to right."""
    total = np.zeros(q.shape[0], dtype=np.float64)
    for j in range(q.shape[1]):
        diff = q[:, j] - x[:, j]
        total += diff * diff
    return total


def top_k_rows(qi: np.ndarray, ids: np.ndarray, dist: np.ndarray, k: int):
    """Per query index: the k smallest (distance, id), each id once."""
    order = np.lexsort((ids, dist, qi))
    qi, ids, dist = qi[order], ids[order], dist[order]
    if len(qi) == 0:
        return qi, ids, dist
    repeat = np.zeros(len(qi), dtype=bool)
    repeat[1:] = (qi[1:] == qi[:-1]) & (ids[1:] == ids[:-1])
    qi, ids, dist = qi[~repeat], ids[~repeat], dist[~repeat]
    idx = np.arange(len(qi))
    first = np.ones(len(qi), dtype=bool)
    first[1:] = qi[1:] != qi[:-1]
    start = np.maximum.accumulate(np.where(first, idx, 0))
    keep = (idx - start) < k
    return qi[keep], ids[keep], dist[keep]


def _direct_candidates(queries: np.ndarray, at: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                       visible: Visible | None = None):
    """Top k of ``rows`` for the queries at positions ``at``, by the sum of squared differences; NaN comes last."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(at) if len(ids) else 0, _QUERY_BLOCK):
        some = at[start:start + _QUERY_BLOCK]
        dist = np.zeros((len(some), len(ids)))
        with np.errstate(invalid="ignore", over="ignore"):
            for j in range(rows.shape[1]):
                dist += (queries[some, j][:, None] - rows[None, :, j]) ** 2
        seen = slice(None) if visible is None else visible(some[:, None], np.arange(len(ids))).ravel()
        found.append(top_k_rows(np.repeat(some, len(ids))[seen], np.tile(ids, len(some))[seen], dist.ravel()[seen], k))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def block_candidates(queries: np.ndarray, qnorm: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                     visible: Visible | None = None, limit: np.ndarray | None = None, cells: QueryCells | None = None):
    """Exact top-k candidates of one block of store rows for every query.

    Returns (query index, id, exact distance) for all rows that can belong to
    a query's top k within this block, ties included. Rows farther than a
    query's ``limit`` may be left out. ``visible`` tells for positions of
    queries and rows whether the query can find the row. Queries sorted by ``cells``
    need finite limits and see all rows; more pairs beyond the limits are passed over. Vectors that hold NaN,
    infinity or huge numbers would spoil the matrix product; they are scored one by one.
    """
    limit = np.full(len(queries), np.inf) if limit is None else limit
    with np.errstate(invalid="ignore", over="ignore"):
        plain_q, plain_x = qnorm < _LARGEST, np.einsum("ij,ij->i", rows, rows) < _LARGEST

    def seen(part: np.ndarray) -> Visible | None:
        return None if visible is None else lambda q, x: visible(q, part[x])

    def near_candidates(at: np.ndarray, part: np.ndarray):
        if cells is not None:
            return _cell_candidates(queries, qnorm, cells, rows[part], ids[part], k, limit)
        return _near_candidates(queries, qnorm, at, rows[part], ids[part], k, seen(part), limit)

    if plain_q.all() and plain_x.all():
        return near_candidates(np.arange(len(queries)), np.arange(len(ids)))
    odd, even = np.flatnonzero(~plain_x), np.flatnonzero(plain_x)
    parts = [_direct_candidates(queries, np.flatnonzero(plain_q), rows[odd], ids[odd], k, seen(odd)),
             _direct_candidates(queries, np.flatnonzero(~plain_q), rows, ids, k, visible),
             near_candidates(np.flatnonzero(plain_q), even)]
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _within_bounds(asked: np.ndarray, across: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of queries and rows whose product is not above zero; the last number of a query is its bound, negated.

    Products are written to ``scores`` again and again, which is small enough to stay in the processor's cache.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for first in range(0, len(asked), _TILE_QUERIES):
        tile = asked[first:first + _TILE_QUERIES]
        score = np.matmul(tile, across, out=scores[:len(tile) * across.shape[1]].reshape(len(tile), -1))
        if score.min() <= 0:
            qi, xi = np.divmod(np.flatnonzero(score <= 0), across.shape[1])
            found.append((qi + first, xi))
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_candidates(queries: np.ndarray, qnorm: np.ndarray, at: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                     visible: Visible | None, limit: np.ndarray):
    """``block_candidates`` for the queries at positions ``at``, where all numbers are plain."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if not len(at) or not len(ids):
        return found[0]
    # Seen from the middle of the block, numbers are small and so are rounding errors.
    middle = rows.mean(axis=0)
    moved = rows - middle
    xnorm = np.einsum("ij,ij->i", moved, moved)
    outward = np.argsort(-xnorm)
    moved, xnorm, ids, rows = moved[outward], xnorm[outward], ids[outward], rows[outward]
    # A row is no nearer to a query than the middle is, less the row's distance from it. Rows are cut
    # into shells, the outermost first, and queries are sorted by how far in they have to look.
    scale = qnorm[at] + middle @ middle
    away = np.sqrt(np.maximum(scale - 2.0 * (queries[at] @ middle) - 1e-9 * scale, 0.0))
    reach = away * (1 - 1e-9) - np.sqrt(limit[at]) * (1 + 1e-9)
    radius = np.sqrt(xnorm) * (1 + 1e-9)
    within = np.flatnonzero(reach <= radius[0])
    within = within[np.argsort(reach[within])]
    at, reach = at[within], reach[within]
    # More than the rounding error of a product of this width, as a share of both squared lengths.
    slack = 4 * (rows.shape[1] + 8) * 2.0 ** -24
    bounded = np.column_stack([moved, xnorm * (1 - slack), np.ones(len(ids))]).astype(np.float32)
    table = bounded[:, :-1]
    scores = np.empty(_TILE_QUERIES * _SHELL_ROWS, np.float32)
    for start in range(0, len(at), _QUERY_BLOCK):
        some = at[start:start + _QUERY_BLOCK]
        asked = queries[some] - middle
        norm = np.einsum("ij,ij->i", asked, asked)
        asked = np.column_stack([-2.0 * asked, np.ones(len(some))]).astype(np.float32)
        bound = limit[some]
        free = np.flatnonzero(np.isinf(bound))
        if len(free):
            first = asked[free] @ table.T
            if visible is not None:
                first[~visible(some[free, None], outward)] = np.inf
            kk = min(k, len(ids))
            kth = np.partition(first, kk - 1, axis=1)[:, kk - 1].astype(np.float64)
            bound[free] = np.maximum(kth + norm[free], 0.0) + 2 * slack * (norm[free] + xnorm[0]) + 1e-30
        # The most that the squared distance less the query's squared length can be.
        most = np.minimum(bound * (1 + slack) - norm * (1 - slack) + 1e-30, _NO_BOUND)
        asked = np.column_stack([asked, -most]).astype(np.float32)
        for shell in range(0, len(ids), _SHELL_ROWS):
            n = int(np.searchsorted(reach[start:start + _QUERY_BLOCK], radius[shell], "right"))
            if not n:
                break
            qi, xi = _within_bounds(asked[:n], bounded[shell:shell + _SHELL_ROWS].T, scores)
            xi += shell
            if visible is not None:
                seen = visible(some[qi], outward[xi])
                qi, xi = qi[seen], xi[seen]
            for pair in range(0, len(qi), _PAIRS_AT_ONCE):
                q, x = some[qi[pair:pair + _PAIRS_AT_ONCE]], xi[pair:pair + _PAIRS_AT_ONCE]
                found.append(_scored(queries, rows, ids, q, x, k, limit))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _cell_candidates(queries: np.ndarray, qnorm: np.ndarray, cells: QueryCells, rows: np.ndarray, ids: np.ndarray, k: int, limit: np.ndarray):
    """``_near_candidates`` for queries sorted by cells, all with a finite limit.

    With d from the middle of the rows to the query, c from there to the centre of its cell, a from
    that to the query and e from the middle to the row, the squared distance is dd - 2ae + (ee - 2ce).
    The product ae is at most |a||e|. Around typical lengths A and E that is |a|E + A(|e| - E) and no
    more than the product of the largest deviations besides: numbers of the query alone and of the row alone.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if not len(ids):
        return found[0]
    middle = rows.mean(axis=0)
    moved = rows - middle
    xnorm = np.einsum("ij,ij->i", moved, moved)
    length = np.sqrt(xnorm)
    typical, off = (length.max() + length.min()) / 2, (length.max() - length.min()) / 2
    inner = slice(0, cells.ends[-1])
    scale = qnorm[inner] + middle @ middle
    beyond = scale - 2.0 * (queries[inner] @ middle) - 1e-9 * scale - limit[inner]
    reach = beyond - 2.0 * typical * cells.away
    centres = cells.centres - middle
    own = xnorm - 2.0 * (centres @ moved.T)
    # Within a cell, queries are sorted by how far they are from the centre.
    least, most = cells.away[cells.starts], cells.away[cells.ends - 1]
    outward = (least + most)[:, None] * (length - typical) - own
    outward += ((most - least) * off + 1e-9 * (np.einsum("ij,ij->i", centres, centres) + most ** 2 + xnorm.max()))[:, None]
    farthest = outward.max(axis=1)
    # More than the rounding error of a product of this width, as a share of the numbers in it.
    slack = 4 * (rows.shape[1] + 8) * 2.0 ** -24 * (most ** 2 + xnorm.max() + np.abs(own).max(axis=1)) + 1e-30
    table = np.column_stack([-2.0 * moved, xnorm, np.ones(len(ids))]).astype(np.float32)
    scores = np.empty(_TILE_QUERIES * _SHELL_ROWS, np.float32)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    n_waiting = 0

    def score_waiting() -> None:
        qi, xi = (np.concatenate(side) for side in zip(*waiting))
        waiting.clear()
        for pair in range(0, len(qi), _PAIRS_AT_ONCE):
            found.append(_scored(queries, rows, ids, qi[pair:pair + _PAIRS_AT_ONCE], xi[pair:pair + _PAIRS_AT_ONCE], k, limit))

    for cell in np.flatnonzero(np.minimum.reduceat(reach, cells.starts) <= farthest):
        start, end = cells.starts[cell], cells.ends[cell]
        some = np.flatnonzero(reach[start:end] <= farthest[cell]) + start
        some = some[np.argsort(reach[some])]
        near = np.flatnonzero(outward[cell] >= reach[some[0]])
        near = near[np.argsort(-outward[cell, near])]
        asked, part = cells.moved[some], table[near]
        part[:, -2] = own[cell, near]
        # With the bound as one more number of the query, pairs within it are those whose product is not above zero.
        asked[:, -1] = beyond[some] - slack[cell]
        # Rows are cut into shells; each is compared with the queries that reach its first row.
        counts = np.searchsorted(reach[some], outward[cell, near[::_SHELL_ROWS]], "right")
        for shell, n in zip(range(0, len(near), _SHELL_ROWS), counts):
            qi, xi = _within_bounds(asked[:n], part[shell:shell + _SHELL_ROWS].T, scores)
            waiting.append((some[qi], near[shell + xi]))
            n_waiting += len(qi)
            if n_waiting >= _PAIRS_AT_ONCE:
                score_waiting()
                n_waiting = 0
    if waiting:
        score_waiting()
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _scored(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, q: np.ndarray, x: np.ndarray, k: int, limit: np.ndarray):
    """Exact distances of pairs, given by their positions, that lie within the limits."""
    exact = exact_sq_l2(queries[q], rows[x])
    near = exact <= limit[q]
    found = q[near], ids[x[near]], exact[near]
    # Of many equally near rows only the first k can count.
    return top_k_rows(*found, k) if near.sum() > _PAIRS_AT_ONCE // 2 else found


class Nearest:
    """The ``k`` nearest rows met so far of each query, as blocks of store rows are added.

    ``limit`` may give a distance per query that its k-th neighbour does not exceed,
    and ``cells`` the cells that the queries are sorted by.
    """

    def __init__(self, queries: np.ndarray, k: int, limit: np.ndarray | None = None, cells: QueryCells | None = None):
        self.queries, self.k = queries, k
        self.cells = cells
        with np.errstate(invalid="ignore", over="ignore"):
            self.norms = np.einsum("ij,ij->i", queries, queries)
        self.limit = np.full(len(queries), np.inf) if limit is None else limit.copy()
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.waiting = 0

    def add(self, rows: np.ndarray, ids: np.ndarray, visible: Visible | None = None) -> None:
        """Compare a block of rows, in which each id occurs once, with the queries."""
        found = block_candidates(self.queries, self.norms, rows, ids, self.k, visible, self.limit, self.cells)
        self.best.append(found)
        self.waiting += len(found[0])
        if 4 * self.waiting >= self.k * len(self.queries):
            self.rows()

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query positions, ids and distances of the nearest rows."""
        best = top_k_rows(*[np.concatenate(columns) for columns in zip(*self.best)], self.k)
        self.best, self.waiting = [best], 0
        self.limit = np.fmin(self.limit, kth_distance(best, len(self.queries), self.k))
        return best


def kth_distance(best: tuple[np.ndarray, np.ndarray, np.ndarray], n_queries: int, k: int) -> np.ndarray:
    """The distance of each query's k-th row in ``best``; infinite where there is none or it is NaN."""
    counts = np.bincount(best[0], minlength=n_queries)
    full, ends = counts == k, np.cumsum(counts)
    found = np.full(n_queries, np.inf)
    found[full] = np.fmin(best[2][ends[full] - 1], np.inf)
    return found


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of a batch, each id once, in blocks that never reach over the end of a cell: cell, ids and vectors."""
    if batch.num_rows == 0:
        return
    ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = vectors_of(batch.column(1), width)
    cells = batch.column(2).to_numpy()
    first = np.sort(np.unique(ids, return_index=True)[1])
    ids, rows, cells = ids[first], rows[first], cells[first]
    ends = [*(np.flatnonzero(cells[1:] != cells[:-1]) + 1), len(ids)]
    for start, end in zip([0, *ends], ends):
        for r0 in range(start, end, _ROW_BLOCK):
            part = slice(r0, min(r0 + _ROW_BLOCK, end))
            yield int(cells[r0]), ids[part], rows[part]


def _scan_partition(batches, query_ids: np.ndarray, queries: np.ndarray, k: int, width: int, limit: np.ndarray | None = None,
                    query_cells: QueryCells | None = None):
    nearest = Nearest(queries, k, limit, query_cells)
    for batch in batches:
        for _, ids, rows in _blocks(batch, width):
            nearest.add(rows, ids)
    best_q, best_i, best_d = nearest.rows()
    yield pa.RecordBatch.from_arrays(
        [pa.array(query_ids[best_q], pa.int64()), pa.array(best_i, pa.int64()), pa.array(best_d, pa.float64())],
        names=["query_id", "chunk_id", "distance"])


def _group_hits(store: DataFrame, group: pa.Table, k: int, width: int) -> tuple[DataFrame, Broadcast]:
    """Hits of one group of queries per store partition, and the broadcast they read."""
    spark = store.sparkSession
    ship_package(spark)
    ids, vectors = group_arrays(group, width)
    limit, cells = None, None
    if "limit" in group.column_names:
        order, cells = query_cells(vectors)
        ids, vectors, limit = ids[order], vectors[order], group.column("limit").to_numpy()[order]
        if not len(cells.starts) or np.isinf(limit[:cells.ends[-1]]).any():
            cells = None
    shared = spark.sparkContext.broadcast((ids, vectors, limit, cells))

    def scan(batches):
        ids, vectors, limit, cells = shared.value
        yield from _scan_partition(batches, ids, vectors, k, width, limit, cells)

    return store.mapInArrow(scan, HITS_SCHEMA), shared


def _closest_cells(queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each query the positions of its ``_FIRST_CELLS`` nearest centres; ``ODD_LIST`` where there is none."""
    found = np.full((len(queries), _FIRST_CELLS), ODD_LIST)
    plain = np.flatnonzero(np.isfinite(queries).all(axis=1)) if len(centres) >= _FIRST_CELLS else np.empty(0, np.int64)
    middle = centres.mean(axis=0) if len(plain) else 0.0
    table = (centres - middle).astype(np.float32)
    for start in range(0, len(plain), _QUERY_BLOCK):
        some = plain[start:start + _QUERY_BLOCK]
        with np.errstate(invalid="ignore", over="ignore"):
            score = np.einsum("ij,ij->i", table, table) - 2 * (queries[some] - middle).astype(np.float32) @ table.T
        for place in range(_FIRST_CELLS):
            found[some, place] = score.argmin(axis=1)
            score[np.arange(len(some)), found[some, place]] = np.inf
    return found


def tightened(arranged: DataFrame, group: pa.Table, centres: np.ndarray, k: int, width: int) -> pa.Table:
    """The group with ``limit`` lowered to the k-th distance that each query finds in its nearest cells."""
    vectors = group_arrays(group, width)[1]
    cells = _closest_cells(vectors, centres).ravel()
    order = np.argsort(cells, kind="stable")
    shared = arranged.sparkSession.sparkContext.broadcast((vectors, order // _FIRST_CELLS, np.searchsorted(cells[order], np.arange(len(centres) + 1))))

    def scan(batches):
        queries, asking, starts = shared.value
        norms = np.einsum("ij,ij->i", queries, queries)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            found = [best]
            for cell, ids, rows in _blocks(batch, width):
                who = asking[starts[cell]:starts[cell + 1]] if cell != ODD_LIST else asking[:0]
                near, chunks, distance = block_candidates(queries[who], norms[who], rows, ids, k)
                found.append((who[near], chunks, distance))
            best = top_k_rows(*[np.concatenate(columns) for columns in zip(*found)], k)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], names=["query_id", "chunk_id", "distance"])

    kth = _final_ranks(arranged.mapInArrow(scan, HITS_SCHEMA), k).where(F.col("rank") == k).select("query_id", "distance").toArrow()
    shared.destroy()
    limit, at = group.column("limit").to_numpy().copy(), kth.column("query_id").to_numpy()
    limit[at] = np.fmin(limit[at], kth.column("distance").to_numpy())
    return group.set_column(group.column_names.index("limit"), "limit", pa.array(limit))


def sample_limits(queries: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """For each query a distance that its k-th nearest row of ``sample`` does not exceed; infinite where there is none."""
    with np.errstate(invalid="ignore", over="ignore"):
        sample = sample[np.einsum("ij,ij->i", sample, sample) < _LARGEST]
        plain = np.flatnonzero(np.einsum("ij,ij->i", queries, queries) < _LARGEST)
    limit = np.full(len(queries), np.inf)
    if len(sample) < k:
        return limit
    middle = sample.mean(axis=0)
    moved = sample - middle
    lengths = np.einsum("ij,ij->i", moved, moved)
    table = np.column_stack([moved, lengths]).astype(np.float32).T
    slack = 4 * (sample.shape[1] + 8) * 2.0 ** -24
    for start in range(0, len(plain), _LIMITS_AT_ONCE):
        some = plain[start:start + _LIMITS_AT_ONCE]
        asked = queries[some] - middle
        norm = np.einsum("ij,ij->i", asked, asked)
        score = np.column_stack([-2.0 * asked, np.ones(len(some))]).astype(np.float32) @ table
        score.partition(k - 1, axis=1)
        limit[some] = np.maximum(score[:, k - 1] + norm, 0.0) + slack * (norm + lengths.max()) + 1e-30
    return limit


def _with_limits(queries: DataFrame, sample: np.ndarray, k: int, width: int) -> DataFrame:
    """Queries with ``limit``, a distance that their k-th neighbour does not exceed, from some store rows (each id once)."""
    spark = queries.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(sample)

    def measure(batches):
        for batch in batches:
            limit = sample_limits(vectors_of(batch.column("embedding"), width), shared.value, k)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(limit)], names=[*batch.schema.names, "limit"])

    return queries.mapInArrow(measure, queries.withColumn("limit", F.lit(0.0)).schema)


def group_arrays(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (as doubles) of a group of queries."""
    ids = table.column("query_id").to_numpy().astype(np.int64)
    return ids, vectors_of(table.column("embedding").combine_chunks(), width)


def knn(queries: DataFrame, store: DataFrame, k: int, width: int,
        query_key: str = "query_id", store_key: str = "chunk_id", vector: str = "embedding",
        group_rows: int = QUERY_GROUP_ROWS) -> DataFrame:
    """Exact k nearest store rows for every query: ``query_id, rank, chunk_id, distance``.

    Rows of either side without a valid vector of ``width`` are ignored.
    ``rank`` runs from 1; a query gets fewer than k rows when the store holds
    fewer distinct ids.
    """
    return knn_with_count(queries, store, k, width, query_key, store_key, vector, group_rows)[0]


def knn_with_count(queries: DataFrame, store: DataFrame, k: int, width: int,
                   query_key: str = "query_id", store_key: str = "chunk_id", vector: str = "embedding",
                   group_rows: int = QUERY_GROUP_ROWS) -> tuple[DataFrame, int]:
    """``knn`` and the number of queries searched, which bounds the result at ``k`` rows each.

    The store is read once where one group holds all queries, and up to three times
    to arrange it for more, so it should be cheap to read again: a table, or a
    computed store that was checkpointed or written first.
    """
    s = (store.where(valid_vector(F.col(vector), width))
         .select(F.col(store_key).alias("chunk_id"), F.col(vector).alias("embedding")))
    q = queries.select(F.col(query_key).alias("query_id"), F.col(vector).alias("embedding"))

    def prepare(many: DataFrame) -> tuple[DataFrame, HitsOf]:
        fitted = fit_cells(s, width)
        if fitted is None:
            return many, hits_as_read
        arranged, sample = arrange(s, width, fitted)
        few = sample[::max(1, len(sample) // max(_LIMIT_ROWS, 4 * k))]
        return (_with_limits(many, few, k, width),
                lambda group: _group_hits(arranged, tightened(arranged, group, fitted[1], k, width), k, width))

    def hits_as_read(group: pa.Table) -> tuple[DataFrame, Broadcast]:
        return _group_hits(s.withColumn("cell", F.lit(0)), group, k, width)

    return search_in_groups(q, k, width, hits_as_read, group_rows, prepare)


def search_in_groups(queries: DataFrame, k: int, width: int,
                     hits_of: HitsOf, group_rows: int = QUERY_GROUP_ROWS,
                     prepare: Callable[[DataFrame], tuple[DataFrame, HitsOf]] | None = None) -> tuple[DataFrame, int]:
    """The ``k`` best hits per query and the number of queries, searched in groups of bounded size.

    ``hits_of`` takes the rows of a group (``group_arrays`` gives their ids and
    vectors) and returns hits that hold each query's best ``k``, and the broadcast they read.
    ``prepare`` may replace the queries and ``hits_of`` when there is more than one group.
    """
    spark = queries.sparkSession
    group_rows = max(1, min(group_rows, QUERY_GROUP_BYTES // (8 * width)))
    q = queries.where(valid_vector(F.col("embedding"), width))
    # One bounded collect answers both questions: are there queries, and do they fit one group?
    first = q.limit(group_rows + 1).toArrow()
    if first.num_rows == 0:
        return spark.createDataFrame([], "query_id long, rank int, chunk_id long, distance double"), 0
    if first.num_rows <= group_rows:
        hits, _ = hits_of(first)
        return _final_ranks(hits, k), first.num_rows
    # Groups run one after the other. Each writes its hits and frees its broadcast, so neither
    # the driver's memory nor the plan grows with the number of queries.
    numbered, n_queries = dense_ordinal(q, ["query_id"], "_q")
    if prepare is not None:
        numbered, hits_of = prepare(numbered)
    root = scratch_path(spark, "knn")
    numbered.write.parquet(f"{root}/queries")
    stored = spark.read.parquet(f"{root}/queries")
    for group, start in enumerate(range(0, n_queries, group_rows)):
        some = stored.where(F.col("_q").between(start, start + group_rows - 1)).drop("_q")
        hits, shared = hits_of(some.toArrow())
        _final_ranks(hits, k).write.parquet(f"{root}/hits/part={group}")
        shared.destroy()
    return spark.read.parquet(f"{root}/hits").select("query_id", "rank", "chunk_id", "distance"), n_queries


def _final_ranks(hits: DataFrame, k: int) -> DataFrame:
    """The k best of all partitions' hits, ranked."""
    order = Window.partitionBy("query_id").orderBy("distance", "chunk_id")
    return (hits.withColumn("rank", F.dense_rank().over(order))
            .where(F.col("rank") <= F.lit(k))
            .dropDuplicates(["query_id", "chunk_id"])
            .select("query_id", F.col("rank").cast("int").alias("rank"), "chunk_id", "distance"))


def attach_columns(hits: DataFrame, table: DataFrame, bound: int, key: str = "chunk_id") -> DataFrame:
    """Hits with the columns of their row in ``table``; copies of a row count once.

    ``bound`` is the most hit rows there can be (queries times k). The table
    is first cut to the hit keys with a semi-join, and copies are dropped
    with a map-side deduplication, so a key held by a large share of the
    table reaches the join as one row and never multiplies the hits.
    """
    # A semi-join needs no distinct keys, so the hit ids are not shuffled first.
    keys = hits.select(key)
    one_each = table.join(F.broadcast(keys) if bound <= BROADCAST_ROW_LIMIT else keys, key, "left_semi")
    one_each = one_each.dropDuplicates([key])
    side = F.broadcast(hits) if bound <= BROADCAST_ROW_LIMIT else hits
    return side.join(one_each, key)
