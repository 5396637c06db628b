"""Suffix arrays by induced sorting, and permuted common prefixes, vectorised with NumPy.

A suffix is *smaller* or *larger* than its right neighbour; a leftmost smaller
one follows a larger one. The substrings between leftmost-smaller suffixes are
sorted by two induction passes and named. If names repeat, the order of the
leftmost-smaller suffixes is that of the suffixes of the name sequence, which is
the same problem over fewer symbols and is solved recursively. Two more
passes induce the order of all suffixes from theirs. A pass goes through the
symbols in order and moves whole batches of suffixes at once.
"""

from __future__ import annotations

import numpy as np

# Name sequences below this length are ordered directly instead of by another level of induction.
SHORT = 100_000


def _smaller(text: np.ndarray) -> np.ndarray:
    """True for suffixes smaller than their right neighbour; the last one counts as larger."""
    n = len(text)
    differs = np.flatnonzero(text[1:] != text[:-1])
    runs = np.diff(np.concatenate(([-1], differs, [n - 1])))
    rises = np.concatenate((text[differs] < text[differs + 1], [False]))
    return np.repeat(rises, runs)


def _induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes induced from the given order ``seeds`` of leftmost-smaller ones."""
    n, symbols = len(text), len(starts) - 1
    order = np.full(n, -1, np.int32 if n < 1 << 31 else np.int64)
    heads = starts[:-1].copy()
    seed_at = np.searchsorted(text[seeds], np.arange(symbols + 1))

    def place(found: np.ndarray, step: int, ends: np.ndarray) -> None:
        """Append suffixes, in order, to the growing side of their symbol's range."""
        symbol = text[found]
        by = np.argsort(symbol, kind="stable")
        symbol, found = symbol[by], found[by]
        first = np.flatnonzero(np.concatenate(([True], symbol[1:] != symbol[:-1])))
        count = np.diff(np.append(first, len(symbol)))
        rank = np.arange(len(symbol)) - np.repeat(first, count)
        order[ends[symbol] + step * rank] = found
        ends[symbol[first]] += step * count

    # Larger suffixes, left to right. The last suffix has no right neighbour and comes first of its symbol.
    place(np.array([n - 1], order.dtype), 1, heads)
    for c in range(symbols):
        done = starts[c]
        while done < heads[c]:
            batch, done = order[done:heads[c]], heads[c]
            left = batch[batch > 0] - 1
            left = left[~smaller[left]]
            if len(left):
                place(left, 1, heads)
        left = seeds[seed_at[c]:seed_at[c + 1]].astype(order.dtype)
        left = left[left > 0] - 1
        if len(left):
            place(left, 1, heads)

    # Smaller suffixes, right to left.
    tails = starts[1:] - 1
    for c in range(symbols - 1, -1, -1):
        done = starts[c + 1] - 1
        while done > tails[c]:
            batch, done = order[tails[c] + 1:done + 1][::-1], tails[c]
            left = batch[batch > 0] - 1
            left = left[smaller[left]]
            if len(left):
                place(left, -1, tails)
        batch = order[starts[c]:heads[c]][::-1]
        left = batch[batch > 0] - 1
        left = left[smaller[left]]
        if len(left):
            place(left, -1, tails)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (small non-negative integers) in ascending order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = text.astype(np.uint16 if text.max() < 1 << 16 else np.int64)
    smaller = _smaller(text)
    starts = np.concatenate(([0], np.cumsum(np.bincount(text))))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, starts, leftmost)
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = _induce(text, smaller, starts, by_symbol)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]

    # Name the substrings from one leftmost-smaller suffix through the next.
    length = np.empty(n, order.dtype)
    length[leftmost] = np.append(leftmost[1:], n - 1) - leftmost + 1
    a, b = ranked[:-1], ranked[1:]
    same = length[a] == length[b]
    same &= (a != leftmost[-1]) & (b != leftmost[-1])
    open_pairs, at = np.flatnonzero(same), 0
    while len(open_pairs):
        equal = text[a[open_pairs] + at] == text[b[open_pairs] + at]
        same[open_pairs[~equal]] = False
        at += 1
        open_pairs = open_pairs[equal & (length[a[open_pairs]] > at)]
    names = np.empty(n, order.dtype)
    names[ranked] = np.concatenate(([0], np.cumsum(~same)))
    sequence = names[leftmost]
    if int(sequence.max()) + 1 < len(leftmost):
        ranked = leftmost[_order_of_names(sequence)]
    return _induce(text, smaller, starts, ranked)


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Suffix array of a name sequence. Names are written as two digits each, which keeps the alphabet small."""
    if len(names) < SHORT:
        return _order_by_doubling(names)
    base = int(np.ceil(np.sqrt(names.max() + 1))) + 1
    digits = np.stack([names // base, names % base], axis=1).ravel()
    order = suffix_array(digits)
    return order[order % 2 == 0] // 2


def _order_by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffix array of a short sequence: ranks by 1, 2, 4, ... names, until all differ."""
    n, reach = len(names), 1
    rank = names.astype(np.int64) + 1
    while True:
        further = np.zeros(n, np.int64)
        further[:n - reach] = rank[reach:]
        pairs = rank * (int(rank.max()) + 1) + further
        order = np.argsort(pairs, kind="stable")
        ranked = pairs[order]
        rank[order] = np.concatenate(([1], 1 + np.cumsum(ranked[1:] != ranked[:-1])))
        if rank[order[-1]] == n:
            return order
        reach *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, by text position.

    Prefixes are counted up to ``room``, the distance from a position to the end
    of its piece. They are compared symbol by symbol only where the symbols
    to the left differ or a piece begins; elsewhere the prefix is one shorter
    than that of the position before.
    """
    n = len(text)
    before = np.empty(n, order.dtype)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    at = np.arange(n, dtype=order.dtype)
    known = np.ones(n, bool)
    known[1:] = (text[:-1] != text[np.maximum(before[1:] - 1, 0)]) | (before[1:] < 1) | (room[:-1] == 0)
    found = np.zeros(n, order.dtype)
    todo, depth = np.flatnonzero(known & (before >= 0) & (room > 0)), 0
    while len(todo):
        other = before[todo] + depth
        equal = (room[todo] > depth) & (other < n)
        equal &= text[todo + depth * equal] == text[np.minimum(other, n - 1)]
        todo = todo[equal]
        depth += 1
        found[todo] = depth
    source = np.maximum.accumulate(np.where(known, at, 0))
    return np.maximum(found[source] - (at - source), 0)
