"""Re-Pair grammar compression of token ids, vectorised over one block of ids.

Frequent neighbouring pairs of ids are replaced by new symbols, again and
again, until no pair is frequent. The new symbols' pairs are the rules of the
block's grammar. Pairs are replaced in rounds: all pairs within a factor of
the most frequent one at a time, never overlapping. A rule only uses symbols of
earlier rounds, so rules expand round by round without recursion. The stored
expansion lengths say which symbols hold which ids: a range of ids is decoded
without touching the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAST_REPEATS = 8
# A round replaces the pairs at least 1/SPREAD as frequent as the most frequent one.
SPREAD = 64
# Rounds end when one would shorten the sequence by less than this share.
LEAST_GAIN = 0.004
_SLOT_BITS = 18
_SYMBOL_BITS = 22


@dataclass
class Grammar:
    """``symbols`` below ``base`` are ids; symbol ``base + i`` stands for ``rules[i]``."""

    base: int
    symbols: np.ndarray
    rules: np.ndarray
    rounds: np.ndarray
    lengths: np.ndarray


def _separate(at: np.ndarray) -> np.ndarray:
    """True for positions to take so that no two neighbours are taken: every other one of each run."""
    order = np.arange(len(at))
    starts = np.concatenate(([True], np.diff(at) != 1))
    return (order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0


def compress(ids: np.ndarray, base: int, least: int = LEAST_REPEATS) -> Grammar:
    """Grammar of ``ids`` (all below ``base``)."""
    seq = ids.astype(np.int64)
    rules, rounds, size = [np.empty((0, 2), np.int64)], [], base
    pair_in = np.zeros(1 << _SLOT_BITS, np.int64)
    while len(seq) > 1 and size + len(seq) // least < 1 << _SYMBOL_BITS:
        pairs = (seq[:-1] << _SYMBOL_BITS) | seq[1:]
        slots = ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        counts = np.bincount(slots, minlength=1 << _SLOT_BITS)
        if counts.max() < least:
            break
        at = np.flatnonzero((counts >= max(least, int(counts.max()) // SPREAD))[slots])
        # One pair speaks for each slot; another pair that shares the slot waits for a later round.
        slot, pair = slots[at], pairs[at]
        pair_in[slot] = pair
        own = pair_in[slot] == pair
        at, slot = at[own], slot[own]
        apart = _separate(at)
        at, slot = at[apart], slot[apart]
        good = np.bincount(slot, minlength=1 << _SLOT_BITS) >= max(2, least // 2)
        frequent = good[slot]
        at, slot = at[frequent], slot[frequent]
        if len(at) < LEAST_GAIN * len(seq):
            break
        seq[at] = size + (np.cumsum(good) - 1)[slot]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
        new = pair_in[good]
        rules.append(np.stack([new >> _SYMBOL_BITS, new & ((1 << _SYMBOL_BITS) - 1)], axis=1))
        rounds.append(len(new))
        size += len(new)
    table = np.concatenate(rules)
    return Grammar(base, seq.astype("<u4"), table.astype("<u4"), np.array(rounds, "<u4"), _lengths(base, table, rounds))


def _lengths(base: int, rules: np.ndarray, rounds: list[int]) -> np.ndarray:
    """Number of ids that each rule's symbol stands for."""
    lengths = np.ones(base + len(rules), np.int64)
    done = 0
    for n in rounds:
        lengths[base + done:base + done + n] = lengths[rules[done:done + n]].sum(axis=1)
        done += n
    return lengths[base:].astype("<u8")


class Expander:
    """Turns symbols of a grammar back into ids."""

    def __init__(self, grammar: Grammar):
        base = grammar.base
        self.symbols = grammar.symbols.astype(np.int64)
        self.lengths = np.concatenate([np.ones(base, np.int64), grammar.lengths.astype(np.int64)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.empty(int(self.lengths.sum()), np.uint32)
        self.ids[:base] = np.arange(base)
        done = 0
        for n in grammar.rounds.tolist():
            parts = grammar.rules[done:done + n].astype(np.int64).ravel()
            first = self.starts[base + done]
            expanded = self.expand(parts)
            self.ids[first:first + len(expanded)] = expanded
            done += n
        self.ends = np.cumsum(self.lengths[self.symbols])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        lengths = self.lengths[symbols]
        shift = self.starts[symbols] - (np.cumsum(lengths) - lengths)
        return self.ids[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block, expanding only the symbols that hold them."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[first - 1]) if first else 0
        return self.expand(self.symbols[first:last + 1])[start - before:stop - before]
