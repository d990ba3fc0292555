"""Longest common extensions in a sequence, by recompression.

The sequence is rewritten level by level until little is left of it.  One kind
of level replaces each block of equal symbols by one symbol, the other splits
the alphabet into left and right symbols and replaces each pair of a left one
and a right one.  The rewriting is a run-length grammar, and it depends on the
symbols alone: wherever the same stretch occurs, it is rewritten in the same
way but for its two edges.  So two positions are compared by climbing while
their symbols agree, one or two steps a level, and descending again to where
they differ.  No suffix array is built.

All queries are answered together, in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: An odd multiplier that spreads symbols over 64 bits (2^64 divided by the golden ratio).
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Level:
    """The symbols of one level and how they are grouped into those of the next."""

    symbols: np.ndarray
    blocks: bool
    #: The next level's symbol that each symbol belongs to.
    parent: np.ndarray
    #: The first symbol of each of the next level's, and the end.
    first: np.ndarray

    def left_in_group(self, at: np.ndarray) -> np.ndarray:
        return self.first[self.parent[at] + 1] - at

    def certain(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols are equal from two equal symbols on, before the groups' ends decide."""
        return np.minimum(self.left_in_group(x), self.left_in_group(y)) if self.blocks else np.ones(len(x), dtype=np.int64)


def _grouped(symbols: np.ndarray, starts: np.ndarray, blocks: bool, keys: np.ndarray, joined: np.ndarray, names: int):
    """The level, the next level's symbols, and the number of names used; equal keys of joined groups get equal names."""
    first = np.flatnonzero(starts)
    level = Level(symbols, blocks, np.cumsum(starts) - 1, np.append(first, len(symbols)))
    above = symbols[first]
    distinct, rank = np.unique(keys, return_inverse=True)
    above[joined] = names + rank
    return level, above, names + len(distinct)


class Recompressed:
    """A sequence of numbers from 0 on, ready for longest-common-extension queries.

    Symbols from ``alone`` on must be unique in the sequence; they end every
    extension and are never grouped.  One must stand at the end.
    """

    def __init__(self, symbols: np.ndarray, alone: int):
        symbols = symbols.astype(np.int64)
        names = bound = int(symbols.max()) + 1
        stops = bound - alone
        self.levels: list[Level] = []
        while len(symbols) > 3 * stops and len(self.levels) < 200:
            starts = np.append(True, symbols[1:] != symbols[:-1])
            first = np.flatnonzero(starts)
            lengths = np.diff(np.append(first, len(symbols)))
            joined = lengths > 1
            keys = symbols[first[joined]] * (len(symbols) + 1) + lengths[joined]
            level, symbols, names = _grouped(symbols, starts, True, keys, joined, names)
            self.levels.append(level)

            turn = np.uint64(2 * len(self.levels) + 1)
            left = (symbols.astype(np.uint64) * turn * SPREAD) >> np.uint64(63) == 1
            free = (symbols < alone) | (symbols >= bound)
            both = free[:-1] & free[1:]
            pairs, swapped = left[:-1] & ~left[1:] & both, ~left[:-1] & left[1:] & both
            if np.count_nonzero(swapped) > np.count_nonzero(pairs):
                pairs = swapped
            starts = np.append(True, ~pairs)
            joined = np.append(pairs, False)[starts]
            at = np.flatnonzero(pairs)
            keys = symbols[at] * names + symbols[at + 1]
            level, symbols, names = _grouped(symbols, starts, False, keys, joined, names)
            self.levels.append(level)
        self.top = symbols

    def extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair of different positions, how many symbols are equal from there on."""
        x, y = i.astype(np.int64), j.astype(np.int64)
        climbing, differing = np.arange(len(x)), []
        for level in self.levels:
            a, b = x[climbing], y[climbing]
            equal = level.symbols[a] == level.symbols[b]
            # Within a group, go on to its end; a pair's second symbol is never the first of another pair.
            inside = equal & ((level.first[level.parent[a]] != a) | (level.first[level.parent[b]] != b))
            step = np.where(inside, level.certain(a, b), 0)
            a, b = a + step, b + step
            if level.blocks:
                equal &= ~inside | ((level.first[level.parent[a]] == a) & (level.first[level.parent[b]] == b))
            x[climbing], y[climbing] = a, b
            differing.append(climbing[~equal])
            climbing = climbing[equal]
            x[climbing], y[climbing] = level.parent[a[equal]], level.parent[b[equal]]
        same = climbing
        while len(same := same[self.top[x[same]] == self.top[y[same]]]):
            x[same] += 1
            y[same] += 1
        descending = climbing
        for level, stopped in zip(reversed(self.levels), reversed(differing)):
            a, b = level.first[x[descending]], level.first[y[descending]]
            step = np.where(level.symbols[a] == level.symbols[b], level.certain(a, b), 0)
            x[descending], y[descending] = a + step, b + step
            descending = np.concatenate([descending, stopped])
        return x - i
