"""Stretches of words that repeat themselves: maximal periodic runs.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that covers at least two periods and cannot be extended.  For each
period q, words q apart are compared on a grid that is so wide that every run
of that period holds a point of it, which makes n log n comparisons over all
periods.  From the points that agree, the run's exact ends are found by
longest-common-extension queries to either side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlens.llm.recompression import Recompressed

#: Texts are searched together up to this many words, which bounds the memory beside the longest text.
WORDS_AT_ONCE = 1 << 18
#: Grid points whose ends are looked up at a time.
POINTS_AT_ONCE = 1 << 18

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(sequence: np.ndarray, alone: int, longest: int, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of a sequence, by start, then period.

    Symbols from ``alone`` on are unique; they stand first, last and between
    the texts, none of which is longer than ``longest``.
    """
    n = len(sequence)
    forward, backward = Recompressed(sequence, alone), Recompressed(sequence[::-1], alone)
    found = [np.empty((3, 0), dtype=np.int64)]
    # The farthest-reaching run known at each position: it makes later points at multiples of its period needless.
    reach, beat = np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64)
    low = 1
    # Periods go in ranges, so that few lookups answer for many points.
    while low <= longest // 2:
        points, periods = [], []
        for q in range(low, min(4 * low, longest // 2 + 1)):
            step = max(q, min_length - q)
            agree = np.flatnonzero(sequence[:n - q:step] == sequence[q::step]) * step
            points.append(agree)
            periods.append(np.full(len(agree), q, dtype=np.int64))
        i, q = np.concatenate(points), np.concatenate(periods)
        needed = (reach[i] <= i + q) | (q % beat[i] != 0)
        i, q = i[needed], q[needed]
        for k in range(0, len(i), POINTS_AT_ONCE):
            a, p = i[k:k + POINTS_AT_ONCE], q[k:k + POINTS_AT_ONCE]
            end = a + p + forward.extension(a, a + p)
            # Before position a, the reversed sequence goes on from n - a.
            start = a - backward.extension(n - a, n - a - p)
            enough = end - start >= np.maximum(min_length, 2 * p)
            runs = np.unique(np.stack([start[enough], end[enough], p[enough]]), axis=1)
            found.append(runs)
            for s, e, period in runs.T.tolist():
                if e > reach[s]:
                    reach[s:e], beat[s:e] = e, period
        low *= 4
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # Multiples of a run's smallest period give the same ends.
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def runs_of_texts(texts: list[bytes | None], min_length: int) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text, its runs (start, length, period) and the text without their repetitions."""
    words = [(t or b"").split() for t in texts]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    codes, distinct = pd.factorize(np.array([w for ws in words for w in ws] + [b""], dtype=object))
    alone = len(distinct)
    # A stop before each text and one after the last.
    first = np.concatenate([[0], np.cumsum(lengths + 1)]) + 1
    sequence = np.empty(int(lengths.sum()) + len(words) + 1, dtype=np.int64)
    stops = np.zeros(len(sequence), dtype=bool)
    stops[first - 1] = True
    sequence[stops] = alone + np.arange(len(words) + 1)
    sequence[~stops] = codes[:-1]
    start, end, period = find_runs(sequence, alone, int(lengths.max(initial=0)), min_length)

    repeated = np.zeros(len(sequence) + 1, dtype=np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept = np.cumsum(repeated) == 0
    owner = np.searchsorted(first, start, side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(words) + 1))
    results = []
    for k, ws in enumerate(words):
        a, b = bounds[k], bounds[k + 1]
        runs = list(zip((start[a:b] - first[k]).tolist(), (end[a:b] - start[a:b]).tolist(), period[a:b].tolist()))
        if runs:
            ws = [w for w, keep in zip(ws, kept[first[k]:first[k] + len(ws)].tolist()) if keep]
        results.append((runs, b" ".join(ws)))
    return results


def _portions(lengths: np.ndarray, most: int) -> list[np.ndarray]:
    """Positions of texts of similar length, in portions of at most ``most`` bytes or one text."""
    order = np.argsort(lengths, kind="stable")
    portions, total = [[]], 0
    for k, size in zip(order.tolist(), lengths[order].tolist()):
        if portions[-1] and total + size > most:
            portions.append([])
            total = 0
        portions[-1].append(k)
        total += size
    return portions


def periodic_runs(text: Column, min_length: int = 12) -> Column:
    """The runs of a text's words and the text without repetitions, as ``struct<runs, collapsed>``.

    Words are what lies between ASCII white space, numbered from 0.  ``runs``
    lists start, length and period of every run of at least ``min_length``
    words and two periods, by start, then period.  ``collapsed`` has all words
    but those that repeat what a run began with, joined by single spaces.  A
    null text is an empty one: no runs, and nothing to collapse.
    """

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        # Words take two bytes at least with the space after them.
        lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        results: list = [None] * len(texts)
        values = texts.cast(pa.binary()) if pa.types.is_string(texts.type) else texts.cast(pa.large_binary())
        for portion in _portions(lengths, 2 * WORDS_AT_ONCE):
            for k, found in zip(portion, runs_of_texts(values.take(pa.array(portion, pa.int64())).to_pylist(), min_length)):
                results[k] = found
        ends = np.cumsum([0] + [len(runs) for runs, _ in results])
        flat = np.array([run for runs, _ in results for run in runs], dtype=np.int64).reshape(-1, 3)
        runs = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], fields=list(_RUN))
        collapsed = pa.array([text for _, text in results], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), collapsed], ["runs", "collapsed"])

    return search(text)
