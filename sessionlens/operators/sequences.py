"""Sequences of pages that many sessions follow, other pages in between allowed.

Sequences grow step by step: one of k pages can only be frequent if each of
its parts of k - 1 pages is, so each pass counts few candidates.

A session may be endless, so its path is never gathered as it is.  Minute by
minute, then hour by hour, a path is shortened to one that holds exactly the
same sequences up to the wanted length.  A hit can go if no such sequence
needs it: if the shortest one whose earliest match ends at this hit, joined to
the shortest one whose latest match begins there, is longer than wanted.
"""

from __future__ import annotations

from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.context import stored
from sessionlens.operators.hits import MINUTE_MS, _bucket

KEY, START = "client_ip", "session_start_ms"
HOUR_MS = 3_600_000


def _reach(needed: dict[int, int], page: int) -> int:
    """Length of the shortest sequence that gets to this hit of ``page``; then updates what the next hits need."""
    own = needed.get(page, 1)
    for other, length in needed.items():
        if length > own + 1:
            needed[other] = own + 1
    needed[page] = own + 1
    return own


def shorten(path: list[int], longest: int) -> list[int]:
    """A path, no longer than the given one, that holds the same sequences of up to ``longest`` pages."""
    if len(path) <= longest:
        return path
    needed: dict[int, int] = {}
    before = [_reach(needed, page) for page in path]
    kept, needed = [], {}
    for page, length in zip(reversed(path), reversed(before)):
        if length + needed.get(page, 1) <= longest + 1:
            _reach(needed, page)
            kept.append(page)
    return kept[::-1]


def held(path: list[int], following: dict[tuple[int, ...], set[int]], length: int) -> list[list[int]]:
    """The candidates of ``length`` pages that a path holds; ``following`` has the next pages of each beginning."""
    found: list[list[int]] = []

    def extend(sequence: tuple[int, ...], rest: list[int]) -> None:
        # A path has few pages and there are many candidates, so only pages that still come are tried.
        coming = following[sequence].intersection(rest) if sequence in following else ()
        if len(sequence) + 1 == length:
            found.extend([[*sequence, page] for page in coming])
        else:
            for page in coming:
                extend((*sequence, page), rest[rest.index(page) + 1:])

    extend((), path)
    return found


def _shortened(path: Column, longest: int) -> Column:
    @F.arrow_udf("array<int>")
    def apply(paths: pa.Array) -> pa.Array:
        return pa.array([shorten(p, longest) for p in paths.to_pylist()], pa.list_(pa.int32()))

    return apply(path)


def _held(path: Column, following: dict[tuple[int, ...], set[int]], length: int) -> Column:
    @F.arrow_udf("array<array<int>>")
    def apply(paths: pa.Array) -> pa.Array:
        return pa.array([held(p, following, length) for p in paths.to_pylist()], pa.list_(pa.list_(pa.int32())))

    return apply(path)


def frequent_paths(labelled: DataFrame, codes: DataFrame, longest: int) -> DataFrame:
    """One ``path`` of page codes per session, shortened; ``codes`` gives the pages that matter a number each."""
    coded = labelled.join(codes, "page").select(KEY, START, "ts", "line_id", "code", _bucket(F.col("ts_ms"), MINUTE_MS).alias("_part"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("ts", "line_id", "code"))), lambda h: h["code"])
    paths = coded.groupBy(KEY, START, "_part").agg(in_order.alias("path"))
    for width in (HOUR_MS // MINUTE_MS, None):
        part = F.lit(0) if width is None else _bucket(F.col("_part"), width)
        short = paths.select(KEY, START, part.alias("_whole"), "_part", _shortened(F.col("path"), longest).alias("path"))
        joined = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_part", "path"))), lambda p: p["path"]))
        paths = short.groupBy(KEY, START, "_whole").agg(joined.alias("path")).withColumnRenamed("_whole", "_part")
    return paths.select(_shortened(F.col("path"), longest).alias("path"))


def frequent_sequences(labelled: DataFrame, sessions: int, percent: int = 1, longest: int = 4) -> DataFrame:
    """pages, sessions: every sequence of 2 to ``longest`` pages that at least ``percent`` of all ``sessions`` hold.

    What reaches the driver are frequent pages and sequences only: there are
    at most 100 / ``percent`` times as many as a session holds on average.
    """
    spark = labelled.sparkSession
    enough = F.col("sessions") * 100 >= percent * sessions
    pages = labelled.select(KEY, START, "page").distinct().groupBy("page").agg(F.count(F.lit(1)).alias("sessions")).filter(enough)
    names = sorted(r["page"] for r in pages.collect())
    codes = spark.createDataFrame(list(zip(names, range(len(names)))), "page string, code int")
    paths = stored(frequent_paths(labelled, codes, longest), "page-paths")

    results, frequent = [], {(code,) for code in range(len(names))}
    for length in range(2, longest + 1):
        candidates = [
            (*first, last) for first, last in product(sorted(frequent), range(len(names)))
            if all((*first[:k], *first[k + 1:], last) in frequent for k in range(length - 1))
        ]
        following: dict[tuple[int, ...], set[int]] = {}
        for sequence in candidates:
            for k in range(length):
                following.setdefault(sequence[:k], set()).add(sequence[k])
        found = F.explode(_held(F.col("path"), following, length)).alias("sequence")
        counted = paths.select(found).groupBy("sequence").agg(F.count(F.lit(1)).alias("sessions")).filter(enough).collect()
        frequent = {tuple(r["sequence"]) for r in counted}
        results += [([names[code] for code in r["sequence"]], r["sessions"]) for r in counted]
    return spark.createDataFrame(results, "pages array<string>, sessions bigint")
