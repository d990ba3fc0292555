"""Approximate nearest neighbours by cosine with a hash-prefix forest.

A tree gives each vector a long string of bits, one for the side of a random
plane it lies on, and keeps the strings as a sorted array.  A query descends in
every tree to its longest matching prefix.  All trees then ascend together, one
bit at a time, until enough vectors share a prefix with the query in some tree;
these are scored exactly.

The vectors are dealt into blocks, each with its own forest, and the queries
are sent to every block in large batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STRING_BITS = 16
#: Queries whose places in all trees are looked up at a time, which bounds the memory that a large batch takes.
PLACED_AT_ONCE = 500


class PrefixForest:
    """Sorted bit strings of a block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], STRING_BITS))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The bit strings, as numbers, of each vector in each tree."""
        places = 1 << np.arange(STRING_BITS - 1, -1, -1)
        return np.stack([(vectors @ plane > 0) @ places for plane in self.planes]).astype(np.int32)

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query in turn, the vectors of the longest prefixes that together reach ``least`` of them, or all.

        A large part of the block may be offered to each query, so the offers
        are made one by one and never held together.
        """
        strings = self.strings(queries)
        for first in range(0, len(queries), PLACED_AT_ONCE):
            yield from self._offers(strings[:, first:first + PLACED_AT_ONCE], least)

    def _offers(self, strings: np.ndarray, least: int) -> Iterator[np.ndarray]:
        levels, asked = range(STRING_BITS, -1, -1), strings.shape[1]
        low = np.empty((STRING_BITS + 1, len(self.planes), asked), dtype=np.int32)
        high = np.empty_like(low)
        for level in levels:
            width = 1 << (STRING_BITS - level)
            prefix = strings // width * width
            for t, own in enumerate(self.sorted):
                low[level, t], high[level, t] = np.searchsorted(own, prefix[t]), np.searchsorted(own, prefix[t] + width)
        entries = (high - low).sum(axis=1)
        size = self.order.shape[1]
        for q in range(asked):
            for level in levels:
                # Trees overlap, so fewer entries than wanted cannot be enough vectors.
                if level and entries[level, q] < least:
                    continue
                seen = np.zeros(size, dtype=bool)
                for order, a, b in zip(self.order, low[level, :, q], high[level, :, q]):
                    seen[order[a:b]] = True
                if not level or np.count_nonzero(seen) >= least:
                    break
            yield np.flatnonzero(seen)


def block_search(k: int, trees: int, examined: float, seed: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that finds each query's best ``k`` in one block."""

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": [], "vec_id": [], "score": []}
        if len(block) and len(queries):
            vectors = np.stack(block["vector"].to_numpy()).astype(float)
            asked = np.stack(queries["vector"].to_numpy()).astype(float)
            # Scaling by the largest component first keeps squares within the range of a double.
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            asked /= np.abs(asked).max(axis=1, keepdims=True)
            ids, lengths = block["id"].to_numpy(), np.sqrt((vectors * vectors).sum(axis=1))
            copies = int(block["id"].value_counts().iloc[0])
            forest = PrefixForest(vectors, trees, seed)
            least = max(10 * k * copies, int(examined * len(block)))
            for name, query, near in zip(queries["id"], asked, forest.candidates(asked, least)):
                near = near[ids[near] != name]
                score = (vectors[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
                if len(near) > k * copies:
                    best = score >= np.partition(score, -k * copies)[-k * copies]
                    near, score = near[best], score[best]
                ranked = pd.DataFrame({"query_id": name, "vec_id": ids[near], "score": score})
                ranked = ranked.sort_values(["score", "vec_id"], ascending=[False, True]).drop_duplicates("vec_id").head(k)
                for c in columns:
                    columns[c].append(ranked[c].to_numpy())
        return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in columns.items()})

    return search


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
    trees: int = 100, examined: float = 0.4, block_rows: int = 50_000,
    batch_queries: int = 20_000, seed: int = 42,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` nearest vectors found, nearest first.

    ``score`` is the exact cosine; ties go to the smaller id.  A vector with
    the query's own id is never its neighbour.  Vectors that are null, zero,
    empty or hold a null, infinite or undefined component take no part, nor do
    null ids; vectors of different lengths are not compared.  Where an id is
    repeated, its nearest vector counts, and a query is its smallest vector.
    ``examined`` is the share of each block that the forest must offer before
    the ascent stops: without clusters in the data, a larger share is needed
    for the same recall.
    """

    def usable(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))

    rows, asked = usable(vectors), usable(queries).groupBy("id", "length").agg(F.min("vector").alias("vector"))
    blocks = -(-rows.count() // block_rows) or 1
    batches = -(-asked.count() // batch_queries) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    sent = asked.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = [F.col("length"), F.col("block").cast("long").alias("block"), F.col("batch").cast("long").alias("batch")]
    found = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(
        block_search(k, trees, examined, seed), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
