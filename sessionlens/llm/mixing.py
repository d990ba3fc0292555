"""Mix sources to target weights by Sainte-Laguë apportionment of word blocks.

Each source has a target number of words.  The mix is made of many equal
blocks; each goes to the source with the highest quotient target / (2 n + 1),
n being the blocks the source has already.  A source too small for its share
gives all it may, however few words that is.  The same rule then deals a
source's blocks to its shards by their words, which gives every shard a whole
number of blocks; what the limit on copies cuts off is dealt again to shards
with room.  In a shard the seed puts the documents, and with them the blocks,
into a random order, and the first ones up to the quota are chosen.  A quota
beyond the shard's words takes them all once first, so at most one document of
a shard is cut.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: No document is taken more often than this.
MOST_COPIES = 2
#: The table of sources goes to every executor up to this many; with more, they are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words as a bigint; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds twice its size, and the excess is shared again by weight."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] >= MOST_COPIES * sizes[i]}
        for i in full or open_:
            targets[i] = float(MOST_COPIES * sizes[i]) if full else level * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Deal ``seats`` by the highest quotients votes / (2 n + 1); ties go to the earlier entry."""
    shares = np.asarray(votes, dtype=float)
    if seats <= 0 or not len(shares) or shares.sum() <= 0:
        return [0] * len(shares)
    # All quotients above this divisor win: that many seats are certain and need no single steps.
    sure = seats - len(shares) / 2 - 1
    won = np.floor(shares * (sure / shares.sum()) + 0.5).astype(int) if sure > 0 else np.zeros(len(shares), dtype=int)
    queue = [(-v / (2 * int(n) + 1), i) for i, (v, n) in enumerate(zip(shares, won)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        _, i = queue[0]
        won[i] += 1
        heapq.heapreplace(queue, (-shares[i] / (2 * int(won[i]) + 1), i))
    return [int(n) for n in won]


def fill_quotas(sizes: Sequence[int], targets: Sequence[float], block: int) -> list[int]:
    """Words to take from each source: all that the copies hold where that is the target, else blocks of ``block`` words."""
    limits = [MOST_COPIES * size for size in sizes]
    shared = [target if target < limit else 0.0 for target, limit in zip(targets, limits)]
    won = sainte_lague(shared, round(sum(shared) / block))
    return [min(n * block, limit) if share else limit for n, share, limit in zip(won, shared, limits)]


def shard_count(rows: int) -> int:
    """Shards of a source with that many documents.

    Both their number and their size grow with the source: 50,000 documents
    make 85 shards, 30 billion make 600,000 of 50,000 documents each.
    """
    return max(1, round(rows ** (2 / 3) / 16))


def shard_quotas(words: np.ndarray, quota: int, block: int) -> np.ndarray:
    """Words to take from each shard of a source; they add up to ``quota``, or to all that the copies hold.

    Whole blocks are dealt by highest quotients.  Only what fits no shard as a
    whole block is given out in parts.
    """
    limits = MOST_COPIES * words
    room, dealt, seats = limits // block, np.zeros_like(words), quota // block
    open_ = room > 0
    while open_.any():
        won = np.array(sainte_lague(words * open_, seats - int(dealt[~open_].sum())))
        full = open_ & (won > room)
        dealt = np.where(open_, np.minimum(won, room), dealt)
        if not full.any():
            break
        open_ &= ~full
    taken = dealt * block
    space = limits - taken
    return taken + np.clip(quota - taken.sum() - (np.cumsum(space) - space), 0, space)


def mix_plan(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, text_col: str = "text",
    source_col: str = "source", blocks: int = 1_000_000, seed: int = 42, whole_texts: bool = False,
) -> DataFrame:
    """(row, size, source_size, target, taken, copies, part) for every row of ``documents``.

    ``row`` holds the document's own columns.  ``size`` is its number of words
    and ``taken`` the words that the mix takes, repeats counted: the whole
    text ``copies`` times and its first ``part`` words once more.  The sources, ordered by their names' code points with null last,
    weigh ``weights`` in turn and share ``total_share`` times all words; a
    target stops at twice its source's size.  What a source gives differs from
    its target by about one of ``blocks`` blocks; with ``whole_texts`` no text is
    cut, and each shard may differ by up to half a document more.  The driver holds one total
    for each source and shard, so ``source_col`` must be a category, not an
    id.  Reruns agree.
    """
    spark = documents.sparkSession
    sized = documents.select(
        F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), text_col, *[c for c in documents.columns if documents.schema[c].dataType.typeName() != "map"]).alias("draw"),
    )
    rows = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.count("*").alias("n")).collect()}
    sources = sorted(rows, key=lambda s: (s is None, (s or "").encode("utf-8", "replace")))
    shards = [shard_count(rows[s]) for s in sources]
    numbered = spark.createDataFrame(
        [(s, i, n) for i, (s, n) in enumerate(zip(sources, shards))], "of_source string, number int, shards int"
    )
    if len(sources) <= BROADCAST_SOURCES:
        # A shuffle by source would send the largest source's texts to one task.
        numbered = F.broadcast(numbered)
    placed = sized.join(numbered, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "shard", F.pmod("draw", F.col("shards")).cast("int"))
    words = [np.zeros(n, dtype=np.int64) for n in shards]
    for number, cells in placed.groupBy("number", "shard").agg(F.sum("size").alias("words")).toPandas().groupby("number"):
        words[number][cells["shard"]] = cells["words"]
    sizes = [int(w.sum()) for w in words]
    total = total_share * sum(sizes)
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], total)
    block = max(1, round(total / blocks))
    quotas = fill_quotas(sizes, targets, block)
    plan = [
        pd.DataFrame({
            "number": i, "shard": np.arange(len(w)), "shard_words": w, "source_size": sizes[i], "target": targets[i],
            "quota": shard_quotas(w, quotas[i], block),
        })
        for i, w in enumerate(words)
    ]
    schema = "number int, shard int, shard_words long, source_size long, target double, quota long"
    quota_rows = spark.createDataFrame(pd.concat(plan), schema) if plan else spark.createDataFrame([], schema)
    earlier = Window.partitionBy("number", "shard").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(
        quota_rows, ["number", "shard"]).withColumn(
        "copies", F.expr("quota div greatest(shard_words, 1)")).withColumn(
        "part", F.expr("greatest(0, least(size, quota - copies * shard_words - before))"))
    if whole_texts:
        runs = runs.withColumn("part", F.expr("if(2 * part >= size, size, 0)"))
    return runs.select(
        "row", "size", "source_size", "target", F.expr("copies * size + part").alias("taken"), "copies", "part",
    )


@F.pandas_udf(StringType())
def _first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """The text up to the end of its word number ``count``."""

    def cut(text: str | None, count: int) -> str | None:
        if text is None:
            return None
        spans = [m.span() for m in islice(re.finditer(WORD, text), count)]
        return text[spans[0][0]:spans[-1][1]]

    return pd.Series([cut(*x) for x in zip(texts, counts)], dtype=object)


def mix_documents(documents: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus, with the columns of ``documents``; takes the options of ``mix_plan``.

    A document that is taken several times is repeated.  Of the one at the end
    of a shard's run only the taken words remain, unless ``whole_texts`` is
    set, and other columns stay as they were.  Texts without words add nothing to a mix of words and are kept
    once.
    """
    plan = mix_plan(documents, text_col=text_col, **options)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("copies")).cast("int")
    parts = F.concat(F.array_repeat("size", copies), F.filter(F.array("part"), lambda n: n > 0))
    rows = plan.select("row", "size", F.explode(parts).alias("words"))
    text, complete = F.col("row").getField(text_col), F.col("words") == F.col("size")
    # Only the texts that are cut go to Python.
    shortened = _first_words(F.when(~complete, text), F.col("words"))
    return rows.withColumn("text", F.when(complete, text).otherwise(shortened)).select(
        F.col("row").withField(f"`{text_col}`", F.col("text")).alias("row")
    ).select("row.*")
