"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a key made of their text's hash and their own.  A sample
in which large rows weigh more gives the quantiles that cut the keys into many
narrow ranges; ranges that turn out overfull are divided further.  A shard is
made of whole ranges, so equal texts stay together unless there are so many of
them that they need ranges of their own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.context import stored

#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: The lower bits of a key tell rows with equal texts apart.
OWN_BITS = 24


def text_part(key: int) -> int:
    """The smallest key of the rows whose text has this key's hash."""
    return key >> OWN_BITS << OWN_BITS


def numbers(values: list[int]) -> Column:
    """A constant array of bigints, written as one literal however long it is."""
    joined = ",".join(map(str, values))
    return F.split(F.lit(joined), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at most ``key``, by binary search."""
    bounds = numbers(splitters)
    steps = F.array(*[F.lit(1 << b) for b in range(len(splitters).bit_length(), -1, -1)])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at)
    )


def choose_splitters(sampled: list[int], spread: int) -> list[int]:
    """Splitters from sampled quantiles; only texts met at ``spread`` quantiles or more are cut apart."""
    met: dict[int, int] = {}
    for key in sampled:
        met[text_part(key)] = met.get(text_part(key), 0) + 1
    return sorted({key if met[text_part(key)] >= spread else text_part(key) for key in sampled})


def divide(low: int, high: int, pieces: int) -> set[int]:
    """Splitters that cut the keys from ``low`` to ``high`` into equal widths, between texts where there are several."""
    cuts = {low + (high - low) * i // pieces for i in range(1, pieces)} | {high}
    if text_part(low) != text_part(high):
        cuts = {text_part(c) for c in cuts}
    return {c for c in cuts if low < c <= high}


def assign_shards(
    documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
    ranges_per_shard: int = 64, rows_per_range: int = 500_000, samples_per_range: int = 32,
) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``documents``.

    ``size`` is the UTF-8 bytes of the text plus 16 and shards are nearly equal
    in total size: they differ by less than their largest range, or row, and
    mostly by far less.  ``slot`` numbers a shard's rows from 0 without
    gaps.  A null text counts as having no bytes.  Null ids and repeated rows
    are rows like others.
    """
    text = F.col(text_col)
    own = F.xxhash64(id_col, text)
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), OWN_BITS + 1), OWN_BITS).bitwiseOR(own.bitwiseAND((1 << OWN_BITS) - 1))
    rows = stored(
        documents.select(
            F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
            F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), key.alias("key"),
        ),
        "sized-rows",
    )
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * ranges_per_shard, -(-count // rows_per_range))

    # A row is drawn about as often as its share of all bytes asks for; a hash of its key decides on the fraction.
    draws = ranges * samples_per_range
    chance = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 20)) / (1 << 20)
    drawn = rows.select("key", F.floor(F.col("size") * (draws / max(total, 1)) + chance).alias("times")).filter("times > 0")
    upto = F.sum("times").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    quantiles = drawn.withColumn("upto", upto).filter(
        F.floor(F.col("upto") / samples_per_range) > F.floor((F.col("upto") - F.col("times")) / samples_per_range)
    )
    spread = max(2, ranges // shards // 16)
    splitters = choose_splitters([r["key"] for r in quantiles.select("key").collect()], spread)

    target = total / ranges
    while True:
        filled = rows.groupBy(range_of(F.col("key"), splitters).alias("range")).agg(
            F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")
        ).orderBy("range").collect()
        more = set()
        for r in filled:
            allowed = 2 * target if text_part(r["low"]) != text_part(r["high"]) else spread * target
            if r["bytes"] > allowed and r["low"] < r["high"]:
                more |= divide(r["low"], r["high"], int(r["bytes"] // target) + 1)
        if not more - set(splitters):
            break
        splitters = sorted({*splitters, *more})

    shard_of, first_slot = [0] * (len(splitters) + 1), [0] * (len(splitters) + 1)
    # The fullest range left always goes to the shard with the fewest bytes.
    emptiest, held = [(0, shard) for shard in range(shards)], [0] * shards
    for r in sorted(filled, key=lambda r: (-r["bytes"], r["range"])):
        size, shard = emptiest[0]
        heapq.heapreplace(emptiest, (size + r["bytes"], shard))
        shard_of[r["range"]], first_slot[r["range"]] = shard, held[shard]
        held[shard] += r["rows"]
    place = F.row_number().over(Window.partitionBy("range").orderBy("key", "id", "size")) - 1
    return rows.withColumn("range", range_of(F.col("key"), splitters)).select(
        "id", "size", "text_crc32", F.get(numbers(shard_of), F.col("range")).cast("int").alias("shard"),
        (F.get(numbers(first_slot), F.col("range")) + place).alias("slot"),
    )
