"""Near-duplicate texts by SimHash fingerprints, linked with the pigeonring filter.

A fingerprint has 64 bits, cut into four segments of 16 that form a ring.  If
two fingerprints differ in at most k = 3 bits, then from some segment of the
ring on, every run of l consecutive segments differs in at most l * k / 4 bits:
none in the first, one at most in the first two, two in the first three.  So
it is enough to compare fingerprints that agree in one segment and differ in
at most one bit of the next, and of these only those that keep the longer
runs within their budgets reach the full comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.context import stored
from sessionlens.llm.components import connected_components

BITS, SEGMENTS, WIDTH = 64, 4, 16
HASH_SEED = 42
#: Shingle hashes counted at a time, which bounds the memory that a very long text takes.
COUNTED_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 for a null text or one without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    last = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), last)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, count, COUNTED_AT_ONCE):
        part = hashes[i:i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of the text's word shingles as a bigint.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    a repeated shingle counts each time.  A bit is set if it is set in over
    half of the shingles' hashes.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _segment(value: Column, number: int | Column) -> Column:
    """A segment of the ring as a number from 0 to 65535."""
    shifts = [F.shiftrightunsigned(value, WIDTH * s).bitwiseAND((1 << WIDTH) - 1) for s in range(SEGMENTS)]
    return shifts[number % SEGMENTS]


def near_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints (column ``fp``) that differ in 1 to ``max_bits`` bits.

    ``max_bits`` is at most 3, the number of differences that four segments allow.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError("max_bits must be from 0 to 3")
    flips = F.array(*[F.lit(bit).cast("long") for bit in [0] + [1 << b for b in range(WIDTH)]])

    def keyed(own: str, variants: bool) -> DataFrame:
        """Each fingerprint under its four starts; with variants, the second segment also with each bit changed."""

        def keys(start: int) -> Column:
            first, second = _segment(F.col("fp"), start), _segment(F.col("fp"), start + 1)
            head = F.shiftleft(first, WIDTH).bitwiseOR(F.lit(start << 2 * WIDTH))
            return F.transform(flips if variants else F.slice(flips, 1, 1), lambda flip: head.bitwiseOR(second.bitwiseXOR(flip)))

        return fingerprints.select(
            F.col("fp").alias(own), F.explode(F.flatten(F.array(*[keys(s) for s in range(SEGMENTS)]))).alias("key")
        )

    differing = F.col("a").bitwiseXOR(F.col("b"))
    start = F.shiftright("key", 2 * WIDTH)
    third = F.coalesce(*[F.when(start == s, _segment(differing, s + 2)) for s in range(SEGMENTS)])
    second = F.coalesce(*[F.when(start == s, _segment(differing, s + 1)) for s in range(SEGMENTS)])
    # Spark takes the exploded keys to be as small as the fingerprints and would broadcast the 68 variants of each,
    # so both sides are merged by key.
    return (
        keyed("a", False)
        .join(keyed("b", True).hint("merge"), "key")
        .filter(F.col("a") < F.col("b"))
        .filter(F.bit_count(second) + F.bit_count(third) <= 3 * max_bits // SEGMENTS)
        .filter(F.bit_count(differing) <= max_bits)
        .select("a", "b")
        .distinct()
    )


def simhash_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(id, text_hash, fingerprint, component, component_id) for every row of ``documents``.

    ``component_id`` is the smallest id among all rows that can be reached over
    links, the row's own included; a link joins fingerprints that differ in at
    most ``max_bits`` bits.  Null ids are not counted, so a group of nothing
    but null ids has a null ``component_id``; ``component``, its smallest
    fingerprint, is never null.  Repeated rows come back as often as
    they are given.  ``fingerprint`` is a bigint and ``text_hash`` tells rows
    with equal ids and different texts apart.  Copies share one fingerprint
    and are compared once.
    """
    prints = stored(
        documents.select(
            F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
            fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    nodes = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("low")), "distinct-fingerprints")
    groups = connected_components(near_pairs(nodes, max_bits))
    # These tables grow with the documents.  Compressed they look small enough to broadcast, but the driver would have to
    # build them whole, several at a time, so they are merged.
    grouped = nodes.join(groups.hint("merge"), nodes["fp"] == groups["node"], "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(lowest.hint("merge"), "component").select(F.col("fp").alias("fingerprint"), "component", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one with the smallest id.

    Where several rows of a group share that id, the text with the smallest
    hash stays, once.  All columns are kept as they are.
    """
    groups = simhash_groups(documents, id_col, text_col, shingle_words, max_bits)
    # The first of each group: ids sort before null, then the text's hash decides.
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("text_hash"))
    kept = groups.groupBy("component").agg(F.min(order).alias("first")).select(
        F.col("first.id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")
    )
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"))
    found = rows.join(
        kept.hint("merge"), F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_hash") == F.col("kept_hash")), "left_semi"
    )
    return found.dropDuplicates(["own_id", "own_hash"]).select("row.*")
