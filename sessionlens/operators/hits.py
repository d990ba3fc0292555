"""Hit-level operators: counts, ordering, bounded samples and arrival audits.

Per-visitor order (hit numbers, the previous arrival) would naively be a
window over each visitor's whole history, which puts a hot visitor in one
task.  The operators here split each visitor's history into buckets (time
for hit order, line-id ranges for arrival order), work inside buckets, and
carry what crosses a bucket edge through a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "client_ip"
MINUTE_MS = 60_000


def _bucket(col: Column, width: int) -> Column:
    return ((col - F.pmod(col, F.lit(width))) / F.lit(width)).cast("long")


def requests_per_key(hits: DataFrame, key: str) -> DataFrame:
    """key, requests: hits per key value, copies included."""
    return hits.groupBy(key).agg(F.count(F.lit(1)).alias("requests"))


def active_visitor_hits(hits: DataFrame, n: int = 2, key: str = KEY) -> DataFrame:
    """Hits of visitors with more than ``n`` hits.

    Hits are counted per (visitor, minute); each of those rows then carries
    the visitor's total, so that the hits are joined by visitor and minute and
    a busy visitor's hits never share one task.
    """
    bucketed = hits.withColumn("_bucket", _bucket(F.col("ts_ms"), MINUTE_MS))
    per_minute = bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(key))
    active = per_minute.withColumn("_total", total).filter(F.col("_total") > n).select(key, "_bucket")
    return bucketed.join(active, [key, "_bucket"], "left_semi").select(*hits.columns)


def visitor_histories(hits: DataFrame, key: str = KEY) -> DataFrame:
    """One row per visitor with all of its hits as an array ordered by (ts, line_id).

    The whole history is one row, so one visitor's hits must fit in a row.
    """
    per = hits.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("ts", "line_id", "ts_ms", "url"))).alias("_h"))
    return per.select(
        key,
        F.transform("_h", lambda h: F.struct(h["ts_ms"].alias("ts_ms"), h["url"].alias("url"), h["line_id"].alias("line_id"))).alias("hits"),
    )


def number_hits(hits: DataFrame, key: str = KEY, bucket_us: int = 1000 * MINUTE_MS, out: str = "hit_no") -> DataFrame:
    """Number each visitor's hits from 1 in (ts, line_id) order.

    Row numbers inside (visitor, minute) buckets plus the count of the visitor's
    hits in earlier buckets, found from a per-bucket count table.
    """
    b = hits.withColumn("_bucket", _bucket(F.unix_micros("ts"), bucket_us))
    w = Window.partitionBy(key, "_bucket").orderBy("ts", "line_id")
    local = b.withColumn("_local_no", F.row_number().over(w))
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, [key, "_bucket"])
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local_no")).cast("long")).drop(
        "_bucket", "_local_no", "_offset"
    )


def first_hits_per_visitor(hits: DataFrame, n: int = 2, key: str = KEY) -> DataFrame:
    """At most ``n`` earliest hits per visitor, by (ts, line_id), with hit_no.

    ``row_number() <= n`` lets Spark insert a partial window group limit
    before the shuffle, so each task forwards at most ``n`` rows per visitor.
    """
    w = Window.partitionBy(key).orderBy("ts", "line_id")
    return hits.withColumn("hit_no", F.row_number().over(w).cast("long")).filter(F.col("hit_no") <= n)


def with_previous(
    df: DataFrame, key: str, order: list[str], carried: list[str], bucket: Column, out: str = "_prev"
) -> DataFrame:
    """Add ``out``: a struct of ``carried`` from the previous row of the same key in ``order``.

    The previous row is found inside (key, bucket) partitions; for a bucket's
    first row it is the last row of the key's previous non-empty bucket,
    taken from a per-bucket summary.  ``bucket`` must not decrease along
    ``order``.  Null for a key's first row.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    row = F.struct(*[F.col(c) for c in carried])
    local = b.withColumn("_local_prev", F.lag(row).over(w))
    position = F.struct(*[F.col(c) for c in order])
    last = b.groupBy(key, "_bucket").agg(F.max_by(row, position).alias("_last"))
    entry = last.select(key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_entry"))
    joined = local.join(entry, [key, "_bucket"])
    return joined.withColumn(out, F.coalesce("_local_prev", "_entry")).drop("_bucket", "_local_prev", "_entry")


def out_of_order_hits(
    hits: DataFrame, key: str = KEY, arrival: str = "line_id", bucket: int = 1 << 20
) -> DataFrame:
    """Hits whose ts_ms is below that of the visitor's previous hit in arrival order.

    Columns: line_id, client_ip, ts_ms, prev_line_id, prev_ts_ms.  The
    previous arrival comes from ``with_previous`` over arrival-order buckets.
    """
    narrow = hits.select(key, arrival, "ts_ms")
    prev = with_previous(narrow, key, [arrival], [arrival, "ts_ms"], _bucket(F.col(arrival), bucket), "_p")
    return prev.filter(F.col("ts_ms") < F.col("_p.ts_ms")).select(
        arrival, key, "ts_ms", F.col(f"_p.{arrival}").alias(f"prev_{arrival}"), F.col("_p.ts_ms").alias("prev_ts_ms")
    )


# Lower bounds, in ms, of the gap-length buckets: 0, 1 s, 10 s, 1 min, 5 min, 15 min, 30 min, 1 h, 6 h, 1 day.
GAP_BUCKETS_MS = [0, 1_000, 10_000, 60_000, 300_000, 900_000, 1_800_000, 3_600_000, 21_600_000, 86_400_000]


def gap_distribution(hits: DataFrame, bounds: list[int] = GAP_BUCKETS_MS, key: str = KEY) -> DataFrame:
    """bucket_start_ms, gaps, share: gaps between a visitor's consecutive hits, by length.

    Consecutive in (ts_ms, line_id) order; the previous hit is found per
    (visitor, minute) with ``with_previous``.  Shows how the session count
    would react to the timeout before choosing it.
    """
    narrow = hits.select(key, "line_id", "ts_ms")
    prev = with_previous(narrow, key, ["ts_ms", "line_id"], ["ts_ms"], _bucket(F.col("ts_ms"), MINUTE_MS), "_p")
    gaps = prev.filter(F.col("_p").isNotNull()).select((F.col("ts_ms") - F.col("_p.ts_ms")).alias("gap_ms"))
    bucket = F.lit(bounds[0])
    for bound in bounds[1:]:
        bucket = F.when(F.col("gap_ms") >= bound, F.lit(bound)).otherwise(bucket)
    counted = gaps.groupBy(bucket.cast("long").alias("bucket_start_ms")).agg(F.count(F.lit(1)).alias("gaps"))
    # The grouped result has at most one row per bucket bound, so one window over it is small.
    return counted.withColumn("share", F.col("gaps") / F.sum("gaps").over(Window.partitionBy()))


def late_arrivals(hits: DataFrame, lateness_ms: int = 3_600_000, arrival: str = "line_id", bucket: int = 1 << 20) -> DataFrame:
    """Hits more than ``lateness_ms`` behind the newest hit that arrived before them.

    Columns: line_id, client_ip, ts_ms, newest_ms, behind_ms.  A running
    maximum over all hits in arrival order is split into arrival buckets:
    a running max inside each bucket plus the maximum of all earlier buckets
    from a one-row-per-bucket table.
    """
    b = hits.select(arrival, KEY, "ts_ms").withColumn("_bucket", _bucket(F.col(arrival), bucket))
    w = Window.partitionBy("_bucket").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local_max", F.max("ts_ms").over(w))
    per_bucket = local.groupBy("_bucket").agg(F.max("ts_ms").alias("_m"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_m").over(before).alias("_carry"))
    joined = local.join(carried, "_bucket").withColumn("newest_ms", F.greatest("_local_max", "_carry"))
    return joined.filter(F.col("ts_ms") < F.col("newest_ms") - lateness_ms).select(
        arrival, KEY, "ts_ms", "newest_ms", (F.col("newest_ms") - F.col("ts_ms")).alias("behind_ms")
    )


def dedupe_hits(hits: DataFrame, fields: list[str]) -> DataFrame:
    """One row per distinct combination of ``fields`` (nulls equal), with copies and first_line_id."""
    return hits.groupBy(*fields).agg(
        F.first("ts_ms").alias("ts_ms"),
        F.count(F.lit(1)).alias("copies"),
        F.min("line_id").alias("first_line_id"),
    )


def limit_hits(hits: DataFrame, n: int = 1000) -> DataFrame:
    """A quick preview of any ``n`` hits: each task stops reading once it has that many."""
    return hits.limit(n)
