"""Session assignment: the inactivity-gap rule and the anchored rule.

Inactivity gap (``sessionize_gap``)
    Per visitor, in time order, a hit opens a new session when it comes more
    than ``timeout_ms`` after the visitor's previous hit.  A gap equal to the
    timeout stays in the session; sessions have no maximum length; hits with
    equal times always share a session.

Anchored (``sessionize_anchored``)
    The first hit opens a session and is its anchor; a later hit more than
    ``timeout_ms`` after the current anchor opens the next session and becomes
    the anchor.  No session outlasts the timeout.  Hits at minutes 0, 10, 20
    and 30 with a 15-minute timeout form one gap session but two anchored
    sessions, {0, 10} and {20, 30}.

Both label a session ``<first hit ms>.<md5 of the key>`` and keep every hit.

Scale: one visitor (a shared NAT address, a crawler) may own a large share of
all hits, so neither rule sends a visitor's raw hits to one task.  The gap
rule works on (visitor, time bucket) pairs and stitches buckets together
through a per-bucket summary that is small next to the hits.  The anchored
rule, whose every anchor depends on the one before, walks a per-visitor
summary of occupied milliseconds per chunk instead of the hits themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sessionlens.functions.periods import timeout_ms as parse_timeout
from sessionlens.functions.session_ids import session_id

DEFAULT_TIMEOUT_MS = 900_000
DEFAULT_BUCKET_MS = 900_000


def _require(hits: DataFrame, keys: list[str], time_ms: str) -> None:
    """Fail early, naming the problem, when the key or time columns are missing or not usable."""
    fields = {f.name: f.dataType for f in hits.schema.fields}
    missing = [c for c in [*keys, time_ms] if c not in fields]
    if missing:
        raise ValueError(f"missing column(s) {missing}; the input has {sorted(fields)}")
    if not isinstance(fields[time_ms], (LongType, IntegerType)):
        raise ValueError(f"{time_ms} must hold epoch milliseconds as an integer, not {fields[time_ms].simpleString()}")


def _bucket(ts_ms: Column, width: Column) -> Column:
    return ((ts_ms - F.pmod(ts_ms, width)) / width).cast("long")


def sessionize_gap(
    hits: DataFrame,
    timeout_ms: int | str | Column = DEFAULT_TIMEOUT_MS,
    key: str | list[str] = "client_ip",
    time_ms: str = "ts_ms",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    start_col: str = "session_start_ms",
    id_col: str | None = "session_id",
) -> DataFrame:
    """Label each hit with its inactivity-gap session.

    Adds ``start_col`` (epoch ms of the session's first hit) and, unless
    ``id_col`` is None, the session id.  ``key`` is one column or several
    (the id needs exactly one); key values must not be null.  ``timeout_ms``
    may be a column, to sessionize several timeouts in one pass.  Input order
    and partitioning do not change the result.

    Plan: each visitor's time line is cut into buckets no wider than the
    timeout (and at most ``bucket_ms``), so no session can break inside a
    bucket and every hit of a bucket shares one session.  A per-bucket
    summary (first and last hit; a combinable aggregate) is ordered per
    visitor to find where sessions open, and joined back on (visitor,
    bucket).  The hits are never sorted and cross at most one exchange; when
    the summary is small, Spark broadcasts it and they cross none.
    """
    if isinstance(timeout_ms, Column):
        timeout = timeout_ms
        width = F.greatest(F.least(timeout_ms, F.lit(bucket_ms)), F.lit(1))
    else:
        limit = parse_timeout(timeout_ms)
        timeout = F.lit(limit)
        width = F.lit(max(1, min(limit, bucket_ms)))
    keys = [key] if isinstance(key, str) else list(key)
    _require(hits, keys, time_ms)
    t = F.col(time_ms)
    bucketed = hits.withColumn("_bucket", _bucket(t, width))
    per_row = isinstance(timeout_ms, Column)
    starts = _bucket_starts(bucketed, keys, t, timeout, per_row, start_col).select(*keys, "_bucket", start_col)
    labelled = bucketed.join(starts, [*keys, "_bucket"]).drop("_bucket")
    if id_col:
        if len(keys) != 1:
            raise ValueError("a session id needs exactly one key column")
        labelled = labelled.withColumn(id_col, session_id(F.col(start_col), F.col(keys[0])))
    return labelled


def _bucket_starts(
    bucketed: DataFrame, keys: list[str], t: Column, timeout: Column, per_row: bool, start_col: str,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """keys, _bucket, _last and ``start_col``: each bucket's last hit and the start of its session; then the ``sums``."""
    sums = sums or {}
    group = [*keys, "_bucket"]
    if per_row:
        group.append(timeout.alias("_timeout"))
        timeout = F.col("_timeout")
    per_bucket = bucketed.groupBy(*group).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), *[F.sum(c).alias(name) for name, c in sums.items()]
    )
    return _open_sessions(per_bucket, keys, timeout, start_col, list(sums))


def _open_sessions(
    per_bucket: DataFrame, keys: list[str], timeout: Column, start_col: str, carried: list[str] | None = None
) -> DataFrame:
    """keys, _bucket, _last and ``start_col`` from each bucket's first and last hit; then the ``carried`` columns."""
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_key)
    opens = per_bucket.withColumn(
        "_open", F.when(prev_last.isNull() | (F.col("_first") - prev_last > timeout), F.col("_first"))
    )
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return opens.select(*keys, "_bucket", "_last", F.max("_open").over(so_far).alias(start_col), *(carried or []))


def session_spans(
    hits: DataFrame, timeout_ms: int | str = DEFAULT_TIMEOUT_MS, key: str = "client_ip", time_ms: str = "ts_ms",
    start_col: str = "session_start_ms", sums: dict[str, Column] | None = None,
) -> DataFrame:
    """key, ``start_col``, ``time_ms``: one or a few rows per session that stand for all of its hits.

    Each row carries the last hit time of a bucket of the session.  Durations
    and session counts follow from these rows alone, so the hits are read once
    and never joined.  ``sums`` names further columns, each the sum of an
    expression over the bucket's hits.
    """
    limit = parse_timeout(timeout_ms)
    _require(hits, [key], time_ms)
    t = F.col(time_ms)
    bucketed = hits.withColumn("_bucket", _bucket(t, F.lit(max(1, min(limit, DEFAULT_BUCKET_MS)))))
    starts = _bucket_starts(bucketed, [key], t, F.lit(limit), False, start_col, sums)
    return starts.select(key, start_col, F.col("_last").alias(time_ms), *(sums or {}))


def spans_by_timeout(
    hits: DataFrame, timeouts_ms: list[int], key: str = "client_ip", time_ms: str = "ts_ms", start_col: str = "session_start_ms"
) -> DataFrame:
    """timeout_ms, key, ``start_col``, ``time_ms``: the rows of ``session_spans`` for each of several timeouts.

    The hits are summarised once, in buckets no wider than the shortest
    timeout, and only that summary is copied for each timeout.
    """
    _require(hits, [key], time_ms)
    t = F.col(time_ms)
    width = F.lit(max(1, min([*timeouts_ms, DEFAULT_BUCKET_MS])))
    per_bucket = hits.groupBy(key, _bucket(t, width).alias("_bucket")).agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    copied = per_bucket.withColumn("timeout_ms", F.explode(F.array(*[F.lit(ms).cast("long") for ms in timeouts_ms])))
    opened = _open_sessions(copied, ["timeout_ms", key], F.col("timeout_ms"), start_col)
    return opened.select("timeout_ms", key, start_col, F.col("_last").alias(time_ms))


# Width, in ms, of the chunks the anchored rule summarises each visitor's hits into.
CHUNK_MS = 4_096


def _anchor_walk(timeout: int, key: str, key_type: pa.DataType):
    """Arrow scan over one visitor's occupied chunks in time order, emitting anchors per chunk.

    Each input row is (key, _chunk, _first, _last, _offsets): the first and
    last hit time of a ``CHUNK_MS`` chunk and the distinct millisecond
    offsets holding hits.  State is the anchor in effect; a chunk's offsets
    are read only when the next anchor falls strictly inside it.  Output per
    chunk: the anchor in effect when the chunk starts (``_carry``) and the
    anchors that fall inside it (``_anchors``).  The closure refers only to
    numpy and pyarrow, so Python workers need nothing else to run it.
    """
    chunk_ms = CHUNK_MS

    def first_after(offsets: list, chunk: int, target: int) -> int:
        times = np.sort(np.asarray(offsets, dtype=np.int64)) + chunk * chunk_ms
        return int(times[np.searchsorted(times, target, side="right")])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_key: object = object()
        prev_anchor = None
        prev_last = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            key_col = batch.column(key)
            chunks = batch.column("_chunk").to_numpy(zero_copy_only=False).astype(np.int64)
            firsts = batch.column("_first").to_numpy(zero_copy_only=False).astype(np.int64)
            lasts = batch.column("_last").to_numpy(zero_copy_only=False).astype(np.int64)
            offsets = batch.column("_offsets")

            same = np.zeros(n, dtype=bool)
            same[0] = key_col[0].as_py() == prev_key
            if n > 1:
                same[1:] = pc.fill_null(pc.equal(key_col.slice(1), key_col.slice(0, n - 1)), False).to_numpy(
                    zero_copy_only=False
                )
            before = np.empty(n, dtype=np.int64)
            before[0] = prev_last
            before[1:] = lasts[:-1]
            # A chunk more than the timeout after the visitor's previous hit opens
            # an anchor at its first hit whatever came before; if its span also
            # fits in the timeout, that is its only anchor.
            opens = ~same | (firsts - before > timeout)
            settled = opens & (lasts - firsts <= timeout)

            after = np.where(settled, firsts, 0)
            found: dict[int, list[int]] = {}
            for i in np.flatnonzero(~settled):
                anchor = (int(after[i - 1]) if i > 0 else prev_anchor) if same[i] else None
                first, last = int(firsts[i]), int(lasts[i])
                if anchor is None or first > anchor + timeout:
                    nxt = first
                elif last <= anchor + timeout:
                    nxt = None
                else:
                    nxt = first_after(offsets[i].as_py(), int(chunks[i]), anchor + timeout)
                hits_here = []
                while nxt is not None:
                    hits_here.append(nxt)
                    anchor = nxt
                    nxt = first_after(offsets[i].as_py(), int(chunks[i]), anchor + timeout) if last > anchor + timeout else None
                found[i] = hits_here
                after[i] = anchor

            carry = np.empty(n, dtype=np.int64)
            carry[1:] = after[:-1]
            carry[0] = prev_anchor if prev_anchor is not None else 0
            counts = settled.astype(np.int64)
            for i, hits_here in found.items():
                counts[i] = len(hits_here)
            ends = np.zeros(n + 1, dtype=np.int64)
            np.cumsum(counts, out=ends[1:])
            values = np.empty(int(ends[-1]), dtype=np.int64)
            values[ends[:-1][settled]] = firsts[settled]
            for i, hits_here in found.items():
                values[ends[i] : ends[i + 1]] = hits_here
            prev_key = key_col[n - 1].as_py()
            prev_anchor = int(after[n - 1])
            prev_last = int(lasts[n - 1])
            anchors = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))
            carries = pa.array(carry, mask=~same)
            yield pa.RecordBatch.from_arrays(
                [key_col.cast(key_type), pa.array(chunks, type=pa.int64()), carries, anchors],
                names=[key, "_chunk", "_carry", "_anchors"],
            )

    return walk


def sessionize_anchored(
    hits: DataFrame,
    timeout_ms: int | str = DEFAULT_TIMEOUT_MS,
    key: str = "client_ip",
    time_ms: str = "ts_ms",
    start_col: str = "session_start_ms",
    id_col: str | None = "session_id",
) -> DataFrame:
    """Label each hit with its anchored session (no session outlasts the timeout).

    Adds ``start_col`` (the anchor's epoch ms) and the session id.  ``key``
    must not be null.

    Plan: the hits are first reduced to one row per (visitor, 4096-ms
    chunk): first and last time plus the distinct occupied milliseconds, an
    aggregate Spark combines map-side.  One ordered Arrow scan per visitor
    walks those chunks from anchor to anchor; its input holds at most 4096
    values per chunk, so it is bounded by the visitor's time span rather than
    by its number of hits.  The anchors per chunk are joined back to the hits
    on (visitor, chunk), and each hit takes the latest anchor at or before
    it, computed in the JVM.
    """
    timeout = parse_timeout(timeout_ms)
    _require(hits, [key], time_ms)
    t = F.col(time_ms)
    chunk = ((t - F.pmod(t, F.lit(CHUNK_MS))) / F.lit(CHUNK_MS)).cast("long")
    chunks = hits.groupBy(key, chunk.alias("_chunk")).agg(
        F.min(t).alias("_first"),
        F.max(t).alias("_last"),
        F.collect_set(F.pmod(t, F.lit(CHUNK_MS)).cast("int")).alias("_offsets"),
    )
    ordered = chunks.repartition(key).sortWithinPartitions(key, "_chunk")
    key_field = ordered.schema[key]
    out_schema = StructType(
        [
            StructField(key, key_field.dataType, key_field.nullable),
            StructField("_chunk", LongType(), False),
            StructField("_carry", LongType(), True),
            StructField("_anchors", ArrayType(LongType(), False), False),
        ]
    )
    key_type = pa.string() if isinstance(key_field.dataType, StringType) else pa.int64()
    anchors = ordered.mapInArrow(_anchor_walk(timeout, key, key_type), out_schema)

    labelled = hits.withColumn("_chunk", chunk).join(anchors, [key, "_chunk"])
    latest = F.array_max(F.filter("_anchors", lambda a: a <= t))
    labelled = labelled.withColumn(start_col, F.coalesce(latest, F.col("_carry")))
    if id_col:
        labelled = labelled.withColumn(id_col, session_id(F.col(start_col), F.col(key)))
    return labelled.drop("_chunk", "_carry", "_anchors")
