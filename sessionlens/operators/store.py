"""Keeping stored results current: the ingest ledger and the session store.

Ingest ledger
    A journal of deliveries (file_name, delivered_at) with 'started' and
    'committed' entries.  A delivery is taken once per file, from its
    earliest delivery, unless that delivery is already committed.

Session store
    A Parquet table of sessions (client_ip, session_id, end_ms, start_ms,
    duration_ms), partitioned by the UTC day a session starts.  New hits
    merge into it: the stored sessions they touch are replaced by the merged
    sessions, whose ids change when they start earlier.  Only the days that
    change are rewritten, and applying the same hits twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.logformat import utc_day
from sessionlens.functions.session_ids import session_id
from sessionlens.operators.sessions import sessionize_gap

LEDGER_SCHEMA = (
    "entry_id bigint, run_id string, file_name string, delivered_at timestamp, status string, "
    "lines_committed bigint, logged_at timestamp"
)
SESSION_COLUMNS = ["client_ip", "session_id", "end_ms", "start_ms", "duration_ms"]
STORE_SCHEMA = "client_ip string, session_id string, end_ms bigint, start_ms bigint, duration_ms bigint, day date"


def pending_deliveries(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """file_name, delivered_at of every delivery to take now.

    Each file is taken from its earliest delivery, and not at all when that
    delivery is already committed; later deliveries of a file are skipped.
    """
    deliveries = lines.groupBy("file_name", "delivered_at").agg(F.count(F.lit(1)).alias("lines"))
    first = deliveries.withColumn(
        "_copy", F.row_number().over(Window.partitionBy("file_name").orderBy("delivered_at"))
    ).filter(F.col("_copy") == 1)
    done = ledger.filter(F.col("status") == "committed").select("file_name", "delivered_at")
    return first.join(done, ["file_name", "delivered_at"], "left_anti").select("file_name", "delivered_at", "lines")


def ledger_entries(
    spark: SparkSession, deliveries: DataFrame, run_id: str, status: str, first_entry_id: int
) -> DataFrame:
    """Ledger rows for ``deliveries`` in delivered_at order, numbered from ``first_entry_id``."""
    order = Window.orderBy("delivered_at", "file_name")
    committed = F.col("lines") if status == "committed" else F.lit(None).cast("bigint")
    return deliveries.select(
        (F.lit(first_entry_id) + F.row_number().over(order) - 1).cast("long").alias("entry_id"),
        F.lit(run_id).alias("run_id"),
        "file_name",
        "delivered_at",
        F.lit(status).alias("status"),
        committed.cast("long").alias("lines_committed"),
        F.current_timestamp().alias("logged_at"),
    )


def merge_sessions(stored: DataFrame, new_hits: DataFrame, timeout_ms: int) -> DataFrame:
    """Sessions after adding ``new_hits`` (client_ip, ts_ms) to the ``stored`` sessions of the same visitors.

    Both sides become time intervals; intervals of one visitor join when the
    next starts at most ``timeout_ms`` after the latest end so far, which is
    the inactivity-gap rule applied to all of their hits.
    """
    fresh = sessionize_gap(new_hits.select("client_ip", "ts_ms"), timeout_ms, id_col=None)
    fresh_iv = fresh.groupBy("client_ip", "session_start_ms").agg(F.max("ts_ms").alias("end_ms")).select(
        "client_ip", F.col("session_start_ms").alias("start_ms"), "end_ms"
    )
    intervals = stored.select("client_ip", "start_ms", "end_ms").unionByName(fresh_iv)
    w = Window.partitionBy("client_ip").orderBy("start_ms", "end_ms")
    prev_end = F.max("end_ms").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = intervals.withColumn(
        "_open", F.when(prev_end.isNull() | (F.col("start_ms") - prev_end > timeout_ms), F.col("start_ms"))
    ).withColumn("_session", F.max("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = opened.groupBy("client_ip", "_session").agg(F.max("end_ms").alias("end_ms"))
    return merged.select(
        "client_ip",
        session_id(F.col("_session"), F.col("client_ip")).alias("session_id"),
        "end_ms",
        F.col("_session").alias("start_ms"),
        (F.col("end_ms") - F.col("_session")).alias("duration_ms"),
    )


def _start_day(col: str = "start_ms") -> F.Column:
    return utc_day(F.col(col))


def create_store(spark: SparkSession, store: str) -> None:
    """Create an empty session store at ``store`` (replacing whatever is there)."""
    spark.createDataFrame([], STORE_SCHEMA).write.mode("overwrite").partitionBy("day").parquet(store)


def upsert_sessions(spark: SparkSession, store: str, new_hits: DataFrame, staging: str, timeout_ms: int) -> None:
    """Merge ``new_hits`` (client_ip, ts_ms) into the session store at ``store``.

    The store (made by ``create_store``) is partitioned by the UTC day each
    session starts on.  Stored
    sessions within the timeout of a visitor's new hits are merged with them;
    only the days holding such sessions or the merged results are rewritten.
    """
    new_hits.select("client_ip", "ts_ms").write.mode("overwrite").parquet(f"{staging}/hits")
    hits = spark.read.parquet(f"{staging}/hits")
    reach = hits.groupBy("client_ip").agg(F.min("ts_ms").alias("_lo"), F.max("ts_ms").alias("_hi"))
    bounds = hits.agg(F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi")).first()
    if bounds["lo"] is None:
        return
    stored = spark.read.schema(STORE_SCHEMA).parquet(store)
    # A pushed-down range on end/start skips row groups of sessions far from the new hits.
    window = stored.filter(
        (F.col("end_ms") >= bounds["lo"] - timeout_ms) & (F.col("start_ms") <= bounds["hi"] + timeout_ms)
    )
    near = window.join(reach, "client_ip", "left_semi").join(reach, "client_ip").filter(
        (F.col("end_ms") >= F.col("_lo") - timeout_ms) & (F.col("start_ms") <= F.col("_hi") + timeout_ms)
    ).select(*SESSION_COLUMNS, "day")
    near.write.mode("overwrite").parquet(f"{staging}/near")
    near = spark.read.parquet(f"{staging}/near")
    replace_sessions(spark, store, near, merge_sessions(near, hits, timeout_ms), staging)


def replace_sessions(spark: SparkSession, store: str, old: DataFrame, new: DataFrame, staging: str) -> None:
    """Put the sessions ``new`` in place of the stored sessions ``old``; only their days are rewritten.

    The rewritten days are staged first and then swapped in with a dynamic
    partition overwrite, so the store is never read and overwritten by one job.
    """
    stored = spark.read.schema(STORE_SCHEMA).parquet(store)
    new = new.withColumn("day", _start_day())
    touched = old.select("day").union(new.select("day")).distinct()
    kept = stored.join(touched, "day", "left_semi").join(
        old.select("client_ip", "start_ms"), ["client_ip", "start_ms"], "left_anti"
    )
    kept.select(*SESSION_COLUMNS, "day").unionByName(new).write.mode("overwrite").partitionBy("day").parquet(
        f"{staging}/days"
    )
    (
        spark.read.schema(STORE_SCHEMA).parquet(f"{staging}/days")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(store)
    )
    # A day whose only sessions moved to another day or vanished gets no new
    # rows from the swap, so its old ones are replaced by an empty file.
    filled = spark.read.schema(STORE_SCHEMA).parquet(f"{staging}/days").select("day")
    nothing = spark.createDataFrame([], STORE_SCHEMA).drop("day")
    for row in old.select("day").distinct().join(filled, "day", "left_anti").collect():
        nothing.write.mode("overwrite").parquet(f"{store.rstrip('/')}/day={row['day'].isoformat()}")
