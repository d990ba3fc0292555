"""Take the lines of incompletely uploaded log files back out of the session store.

A delivery is short when it holds fewer lines than its manifest says.  Reports
should not rest on half a file, so the hits of such deliveries are withdrawn: a
session that loses hits may shrink, split, start later under a new id, or
vanish.  Only sessions that span a withdrawn hit are worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.deliveries import reconcile_deliveries
from sessionlens.operators.ingest import ingest_lines
from sessionlens.operators.store import SESSION_COLUMNS, STORE_SCHEMA, merge_sessions, replace_sessions

DELIVERY = ["file_name", "delivered_at"]
RECORD_SCHEMA = "file_name string, delivered_at timestamp"
HOUR_MS = 3_600_000


def _within(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Hits joined to the session of their visitor that spans them.

    Both meet by visitor and hour: sessions of a visitor lie apart by more than
    the timeout, so a busy one has only a few in an hour, and its hits are
    spread over the hours.
    """
    hours = F.sequence(F.floor(F.col("start_ms") / HOUR_MS), F.floor(F.col("end_ms") / HOUR_MS))
    spanned = sessions.withColumn("_hour", F.explode(hours))
    placed = hits.select("client_ip", "ts_ms", F.floor(F.col("ts_ms") / HOUR_MS).alias("_hour"))
    return placed.join(spanned, ["client_ip", "_hour"]).filter(F.col("ts_ms").between(F.col("start_ms"), F.col("end_ms")))


def withdraw_short_deliveries(
    spark: SparkSession, store: str, lines: DataFrame, manifest: DataFrame, record: str, staging: str, timeout_ms: int
) -> DataFrame:
    """Correct the session store at ``store`` and return the deliveries withdrawn by this run.

    ``lines`` (file_name, delivered_at, line) are all lines the store was built
    from.  ``record`` is a Parquet folder that lists the deliveries withdrawn so
    far, and is made if it isn't there; those are not withdrawn again, so a
    second run changes nothing.  Equal lines of other deliveries stay.  A run
    that stopped before it recorded its deliveries can be repeated.
    ``staging`` is a new folder for each run.
    """
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(record)
    earlier = spark.read.schema(RECORD_SCHEMA).parquet(record)
    short = reconcile_deliveries(manifest, lines).filter(F.col("status") == "short").select(*DELIVERY)
    short.join(earlier, DELIVERY, "left_anti").write.parquet(f"{staging}/short")
    found = spark.read.schema(RECORD_SCHEMA).parquet(f"{staging}/short")
    if found.isEmpty():
        return found
    gone = ingest_lines(lines.join(found, DELIVERY, "left_semi"), keep=[]).select("client_ip", "ts_ms").distinct()
    stored = spark.read.schema(STORE_SCHEMA).parquet(store)
    _within(gone, stored).select(*SESSION_COLUMNS, "day").distinct().write.parquet(f"{staging}/old")
    old = spark.read.schema(STORE_SCHEMA).parquet(f"{staging}/old")
    left = lines.join(earlier.unionByName(found), DELIVERY, "left_anti")
    hits = _within(ingest_lines(left, keep=[]), old.select("client_ip", "start_ms", "end_ms"))
    replace_sessions(spark, store, old, merge_sessions(old.limit(0), hits, timeout_ms), staging)
    found.write.mode("append").parquet(record)
    return found
