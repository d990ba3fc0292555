"""Typed request records from a log shipper: cleaning and sessions.

Shipper delivery is at least once, so a record may arrive several times with
the same ``record_id``; it counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.metrics import _sid

RECORD_COLUMNS = [
    "record_id", "request_time", "ts_ms", "client_ip", "backend_ip", "backend_secs",
    "balancer_status", "method", "url", "sent_bytes",
]


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"\A\s+|\s+\z", "")


def tidy_records(records: DataFrame) -> DataFrame:
    """One row per record_id with trimmed, upper-case method, trimmed url and ts_ms."""
    return (
        records.dropDuplicates(["record_id"])
        .withColumn("method", F.upper(_strip(F.col("method"))))
        .withColumn("url", _strip(F.col("url")))
        .withColumn("ts_ms", F.unix_millis("request_time"))
    )


def usable(records: DataFrame) -> Column:
    """True for records that carry both a request time and a client address."""
    return F.col("request_time").isNotNull() & F.col("client_ip").isNotNull()


def clean_request_records(records: DataFrame) -> DataFrame:
    """Usable records: deduplicated, tidy, with request_time and client_ip present."""
    return tidy_records(records).filter(usable(records)).select(*RECORD_COLUMNS)


def record_session_durations(labelled: DataFrame) -> DataFrame:
    """client_ip, session_id, start_ms, end_ms, duration_ms, records per record session."""
    per = labelled.groupBy("client_ip", "session_start_ms").agg(
        F.max("ts_ms").alias("end_ms"), F.count_distinct("record_id").alias("records")
    )
    return per.select(
        "client_ip",
        _sid(),
        F.col("session_start_ms").alias("start_ms"),
        "end_ms",
        (F.col("end_ms") - F.col("session_start_ms")).alias("duration_ms"),
        "records",
    )
