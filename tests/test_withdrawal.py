"""Withdrawing short deliveries from the session store: splits, new starts, vanished sessions, copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.logformat import utc_day
from sessionlens.operators import metrics as M
from sessionlens.operators.ingest import ingest_lines
from sessionlens.operators.sessions import session_spans
from sessionlens.operators.store import SESSION_COLUMNS, STORE_SCHEMA
from sessionlens.plans.withdrawal import withdraw_short_deliveries

TIMEOUT = 900_000
MIDNIGHT = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)


def line(visitor, minute):
    """A log line made up for this test, so many minutes from midnight."""
    at = MIDNIGHT + dt.timedelta(minutes=minute)
    return (
        f"{at:%Y-%m-%dT%H:%M:%S}.000000Z front {visitor}:1234 10.0.0.1:80 0.1 0.1 0.1 200 200 0 10 "
        '"GET http://shop.example:80/ HTTP/1.1" "agent" - -'
    )


# file, visitor, minutes from midnight
HITS = [
    ("short", "10.1.0.1", 10), ("whole", "10.1.0.1", 0), ("whole", "10.1.0.1", 20),  # splits
    ("short", "10.1.0.2", -5), ("whole", "10.1.0.2", 5),  # starts later, on the next day
    ("short", "10.1.0.3", -60),  # vanishes, and with it all that its day holds
    ("short", "10.1.0.4", 100), ("whole", "10.1.0.4", 100),  # an equal line stays
    ("whole", "10.1.0.5", 7), ("whole", "10.1.0.1", 300),  # untouched
]


@pytest.fixture
def job(spark, tmp_path):
    landed = dt.datetime(2024, 3, 6)
    lines = spark.createDataFrame(
        [(f, landed, line(v, m)) for f, v, m in HITS] + [("short", landed, "no log line"), (None, None, line("10.1.0.5", 8))],
        "file_name string, delivered_at timestamp, line string",
    )
    manifest = spark.createDataFrame(
        [("short", landed, 6), ("short", landed, 6), ("whole", landed, 6)], "file_name string, delivered_at timestamp, line_count long"
    )
    store = str(tmp_path / "store")
    sessions(lines).withColumn("day", utc_day(F.col("start_ms"))).write.partitionBy("day").parquet(store)

    def run(number):
        found = withdraw_short_deliveries(
            spark, store, lines, manifest, str(tmp_path / "withdrawn"), str(tmp_path / f"run{number}"), TIMEOUT)
        return [r["file_name"] for r in found.collect()]

    return run, lines, store


def sessions(lines):
    return M.session_durations(session_spans(ingest_lines(lines, keep=[]), TIMEOUT)).select(*SESSION_COLUMNS)


def stored(spark, store):
    return sorted(map(tuple, spark.read.schema(STORE_SCHEMA).parquet(store).select(*SESSION_COLUMNS).collect()))


def files(spark, store):
    return {r[0] for r in spark.read.format("binaryFile").load(store).select("path").collect()}


def test_the_store_equals_sessions_of_the_other_lines(spark, job):
    run, lines, store = job
    before = stored(spark, store)
    assert run(1) == ["short"]
    want = sorted(map(tuple, sessions(lines.filter("file_name is distinct from 'short'")).collect()))
    assert stored(spark, store) == want != before
    assert sum(r[0] == "10.1.0.1" for r in want) == 3 and not any(r[0] == "10.1.0.3" for r in want)


def test_a_second_run_changes_nothing(spark, job):
    run, _, store = job
    run(1)
    written = files(spark, store)
    assert run(2) == []
    assert files(spark, store) == written
