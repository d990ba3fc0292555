"""Jobs that pick up where an earlier run stopped.

``ingest_pending`` resumes an interrupted ingest: it takes the deliveries the
ledger has not committed, in delivered_at order, one day of deliveries per
step.  Each step writes 'started' entries, then the step's hits and
quarantined lines to a folder of its own, then 'committed' entries.  Readers
see committed steps only, so a crashed step that is redone leaves no copies.

``upsert_session_store`` keeps a session table current as deliveries arrive
day by day, merging late hits into the sessions they extend or join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionlens.context import scratch_dir
from sessionlens.functions.logformat import utc_day
from sessionlens.operators.ingest import ingest_lines
from sessionlens.operators.store import (
    LEDGER_SCHEMA,
    SESSION_COLUMNS,
    STORE_SCHEMA,
    create_store,
    ledger_entries,
    pending_deliveries,
    upsert_sessions,
)
from sessionlens.plans.base import SESSION_DURATIONS_SQL, TIMEOUT_MS
from sessionlens.plans.ingest import store_lines
from sessionlens.sources.tables import access_lines, read_table

TAKEN_COLUMNS = ["line_id", "file_name", "line_no", "delivered_at"]


def _day(col: str) -> F.Column:
    return utc_day(F.unix_millis(F.col(col)))


def _delivered_on(day: dt.date) -> F.Column:
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    return (F.col("delivered_at") >= F.lit(start)) & (F.col("delivered_at") < F.lit(start + dt.timedelta(days=1)))


def ingest_pending(
    spark: SparkSession, lines: DataFrame, ledger_path: str, out_dir: str, run_id: str
) -> DataFrame:
    """Take every pending delivery once and return its lines (line_id, file_name, line_no, delivered_at).

    ``ledger_path`` is a Parquet ledger that this job appends to.  Each step
    stores its lines under ``out_dir/lines`` in a folder of this run and day,
    so no run touches what another one stored; ``committed_lines`` reads the
    steps that were committed.  A run id is used again only to repeat a run
    that committed nothing.
    """
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    if not ledger.filter((F.col("run_id") == run_id) & (F.col("status") == "committed")).isEmpty():
        raise ValueError(f"run {run_id!r} has committed lines already; give the new run an id of its own")
    base = out_dir.rstrip("/")
    plan = f"{base}/_plans/{run_id}"
    pending = pending_deliveries(lines, ledger).withColumn("step", _day("delivered_at"))
    pending.write.mode("overwrite").parquet(plan)
    pending = spark.read.parquet(plan)
    steps = [r[0] for r in pending.select("step").distinct().orderBy("step").collect()]
    for step in steps:
        todo = pending.filter(F.col("step") == step).drop("step")
        next_id = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).agg(F.max("entry_id")).first()[0]
        next_id = 0 if next_id is None else next_id + 1
        ledger_entries(spark, todo, run_id, "started", next_id).write.mode("append").parquet(ledger_path)
        delivered = lines.filter(_delivered_on(step))
        taken = delivered.join(todo.select("file_name", "delivered_at"), ["file_name", "delivered_at"], "left_semi")
        folder = f"run={run_id}/step={step.isoformat()}"
        store_lines(taken, f"{base}/lines/{folder}")
        taken.select(*TAKEN_COLUMNS).write.mode("overwrite").parquet(f"{base}/taken/{folder}")
        ledger_entries(spark, todo, run_id, "committed", next_id + todo.count()).write.mode("append").parquet(
            ledger_path
        )
    if not steps:
        return spark.createDataFrame([], "line_id bigint, file_name string, line_no int, delivered_at timestamp")
    return spark.read.parquet(f"{base}/taken/run={run_id}").select(*TAKEN_COLUMNS)


def committed_lines(spark: SparkSession, ledger_path: str, out_dir: str) -> DataFrame:
    """All stored lines of committed steps; ``valid`` tells hits from quarantined lines.

    What a run stored before it stopped, without committing it, is left out.
    """
    path = f"{out_dir.rstrip('/')}/lines"
    found = spark.read.parquet(path).schema
    # Run ids are text, also those that look like numbers.
    schema = StructType([StructField(f.name, StringType()) if f.name == "run" else f for f in found])
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).filter(F.col("status") == "committed")
    done = ledger.select(F.col("run_id").alias("run"), _day("delivered_at").alias("step")).distinct()
    return spark.read.schema(schema).parquet(path).join(done, ["run", "step"], "left_semi").drop("run", "step")


def incremental_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume the interrupted run recorded in ``ingest_ledger``; return the lines taken."""
    run = scratch_dir(spark, "resumed-ingest")
    ledger_path = f"{run}/ledger"
    read_table(spark, sf_dir, "ingest_ledger").select(*[c.split()[0] for c in LEDGER_SCHEMA.split(", ")]).write.parquet(
        ledger_path
    )
    lines = access_lines(spark, sf_dir, ["line_id", "file_name", "line_no", "line", "delivered_at"])
    return ingest_pending(spark, lines, ledger_path, f"{run}/out", run_id=run.rsplit("/", 1)[-1])


def upsert_session_store(spark: SparkSession, sf_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """The session store after merging each UTC day of deliveries in turn."""
    run = scratch_dir(spark, "session-store")
    lines = access_lines(spark, sf_dir, ["line_id", "line", "delivered_at"])
    days = [r[0] for r in lines.select(_day("delivered_at").alias("d")).distinct().orderBy("d").collect()]
    create_store(spark, f"{run}/store")
    for i, day in enumerate(days):
        batch = ingest_lines(lines.filter(_delivered_on(day)), keep=["line_id"])
        upsert_sessions(spark, f"{run}/store", batch, f"{run}/staging/{i}", timeout_ms)
    return spark.read.schema(STORE_SCHEMA).parquet(f"{run}/store").select(*SESSION_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------

INCREMENTAL_LOG_INGEST_SQL = """
WITH d AS (SELECT file_name, delivered_at,
                  row_number() OVER (PARTITION BY file_name ORDER BY delivered_at) AS copy_no
           FROM (SELECT DISTINCT file_name, delivered_at FROM access_lines) x),
     done AS (SELECT DISTINCT file_name, delivered_at FROM ingest_ledger WHERE status = 'committed'),
     taken AS (SELECT file_name, delivered_at FROM d WHERE copy_no = 1
               AND NOT EXISTS (SELECT 1 FROM done WHERE done.file_name = d.file_name AND done.delivered_at = d.delivered_at))
SELECT a.line_id, a.file_name, a.line_no, a.delivered_at FROM access_lines a JOIN taken USING (file_name, delivered_at)"""
UPSERT_SESSION_STORE_SQL = SESSION_DURATIONS_SQL
