"""One session table from two feeds: raw log lines and a shipper's request records.

Each feed has its own rule for what is delivered again.  A log line counts
once per file name and line number, from its first delivery; a record counts
once per record id.  Rejected lines and unusable records are set aside as
tables of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.context import scratch_dir
from sessionlens.operators import metrics as M
from sessionlens.operators.sessions import session_spans
from sessionlens.plans.base import HITS_SQL, TIMEOUT_MS, gap_sessions_sql
from sessionlens.plans.ingest import StoredTables, clean_records_to_tables, store_lines
from sessionlens.plans.records import CLEAN_REQUEST_RECORDS_SQL
from sessionlens.sources.tables import access_lines, read_table


def first_deliveries(hits: DataFrame) -> DataFrame:
    """Hits without those whose file was delivered before: of equal (file_name, line_no), the smallest line_id stays.

    Only the lines that came more than once are joined back.
    """
    lines = hits.groupBy("file_name", "line_no").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    again = lines.filter("_n > 1").drop("_n")
    joined = hits.join(again, ["file_name", "line_no"], "left")
    return joined.filter(F.col("_first").isNull() | (F.col("line_id") == F.col("_first"))).drop("_first")


@dataclass(frozen=True)
class UnifiedRequests:
    """Where the requests of both feeds are stored, and what was set aside of each."""

    requests: str
    lines: StoredTables
    records: StoredTables


def unify_requests(spark: SparkSession, lines: DataFrame, records: DataFrame, out_dir: str) -> UnifiedRequests:
    """Write the requests of both feeds as one table under ``out_dir/requests``: feed, request_id, client_ip, ts_ms.

    ``feed`` is ``log`` or ``record``, and ``request_id`` the line's or the
    record's id.  ``lines`` needs line_id, file_name, line_no and line.
    """
    base = out_dir.rstrip("/")
    logged = store_lines(lines, f"{base}/lines", ["line_id", "file_name", "line_no"])
    shipped = clean_records_to_tables(spark, records, base)
    hits = first_deliveries(spark.read.parquet(logged.kept).select("line_id", "file_name", "line_no", "client_ip", "ts_ms"))
    requests = hits.select(F.lit("log").alias("feed"), F.col("line_id").alias("request_id"), "client_ip", "ts_ms").unionByName(
        spark.read.parquet(shipped.kept).select(F.lit("record").alias("feed"), F.col("record_id").alias("request_id"), "client_ip", "ts_ms")
    )
    requests.write.mode("overwrite").parquet(f"{base}/requests")
    return UnifiedRequests(f"{base}/requests", logged, shipped)


def sessions_of_requests(requests: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """client_ip, session_id, start_ms, end_ms, duration_ms, log_hits, record_hits: sessions over both feeds together."""
    feeds = {"log_hits": "log", "record_hits": "record"}
    spans = session_spans(requests, timeout_ms, sums={name: (F.col("feed") == feed).cast("long") for name, feed in feeds.items()})
    per = spans.groupBy(M.KEY, M.START).agg(F.max("ts_ms").alias("end_ms"), *[F.sum(name).alias(name) for name in feeds])
    return per.select(
        M.KEY, M._sid(), F.col(M.START).alias("start_ms"), "end_ms", (F.col("end_ms") - F.col(M.START)).alias("duration_ms"), *feeds
    )


def unified_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per session over the log's hits and the shipper's records of each visitor."""
    lines = access_lines(spark, sf_dir, ["line_id", "file_name", "line_no", "line"])
    stored = unify_requests(spark, lines, read_table(spark, sf_dir, "request_records"), scratch_dir(spark, "unified-requests"))
    return sessions_of_requests(spark.read.parquet(stored.requests))


# --- reference SQL (DuckDB) -------------------------------------------------

_REQUESTS_SQL = f"""
SELECT client_ip, ts_ms, 1 AS logged, 0 AS shipped
FROM ({HITS_SQL}) h JOIN (SELECT line_id, file_name, line_no FROM access_lines) l USING (line_id)
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY line_id) = 1
UNION ALL SELECT client_ip, ts_ms, 0, 1 FROM ({CLEAN_REQUEST_RECORDS_SQL}) r"""
UNIFIED_SESSIONS_SQL = f"""
SELECT client_ip, session_id, start_ms, max(ts_ms) AS end_ms, max(ts_ms) - start_ms AS duration_ms,
       sum(logged) AS log_hits, sum(shipped) AS record_hits
FROM ({gap_sessions_sql(TIMEOUT_MS, _REQUESTS_SQL)}) s GROUP BY client_ip, session_id, start_ms"""
