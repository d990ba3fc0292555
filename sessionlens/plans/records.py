"""Queries over ``request_records``, the typed records of a log shipper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import metrics as M
from sessionlens.operators import records as R
from sessionlens.operators.sessions import sessionize_gap
from sessionlens.plans.base import TIMEOUT_MS, gap_sessions_sql
from sessionlens.sources.tables import read_table


def _records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "request_records")


def clean_request_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One tidy row per usable record_id (records without time or client are set aside)."""
    return R.clean_request_records(_records(spark, sf_dir))


def _labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = R.clean_request_records(_records(spark, sf_dir)).select("record_id", "client_ip", "ts_ms")
    return sessionize_gap(clean, TIMEOUT_MS)


def sessionize_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """record_id, client_ip, ts_ms, session_id for every usable shipper record."""
    return _labelled(spark, sf_dir).select("record_id", "client_ip", "ts_ms", "session_id")


def record_session_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per record session: start, end, length and distinct records."""
    return R.record_session_durations(_labelled(spark, sf_dir))


def record_most_engaged_visitors(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """rank, client_ip, longest_ms: top visitors by longest record session."""
    durations = R.record_session_durations(_labelled(spark, sf_dir))
    return M.most_engaged_visitors(M.longest_session_per_visitor(durations), k)


# --- reference SQL (DuckDB) -------------------------------------------------

CLEAN_REQUEST_RECORDS_SQL = r"""
SELECT record_id, request_time, CAST(floor(epoch_us(request_time) / 1000) AS BIGINT) AS ts_ms, client_ip,
       backend_ip, backend_secs, balancer_status,
       upper(regexp_replace(method, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS method,
       regexp_replace(url, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS url, sent_bytes
FROM (SELECT DISTINCT ON (record_id) * FROM request_records ORDER BY record_id) r
WHERE request_time IS NOT NULL AND client_ip IS NOT NULL"""
SESSIONIZE_RECORDS_SQL = f"""
SELECT record_id, client_ip, ts_ms, session_id FROM ({gap_sessions_sql(TIMEOUT_MS, CLEAN_REQUEST_RECORDS_SQL)}) s"""
RECORD_SESSION_DURATIONS_SQL = f"""
SELECT client_ip, session_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, max(ts_ms) - min(ts_ms) AS duration_ms,
       count(DISTINCT record_id) AS records
FROM ({gap_sessions_sql(TIMEOUT_MS, CLEAN_REQUEST_RECORDS_SQL)}) s GROUP BY client_ip, session_id"""
RECORD_MOST_ENGAGED_VISITORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY longest_ms DESC, client_ip) AS INTEGER) AS rank, client_ip, longest_ms FROM (
  SELECT client_ip, max(duration_ms) AS longest_ms FROM ({RECORD_SESSION_DURATIONS_SQL}) d GROUP BY client_ip) x
ORDER BY rank LIMIT 10"""
