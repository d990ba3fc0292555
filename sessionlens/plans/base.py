"""Shared inputs of the log queries: typed hits and gap-labelled hits.

The reference SQL fragments here (DuckDB dialect) restate the same rules
independently: the whole-line pattern, the time check, and the session rule
on truncated milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.functions.logformat import LINE_PATTERN
from sessionlens.operators.ingest import ingest_lines
from sessionlens.operators.sessions import session_spans, sessionize_gap
from sessionlens.sources.tables import access_lines

TIMEOUT_MS = 900_000


def hits(spark: SparkSession, sf_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Typed hits of ``access_lines``: every valid line, verbatim copies included."""
    keep = ["line_id"] if keep is None else keep
    lines = access_lines(spark, sf_dir, columns=sorted({*keep, "line"}))
    return ingest_lines(lines, keep=keep)


def labelled(spark: SparkSession, sf_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Hits with ``session_start_ms`` and ``session_id`` under the inactivity-gap rule."""
    return sessionize_gap(hits(spark, sf_dir), timeout_ms)


def spans(spark: SparkSession, sf_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """A few rows per session with its start and last hits, enough for durations and counts."""
    return session_spans(hits(spark, sf_dir), timeout_ms)


# --- reference SQL ---------------------------------------------------------

_SQL_PATTERN = "(?s)^" + LINE_PATTERN.replace("'", "''") + "$"
_GROUPS = [
    "ts_iso", "balancer", "client_ip", "client_port", "backend_ip", "backend_port",
    "request_secs", "backend_secs", "response_secs", "balancer_status", "backend_status",
    "received_bytes", "sent_bytes", "method", "url", "protocol",
]
_GROUP_LIST = "[" + ", ".join(f"'{g}'" for g in _GROUPS) + "]"

# Every line with its sixteen groups as text (null when the line does not match).
PARSED_LINES_SQL = f"""
SELECT line_id, file_name, line,
       CASE WHEN regexp_full_match(line, '{_SQL_PATTERN}')
            THEN regexp_extract(line, '{_SQL_PATTERN}', {_GROUP_LIST}) END AS g
FROM access_lines
"""

# Lines with typed fields, the instant in microseconds, and a reject reason.
CLASSIFIED_LINES_SQL = f"""
SELECT line_id, file_name, line,
       g.ts_iso, g.balancer, g.client_ip,
       TRY_CAST(g.client_port AS INTEGER) AS client_port,
       g.backend_ip, TRY_CAST(g.backend_port AS INTEGER) AS backend_port,
       TRY_CAST(g.request_secs AS DOUBLE) AS request_secs,
       TRY_CAST(g.backend_secs AS DOUBLE) AS backend_secs,
       TRY_CAST(g.response_secs AS DOUBLE) AS response_secs,
       g.balancer_status, g.backend_status,
       TRY_CAST(g.received_bytes AS BIGINT) AS received_bytes,
       TRY_CAST(g.sent_bytes AS BIGINT) AS sent_bytes,
       g.method, g.url, g.protocol,
       CASE WHEN regexp_full_match(g.ts_iso, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?Z')
            THEN epoch_us(try_strptime(substr(g.ts_iso, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                 + CAST(rpad(coalesce(regexp_extract(g.ts_iso, '[.]([0-9]+)', 1), ''), 6, '0') AS BIGINT)
       END AS ts_us
FROM ({PARSED_LINES_SQL}) p
"""

def instant_sql(micros: str) -> str:
    """A TIMESTAMPTZ from epoch microseconds, exact and independent of the DuckDB time zone."""
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({micros}))"


def utc_day_sql(ms: str) -> str:
    """The UTC calendar day of epoch milliseconds, independent of the DuckDB time zone."""
    return f"(DATE '1970-01-01' + CAST(({ms}) // 86400000 AS INTEGER))"


# Typed hits: ingest_access_logs.
HITS_SQL = f"""
SELECT line_id, ts_iso, balancer, client_ip, client_port, backend_ip, backend_port,
       request_secs, backend_secs, response_secs, balancer_status, backend_status,
       received_bytes, sent_bytes, method, url, protocol,
       {instant_sql("ts_us")} AS ts, CAST(floor(ts_us / 1000) AS BIGINT) AS ts_ms
FROM ({CLASSIFIED_LINES_SQL}) c
WHERE ts_iso IS NOT NULL AND ts_us IS NOT NULL
"""


def gap_sessions_sql(timeout_ms: int = TIMEOUT_MS, source: str = HITS_SQL) -> str:
    """Hits plus start_ms and session_id under the gap rule, for one timeout.

    The frame is a RANGE, so equal hits that open a session all belong to it.
    """
    return f"""
SELECT *, CAST(start_ms AS VARCHAR) || '.' || md5(client_ip) AS session_id
FROM (
  SELECT *, max(CASE WHEN prev_ms IS NULL OR ts_ms - prev_ms > {timeout_ms} THEN ts_ms END)
              OVER (PARTITION BY client_ip ORDER BY ts_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_ms
  FROM (SELECT *, lag(ts_ms) OVER (PARTITION BY client_ip ORDER BY ts_ms) AS prev_ms FROM ({source}) h) x
) y
"""


LABELLED_HITS_SQL = gap_sessions_sql()

# One row per session: session_durations.
SESSION_DURATIONS_SQL = f"""
SELECT client_ip, session_id, max(ts_ms) AS end_ms, min(ts_ms) AS start_ms,
       max(ts_ms) - min(ts_ms) AS duration_ms
FROM ({LABELLED_HITS_SQL}) s
GROUP BY client_ip, session_id
"""
