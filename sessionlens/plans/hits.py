"""Hit-level queries over ``access_lines``: parsing, quarantine, audits, traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.logformat import FIELD_NAMES, epoch_ms, iso_instant, typed
from sessionlens.operators import approx as A
from sessionlens.operators import deliveries as D
from sessionlens.operators import hits as H
from sessionlens.operators import metrics as M
from sessionlens.operators import traffic as T
from sessionlens.operators.ingest import parse_lines, quarantine_lines
from sessionlens.plans.base import (
    CLASSIFIED_LINES_SQL,
    HITS_SQL,
    PARSED_LINES_SQL,
    hits,
    instant_sql,
    labelled,
    utc_day_sql,
)
from sessionlens.sources.tables import access_lines, read_table

HIT_COLUMNS = ["line_id", *FIELD_NAMES, "ts", "ts_ms"]


def parse_access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """line_id and the sixteen text fields of every line (nulls where it does not match)."""
    return parse_lines(access_lines(spark, sf_dir, ["line_id", "line"]))


def typed_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line's sixteen fields cast to their types (null where a number does not parse)."""
    parsed = parse_lines(access_lines(spark, sf_dir, ["line_id", "line"]))
    return parsed.select("line_id", *[typed(name, F.col(name)).alias(name) for name in FIELD_NAMES])


def event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """line_id, ts_iso, ts, ts_ms for every matching line (ts null when the time is not a real instant)."""
    parsed = parse_lines(access_lines(spark, sf_dir, ["line_id", "line"])).filter(F.col("ts_iso").isNotNull())
    ts = iso_instant(F.col("ts_iso"))
    return parsed.select("line_id", "ts_iso", ts.alias("ts"), epoch_ms(ts).alias("ts_ms"))


def ingest_access_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, timed hits: every line that parses and names a real UTC instant."""
    return hits(spark, sf_dir).select(*HIT_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """line_id, file_name, line, reason for every line that is not a hit."""
    return quarantine_lines(access_lines(spark, sf_dir, ["line_id", "file_name", "line"]))


def dedupe_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct hits over the sixteen logged fields, with copies and first_line_id."""
    return H.dedupe_hits(hits(spark, sf_dir), FIELD_NAMES)


def limit_hits(spark: SparkSession, sf_dir: str, n: int = 1000) -> DataFrame:
    """A preview of n hits: line_id, client_ip, ts_ms, url."""
    return H.limit_hits(hits(spark, sf_dir).select("line_id", "client_ip", "ts_ms", "url"), n)


def requests_per_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, requests: valid hits per client address, copies included."""
    return H.requests_per_key(hits(spark, sf_dir), "client_ip")


def requests_per_backend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """backend_ip, requests: valid hits per backend address, to see how load spreads."""
    return H.requests_per_key(hits(spark, sf_dir), "backend_ip")


def active_visitor_hits(spark: SparkSession, sf_dir: str, n: int = 2) -> DataFrame:
    """The hits (line_id, client_ip, ts_ms, url) of visitors with more than n hits."""
    narrow = hits(spark, sf_dir).select("line_id", "client_ip", "ts_ms", "url")
    return H.active_visitor_hits(narrow, n)


def visitor_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, hits: each visitor's whole history as one array in time order."""
    return H.visitor_histories(hits(spark, sf_dir).select("client_ip", "ts", "line_id", "ts_ms", "url"))


def ordered_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """line_id, client_ip, ts, hit_no: each visitor's hits numbered in (ts, line_id) order."""
    narrow = hits(spark, sf_dir).select("line_id", "client_ip", "ts")
    return H.number_hits(narrow).select("line_id", "client_ip", "ts", "hit_no")


def first_hits_per_visitor(spark: SparkSession, sf_dir: str, n: int = 2) -> DataFrame:
    """At most n earliest hits per visitor, with their hit numbers."""
    narrow = hits(spark, sf_dir).select("line_id", "client_ip", "ts", "url")
    return H.first_hits_per_visitor(narrow, n).select("line_id", "client_ip", "ts", "url", "hit_no")


def out_of_order_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hits logged after a later hit of the same visitor (arrival order is line_id)."""
    return H.out_of_order_hits(hits(spark, sf_dir))


def session_gap_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long visitors pause between consecutive hits, in length buckets."""
    return H.gap_distribution(hits(spark, sf_dir))


def late_arrivals_report(spark: SparkSession, sf_dir: str, lateness_ms: int = 3_600_000) -> DataFrame:
    """Hits that arrive more than the lateness behind the newest hit already seen."""
    return H.late_arrivals(hits(spark, sf_dir), lateness_ms)


def hourly_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """hour, balancer, hits, visitors, sent_bytes, errors: load per UTC hour and balancer."""
    return T.hourly_traffic(hits(spark, sf_dir))


def unique_visitors_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """day, visitors, hits: exact distinct visitors per UTC day."""
    return T.unique_visitors_per_day(hits(spark, sf_dir))


def top_urls(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """rank, url, hits, visitors: the k most requested URLs."""
    return T.top_urls(hits(spark, sf_dir), k)


def backend_latency_per_backend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load, timed requests, mean and worst response time and errors per backend host."""
    return T.backend_latency(hits(spark, sf_dir))


def duplicate_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line texts seen more than once, with how often, where first seen and in how many files."""
    return D.duplicate_lines(access_lines(spark, sf_dir, ["line_id", "file_name", "line"]))


def reconcile_log_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each delivery checked against the manifest: expected and found lines, status, copy number."""
    manifest = read_table(spark, sf_dir, "log_files", ["file_name", "delivered_at", "line_count"])
    return D.reconcile_deliveries(manifest, access_lines(spark, sf_dir, ["file_name", "delivered_at"]))


def approx_unique_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """day, visitors_est: sketch-based distinct visitors per UTC day and overall."""
    return A.approx_unique_visitors(hits(spark, sf_dir))


def approx_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sessions, p50_ms, p90_ms, p99_ms: approximate session-length percentiles."""
    return A.approx_duration_quantiles(M.session_durations(labelled(spark, sf_dir)))


def approx_top_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """url, hits_est: the URLs that take at least 1% of all hits."""
    return A.approx_top_urls(hits(spark, sf_dir))


def approx_backend_latency_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """backend_ip, timed, p50_secs, p95_secs: approximate backend response-time percentiles."""
    return A.approx_backend_latency_quantiles(hits(spark, sf_dir))


def approx_unique_urls_per_visitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, urls_est: sketch-based distinct URLs per visitor."""
    return A.approx_unique_urls_per_visitor(hits(spark, sf_dir))


# --- reference SQL (DuckDB) -------------------------------------------------

PARSE_ACCESS_LOG_SQL = f"""
SELECT line_id, {', '.join(f'g.{c}' for c in FIELD_NAMES)} FROM ({PARSED_LINES_SQL}) p"""
INGEST_ACCESS_LOGS_SQL = HITS_SQL
TYPED_HITS_SQL = f"""
SELECT line_id, ts_iso, balancer, client_ip, client_port, backend_ip, backend_port, request_secs, backend_secs,
       response_secs, balancer_status, backend_status, received_bytes, sent_bytes, method, url, protocol
FROM ({CLASSIFIED_LINES_SQL}) c"""
EVENT_TIME_SQL = f"""
SELECT line_id, ts_iso, {instant_sql("ts_us")} AS ts, CAST(floor(ts_us / 1000) AS BIGINT) AS ts_ms
FROM ({CLASSIFIED_LINES_SQL}) c WHERE ts_iso IS NOT NULL"""
QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, file_name, line, CASE WHEN ts_iso IS NULL THEN 'format' ELSE 'time' END AS reason
FROM ({CLASSIFIED_LINES_SQL}) c WHERE ts_iso IS NULL OR ts_us IS NULL"""
DEDUPE_HITS_SQL = f"""
SELECT {', '.join(FIELD_NAMES)}, any_value(ts_ms) AS ts_ms, count(*) AS copies, min(line_id) AS first_line_id
FROM ({HITS_SQL}) h GROUP BY ALL"""
REQUESTS_PER_CLIENT_SQL = f"SELECT client_ip, count(*) AS requests FROM ({HITS_SQL}) h GROUP BY client_ip"
REQUESTS_PER_BACKEND_SQL = f"SELECT backend_ip, count(*) AS requests FROM ({HITS_SQL}) h GROUP BY backend_ip"
ACTIVE_VISITOR_HITS_SQL = f"""
SELECT line_id, client_ip, ts_ms, url FROM ({HITS_SQL}) h
WHERE client_ip IN (SELECT client_ip FROM ({HITS_SQL}) x GROUP BY client_ip HAVING count(*) > 2)"""
VISITOR_HISTORIES_SQL = f"""
SELECT client_ip, list({{'ts_ms': ts_ms, 'url': url, 'line_id': line_id}} ORDER BY ts, line_id) AS hits
FROM ({HITS_SQL}) h GROUP BY client_ip"""
ORDERED_HITS_SQL = f"""
SELECT line_id, client_ip, ts, row_number() OVER (PARTITION BY client_ip ORDER BY ts, line_id) AS hit_no
FROM ({HITS_SQL}) h"""
FIRST_HITS_PER_VISITOR_SQL = f"""
SELECT line_id, client_ip, ts, url, hit_no FROM (
  SELECT *, row_number() OVER (PARTITION BY client_ip ORDER BY ts, line_id) AS hit_no FROM ({HITS_SQL}) h) x
WHERE hit_no <= 2"""
OUT_OF_ORDER_HITS_SQL = f"""
SELECT line_id, client_ip, ts_ms, prev_line_id, prev_ts_ms FROM (
  SELECT line_id, client_ip, ts_ms,
         lag(line_id) OVER w AS prev_line_id, lag(ts_ms) OVER w AS prev_ts_ms
  FROM ({HITS_SQL}) h WINDOW w AS (PARTITION BY client_ip ORDER BY line_id)) x
WHERE ts_ms < prev_ts_ms"""
SESSION_GAP_DISTRIBUTION_SQL = f"""
SELECT bucket_start_ms, count(*) AS gaps, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT CAST(CASE WHEN gap >= 86400000 THEN 86400000 WHEN gap >= 21600000 THEN 21600000
              WHEN gap >= 3600000 THEN 3600000 WHEN gap >= 1800000 THEN 1800000 WHEN gap >= 900000 THEN 900000
              WHEN gap >= 300000 THEN 300000 WHEN gap >= 60000 THEN 60000 WHEN gap >= 10000 THEN 10000
              WHEN gap >= 1000 THEN 1000 ELSE 0 END AS BIGINT) AS bucket_start_ms
  FROM (SELECT ts_ms - lag(ts_ms) OVER (PARTITION BY client_ip ORDER BY ts_ms, line_id) AS gap FROM ({HITS_SQL}) h) g
  WHERE gap IS NOT NULL) b
GROUP BY bucket_start_ms"""
LATE_ARRIVALS_REPORT_SQL = f"""
SELECT line_id, client_ip, ts_ms, newest_ms, newest_ms - ts_ms AS behind_ms FROM (
  SELECT line_id, client_ip, ts_ms,
         max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ms
  FROM ({HITS_SQL}) h) x
WHERE ts_ms < newest_ms - 3600000"""
HOURLY_TRAFFIC_SQL = f"""
SELECT {instant_sql("(ts_ms // 3600000) * 3600000000")} AS hour, balancer, count(*) AS hits,
       count(DISTINCT client_ip) AS visitors, sum(sent_bytes) AS sent_bytes,
       count(*) FILTER (WHERE starts_with(balancer_status, '5')) AS errors
FROM ({HITS_SQL}) h GROUP BY 1, 2"""
UNIQUE_VISITORS_PER_DAY_SQL = f"""
SELECT {utc_day_sql("ts_ms")} AS day, count(DISTINCT client_ip) AS visitors, count(*) AS hits
FROM ({HITS_SQL}) h GROUP BY 1"""
TOP_URLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, url) AS INTEGER) AS rank, url, hits, visitors FROM (
  SELECT url, count(*) AS hits, count(DISTINCT client_ip) AS visitors FROM ({HITS_SQL}) h GROUP BY url) x
ORDER BY rank LIMIT 20"""
BACKEND_LATENCY_PER_BACKEND_SQL = f"""
SELECT backend_ip, count(*) AS requests, count(backend_secs) AS timed, avg(backend_secs) AS avg_secs,
       max(backend_secs) AS max_secs,
       count(*) FILTER (WHERE starts_with(backend_status, '5') OR backend_status = '-') AS errors
FROM ({HITS_SQL}) h GROUP BY backend_ip"""
DUPLICATE_LINE_REPORT_SQL = """
SELECT line, count(*) AS copies, min(line_id) AS first_line_id, count(DISTINCT file_name) AS files
FROM access_lines GROUP BY line HAVING count(*) >= 2"""
RECONCILE_LOG_DELIVERIES_SQL = """
WITH listed AS (SELECT file_name, delivered_at, max(line_count) AS expected_lines FROM log_files GROUP BY ALL),
     found AS (SELECT file_name, delivered_at, count(*) AS found_lines FROM access_lines GROUP BY ALL),
     both_ AS (SELECT coalesce(l.file_name, f.file_name) AS file_name, coalesce(l.delivered_at, f.delivered_at) AS delivered_at,
                      l.expected_lines, coalesce(f.found_lines, 0) AS found_lines
               FROM listed l FULL OUTER JOIN found f ON l.file_name = f.file_name AND l.delivered_at = f.delivered_at)
SELECT file_name, delivered_at, expected_lines, found_lines,
       CASE WHEN expected_lines IS NULL THEN 'unlisted' WHEN found_lines = 0 THEN 'missing'
            WHEN found_lines < expected_lines THEN 'short' WHEN found_lines > expected_lines THEN 'extra'
            ELSE 'complete' END AS status,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY delivered_at) AS INTEGER) AS copy_no
FROM both_"""
