"""Session queries over ``access_lines``: labelled hits and the session reports.

All use the inactivity-gap rule with a 15-minute timeout unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import metrics as M
from sessionlens.operators.sessions import session_spans, sessionize_anchored, spans_by_timeout
from sessionlens.plans.base import (
    HITS_SQL,
    LABELLED_HITS_SQL,
    SESSION_DURATIONS_SQL,
    TIMEOUT_MS,
    gap_sessions_sql,
    hits,
    instant_sql,
    labelled,
    spans,
    utc_day_sql,
)

LABELLED_COLUMNS = [
    "line_id", "ts_iso", "balancer", "client_ip", "client_port", "backend_ip", "backend_port",
    "request_secs", "backend_secs", "response_secs", "balancer_status", "backend_status",
    "received_bytes", "sent_bytes", "method", "url", "protocol", "ts", "ts_ms", "session_id",
]


def sessionize_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every hit with its session id (15-minute inactivity gap)."""
    return labelled(spark, sf_dir).select(*LABELLED_COLUMNS)


def session_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled hits narrowed to client_ip, url, ts_iso, ts_ms, session_id."""
    return labelled(spark, sf_dir).select("client_ip", "url", "ts_iso", "ts_ms", "session_id")


def distinct_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, session_id: each visitor's sessions once."""
    return M.distinct_sessions(spans(spark, sf_dir))


def session_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, start_ms, session_id: how each session is named."""
    per = spans(spark, sf_dir).select("client_ip", "session_start_ms").distinct()
    return per.select("client_ip", F.col("session_start_ms").alias("start_ms"), M._sid())


def session_durations(spark: SparkSession, sf_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """One row per session: first and last hit time and its length in ms."""
    return M.session_durations(spans(spark, sf_dir, timeout_ms))


def sessions_per_visitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, sessions: the number of sessions of each visitor."""
    return M.sessions_per_visitor(session_durations(spark, sf_dir))


def returning_visitors(spark: SparkSession, sf_dir: str, n: int = 1) -> DataFrame:
    """Visitors with more than n sessions (default: two or more)."""
    return M.returning_visitors(sessions_per_visitor(spark, sf_dir), n)


def avg_session_per_visitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, avg_ms: average session length per visitor, remainder dropped."""
    return M.avg_session_per_visitor(session_durations(spark, sf_dir))


def longest_session_per_visitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, longest_ms: each visitor's longest session."""
    return M.longest_session_per_visitor(session_durations(spark, sf_dir))


def url_hits_per_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, session_id, url, hits: hits per exact URL text within each session."""
    return M.url_hits_per_session(labelled(spark, sf_dir))


def unique_urls_per_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, session_id, unique_urls: distinct URLs visited per session."""
    return M.unique_urls_per_session(labelled(spark, sf_dir))


def avg_session_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sessions, avg_ms: one average over all sessions of all visitors."""
    return M.avg_session_overall(session_durations(spark, sf_dir))


def most_engaged_visitors(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """rank, client_ip, longest_ms: the k visitors with the longest sessions."""
    return M.most_engaged_visitors(longest_session_per_visitor(spark, sf_dir), k)


def most_engaged_by_average(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """rank, client_ip, avg_ms, sessions: top visitors with two or more sessions by average length."""
    return M.most_engaged_by_average(session_durations(spark, sf_dir), k)


def session_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per session: span, hits, distinct URLs, entry and exit URL."""
    return M.session_summary(labelled(spark, sf_dir))


def visitor_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One engagement row per visitor: hits, sessions, total/avg/longest time, URLs, first/last seen."""
    return M.visitor_profile(labelled(spark, sf_dir), hits(spark, sf_dir))


def session_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, session_id, urls: each session's click path in visit order."""
    return M.session_paths(labelled(spark, sf_dir))


def entry_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """url, sessions, visitors: how often sessions start on each URL."""
    return M.entry_pages(session_summary(spark, sf_dir))


def exit_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """url, sessions, bounces: how often sessions end on each URL."""
    return M.exit_pages(session_summary(spark, sf_dir))


def bounce_rate_per_visitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, sessions, single_hit, bounce_rate: share of one-hit sessions per visitor."""
    counted = session_spans(hits(spark, sf_dir), TIMEOUT_MS, sums={"hits": F.lit(1)})
    return M.bounce_rate_per_visitor(counted.groupBy(M.KEY, M.START).agg(F.sum("hits").alias("hits")))


def error_sessions_per_visitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per visitor: sessions, and how many of them met a 5xx answer from the balancer."""
    return M.error_sessions_per_visitor(labelled(spark, sf_dir))


def sessions_per_balancer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """day, balancer, sessions, visitors, avg_ms: sessions by start day and entry balancer."""
    return M.sessions_per_balancer(labelled(spark, sf_dir))


def session_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """bucket_start_ms, sessions, share: sessions by length bucket."""
    return M.session_length_histogram(session_durations(spark, sf_dir))


def sessions_started_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """hour, sessions, visitors: session starts per UTC hour."""
    return M.sessions_started_per_hour(session_durations(spark, sf_dir))


def sessions_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """day, sessions, visitors, avg_ms: sessions by the UTC day they start on."""
    return M.sessions_per_day(session_durations(spark, sf_dir))


# Timeouts, in ms, compared by session_count_by_timeout: 5 min, 15 min, 30 min, 1 h, 6 h.
SWEEP_TIMEOUTS_MS = [300_000, 900_000, 1_800_000, 3_600_000, 21_600_000]


def session_count_by_timeout(spark: SparkSession, sf_dir: str, timeouts: list[int] = SWEEP_TIMEOUTS_MS) -> DataFrame:
    """Per timeout: sessions, visitors with several, average and longest duration.

    The hits are summarised once; only that summary is copied per timeout.
    """
    per_session = spans_by_timeout(hits(spark, sf_dir), timeouts).groupBy("timeout_ms", "client_ip", "session_start_ms").agg(
        (F.max("ts_ms") - F.col("session_start_ms")).alias("duration_ms")
    )
    per_visitor = per_session.groupBy("timeout_ms", "client_ip").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("total"), F.max("duration_ms").alias("longest")
    )
    return per_visitor.groupBy("timeout_ms").agg(
        F.sum("n").alias("sessions"),
        F.count_if(F.col("n") >= 2).alias("with_several"),
        M.int_div("sum(total)", "sum(n)").alias("avg_ms"),
        F.max("longest").alias("longest_ms"),
    )


def sessionize_anchored_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """line_id, client_ip, ts_ms, session_id under the anchored rule (15 minutes)."""
    narrow = hits(spark, sf_dir).select("line_id", "client_ip", "ts_ms")
    return sessionize_anchored(narrow, TIMEOUT_MS).select("line_id", "client_ip", "ts_ms", "session_id")


def anchored_session_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per anchored session: start_ms, end_ms, duration_ms (at most the timeout), hits."""
    narrow = hits(spark, sf_dir).select("client_ip", "ts_ms")
    anchored = sessionize_anchored(narrow, TIMEOUT_MS, id_col=None)
    per = anchored.groupBy("client_ip", "session_start_ms").agg(
        F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("hits")
    )
    return per.select(
        "client_ip",
        M._sid(),
        F.col("session_start_ms").alias("start_ms"),
        "end_ms",
        (F.col("end_ms") - F.col("session_start_ms")).alias("duration_ms"),
        "hits",
    )


def gap_vs_anchored_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per visitor: session counts and longest session under both rules.

    Each rule is summarised per visitor; both summaries end grouped by the
    visitor, so joining them needs no further shuffle.
    """
    narrow = hits(spark, sf_dir).select("client_ip", "ts_ms")

    def per_visitor(labelled_hits: DataFrame, count_name: str, longest_name: str) -> DataFrame:
        per_session = labelled_hits.groupBy("client_ip", "session_start_ms").agg(
            (F.max("ts_ms") - F.col("session_start_ms")).alias("d")
        )
        return per_session.groupBy("client_ip").agg(
            F.count(F.lit(1)).alias(count_name), F.max("d").alias(longest_name)
        )

    gap = per_visitor(session_spans(narrow, TIMEOUT_MS), "gap_sessions", "longest_gap_ms")
    anchored = per_visitor(sessionize_anchored(narrow, TIMEOUT_MS, id_col=None), "anchored_sessions", "longest_anchored_ms")
    return gap.join(anchored, "client_ip").select(
        "client_ip", "gap_sessions", "anchored_sessions", "longest_gap_ms", "longest_anchored_ms"
    )


# --- reference SQL (DuckDB) -------------------------------------------------

SESSION_IDS_SQL = f"SELECT DISTINCT client_ip, start_ms, session_id FROM ({LABELLED_HITS_SQL}) s"
SESSIONIZE_LOG_SQL = f"SELECT {', '.join(LABELLED_COLUMNS)} FROM ({LABELLED_HITS_SQL}) s"
SESSION_HITS_SQL = f"SELECT client_ip, url, ts_iso, ts_ms, session_id FROM ({LABELLED_HITS_SQL}) s"
DISTINCT_SESSIONS_SQL = f"SELECT DISTINCT client_ip, session_id FROM ({LABELLED_HITS_SQL}) s"
SESSIONS_PER_VISITOR_SQL = f"""
SELECT client_ip, count(*) AS sessions FROM ({SESSION_DURATIONS_SQL}) d GROUP BY client_ip"""
RETURNING_VISITORS_SQL = f"SELECT * FROM ({SESSIONS_PER_VISITOR_SQL}) v WHERE sessions > 1"
AVG_SESSION_PER_VISITOR_SQL = f"""
SELECT client_ip, CAST(sum(duration_ms) // count(*) AS BIGINT) AS avg_ms
FROM ({SESSION_DURATIONS_SQL}) d GROUP BY client_ip"""
LONGEST_SESSION_PER_VISITOR_SQL = f"""
SELECT client_ip, max(duration_ms) AS longest_ms FROM ({SESSION_DURATIONS_SQL}) d GROUP BY client_ip"""
URL_HITS_PER_SESSION_SQL = f"""
SELECT client_ip, session_id, url, count(*) AS hits FROM ({LABELLED_HITS_SQL}) s
GROUP BY client_ip, session_id, url"""
UNIQUE_URLS_PER_SESSION_SQL = f"""
SELECT client_ip, session_id, count(DISTINCT url) AS unique_urls FROM ({LABELLED_HITS_SQL}) s
GROUP BY client_ip, session_id"""
AVG_SESSION_OVERALL_SQL = f"""
SELECT count(*) AS sessions, CAST(sum(duration_ms) // nullif(count(*), 0) AS BIGINT) AS avg_ms
FROM ({SESSION_DURATIONS_SQL}) d"""
MOST_ENGAGED_VISITORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY longest_ms DESC, client_ip) AS INTEGER) AS rank, client_ip, longest_ms
FROM ({LONGEST_SESSION_PER_VISITOR_SQL}) l ORDER BY rank LIMIT 10"""
MOST_ENGAGED_BY_AVERAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY a.avg_ms DESC, a.client_ip) AS INTEGER) AS rank, a.client_ip, a.avg_ms, v.sessions
FROM ({AVG_SESSION_PER_VISITOR_SQL}) a JOIN ({SESSIONS_PER_VISITOR_SQL}) v USING (client_ip)
WHERE v.sessions >= 2 ORDER BY rank LIMIT 10"""
SESSION_SUMMARY_SQL = f"""
SELECT client_ip, session_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, max(ts_ms) - min(ts_ms) AS duration_ms,
       count(*) AS hits, count(DISTINCT url) AS unique_urls,
       arg_min(url, (epoch_us(ts), line_id)) AS entry_url, arg_max(url, (epoch_us(ts), line_id)) AS exit_url
FROM ({LABELLED_HITS_SQL}) s GROUP BY client_ip, session_id"""
VISITOR_PROFILE_SQL = f"""
WITH d AS (SELECT client_ip, session_id, count(*) AS hits, max(ts_ms) - min(ts_ms) AS dur, min(ts_ms) AS f, max(ts_ms) AS l
           FROM ({LABELLED_HITS_SQL}) s GROUP BY client_ip, session_id),
     u AS (SELECT client_ip, count(DISTINCT url) AS unique_urls FROM ({HITS_SQL}) h GROUP BY client_ip)
SELECT client_ip, CAST(sum(hits) AS BIGINT) AS hits, count(*) AS sessions, CAST(sum(dur) AS BIGINT) AS total_ms,
       CAST(sum(dur) // count(*) AS BIGINT) AS avg_ms, max(dur) AS longest_ms, any_value(u.unique_urls) AS unique_urls,
       min(f) AS first_ms, max(l) AS last_ms
FROM d JOIN u USING (client_ip) GROUP BY client_ip"""
SESSION_PATHS_SQL = f"""
SELECT client_ip, session_id, list(url ORDER BY ts, line_id) AS urls FROM ({LABELLED_HITS_SQL}) s
GROUP BY client_ip, session_id"""
ENTRY_PAGES_SQL = f"""
SELECT entry_url AS url, count(*) AS sessions, count(DISTINCT client_ip) AS visitors
FROM ({SESSION_SUMMARY_SQL}) x GROUP BY entry_url"""
EXIT_PAGES_SQL = f"""
SELECT exit_url AS url, count(*) AS sessions, count(*) FILTER (WHERE hits = 1) AS bounces
FROM ({SESSION_SUMMARY_SQL}) x GROUP BY exit_url"""
BOUNCE_RATE_PER_VISITOR_SQL = f"""
SELECT client_ip, count(*) AS sessions, count(*) FILTER (WHERE hits = 1) AS single_hit,
       (count(*) FILTER (WHERE hits = 1)) / count(*) AS bounce_rate
FROM ({SESSION_SUMMARY_SQL}) x GROUP BY client_ip"""
SESSIONS_PER_BALANCER_SQL = f"""
SELECT {utc_day_sql("start_ms")} AS day, balancer, count(*) AS sessions, count(DISTINCT client_ip) AS visitors,
       CAST(sum(end_ms - start_ms) // count(*) AS BIGINT) AS avg_ms
FROM (SELECT client_ip, session_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
             arg_min(balancer, (epoch_us(ts), line_id)) AS balancer
      FROM ({LABELLED_HITS_SQL}) s GROUP BY client_ip, session_id) x
GROUP BY 1, 2"""
ERROR_SESSIONS_PER_VISITOR_SQL = f"""
SELECT client_ip, count(*) AS sessions, CAST(sum(failed) AS BIGINT) AS error_sessions FROM (
  SELECT client_ip, session_id, max(CASE WHEN starts_with(balancer_status, '5') THEN 1 ELSE 0 END) AS failed
  FROM ({LABELLED_HITS_SQL}) s GROUP BY client_ip, session_id) x
GROUP BY client_ip"""
SESSION_LENGTH_HISTOGRAM_SQL = f"""
SELECT bucket_start_ms, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT CAST(CASE WHEN duration_ms >= 3600000 THEN 3600000 WHEN duration_ms >= 600000 THEN 600000
              WHEN duration_ms >= 60000 THEN 60000 WHEN duration_ms >= 10000 THEN 10000
              WHEN duration_ms >= 1000 THEN 1000 WHEN duration_ms >= 1 THEN 1 ELSE 0 END AS BIGINT) AS bucket_start_ms
  FROM ({SESSION_DURATIONS_SQL}) d) b GROUP BY bucket_start_ms"""
SESSIONS_STARTED_PER_HOUR_SQL = f"""
SELECT {instant_sql("(start_ms // 3600000) * 3600000000")} AS hour, count(*) AS sessions,
       count(DISTINCT client_ip) AS visitors
FROM ({SESSION_DURATIONS_SQL}) d GROUP BY 1"""
SESSIONS_PER_DAY_SQL = f"""
SELECT {utc_day_sql("start_ms")} AS day, count(*) AS sessions,
       count(DISTINCT client_ip) AS visitors, CAST(sum(duration_ms) // count(*) AS BIGINT) AS avg_ms
FROM ({SESSION_DURATIONS_SQL}) d GROUP BY 1"""
SESSION_COUNT_BY_TIMEOUT_SQL = " UNION ALL ".join(
    f"""(SELECT CAST({t} AS BIGINT) AS timeout_ms, count(*) AS sessions,
        (SELECT count(*) FROM (SELECT client_ip FROM (SELECT DISTINCT client_ip, start_ms FROM ({gap_sessions_sql(t)}) q1)
                               GROUP BY client_ip HAVING count(*) >= 2) q2) AS with_several,
        CAST(sum(d) // count(*) AS BIGINT) AS avg_ms, max(d) AS longest_ms
     FROM (SELECT client_ip, start_ms, max(ts_ms) - start_ms AS d FROM ({gap_sessions_sql(t)}) s GROUP BY client_ip, start_ms) x)"""
    for t in SWEEP_TIMEOUTS_MS
)

# Anchored sessions restated as a recursion over each visitor's hits in order.
ANCHORED_HITS_SQL = f"""
WITH RECURSIVE h AS (
  SELECT line_id, client_ip, ts_ms, row_number() OVER (PARTITION BY client_ip ORDER BY ts_ms, line_id) AS rn
  FROM ({HITS_SQL}) x),
r AS (
  SELECT client_ip, rn, ts_ms AS anchor FROM h WHERE rn = 1
  UNION ALL
  SELECT h.client_ip, h.rn, CASE WHEN h.ts_ms - r.anchor > {TIMEOUT_MS} THEN h.ts_ms ELSE r.anchor END
  FROM r JOIN h ON h.client_ip = r.client_ip AND h.rn = r.rn + 1)
SELECT h.line_id, h.client_ip, h.ts_ms, r.anchor, CAST(r.anchor AS VARCHAR) || '.' || md5(h.client_ip) AS session_id
FROM h JOIN r USING (client_ip, rn)"""
SESSIONIZE_ANCHORED_SQL = f"SELECT line_id, client_ip, ts_ms, session_id FROM ({ANCHORED_HITS_SQL}) a"
ANCHORED_SESSION_DURATIONS_SQL = f"""
SELECT client_ip, session_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, max(ts_ms) - min(ts_ms) AS duration_ms,
       count(*) AS hits
FROM ({ANCHORED_HITS_SQL}) a GROUP BY client_ip, session_id"""
GAP_VS_ANCHORED_SESSIONS_SQL = f"""
WITH g AS (SELECT client_ip, count(*) AS gap_sessions, max(duration_ms) AS longest_gap_ms
           FROM ({SESSION_DURATIONS_SQL}) d GROUP BY client_ip),
     a AS (SELECT client_ip, count(*) AS anchored_sessions, max(duration_ms) AS longest_anchored_ms
           FROM ({ANCHORED_SESSION_DURATIONS_SQL}) d GROUP BY client_ip)
SELECT client_ip, gap_sessions, anchored_sessions, longest_gap_ms, longest_anchored_ms FROM g JOIN a USING (client_ip)"""
