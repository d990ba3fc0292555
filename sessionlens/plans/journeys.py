"""Queries on visitors' ways and habits over ``access_lines``: transitions, funnel, open sessions, retention, beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.context import scratch_dir, stored
from sessionlens.functions.pages import PAGE_PATTERN, page_of
from sessionlens.functions.pseudonyms import pseudonym
from sessionlens.operators import journeys as J
from sessionlens.operators import metrics as M
from sessionlens.operators import sequences as S
from sessionlens.operators import traffic as T
from sessionlens.operators import visitors as V
from sessionlens.operators.sessions import session_spans, sessionize_gap
from sessionlens.plans.base import HITS_SQL, LABELLED_HITS_SQL, SESSION_DURATIONS_SQL, TIMEOUT_MS, hits, instant_sql, spans, utc_day_sql


def page_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every hit's visitor, time and page, written once: these reports go through the hits several times."""
    return stored(hits(spark, sf_dir).select("line_id", "client_ip", "ts", "ts_ms", page_of(F.col("url")).alias("page")), "page-hits")


def page_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """from_page, to_page, transitions, sessions: which page follows which within sessions."""
    return J.page_transitions(sessionize_gap(page_hits(spark, sf_dir), TIMEOUT_MS, id_col=None))


def checkout_funnel_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """day, sessions, viewed, reached_cart, reached_wallet: how far sessions come on their way to the wallet."""
    paged = page_hits(spark, sf_dir)
    reached = J.funnel_reached(sessionize_gap(paged, TIMEOUT_MS, id_col=None))
    return J.funnel_per_day(M.session_durations(session_spans(paged, TIMEOUT_MS)), reached)


def peak_open_sessions_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """hour, peak, peak_ms: the most sessions open at one moment of each hour, and when first."""
    return T.peak_open_sessions(M.session_durations(spans(spark, sf_dir)), TIMEOUT_MS)


def visitor_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """first_day, days_later, visitors, cohort: how many of a day's new visitors come back so many days later."""
    return V.visitor_retention(hits(spark, sf_dir))


def clockwork_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """client_ip, gaps, beat_secs, on_beat, longest_ms: visitors that call at a steady beat."""
    times = stored(hits(spark, sf_dir).select("client_ip", "ts_ms"), "hit-times")
    longest = M.longest_session_per_visitor(M.session_durations(session_spans(times, TIMEOUT_MS)))
    return V.clockwork_visitors(times, longest)


def frequent_page_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """pages, sessions: sequences of 2 to 4 pages that at least 1% of all sessions follow."""
    paged = page_hits(spark, sf_dir)
    sessions = session_spans(paged, TIMEOUT_MS).select(M.KEY, M.START).distinct().count()
    return S.frequent_sequences(sessionize_gap(paged, TIMEOUT_MS, id_col=None), sessions)


def products_viewed_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """product, rank, other, together, score: for each product the 10 most often viewed in the same sessions."""
    labelled = sessionize_gap(page_hits(spark, sf_dir), TIMEOUT_MS, id_col=None)
    return J.products_viewed_together(stored(J.viewed_products(labelled), "viewed-products"))


def visitors_lost_to_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """page, failed, recovered, went_on, lost: what visitors did after a server error, by page."""
    return V.visitors_lost_to_errors(sessionize_gap(hits(spark, sf_dir), TIMEOUT_MS, id_col=None))


def forecast_requests_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """minute, actual, predicted: requests of each minute of the latest day, forecast from the minutes before."""
    return T.forecast_requests(hits(spark, sf_dir))


def export_pseudonymous_hits(labelled: DataFrame, secret: str, path: str) -> None:
    """Write labelled hits to ``path`` without addresses, URLs' queries or ids that lead back to an address."""
    named = labelled.withColumn("visitor", pseudonym(F.col("client_ip"), secret))
    named.select(
        "line_id", "visitor", F.concat_ws(".", F.col("session_start_ms").cast("string"), "visitor").alias("session"),
        "ts_ms", "method", page_of(F.col("url")).alias("page"), "balancer_status", "sent_bytes",
    ).write.parquet(path)


def pseudonymous_hits(spark: SparkSession, sf_dir: str, secret: str = "rotate-me-2024") -> DataFrame:
    """Every hit under a keyed pseudonym of its visitor, as written for analysts outside."""
    path = scratch_dir(spark, "pseudonymous-hits")
    export_pseudonymous_hits(sessionize_gap(hits(spark, sf_dir), TIMEOUT_MS, id_col=None), secret, path)
    return spark.read.parquet(path)


# --- reference SQL (DuckDB) -------------------------------------------------

# Labelled hits with their page and place within the session.
PLACED_HITS_SQL = f"""
SELECT client_ip, session_id, start_ms, ts, line_id, regexp_extract(url, '{PAGE_PATTERN}', 1) AS page,
       row_number() OVER (PARTITION BY client_ip, session_id ORDER BY ts, line_id) AS place
FROM ({LABELLED_HITS_SQL}) s"""
PAGE_TRANSITIONS_SQL = f"""
WITH placed AS ({PLACED_HITS_SQL})
SELECT a.page AS from_page, b.page AS to_page, count(*) AS transitions, count(DISTINCT a.session_id) AS sessions
FROM placed a JOIN placed b ON a.session_id = b.session_id AND a.client_ip = b.client_ip AND b.place = a.place + 1
GROUP BY 1, 2"""
CHECKOUT_FUNNEL_PER_DAY_SQL = f"""
WITH placed AS ({PLACED_HITS_SQL}),
firsts AS (
  SELECT client_ip, session_id, min(start_ms) AS start_ms, min(place) FILTER (starts_with(page, '/shop/product/')) AS product
  FROM placed GROUP BY ALL),
carts AS (
  SELECT client_ip, session_id, min(place) AS cart FROM placed JOIN firsts USING (client_ip, session_id)
  WHERE place > product AND (page = '/shop/cart' OR starts_with(page, '/shop/cart/')) GROUP BY ALL),
wallets AS (
  SELECT client_ip, session_id, min(place) AS wallet FROM placed JOIN carts USING (client_ip, session_id)
  WHERE place > cart AND (page = '/shop/wallet' OR starts_with(page, '/shop/wallet/')) GROUP BY ALL)
SELECT {utc_day_sql("start_ms")} AS day, count(*) AS sessions, count(product) AS viewed, count(cart) AS reached_cart,
       count(wallet) AS reached_wallet
FROM firsts LEFT JOIN carts USING (client_ip, session_id) LEFT JOIN wallets USING (client_ip, session_id)
GROUP BY 1"""
# The count of open sessions only rises where one starts, so an hour's peak is at a start or at its first millisecond.
PEAK_OPEN_SESSIONS_PER_HOUR_SQL = f"""
WITH sessions AS (SELECT start_ms, end_ms + {TIMEOUT_MS} AS until_ms FROM ({SESSION_DURATIONS_SQL}) d),
hours AS (
  SELECT DISTINCT unnest(range(start_ms // 3600000, until_ms // 3600000 + 1)) * 3600000 AS hour_ms FROM sessions),
moments AS (
  SELECT hour_ms, hour_ms AS ms FROM hours UNION SELECT start_ms // 3600000 * 3600000, start_ms FROM sessions),
opened AS (
  SELECT hour_ms, ms, count(*) AS n FROM moments JOIN sessions ON ms BETWEEN start_ms AND until_ms GROUP BY ALL)
SELECT {instant_sql("hour_ms * 1000")} AS hour, n AS peak, ms AS peak_ms
FROM opened QUALIFY row_number() OVER (PARTITION BY hour_ms ORDER BY n DESC, ms) = 1"""
VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT client_ip, {utc_day_sql("ts_ms")} AS day FROM ({HITS_SQL}) h),
firsts AS (SELECT client_ip, min(day) AS first_day FROM days GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors, any_value(cohort) AS cohort
FROM days JOIN firsts USING (client_ip) JOIN (SELECT first_day, count(*) AS cohort FROM firsts GROUP BY 1) c USING (first_day)
GROUP BY 1, 2"""
CLOCKWORK_VISITORS_SQL = f"""
WITH gaps AS (
  SELECT client_ip, (ts_ms - lag(ts_ms) OVER (PARTITION BY client_ip ORDER BY ts_ms) + 500) // 1000 AS gap
  FROM (SELECT DISTINCT client_ip, ts_ms FROM ({HITS_SQL}) h) t),
counted AS (SELECT client_ip, gap, count(*) AS n FROM gaps WHERE gap IS NOT NULL GROUP BY ALL),
beats AS (
  SELECT client_ip, sum(n) OVER (PARTITION BY client_ip) AS gaps, gap AS beat_secs, n AS on_beat
  FROM counted QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY n DESC, gap) = 1)
SELECT client_ip, CAST(gaps AS BIGINT) AS gaps, beat_secs, on_beat, longest_ms
FROM beats JOIN (SELECT client_ip, max(duration_ms) AS longest_ms FROM ({SESSION_DURATIONS_SQL}) d GROUP BY 1) l USING (client_ip)
WHERE gaps >= 20 AND beat_secs >= 1 AND 2 * on_beat >= gaps"""
VISITORS_LOST_TO_ERRORS_SQL = f"""
WITH s AS ({LABELLED_HITS_SQL}),
failed AS (
  SELECT regexp_extract(f.url, '{PAGE_PATTERN}', 1) AS page,
         EXISTS (SELECT 1 FROM s l WHERE l.session_id = f.session_id AND l.client_ip = f.client_ip AND l.ts > f.ts AND l.method = f.method
                 AND l.url = f.url AND (starts_with(l.balancer_status, '2') OR starts_with(l.balancer_status, '3'))) AS recovered,
         EXISTS (SELECT 1 FROM s l WHERE l.session_id = f.session_id AND l.client_ip = f.client_ip AND l.ts > f.ts) AS followed
  FROM s f WHERE starts_with(f.balancer_status, '5'))
SELECT page, count(*) AS failed, count(*) FILTER (recovered) AS recovered,
       count(*) FILTER (followed AND NOT recovered) AS went_on, count(*) FILTER (NOT followed) AS lost
FROM failed GROUP BY page"""
# Every sequence that any session holds, from all choices of two, three or four of its hits in order.
FREQUENT_PAGE_SEQUENCES_SQL = f"""
WITH placed AS ({PLACED_HITS_SQL}),
total AS (SELECT count(DISTINCT (client_ip, session_id)) AS n FROM placed),
pages AS (SELECT page FROM placed, total GROUP BY page, total.n HAVING count(DISTINCT (client_ip, session_id)) * 100 >= total.n),
s AS (SELECT client_ip, session_id, page, place FROM placed SEMI JOIN pages USING (page)),
one AS (SELECT client_ip, session_id, [page] AS pages, min(place) AS place FROM s GROUP BY ALL),
two AS (SELECT o.client_ip, o.session_id, list_append(pages, page) AS pages, min(s.place) AS place
        FROM one o JOIN s ON s.session_id = o.session_id AND s.client_ip = o.client_ip AND s.place > o.place GROUP BY ALL),
three AS (SELECT o.client_ip, o.session_id, list_append(pages, page) AS pages, min(s.place) AS place
        FROM two o JOIN s ON s.session_id = o.session_id AND s.client_ip = o.client_ip AND s.place > o.place GROUP BY ALL),
four AS (SELECT o.client_ip, o.session_id, list_append(pages, page) AS pages, min(s.place) AS place
        FROM three o JOIN s ON s.session_id = o.session_id AND s.client_ip = o.client_ip AND s.place > o.place GROUP BY ALL)
SELECT pages, count(*) AS sessions FROM (FROM two UNION ALL FROM three UNION ALL FROM four) a, total
GROUP BY pages, total.n HAVING count(*) * 100 >= total.n"""
PRODUCTS_VIEWED_TOGETHER_SQL = f"""
WITH viewed AS (
  SELECT DISTINCT client_ip, session_id, substr(page, 15) AS product FROM ({PLACED_HITS_SQL}) p WHERE starts_with(page, '/shop/product/')),
own AS (SELECT product, count(*) AS n FROM viewed GROUP BY 1),
pairs AS (
  SELECT a.product, b.product AS other, count(*) AS together
  FROM viewed a JOIN viewed b ON a.session_id = b.session_id AND a.client_ip = b.client_ip AND a.product <> b.product
  GROUP BY ALL HAVING count(*) >= 2),
scored AS (
  SELECT p.product, other, together, together * together / (o.n * t.n) AS score
  FROM pairs p JOIN own o ON o.product = p.product JOIN own t ON t.product = p.other)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY score DESC, other) AS INTEGER) AS rank, other, together, score
FROM scored QUALIFY rank <= 10"""
