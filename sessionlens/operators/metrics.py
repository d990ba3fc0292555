"""Session metrics over labelled hits (the output of ``sessionize_gap``).

Every metric groups by the visitor and the session's start time.  Grouping on
the numeric start instead of the text id keeps the shuffle keys small; the id
is derived once per session, after aggregation.  All aggregates here are
algebraic (count, min, max, sum, min_by), so Spark combines them map-side
before the exchange and a hot visitor or a very long session costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.logformat import utc_day, utc_hour
from sessionlens.functions.session_ids import session_id

KEY = "client_ip"
START = "session_start_ms"


def _sid(key: str = KEY, start: str = START) -> Column:
    return session_id(F.col(start), F.col(key)).alias("session_id")


def int_div(total: str, count: str) -> Column:
    """``total div count`` as an exact long division; null when ``count`` is 0.

    Both arguments are SQL expressions (column names or aggregates), so the
    division stays integral however large the totals grow.
    """
    return F.expr(f"CASE WHEN ({count}) > 0 THEN ({total}) div ({count}) END")


def session_durations(labelled: DataFrame, key: str = KEY, start: str = START, time_ms: str = "ts_ms") -> DataFrame:
    """One row per session: client_ip, session_id, end_ms, start_ms, duration_ms.

    A one-hit session lasts 0 ms; copies of a hit change nothing.
    """
    per = labelled.groupBy(key, start).agg(F.max(time_ms).alias("end_ms"))
    return per.select(
        F.col(key),
        _sid(key, start),
        F.col("end_ms"),
        F.col(start).alias("start_ms"),
        (F.col("end_ms") - F.col(start)).alias("duration_ms"),
    )


def distinct_sessions(labelled: DataFrame, key: str = KEY, start: str = START) -> DataFrame:
    """Each visitor's sessions once: the distinct (client_ip, session_id) pairs."""
    return labelled.select(key, start).distinct().select(F.col(key), _sid(key, start))


def sessions_per_visitor(durations: DataFrame, key: str = KEY) -> DataFrame:
    """client_ip, sessions: the number of distinct sessions of each visitor."""
    return durations.groupBy(key).agg(F.count(F.lit(1)).alias("sessions"))


def returning_visitors(per_visitor: DataFrame, n: int = 1) -> DataFrame:
    """Visitors with more than ``n`` sessions (default: two or more)."""
    return per_visitor.filter(F.col("sessions") > n)


def avg_session_per_visitor(durations: DataFrame, key: str = KEY) -> DataFrame:
    """client_ip, avg_ms: total session time over session count, remainder dropped."""
    return durations.groupBy(key).agg(
        int_div("sum(duration_ms)", "count(1)").alias("avg_ms")
    )


def longest_session_per_visitor(durations: DataFrame, key: str = KEY) -> DataFrame:
    """client_ip, longest_ms: each visitor's longest session; not sorted, not limited."""
    return durations.groupBy(key).agg(F.max("duration_ms").alias("longest_ms"))


def avg_session_overall(durations: DataFrame) -> DataFrame:
    """One row: sessions and avg_ms over all sessions (null average when there are none)."""
    return durations.agg(
        F.count(F.lit(1)).alias("sessions"),
        int_div("sum(duration_ms)", "count(1)").alias("avg_ms"),
    )


def url_hits_per_session(labelled: DataFrame, key: str = KEY, start: str = START, url: str = "url") -> DataFrame:
    """client_ip, session_id, url, hits: hits per exact URL text within each session."""
    counted = labelled.groupBy(key, start, url).agg(F.count(F.lit(1)).alias("hits"))
    return counted.select(F.col(key), _sid(key, start), F.col(url), F.col("hits"))


def unique_urls_per_session(labelled: DataFrame, key: str = KEY, start: str = START, url: str = "url") -> DataFrame:
    """client_ip, session_id, unique_urls: distinct exact URL texts per session."""
    per = labelled.groupBy(key, start).agg(F.count_distinct(url).alias("unique_urls"))
    return per.select(F.col(key), _sid(key, start), F.col("unique_urls"))


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered by ``rank`` from 1.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top ``k`` and only those rows meet in one place.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def most_engaged_visitors(longest: DataFrame, k: int = 10) -> DataFrame:
    """rank, client_ip, longest_ms: visitors by longest session, ties by client_ip."""
    return top_k(longest, [F.desc("longest_ms"), F.asc(KEY)], k, [KEY, "longest_ms"])


def most_engaged_by_average(durations: DataFrame, k: int = 10, min_sessions: int = 2) -> DataFrame:
    """rank, client_ip, avg_ms, sessions: visitors with enough sessions, by average session time.

    Session count and average come from one aggregation of the durations.
    """
    per = durations.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("sessions"), int_div("sum(duration_ms)", "count(1)").alias("avg_ms")
    )
    kept = per.filter(F.col("sessions") >= min_sessions)
    return top_k(kept, [F.desc("avg_ms"), F.asc(KEY)], k, [KEY, "avg_ms", "sessions"])


def hit_place(ts: str = "ts", line_id: str = "line_id") -> Column:
    """A hit's place in (ts, line_id) order as one number, which Spark can aggregate by hashing."""
    micros = F.unix_micros(ts).cast("decimal(18,0)") * F.lit(Decimal(1 << 63))
    return (micros + F.col(line_id).cast("decimal(19,0)")).cast("decimal(38,0)")


def session_summary(
    labelled: DataFrame, key: str = KEY, start: str = START, url: str = "url", order: tuple[str, ...] = ("ts", "line_id")
) -> DataFrame:
    """One row per session: span, hit count, distinct URLs, entry and exit URL.

    Entry and exit are the URLs of the first and last hit by (ts, line_id).
    Hits are first counted per (session, URL), with their places as numbers;
    what follows reads one row per URL of a session instead of its hits.
    """
    place = hit_place(*order)
    per_url = labelled.groupBy(key, start, url).agg(
        F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("hits"), F.min(place).alias("_first"), F.max(place).alias("_last")
    )
    per = per_url.groupBy(key, start).agg(
        F.max("end_ms").alias("end_ms"),
        F.sum("hits").alias("hits"),
        F.count(F.lit(1)).alias("unique_urls"),
        F.min_by(F.col(url), F.col("_first")).alias("entry_url"),
        F.max_by(F.col(url), F.col("_last")).alias("exit_url"),
    )
    return per.select(
        F.col(key),
        _sid(key, start),
        F.col(start).alias("start_ms"),
        "end_ms",
        (F.col("end_ms") - F.col(start)).alias("duration_ms"),
        "hits",
        "unique_urls",
        "entry_url",
        "exit_url",
    )


def visitor_profile(
    labelled: DataFrame, hits: DataFrame | None = None, key: str = KEY, start: str = START, url: str = "url"
) -> DataFrame:
    """One engagement row per visitor: hits, sessions, total/avg/longest time, URLs, first/last seen.

    Distinct URLs per visitor need no sessions; pass the unlabelled ``hits``
    so that branch needs no session labels.  Both branches end grouped by the
    visitor, so their join needs no further shuffle.
    """
    per_session = labelled.groupBy(key, start).agg(
        F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("hits")
    )
    per_visitor = per_session.groupBy(key).agg(
        F.sum("hits").alias("hits"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("end_ms") - F.col(start)).alias("total_ms"),
        F.max(F.col("end_ms") - F.col(start)).alias("longest_ms"),
        F.min(start).alias("first_ms"),
        F.max("end_ms").alias("last_ms"),
    )
    urls = (labelled if hits is None else hits).groupBy(key).agg(F.count_distinct(url).alias("unique_urls"))
    return per_visitor.join(urls, key).select(
        key,
        "hits",
        "sessions",
        "total_ms",
        int_div("total_ms", "sessions").alias("avg_ms"),
        "longest_ms",
        "unique_urls",
        "first_ms",
        "last_ms",
    )


def session_paths(labelled: DataFrame, key: str = KEY, start: str = START, url: str = "url") -> DataFrame:
    """client_ip, session_id, urls: every hit's URL in (ts, line_id) order.

    The whole session travels as one array, so a session's size is bounded
    by what one row may hold; sessions end after the timeout of inactivity.
    """
    per = labelled.groupBy(key, start).agg(
        F.sort_array(F.collect_list(F.struct("ts", "line_id", url))).alias("_path")
    )
    return per.select(F.col(key), _sid(key, start), F.transform("_path", lambda h: h[url]).alias("urls"))


def entry_pages(summary: DataFrame) -> DataFrame:
    """url, sessions, visitors: how often sessions start on each URL."""
    return summary.groupBy(F.col("entry_url").alias("url")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct(KEY).alias("visitors")
    )


def exit_pages(summary: DataFrame) -> DataFrame:
    """url, sessions, bounces: how often sessions end on each URL, and how many were one hit."""
    return summary.groupBy(F.col("exit_url").alias("url")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("hits") == 1).alias("bounces"),
    )


def bounce_rate_per_visitor(counted: DataFrame) -> DataFrame:
    """client_ip, sessions, single_hit, bounce_rate (share of one-hit sessions) from sessions with their ``hits``."""
    per = counted.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("hits") == 1).alias("single_hit")
    )
    return per.withColumn("bounce_rate", F.col("single_hit") / F.col("sessions"))


# Lower bounds, in ms, of the session-length histogram buckets.
LENGTH_BUCKETS_MS = [0, 1, 1000, 10000, 60000, 600000, 3600000]


def session_length_histogram(durations: DataFrame, bounds: list[int] = LENGTH_BUCKETS_MS) -> DataFrame:
    """bucket_start_ms, sessions, share: sessions per length bucket (largest bound not above)."""
    bucket = F.lit(bounds[0])
    for b in bounds[1:]:
        bucket = F.when(F.col("duration_ms") >= b, F.lit(b)).otherwise(bucket)
    counted = durations.groupBy(bucket.cast("long").alias("bucket_start_ms")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    # The grouped result has at most one row per bucket bound, so one window over it is small.
    return counted.withColumn("share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy()))


def sessions_started_per_hour(durations: DataFrame) -> DataFrame:
    """hour, sessions, visitors: session starts per UTC hour."""
    return durations.groupBy(utc_hour(F.col("start_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct(KEY).alias("visitors")
    )


def sessions_per_day(durations: DataFrame) -> DataFrame:
    """day, sessions, visitors, avg_ms: sessions by the UTC day they start on."""
    return durations.groupBy(utc_day(F.col("start_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(KEY).alias("visitors"),
        int_div("sum(duration_ms)", "count(1)").alias("avg_ms"),
    )


def error_sessions_per_visitor(labelled: DataFrame, key: str = KEY, start: str = START) -> DataFrame:
    """client_ip, sessions, error_sessions: sessions with at least one 5xx answer from the balancer."""
    failed = F.coalesce(F.col("balancer_status").startswith("5"), F.lit(False))
    per = labelled.groupBy(key, start).agg(F.max(failed.cast("int")).alias("_failed"))
    return per.groupBy(key).agg(F.count(F.lit(1)).alias("sessions"), F.sum("_failed").cast("long").alias("error_sessions"))


def sessions_per_balancer(labelled: DataFrame, key: str = KEY, start: str = START) -> DataFrame:
    """day, balancer, sessions, visitors, avg_ms: sessions by the balancer that served their first hit.

    A session belongs to the UTC day it starts on and to the balancer of its
    first hit by (ts, line_id), found among one row per balancer of a session.
    """
    per_front = labelled.groupBy(key, start, "balancer").agg(F.max("ts_ms").alias("end_ms"), F.min(hit_place()).alias("_first"))
    per_session = per_front.groupBy(key, start).agg(
        F.max("end_ms").alias("end_ms"), F.min_by("balancer", "_first").alias("balancer")
    )
    return per_session.groupBy(utc_day(F.col(start)).alias("day"), "balancer").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(key).alias("visitors"),
        F.expr(f"sum(end_ms - {start}) div count(1)").alias("avg_ms"),
    )
