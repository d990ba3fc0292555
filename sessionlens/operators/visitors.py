"""Reports on visitors' habits: retention by first day, and visitors that call at a steady beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.logformat import utc_day
from sessionlens.functions.pages import page_of
from sessionlens.operators.hits import MINUTE_MS, _bucket, with_previous

KEY = "client_ip"


def visitor_retention(hits: DataFrame, key: str = KEY) -> DataFrame:
    """first_day, days_later, visitors, cohort: how many of a day's new visitors are seen again so many days later.

    Starts from the distinct (visitor, day) pairs, so a busy visitor counts for
    one row a day.
    """
    days = hits.select(key, utc_day(F.col("ts_ms")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy(key))
    seen = days.select(first.alias("first_day"), F.datediff("day", first).alias("days_later"))
    counted = seen.groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("visitors"))
    # Every visitor is seen on the first day itself.
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counted.withColumn("cohort", cohort)


def clockwork_visitors(
    hits: DataFrame, longest: DataFrame, min_gaps: int = 20, min_share: float = 0.5, key: str = KEY
) -> DataFrame:
    """client_ip, gaps, beat_secs, on_beat, longest_ms: visitors most of whose hits are equally far apart.

    Gaps lie between a visitor's successive distinct hit times and are rounded
    to whole seconds, half a second up.  They are counted per (visitor, gap),
    and the most frequent gap (the smallest on a tie) is the visitor's beat.
    Kept are visitors with ``min_gaps`` gaps, a beat of a second at least and
    ``min_share`` of the gaps on it.  ``longest`` has each visitor's
    ``longest_ms``.
    """
    times = hits.select(key, "ts_ms").distinct()
    before = with_previous(times, key, ["ts_ms"], ["ts_ms"], _bucket(F.col("ts_ms"), MINUTE_MS), "_p").filter("_p IS NOT NULL")
    gap = F.floor((F.col("ts_ms") - F.col("_p.ts_ms") + 500) / 1000)
    counted = before.groupBy(key, gap.alias("_gap")).agg(F.count(F.lit(1)).alias("_n"))
    most = F.max(F.struct("_n", (-F.col("_gap")).alias("_less")))
    beats = counted.groupBy(key).agg(F.sum("_n").alias("gaps"), most.alias("_most")).select(
        key, "gaps", (-F.col("_most._less")).alias("beat_secs"), F.col("_most._n").alias("on_beat")
    )
    steady = beats.filter(
        (F.col("gaps") >= min_gaps) & (F.col("beat_secs") >= 1) & (F.col("on_beat") >= min_share * F.col("gaps"))
    )
    return steady.join(longest, key).select(key, "gaps", "beat_secs", "on_beat", "longest_ms")


def visitors_lost_to_errors(labelled: DataFrame, key: str = KEY, start: str = "session_start_ms") -> DataFrame:
    """page, failed, recovered, went_on, lost: what visitors did after an answer 5xx, by page.

    A failed hit is recovered if the same request succeeds later in the
    session; otherwise the visitor went on with anything else, or left.  Only
    the last success of each request and the last hit of each session matter,
    so no session is put in order.
    """
    request = [key, start, "method", "url"]
    failed = labelled.filter(F.col("balancer_status").startswith("5")).groupBy(*request, "ts").agg(F.count(F.lit(1)).alias("_n"))
    succeeded = labelled.filter(F.substring("balancer_status", 1, 1).isin("2", "3")).groupBy(*request).agg(F.max("ts").alias("_success"))
    last = labelled.groupBy(key, start).agg(F.max("ts").alias("_last"))
    judged = failed.join(succeeded, request, "left").join(last, [key, start]).select(
        page_of(F.col("url")).alias("page"), "_n",
        F.when(F.col("_success") > F.col("ts"), "recovered").when(F.col("_last") > F.col("ts"), "went_on").otherwise("lost").alias("_outcome"),
    )
    outcomes = [F.sum(F.when(F.col("_outcome") == o, F.col("_n")).otherwise(0)).alias(o) for o in ("recovered", "went_on", "lost")]
    return judged.groupBy("page").agg(F.sum("_n").alias("failed"), *outcomes)
