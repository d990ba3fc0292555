"""Traffic reports over hits: hourly load, daily visitors, top URLs, backends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.logformat import utc_day, utc_hour


def hourly_traffic(hits: DataFrame) -> DataFrame:
    """hour, balancer, hits, visitors, sent_bytes, errors (5xx at the balancer)."""
    return hits.groupBy(utc_hour(F.col("ts_ms")).alias("hour"), "balancer").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("client_ip").alias("visitors"),
        F.sum("sent_bytes").alias("sent_bytes"),
        F.count_if(F.col("balancer_status").startswith("5")).alias("errors"),
    )


def unique_visitors_per_day(hits: DataFrame) -> DataFrame:
    """day, visitors, hits: exact distinct visitors per UTC day."""
    return hits.groupBy(utc_day(F.col("ts_ms")).alias("day")).agg(
        F.count_distinct("client_ip").alias("visitors"), F.count(F.lit(1)).alias("hits")
    )


def top_urls(hits: DataFrame, k: int = 20) -> DataFrame:
    """rank, url, hits, visitors: the k most requested URLs, ties by URL bytes."""
    per = hits.groupBy("url").agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("client_ip").alias("visitors"))
    order = [F.desc("hits"), F.asc("url")]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "url", "hits", "visitors")


def backend_latency(hits: DataFrame) -> DataFrame:
    """backend_ip, requests, timed, avg_secs, max_secs, errors (5xx or no backend status)."""
    return hits.groupBy("backend_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("backend_secs").alias("timed"),
        F.avg("backend_secs").alias("avg_secs"),
        F.max("backend_secs").alias("max_secs"),
        F.count_if(F.col("backend_status").startswith("5") | (F.col("backend_status") == "-")).alias("errors"),
    )


HOUR_MS = 3_600_000


def peak_open_sessions(sessions: DataFrame, timeout_ms: int) -> DataFrame:
    """hour, peak, peak_ms: the most sessions open at one millisecond of each UTC hour, and when first.

    ``sessions`` has ``start_ms`` and ``end_ms``.  A session stays open until
    ``timeout_ms`` after its last hit, that moment included.  Every hour with
    an open session is listed, also one in which none begins or ends.

    Beginnings and ends are first added up per millisecond.  Each hour's
    changes are summed in order on their own, and the sessions open when it
    begins follow from a table with one row per hour.
    """
    changes = sessions.select(F.explode(F.array(
        F.struct(F.col("start_ms").alias("ms"), F.lit(1).alias("change")),
        F.struct((F.col("end_ms") + timeout_ms + 1).alias("ms"), F.lit(-1).alias("change")),
    )).alias("_c")).select("_c.*").groupBy("ms").agg(F.sum("change").alias("change"))
    hourly = changes.withColumn("_hour", F.col("ms") - F.pmod("ms", F.lit(HOUR_MS)))
    so_far = Window.partitionBy("_hour").orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Relative to the sessions open before the hour; the hour's first millisecond may have no change of its own.
    highest = F.min(F.struct((-F.col("_level")).alias("_less"), "ms"))
    per_hour = hourly.withColumn("_level", F.sum("change").over(so_far)).groupBy("_hour").agg(
        highest.alias("_top"), F.sum("change").alias("_net"), F.min("ms").alias("_first")
    )
    begins_still = F.struct(F.lit(0).cast("long").alias("_less"), F.col("_hour").alias("ms"))
    top = F.when((F.col("_first") == F.col("_hour")) | (F.col("_top._less") < 0), F.col("_top")).otherwise(begins_still)
    in_order = Window.orderBy("_hour")
    carried = per_hour.select(
        "_hour", top.alias("_top"), "_net",
        F.coalesce(F.sum("_net").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_open"),
        F.lead("_hour").over(in_order).alias("_next"),
    )
    # Hours without a change keep the sessions that the one before them left open.
    quiet = carried.filter((F.col("_open") + F.col("_net") > 0) & (F.col("_next") > F.col("_hour") + HOUR_MS)).select(
        F.explode(F.sequence(F.col("_hour") + HOUR_MS, F.col("_next") - HOUR_MS, F.lit(HOUR_MS).cast("long"))).alias("_ms"),
        (F.col("_open") + F.col("_net")).alias("peak"),
    ).select(F.timestamp_millis("_ms").alias("hour"), "peak", F.col("_ms").alias("peak_ms"))
    busy = carried.select(
        F.timestamp_millis("_hour").alias("hour"), (F.col("_open") - F.col("_top._less")).alias("peak"), F.col("_top.ms").alias("peak_ms")
    ).filter("peak > 0")
    return busy.unionByName(quiet)


MINUTE_MS = 60_000


def forecast_requests(hits: DataFrame, window_minutes: int = 20) -> DataFrame:
    """minute, actual, predicted for each minute of the latest UTC day with hits.

    A minute's forecast is the mean of the ``window_minutes`` before it,
    minutes without hits included; 0 where nothing came before.
    """
    per_minute = hits.groupBy(F.floor(F.col("ts_ms") / MINUTE_MS).alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))
    day = per_minute.agg((F.floor(F.max("_minute") / 1440) * 1440).alias("_first")).filter("_first IS NOT NULL")
    # The day's minutes and those just before it are at most 1440 and one window's.
    grid = day.select(F.explode(F.sequence(F.col("_first") - window_minutes, F.col("_first") + 1439)).alias("_minute"), "_first")
    before = Window.orderBy("_minute").rowsBetween(-window_minutes, -1)
    counted = grid.join(per_minute, "_minute", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    forecast = counted.withColumn("predicted", F.coalesce(F.avg("_n").over(before), F.lit(0.0)))
    return forecast.filter(F.col("_minute") >= F.col("_first")).select(
        F.timestamp_millis(F.col("_minute") * MINUTE_MS).alias("minute"), F.col("_n").alias("actual"), "predicted"
    )
