"""Per-visitor order across bucket edges, checked against plain Python.

The production bucket sizes are large, so these tests shrink them to a few
rows or milliseconds to make every carry between buckets happen.
"""

from __future__ import annotations

import random

import pytest

from sessionlens.operators import hits as H

BASE_MS = 1_704_067_200_000


def _rows(seed: int, n: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["a", "b", "", "hot", "hot", "hot"]
    rows = []
    for line_id in range(n):
        ts_ms = BASE_MS + rng.randrange(0, 5_000)
        rows.append((line_id, rng.choice(keys), ts_ms, f"/p{rng.randrange(3)}"))
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "line_id long, client_ip string, ts_ms long, url string")
    return df.selectExpr("*", "timestamp_millis(ts_ms) AS ts").repartition(4)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_out_of_order_across_arrival_buckets(spark, seed):
    rows = _rows(seed)
    got = sorted(tuple(r) for r in H.out_of_order_hits(_frame(spark, rows), bucket=7).collect())
    want, last = [], {}
    for line_id, ip, ts, _ in sorted(rows):
        if ip in last and ts < last[ip][1]:
            want.append((line_id, ip, ts, last[ip][0], last[ip][1]))
        last[ip] = (line_id, ts)
    assert got == sorted(want)


@pytest.mark.parametrize("seed", [1, 2])
def test_late_arrivals_across_arrival_buckets(spark, seed):
    rows = _rows(seed)
    got = sorted(tuple(r) for r in H.late_arrivals(_frame(spark, rows), lateness_ms=1_000, bucket=9).collect())
    want, newest = [], None
    for line_id, ip, ts, _ in sorted(rows):
        if newest is not None and ts < newest - 1_000:
            want.append((line_id, ip, ts, newest, newest - ts))
        newest = ts if newest is None else max(newest, ts)
    assert got == sorted(want)


@pytest.mark.parametrize("seed", [1, 2])
def test_hit_numbers_across_time_buckets(spark, seed):
    rows = _rows(seed)
    got = {r["line_id"]: r["hit_no"] for r in H.number_hits(_frame(spark, rows), bucket_us=300_000).collect()}
    want = {}
    for ip in {r[1] for r in rows}:
        ordered = sorted((ts, line_id) for line_id, k, ts, _ in rows if k == ip)
        want.update({line_id: n for n, (_, line_id) in enumerate(ordered, start=1)})
    assert got == want


def test_gap_distribution_counts_every_consecutive_pair(spark):
    rows = _rows(5)
    got = {r["bucket_start_ms"]: r["gaps"] for r in H.gap_distribution(_frame(spark, rows), bounds=[0, 10, 100, 1_000]).collect()}
    want = {}
    for ip in {r[1] for r in rows}:
        times = sorted((ts, line_id) for line_id, k, ts, _ in rows if k == ip)
        for (a, _), (b, _) in zip(times, times[1:]):
            gap = b - a
            bound = max(x for x in [0, 10, 100, 1_000] if x <= gap)
            want[bound] = want.get(bound, 0) + 1
    assert got == want
