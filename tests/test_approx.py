"""Approximate queries against exact answers, within their stated error."""

from __future__ import annotations

import math

import pytest

from compare import duck
from sessionlens.plans import base, hits


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_unique_visitors_within_five_percent(spark, folder):
    exact = dict(duck(folder).execute(
        f"SELECT CAST(ts AS DATE), count(DISTINCT client_ip) FROM ({base.HITS_SQL}) h GROUP BY ROLLUP (1)"
    ).fetchall())
    got = {r["day"]: r["visitors_est"] for r in hits.approx_unique_visitors(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_duration_quantiles_rank_error(spark, folder):
    durations = sorted(r[0] for r in duck(folder).execute(f"SELECT duration_ms FROM ({base.SESSION_DURATIONS_SQL}) d").fetchall())
    n = len(durations)
    row = hits.approx_duration_quantiles(spark, folder).first()
    assert row["sessions"] == n
    for q, value in [(0.5, row["p50_ms"]), (0.9, row["p90_ms"]), (0.99, row["p99_ms"])]:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, d in enumerate(durations) if d == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_urls_thresholds(spark, folder):
    con = duck(folder)
    counts = dict(con.execute(f"SELECT url, count(*) FROM ({base.HITS_SQL}) h GROUP BY url").fetchall())
    n = sum(counts.values())
    got = {r["url"]: r["hits_est"] for r in hits.approx_top_urls(spark, folder).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * n} <= set(got)
    for url, est in got.items():
        assert counts[url] >= 0.005 * n and abs(est - counts[url]) <= 0.001 * n


def test_backend_quantiles_rank_error(spark, folder):
    con = duck(folder)
    values = {}
    for ip, secs in con.execute(f"SELECT backend_ip, backend_secs FROM ({base.HITS_SQL}) h WHERE backend_secs IS NOT NULL").fetchall():
        values.setdefault(ip, []).append(secs)
    rows = hits.approx_backend_latency_quantiles(spark, folder).collect()
    assert {r["backend_ip"] for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r["backend_ip"]])
        assert r["timed"] == len(v)
        for q, got in [(0.5, r["p50_secs"]), (0.95, r["p95_secs"])]:
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))


def test_unique_urls_per_visitor_within_five_percent(spark, folder):
    exact = dict(duck(folder).execute(f"SELECT client_ip, count(DISTINCT url) FROM ({base.HITS_SQL}) h GROUP BY 1").fetchall())
    got = {r["client_ip"]: r["urls_est"] for r in hits.approx_unique_urls_per_visitor(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
