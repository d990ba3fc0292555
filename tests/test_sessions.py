"""Both session rules: boundary cases, known ids and a brute-force cross-check."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionlens.operators import metrics as M
from sessionlens.operators.sessions import sessionize_anchored, sessionize_gap

T = 900_000
BASE_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z

# Offsets (ms) of each boundary case, with durations under both rules.
CASES = {
    "single": ([0], [0], [0]),
    "equal_times": ([0, 0], [0], [0]),
    "exactly_timeout": ([0, 900_000], [900_000], [900_000]),
    "one_ms_over": ([0, 900_001], [0, 0], [0, 0]),
    "steady": ([0, 800_000, 1_600_000, 2_400_000], [2_400_000], [800_000, 800_000]),
    "truncated_average": ([0, 3, 2_000_000, 2_000_004], [3, 4], [3, 4]),
}


def brute_gap(times: list[int], timeout: int) -> list[int]:
    starts, out, prev, start = {}, [], None, None
    for t in sorted(times):
        if prev is None or t - prev > timeout:
            start = t
        starts[t] = start
        prev = t
    return [starts[t] for t in times]


def brute_anchor(times: list[int], timeout: int) -> list[int]:
    anchors, anchor = {}, None
    for t in sorted(times):
        if anchor is None or t - anchor > timeout:
            anchor = t
        anchors[t] = anchor
    return [anchors[t] for t in times]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "line_id long, client_ip string, ts_ms long, url string")


def _durations(df, key="session_start_ms"):
    per = df.groupBy("client_ip", key).agg((F.max("ts_ms") - F.col(key)).alias("d"))
    return per


@pytest.fixture(scope="module")
def all_cases(spark):
    rows, lid = [], 0
    for name, (offsets, _, _) in CASES.items():
        for off in offsets:
            rows.append((lid, name, BASE_MS + off, "/a"))
            lid += 1
    random.Random(7).shuffle(rows)
    return _frame(spark, rows).repartition(5)


def test_gap_rule_boundaries(all_cases):
    got = {}
    for r in _durations(sessionize_gap(all_cases, T, id_col=None)).collect():
        got.setdefault(r["client_ip"], []).append(r["d"])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v[1]) for k, v in CASES.items()}


def test_anchored_rule_boundaries(all_cases):
    got = {}
    for r in _durations(sessionize_anchored(all_cases, T, id_col=None)).collect():
        got.setdefault(r["client_ip"], []).append(r["d"])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v[2]) for k, v in CASES.items()}


def test_truncated_average(spark, all_cases):
    durations = M.session_durations(sessionize_gap(all_cases, T))
    avg = {r["client_ip"]: r["avg_ms"] for r in M.avg_session_per_visitor(durations).collect()}
    assert avg["truncated_average"] == 3 and avg["exactly_timeout"] == 900_000 and avg["one_ms_over"] == 0


def test_known_session_ids(spark):
    """Known ids: one hit, a duplicate hit, and two hits 900,005 ms apart."""
    h = "08185029ad71435639949446b9458edb"
    assert hashlib.md5(b"1.23.0.6").hexdigest() == h
    rows = [(1, "1.23.0.6", 1437586924834, "/x"), (2, "1.23.0.6", 1437586924834, "/x"), (3, "1.23.0.6", 1437587824839, "/x")]
    for op in (sessionize_gap, sessionize_anchored):
        got = sorted((r["line_id"], r["session_id"]) for r in op(_frame(spark, rows), T).collect())
        assert got == [(1, f"1437586924834.{h}"), (2, f"1437586924834.{h}"), (3, f"1437587824839.{h}")]


def test_empty_input(spark):
    empty = _frame(spark, [])
    assert sessionize_gap(empty, T).count() == 0
    assert sessionize_anchored(empty, T).count() == 0
    assert M.avg_session_overall(M.session_durations(sessionize_gap(empty, T))).collect()[0][:] == (0, None)


def test_unusable_inputs_are_named(spark):
    no_time = spark.createDataFrame([("v", "x")], "client_ip string, when string")
    with pytest.raises(ValueError, match="ts_ms"):
        sessionize_gap(no_time, T)
    text_time = spark.createDataFrame([("v", "1")], "client_ip string, ts_ms string")
    with pytest.raises(ValueError, match="epoch milliseconds"):
        sessionize_anchored(text_time, T)


def test_urls_per_session(spark):
    rows = [(1, "v", BASE_MS, "/a"), (2, "v", BASE_MS + 1, "/a"), (3, "v", BASE_MS + 2, "/a?x=1")]
    labelled = sessionize_gap(_frame(spark, rows), T)
    assert sorted(r["hits"] for r in M.url_hits_per_session(labelled).collect()) == [1, 2]
    assert [r["unique_urls"] for r in M.unique_urls_per_session(labelled).collect()] == [2]


def test_sessions_cross_bucket_edges(spark):
    """Sessions that run across many hour buckets, and buckets with no hits between hits."""
    times = [BASE_MS + i * 600_000 for i in range(30)] + [BASE_MS + 10 * 3_600_000 + i for i in range(3)]
    rows = [(i, "busy", t, "/") for i, t in enumerate(times)]
    got = sessionize_gap(_frame(spark, rows), T, bucket_ms=3_600_000, id_col=None).collect()
    assert sorted({r["session_start_ms"] for r in got}) == [BASE_MS, BASE_MS + 10 * 3_600_000]


hits_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "", "c:d"]), st.integers(min_value=0, max_value=12_000_000)),
    max_size=60,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    hits=hits_strategy,
    bucket=st.sampled_from([1_000_000, 3_600_000, 60_000]),
    parts=st.integers(1, 6),
    timeout=st.sampled_from([T, 20_000, 1]),
)
def test_rules_match_a_plain_scan(spark, hits, bucket, parts, timeout):
    rows = [(i, k, BASE_MS + t, "/") for i, (k, t) in enumerate(hits)]
    df = _frame(spark, rows).repartition(parts)
    gap = {r["line_id"]: r["session_start_ms"] for r in sessionize_gap(df, timeout, bucket_ms=bucket, id_col=None).collect()}
    anchored = {r["line_id"]: r["session_start_ms"] for r in sessionize_anchored(df, timeout, id_col=None).collect()}
    for key in {k for k, _ in hits}:
        ids = [i for i, (k, _) in enumerate(hits) if k == key]
        times = [BASE_MS + hits[i][1] for i in ids]
        assert [gap[i] for i in ids] == brute_gap(times, timeout)
        assert [anchored[i] for i in ids] == brute_anchor(times, timeout)
    assert len(gap) == len(rows) == len(anchored)


def test_anchored_walk_over_many_small_batches(spark):
    """A busy visitor whose chunks span many Arrow batches keeps its anchor chain."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        times = [i * 7_919 for i in range(3_000)] + [i * 100_000 for i in range(200)]
        rows = [(i, "busy", BASE_MS + t, "/") for i, t in enumerate(times)]
        rows += [(10_000 + i, "quiet", BASE_MS + i * 1_000_000, "/") for i in range(5)]
        got = {r["line_id"]: r["session_start_ms"] for r in sessionize_anchored(_frame(spark, rows), T, id_col=None).collect()}
        busy = [BASE_MS + t for t in times]
        assert [got[i] for i in range(len(times))] == brute_anchor(busy, T)
        assert [got[10_000 + i] for i in range(5)] == [BASE_MS + i * 1_000_000 for i in range(5)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_thresholds_and_ties(spark):
    # Made up for the test: visitors with 1, 2 and 3 sessions and equal longest sessions.
    rows, line_id = [], 0
    for ip, sessions in {"c": 3, "a": 2, "b": 2, "d": 1}.items():
        for k in range(sessions):
            for offset in (0, 5_000):
                rows.append((line_id, ip, BASE_MS + k * 10 * T + offset, "/"))
                line_id += 1
    durations = M.session_durations(sessionize_gap(_frame(spark, rows), T))
    per_visitor = M.sessions_per_visitor(durations)
    assert {r["client_ip"] for r in M.returning_visitors(per_visitor, 1).collect()} == {"a", "b", "c"}
    assert {r["client_ip"] for r in M.returning_visitors(per_visitor, 2).collect()} == {"c"}
    top = M.most_engaged_visitors(M.longest_session_per_visitor(durations), 3).collect()
    assert [(r["rank"], r["client_ip"], r["longest_ms"]) for r in top] == [(1, "a", 5_000), (2, "b", 5_000), (3, "c", 5_000)]
    ranked = M.most_engaged_by_average(durations, 10).collect()
    assert [r["client_ip"] for r in ranked] == ["a", "b", "c"]
