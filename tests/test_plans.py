"""Physical plans: shuffles, pushdown and where Python runs."""

from __future__ import annotations

from sessionlens.operators import metrics
from sessionlens.plans import base, hits, sessions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(hits.requests_per_client(spark, f"{data_root}/sf0.001"))
    # Only the id and the line text are read; file names and delivery times stay on disk.
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_gap_sessions_have_no_python(spark, data_root):
    plan = _plan(sessions.session_durations(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_gap_sessions_never_sort_hits_by_time(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(base.labelled(spark, f"{data_root}/sf0.001"))
        sorts = [line for line in plan.splitlines() if " Sort [" in line]
        assert not any("ts_ms" in line for line in sorts)
        assert plan.count("SortMergeJoin") == 1
        assert "Window" in plan  # only over the per-bucket summary
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_parse_runs_once_per_scan(spark, data_root):
    plan = _plan(hits.ingest_access_logs(spark, f"{data_root}/sf0.001"))
    assert plan.count("regexp_replace(") == 1


def test_first_hits_use_a_group_limit(spark, data_root):
    plan = _plan(hits.first_hits_per_visitor(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_anchored_rule_sends_only_chunk_summaries_through_python(spark, data_root):
    plan = _plan(sessions.sessionize_anchored_query(spark, f"{data_root}/sf0.001"))
    assert plan.count("MapInArrow") == 1
    assert "collect_set" in plan


def test_durations_parse_once_and_never_join_the_hits(spark, data_root):
    from sessionlens.plans.sessions import session_durations

    plan = session_durations(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and "Join" not in plan


def test_summaries_count_hits_by_hashing(spark, data_root):
    labelled = base.labelled(spark, f"{data_root}/sf0.001")
    for report, column in ((metrics.session_summary(labelled), "url#"), (metrics.sessions_per_balancer(labelled), "balancer#")):
        # Only the few rows per session that remain are sorted, never the hits.
        over_hits = [line for line in _plan(report).splitlines() if "Aggregate(" in line and f"L, {column}" in line.split("functions=")[0]]
        assert len(over_hits) == 2 and all("HashAggregate" in line for line in over_hits)


def test_bounces_and_exported_durations_never_join_the_hits(spark, data_root):
    assert "Join" not in _plan(sessions.bounce_rate_per_visitor(spark, f"{data_root}/sf0.001"))
    assert "Join" not in _plan(metrics.session_durations(base.spans(spark, f"{data_root}/sf0.001", timeout_ms=21_600_000)))
