"""Every library query against its reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from sessionlens.plans import base, exports, hits, incremental, ingest, journeys, publish, records, sessions, unified
from sessionlens.plans.base import SESSION_DURATIONS_SQL

CASES = [
    (hits.parse_access_log, hits.PARSE_ACCESS_LOG_SQL),
    (hits.typed_hits, hits.TYPED_HITS_SQL),
    (hits.event_time, hits.EVENT_TIME_SQL),
    (hits.ingest_access_logs, hits.INGEST_ACCESS_LOGS_SQL),
    (hits.quarantine_bad_lines, hits.QUARANTINE_BAD_LINES_SQL),
    (hits.dedupe_hits, hits.DEDUPE_HITS_SQL),
    (hits.duplicate_line_report, hits.DUPLICATE_LINE_REPORT_SQL),
    (hits.reconcile_log_deliveries, hits.RECONCILE_LOG_DELIVERIES_SQL),
    (hits.requests_per_client, hits.REQUESTS_PER_CLIENT_SQL),
    (hits.requests_per_backend, hits.REQUESTS_PER_BACKEND_SQL),
    (hits.active_visitor_hits, hits.ACTIVE_VISITOR_HITS_SQL),
    (hits.visitor_histories, hits.VISITOR_HISTORIES_SQL),
    (hits.ordered_hits, hits.ORDERED_HITS_SQL),
    (hits.first_hits_per_visitor, hits.FIRST_HITS_PER_VISITOR_SQL),
    (hits.out_of_order_hits, hits.OUT_OF_ORDER_HITS_SQL),
    (hits.late_arrivals_report, hits.LATE_ARRIVALS_REPORT_SQL),
    (hits.session_gap_distribution, hits.SESSION_GAP_DISTRIBUTION_SQL),
    (hits.hourly_traffic, hits.HOURLY_TRAFFIC_SQL),
    (hits.unique_visitors_per_day, hits.UNIQUE_VISITORS_PER_DAY_SQL),
    (hits.top_urls, hits.TOP_URLS_SQL),
    (hits.backend_latency_per_backend, hits.BACKEND_LATENCY_PER_BACKEND_SQL),
    (sessions.sessionize_log, sessions.SESSIONIZE_LOG_SQL),
    (sessions.session_ids, sessions.SESSION_IDS_SQL),
    (sessions.session_hits, sessions.SESSION_HITS_SQL),
    (sessions.distinct_sessions, sessions.DISTINCT_SESSIONS_SQL),
    (sessions.session_durations, SESSION_DURATIONS_SQL),
    (sessions.sessions_per_visitor, sessions.SESSIONS_PER_VISITOR_SQL),
    (sessions.returning_visitors, sessions.RETURNING_VISITORS_SQL),
    (sessions.avg_session_per_visitor, sessions.AVG_SESSION_PER_VISITOR_SQL),
    (sessions.url_hits_per_session, sessions.URL_HITS_PER_SESSION_SQL),
    (sessions.longest_session_per_visitor, sessions.LONGEST_SESSION_PER_VISITOR_SQL),
    (sessions.unique_urls_per_session, sessions.UNIQUE_URLS_PER_SESSION_SQL),
    (sessions.avg_session_overall, sessions.AVG_SESSION_OVERALL_SQL),
    (sessions.most_engaged_visitors, sessions.MOST_ENGAGED_VISITORS_SQL),
    (sessions.most_engaged_by_average, sessions.MOST_ENGAGED_BY_AVERAGE_SQL),
    (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    (sessions.visitor_profile, sessions.VISITOR_PROFILE_SQL),
    (sessions.session_paths, sessions.SESSION_PATHS_SQL),
    (sessions.entry_pages, sessions.ENTRY_PAGES_SQL),
    (sessions.exit_pages, sessions.EXIT_PAGES_SQL),
    (sessions.bounce_rate_per_visitor, sessions.BOUNCE_RATE_PER_VISITOR_SQL),
    (sessions.session_length_histogram, sessions.SESSION_LENGTH_HISTOGRAM_SQL),
    (sessions.error_sessions_per_visitor, sessions.ERROR_SESSIONS_PER_VISITOR_SQL),
    (sessions.sessions_per_balancer, sessions.SESSIONS_PER_BALANCER_SQL),
    (sessions.sessions_started_per_hour, sessions.SESSIONS_STARTED_PER_HOUR_SQL),
    (sessions.sessions_per_day, sessions.SESSIONS_PER_DAY_SQL),
    (sessions.session_count_by_timeout, sessions.SESSION_COUNT_BY_TIMEOUT_SQL),
    (sessions.sessionize_anchored_query, sessions.SESSIONIZE_ANCHORED_SQL),
    (sessions.anchored_session_durations, sessions.ANCHORED_SESSION_DURATIONS_SQL),
    (sessions.gap_vs_anchored_sessions, sessions.GAP_VS_ANCHORED_SESSIONS_SQL),
    (records.clean_request_records, records.CLEAN_REQUEST_RECORDS_SQL),
    (records.sessionize_records, records.SESSIONIZE_RECORDS_SQL),
    (records.record_session_durations, records.RECORD_SESSION_DURATIONS_SQL),
    (records.record_most_engaged_visitors, records.RECORD_MOST_ENGAGED_VISITORS_SQL),
    (ingest.ingest_access_logs, hits.INGEST_ACCESS_LOGS_SQL),
    (ingest.quarantine_bad_lines, hits.QUARANTINE_BAD_LINES_SQL),
    (ingest.clean_request_records, records.CLEAN_REQUEST_RECORDS_SQL),
    (exports.tsv_report_export, exports.TSV_REPORT_EXPORT_SQL),
    (exports.replace_report_output, exports.REPLACE_REPORT_OUTPUT_SQL),
    (publish.publish_session_reports, publish.PUBLISH_SESSION_REPORTS_SQL),
    (publish.reports_from_stored_hits, publish.REPORTS_FROM_STORED_HITS_SQL),
    (incremental.incremental_log_ingest, incremental.INCREMENTAL_LOG_INGEST_SQL),
    (incremental.upsert_session_store, incremental.UPSERT_SESSION_STORE_SQL),
    (journeys.page_transitions, journeys.PAGE_TRANSITIONS_SQL),
    (journeys.checkout_funnel_per_day, journeys.CHECKOUT_FUNNEL_PER_DAY_SQL),
    (journeys.peak_open_sessions_per_hour, journeys.PEAK_OPEN_SESSIONS_PER_HOUR_SQL),
    (journeys.visitor_retention, journeys.VISITOR_RETENTION_SQL),
    (journeys.clockwork_visitors, journeys.CLOCKWORK_VISITORS_SQL),
    (journeys.visitors_lost_to_errors, journeys.VISITORS_LOST_TO_ERRORS_SQL),
    (journeys.frequent_page_sequences, journeys.FREQUENT_PAGE_SEQUENCES_SQL),
    (journeys.products_viewed_together, journeys.PRODUCTS_VIEWED_TOGETHER_SQL),
    (unified.unified_sessions, unified.UNIFIED_SESSIONS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_its_sql(spark, tables, query, sql):
    folder, con = tables
    got, want = spark_rows(query(spark, folder)), duck_rows(con, sql)
    assert got == want, diff(got, want)


def test_preview_holds_different_real_hits(spark, data_root):
    folder = f"{data_root}/sf0.001"
    every = {tuple(r) for r in base.hits(spark, folder).select("line_id", "client_ip", "ts_ms", "url").collect()}
    for n in (10, 10_000_000):
        rows = {tuple(r) for r in hits.limit_hits(spark, folder, n).collect()}
        assert rows <= every and len(rows) == min(n, len(every))
