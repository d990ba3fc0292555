"""Sinks and resumable jobs: TSV round trip, overwrite, ledger restarts, store upserts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sessionlens.operators.store import LEDGER_SCHEMA, create_store, upsert_sessions
from sessionlens.plans.incremental import committed_lines, ingest_pending
from sessionlens.sinks.tsv import read_tsv, write_tsv
from sessionlens.sources.tables import access_lines, read_table


def _new_dir() -> str:
    return tempfile.mkdtemp(prefix="sessionlens-test-")


def test_tsv_round_trip_and_format(spark):
    # Made up for the test: rows with a null, an empty string and a non-ASCII value.
    df = spark.createDataFrame(
        [("a", 1, None, 2.5), ("", 2, "naïve", None)], "k string, n bigint, s string, x double"
    )
    path = os.path.join(_new_dir(), "report")
    assert write_tsv(df, path, observe_rows=True) == 2
    lines = sorted(r[0] for r in spark.read.option("lineSep", "\n").text(path).collect())
    assert lines == ["\t2\tnaïve\t", "a\t1\t\t2.5"]
    back = read_tsv(spark, path)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=str) == sorted(
        [("a", 1, None, 2.5), ("", 2, "naïve", None)], key=str
    )


def test_tsv_timestamps_name_the_same_instant_in_any_time_zone(spark):
    import datetime as dt

    instant = dt.datetime(2024, 3, 4, 23, 30, 0, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, instant)], "n bigint, ts timestamp")
    path = os.path.join(_new_dir(), "times")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        write_tsv(df, path)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        back = read_tsv(spark, path).selectExpr("unix_micros(ts) AS us").first()["us"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert back == int(instant.timestamp()) * 1_000_000 + 123456


def test_published_datasets_agree_on_session_ids(spark, data_root):
    from sessionlens.plans.publish import publish_reports

    out = os.path.join(_new_dir(), "reports")
    lines = access_lines(spark, f"{data_root}/sf0.001", ["line_id", "file_name", "line"])
    counts = publish_reports(spark, lines, out)
    hits = read_tsv(spark, os.path.join(out, "labelled_hits"))
    durations = read_tsv(spark, os.path.join(out, "session_time_per_ip_per_session"))
    url_hits = read_tsv(spark, os.path.join(out, "hitCnt_per_Disturl_per_session"))
    labelled = {(r[0], r[1]) for r in hits.select("client_ip", "session_id").distinct().collect()}
    assert {(r[0], r[1]) for r in durations.select("client_ip", "session_id").collect()} == labelled
    assert {(r[0], r[1]) for r in url_hits.select("client_ip", "session_id").distinct().collect()} == labelled
    assert counts["labelled_hits"] == hits.count()
    assert sum(r[0] for r in url_hits.select("hits").collect()) == counts["labelled_hits"]


def test_reports_from_stored_hits_agree_with_each_other(spark, data_root):
    from sessionlens.plans.publish import reports_from_stored_hits

    reports = {r["dataset"]: r for r in reports_from_stored_hits(spark, f"{data_root}/sf0.001").collect()}
    assert len(reports) == 7
    assert reports["sessionize_log"]["rows"] == reports["url_hits_per_session"]["total"] > 0
    sessions = reports["session_durations"]["rows"]
    assert sessions == reports["sessionize_log"]["total"] == reports["sessions_per_visitor"]["total"]


def test_report_job_from_stored_hits(spark, data_root, capsys):
    from sessionlens.plans.ingest import store_lines
    from sessionlens.plans.publish import DATASETS, main

    lines = access_lines(spark, f"{data_root}/sf0.001", ["line_id", "file_name", "line"])
    hits = store_lines(lines, os.path.join(_new_dir(), "hits")).kept
    main(["--hits", hits, "--output", _new_dir()])
    printed = [row.split("\t")[0] for row in capsys.readouterr().out.strip().splitlines()]
    assert printed == [name for name in DATASETS if name != "badrecords"]


def test_rewrite_replaces_earlier_output(spark):
    path = os.path.join(_new_dir(), "report")
    write_tsv(spark.range(10).withColumnRenamed("id", "n"), path)
    small = spark.range(3).withColumnRenamed("id", "n")
    write_tsv(small, path)
    write_tsv(small, path)
    assert sorted(r[0] for r in read_tsv(spark, path).collect()) == [0, 1, 2]


def test_ingest_restart_takes_nothing_twice(spark, data_root):
    folder = f"{data_root}/sf0.001"
    run = _new_dir()
    ledger = os.path.join(run, "ledger")
    names = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
    read_table(spark, folder, "ingest_ledger").select(*names).write.parquet(ledger)
    lines = access_lines(spark, folder, ["line_id", "file_name", "line_no", "line", "delivered_at"])
    first = ingest_pending(spark, lines, ledger, os.path.join(run, "out"), "first")
    taken = first.count()
    assert taken > 0
    again = ingest_pending(spark, lines, ledger, os.path.join(run, "out"), "second")
    assert again.count() == 0
    entries = spark.read.parquet(ledger)
    assert entries.select("entry_id").distinct().count() == entries.count()
    mine = entries.filter(F.col("run_id") == "first")
    assert mine.filter(F.col("status") == "committed").agg(F.sum("lines_committed")).first()[0] == taken
    assert committed_lines(spark, ledger, os.path.join(run, "out")).count() == taken


def test_later_runs_keep_what_earlier_ones_committed(spark, monkeypatch):
    import datetime as dt

    from sessionlens.plans import incremental

    run = _new_dir()
    ledger, out = os.path.join(run, "ledger"), os.path.join(run, "out")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(ledger)
    noon = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)
    # Made up for the test: lines of three files that land on one day.
    rows = [(i, f"f{i}", 1, "not a log line", noon + dt.timedelta(hours=i)) for i in range(3)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string, delivered_at timestamp")

    def stored():
        return sorted(r["line_id"] for r in committed_lines(spark, ledger, out).collect())

    ingest_pending(spark, lines.filter("line_id < 2"), ledger, out, "1")
    assert stored() == [0, 1]
    real = incremental.ledger_entries

    def stops(spark, deliveries, run_id, status, first):
        if status == "committed":
            raise RuntimeError("stopped")
        return real(spark, deliveries, run_id, status, first)

    monkeypatch.setattr(incremental, "ledger_entries", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest_pending(spark, lines, ledger, out, "2")
    monkeypatch.setattr(incremental, "ledger_entries", real)
    assert stored() == [0, 1]
    ingest_pending(spark, lines, ledger, out, "3")
    assert stored() == [0, 1, 2]
    with pytest.raises(ValueError, match="id of its own"):
        ingest_pending(spark, lines, ledger, out, "3")


def test_upsert_is_idempotent_and_merges_late_hits(spark):
    run = _new_dir()
    store = os.path.join(run, "store")
    create_store(spark, store)
    base = 1_704_067_200_000
    # Made up for the test: a visitor whose late hit joins two stored sessions.
    early = spark.createDataFrame([("v", base), ("v", base + 1_500_000)], "client_ip string, ts_ms long")
    upsert_sessions(spark, store, early, os.path.join(run, "s0"), 900_000)
    assert spark.read.parquet(store).count() == 2
    late = spark.createDataFrame([("v", base + 800_000)], "client_ip string, ts_ms long")
    upsert_sessions(spark, store, late, os.path.join(run, "s1"), 900_000)
    upsert_sessions(spark, store, late, os.path.join(run, "s2"), 900_000)
    rows = spark.read.parquet(store).collect()
    assert [(r["start_ms"], r["end_ms"], r["duration_ms"]) for r in rows] == [(base, base + 1_500_000, 1_500_000)]


def test_report_job_from_gzip_files(spark, capsys):
    import gzip

    from sessionlens.plans.publish import DATASETS, main

    folder = _new_dir()
    # Made up for the test: two delivered files, one with a damaged line.
    line = (
        '2024-01-01T00:00:{s:02d}.000100Z lb 192.0.2.{ip}:5000 10.0.0.1:80 0.1 0.2 0.3 200 200 0 9 '
        '"GET https://shop.example.com:443/{p} HTTP/1.1" "UA" C T'
    )
    with gzip.open(os.path.join(folder, "a.log.gz"), "wt", encoding="utf-8") as f:
        f.write("\n".join(line.format(s=s, ip=1, p="a") for s in range(3)) + "\n")
    with gzip.open(os.path.join(folder, "b.log.gz"), "wt", encoding="utf-8") as f:
        f.write(line.format(s=5, ip=2, p="b") + "\nnot a log line\n")
    out = _new_dir()
    main(["--input", folder, "--output", out, "--timeout", "15m"])
    printed = dict(row.split("\t") for row in capsys.readouterr().out.strip().splitlines())
    assert {k: int(v) for k, v in printed.items()} == {
        "labelled_hits": 4, "badrecords": 1, "ipDistSesions": 2, "morethantwo": 0,
        "session_time_per_ip_per_session": 2, "avgSessionTimePerIp": 2,
        "hitCnt_per_Disturl_per_session": 2, "longestSessionTimePerIp": 2,
    }
    for name in DATASETS:
        assert os.path.isdir(os.path.join(out, name, "_schema"))
    durations = read_tsv(spark, os.path.join(out, "session_time_per_ip_per_session"))
    assert sorted(r["duration_ms"] for r in durations.collect()) == [0, 2000]


def test_ingest_job_accounts_for_every_line(spark, data_root):
    from sessionlens.plans.ingest import clean_records_to_tables, ingest_to_tables

    folder = f"{data_root}/odd"
    lines = access_lines(spark, folder, ["line_id", "file_name", "line"])
    stored = ingest_to_tables(spark, lines, os.path.join(_new_dir(), "ingest"))
    assert stored.read == lines.count() == stored.kept_rows + stored.set_aside_rows
    assert spark.read.parquet(stored.kept).count() == stored.kept_rows
    assert {r[0] for r in spark.read.parquet(stored.set_aside).select("reason").distinct().collect()} <= {"format", "time"}
    records = read_table(spark, folder, "request_records")
    cleaned = clean_records_to_tables(spark, records, os.path.join(_new_dir(), "records"))
    assert cleaned.read == records.select("record_id").distinct().count()
    assert cleaned.kept_rows + cleaned.set_aside_rows == cleaned.read


def test_ingest_job_fails_when_a_line_is_lost(spark, data_root, monkeypatch):
    from sessionlens.plans import ingest

    real = ingest.classify_lines
    monkeypatch.setattr(ingest, "classify_lines", lambda lines, keep: real(lines, keep=keep).filter(F.col("line_id") % 100 != 7))
    lines = access_lines(spark, f"{data_root}/sf0.001", ["line_id", "file_name", "line"])
    with pytest.raises(ValueError, match="lines read"):
        ingest.ingest_to_tables(spark, lines, os.path.join(_new_dir(), "ingest"))


def test_session_that_moves_to_the_day_before_leaves_nothing_behind(spark):
    run = _new_dir()
    store = os.path.join(run, "store")
    create_store(spark, store)
    midnight = 1_704_067_200_000
    # Made up for the test: one session just after midnight, then a late hit just before it.
    for i, at in enumerate([midnight + 60_000, midnight - 540_000]):
        hits = spark.createDataFrame([("v", at)], "client_ip string, ts_ms long")
        upsert_sessions(spark, store, hits, os.path.join(run, f"s{i}"), 900_000)
    rows = spark.read.parquet(store).collect()
    assert [(r["start_ms"], r["end_ms"]) for r in rows] == [(midnight - 540_000, midnight + 60_000)]
