"""Compaction keeps every row, leaves the fewest files, and mends what a stopped run left."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sessionlens.operators import compaction
from sessionlens.operators.compaction import compact_days, data_files

DAYS = [dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 6)]


@pytest.fixture
def store(spark, tmp_path):
    """Three days: 25 rows in 7 files, 3 rows in 3 files, and 10 rows in one file."""
    rows = spark.range(38).select(
        F.when(F.col("id") < 25, F.lit(DAYS[0])).when(F.col("id") < 28, F.lit(DAYS[1])).otherwise(F.lit(DAYS[2])).alias("day"),
        F.when(F.col("id") % 5 != 0, F.concat(F.lit("hit "), F.col("id") % 4)).alias("url"), "id",
    )
    path = str(tmp_path / "hits")
    for i in range(7):
        part = rows.filter((F.col("id") % 7 == i) & (F.col("day") < F.lit(DAYS[2]))) if i else rows.filter((F.col("id") % 7 == 0) | (F.col("day") == F.lit(DAYS[2])))
        part.drop("id").coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    return path, spark.read.parquet(path).schema, str(tmp_path / "work")


def contents(spark, path):
    return Counter((r["day"], r["url"]) for r in spark.read.parquet(path).collect())


def names(spark, path):
    return {r[0] for r in spark.read.format("binaryFile").load(path).select("path").collect()}


def test_fewest_files_and_the_same_rows(spark, store):
    path, schema, work = store
    had = contents(spark, path)
    files = {r["day"]: r["files"] for r in data_files(spark, path).collect()}
    assert files == {DAYS[0]: 7, DAYS[1]: 3, DAYS[2]: 1}
    report = {tuple(r) for r in compact_days(spark, path, schema, work, most_rows=10).collect()}
    assert report == {(DAYS[0], 7, 3, 25), (DAYS[1], 3, 1, 3), (DAYS[2], 1, 1, 10)}
    assert contents(spark, path) == had
    written = names(spark, path)
    again = {tuple(r) for r in compact_days(spark, path, schema, work, most_rows=10).collect()}
    assert again == {(DAYS[0], 3, 3, 25), (DAYS[1], 1, 1, 3), (DAYS[2], 1, 1, 10)}
    assert names(spark, path) == written


def test_each_copy_reads_the_rows_once(monkeypatch, spark, store):
    path, schema, work = store
    had, write, scans = contents(spark, path), DataFrameWriter.parquet, []

    def watched(self, target, *a, **b):
        scans.append(self._df._jdf.queryExecution().optimizedPlan().toString().count("Relation [url#"))
        return write(self, target, *a, **b)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    compact_days(spark, path, schema, work, most_rows=10)
    assert contents(spark, path) == had and max(scans) == 1


def test_nothing_is_replaced_by_an_incomplete_copy(monkeypatch, spark, store):
    path, schema, work = store
    written, digests = names(spark, path), compaction._digests
    monkeypatch.setattr(compaction, "_digests", lambda rows: digests(rows.filter("url IS NOT NULL") if "/work/" in rows.inputFiles()[0] else rows))
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        compact_days(spark, path, schema, work, most_rows=10)
    assert names(spark, path) == written


def stop_while_replacing(monkeypatch, spark, store):
    """Run the job up to the replacement, which loses a day's rows and then fails."""
    path, schema, work = store
    write = compaction._write_full_files

    def stop(rows, target, most_rows):
        if target != path:
            return write(rows, target, most_rows)
        rows.limit(0).drop("day").write.mode("overwrite").parquet(f"{path}/day={DAYS[0]}")
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_write_full_files", stop)
        with pytest.raises(OSError):
            compact_days(spark, path, schema, work, most_rows=10)


def test_the_next_run_finishes_a_stopped_one(monkeypatch, spark, store):
    path, schema, work = store
    had = contents(spark, path)
    stop_while_replacing(monkeypatch, spark, store)
    assert contents(spark, path) != had
    report = {(r["day"], r["files_after"], r["hits"]) for r in compact_days(spark, path, schema, work, most_rows=10).collect()}
    assert report == {(DAYS[0], 3, 25), (DAYS[1], 1, 3), (DAYS[2], 1, 10)}
    assert contents(spark, path) == had


def test_rows_added_after_a_stop_are_not_overwritten(monkeypatch, spark, store):
    path, schema, work = store
    stop_while_replacing(monkeypatch, spark, store)
    spark.createDataFrame([("late", DAYS[0])], "url string, day date").write.mode("append").partitionBy("day").parquet(path)
    with pytest.raises(RuntimeError, match="new rows"):
        compact_days(spark, path, schema, work, most_rows=10)
    assert (DAYS[0], "late") in contents(spark, path)


def test_an_empty_dataset(spark, store, tmp_path):
    _, schema, work = store
    path = str(tmp_path / "nothing")
    spark.createDataFrame([], schema).write.partitionBy("day").parquet(path)
    assert compact_days(spark, path, schema, work).collect() == []
