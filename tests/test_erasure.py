"""Erasing a visitor from stored datasets; addresses and lines are made up for these tests."""

from __future__ import annotations

import glob
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sessionlens.plans.erasure import StoredDataset, erase_visitor

GONE, SIMILAR = "10.1.2.3", "10.1.2.33"


@pytest.fixture
def store(spark, tmp_path):
    """Hits by day, one day of which is the visitor's alone, and quarantined lines."""
    hits = [(GONE, "2024-03-04", 1), (GONE, "2024-03-05", 2), (SIMILAR, "2024-03-05", 3), (None, "2024-03-05", 4), (SIMILAR, "2024-03-06", 5)]
    lines = [f"x {GONE}:80 y", f"{SIMILAR} x", f"a{GONE}", f"{GONE}", f"<{GONE}>", f"1.{GONE}", "10x1y2z3", None, ""]
    spark.createDataFrame(hits, "client_ip string, day string, n int").selectExpr("client_ip", "n", "date(day) AS day").write.partitionBy(
        "day").parquet(f"{tmp_path}/hits")
    spark.createDataFrame([(t,) for t in lines], "line string").write.parquet(f"{tmp_path}/lines")
    return [
        StoredDataset("hits", f"{tmp_path}/hits", partitioned_by=["day"]),
        StoredDataset("lines", f"{tmp_path}/lines", address=None, text="line"),
    ]


def test_no_file_keeps_the_address_and_other_rows_stay(spark, store):
    report = {r["dataset"]: tuple(r)[1:] for r in erase_visitor(spark, GONE, store).collect()}
    assert report == {"hits": (5, 2, 3), "lines": (9, 3, 6)}
    files = [f for d in store for f in glob.glob(f"{d.path}/**/*.parquet", recursive=True)]
    values = [row for f in files for row in pq.ParquetFile(f).read().to_pylist()]
    assert sorted(v["n"] for v in values if "n" in v) == [3, 4, 5]
    assert all(v.get("client_ip") != GONE for v in values)
    assert {v["line"] for v in values if "line" in v} == {f"{SIMILAR} x", f"a{GONE}", f"1.{GONE}", "10x1y2z3", None, ""}


def test_untouched_days_and_a_second_run_write_nothing(spark, store):
    day = f"{store[0].path}/day=2024-03-06/*.parquet"
    before = glob.glob(day)
    erase_visitor(spark, GONE, store)
    assert glob.glob(day) == before
    files = sorted(glob.glob(f"{store[0].path}/**", recursive=True) + glob.glob(f"{store[1].path}/**", recursive=True))
    again = erase_visitor(spark, GONE, store).collect()
    assert [r["rows_removed"] for r in again] == [0, 0]
    assert sorted(glob.glob(f"{store[0].path}/**", recursive=True) + glob.glob(f"{store[1].path}/**", recursive=True)) == files


def test_days_without_the_visitor_are_not_copied(monkeypatch, spark, store):
    write, days = DataFrameWriter.parquet, []

    def watched(self, target, *a, **b):
        plan = self._df._jdf.queryExecution().optimizedPlan().toString()
        days.append(set(re.findall(r"\d{4}-\d\d-\d\d", plan)))
        return write(self, target, *a, **b)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    erase_visitor(spark, GONE, store[:1])
    assert days[0] == {"2024-03-04", "2024-03-05"}


def test_partitions_of_two_columns(spark, tmp_path):
    path = f"{tmp_path}/hits"
    hits = [(GONE, 1, 1), (SIMILAR, 1, 1), (SIMILAR, 1, 2), (SIMILAR, 2, 1), (GONE, 2, 2), (None, 2, 2)]
    spark.createDataFrame(hits, "client_ip string, week int, hour int").write.partitionBy("week", "hour").parquet(path)
    untouched = [f for part in ("week=1/hour=2", "week=2/hour=1") for f in glob.glob(f"{path}/{part}/*.parquet")]
    report = erase_visitor(spark, GONE, [StoredDataset("hits", path, partitioned_by=["week", "hour"])]).first()
    assert tuple(report) == ("hits", 6, 2, 4)
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(str(r) for r in spark.createDataFrame(
        [h for h in hits if h[0] != GONE], "client_ip string, week int, hour int").collect())
    assert untouched == [f for part in ("week=1/hour=2", "week=2/hour=1") for f in glob.glob(f"{path}/{part}/*.parquet")]
