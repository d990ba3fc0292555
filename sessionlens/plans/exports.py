"""Report storage queries: tab-separated export and replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.context import scratch_dir, stored
from sessionlens.operators import metrics as M
from sessionlens.plans.base import SESSION_DURATIONS_SQL, spans
from sessionlens.sinks.tsv import read_tsv, write_tsv


def tsv_report_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """text: the data lines written for session_durations as a tab-separated dataset."""
    folder = scratch_dir(spark, "tsv-export")
    write_tsv(M.session_durations(spans(spark, sf_dir)), folder)
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "text")


def replace_report_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """session_durations read back after writing it twice over an earlier, different output."""
    folder = scratch_dir(spark, "replaced-report")
    write_tsv(M.session_durations(spans(spark, sf_dir, timeout_ms=21_600_000)), folder)
    durations = stored(M.session_durations(spans(spark, sf_dir)), "session-durations")
    write_tsv(durations, folder)
    write_tsv(durations, folder)
    return read_tsv(spark, folder)


# --- reference SQL (DuckDB) -------------------------------------------------

TSV_REPORT_EXPORT_SQL = f"""
SELECT concat_ws(chr(9), client_ip, session_id, CAST(end_ms AS VARCHAR), CAST(start_ms AS VARCHAR),
                 CAST(duration_ms AS VARCHAR)) AS text
FROM ({SESSION_DURATIONS_SQL}) d"""
REPLACE_REPORT_OUTPUT_SQL = SESSION_DURATIONS_SQL
