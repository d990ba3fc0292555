"""Ingestion jobs that store their results as tables.

``ingest_to_tables`` parses every line once and writes it once, to the typed
hits or to the quarantined lines.  Row counts are observed during that write,
and the job fails if hits plus quarantined lines differ from the lines read,
so no line is lost or doubled silently.

``clean_records_to_tables`` does the same for shipper records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionlens.context import scratch_dir
from sessionlens.operators import records as R
from sessionlens.operators.ingest import HIT_COLUMNS, classify_lines
from sessionlens.sources.tables import access_lines, read_table


@dataclass(frozen=True)
class StoredTables:
    """Paths and row counts of a job's two output tables."""

    kept: str
    set_aside: str
    read: int
    kept_rows: int
    set_aside_rows: int


def _write_split(rows: DataFrame, valid: Column, path: str) -> StoredTables:
    """Write ``rows`` once, split by ``valid``, counting both parts on the way."""
    counted = Observation()
    split = rows.withColumn("valid", valid).observe(
        counted, F.count_if("valid").alias("kept"), F.count_if(~F.col("valid")).alias("set_aside")
    )
    split.write.mode("overwrite").partitionBy("valid").parquet(path)
    kept, aside = f"{path}/valid=true", f"{path}/valid=false"
    found = counted.get
    for part, n in ((kept, found["kept"]), (aside, found["set_aside"])):
        if not n:
            rows.limit(0).write.mode("overwrite").parquet(part)
    return StoredTables(kept, aside, found["kept"] + found["set_aside"], found["kept"], found["set_aside"])


def store_lines(lines: DataFrame, path: str, keep: list[str] | None = None) -> StoredTables:
    """Write the hits and the quarantined lines of ``lines`` under ``path``.

    ``keep`` names the columns stored besides the line's own fields (default:
    line_id and file_name).
    Only quarantined lines keep their text.  The lines are counted before they
    are parsed; the job fails if as many do not arrive.
    """
    incoming = Observation()
    counted = lines.observe(incoming, F.count(F.lit(1)).alias("read"))
    rows = classify_lines(counted, keep=keep)
    valid = F.col("reason").isNull()
    slim = rows.withColumn("line", F.when(~valid, F.col("line")))
    stored = _write_split(slim, valid, path)
    read = int(incoming.get["read"])
    if stored.read != read:
        raise ValueError(f"{read} lines read, but {stored.kept_rows} kept and {stored.set_aside_rows} set aside")
    return stored


def ingest_to_tables(spark: SparkSession, lines: DataFrame, out_dir: str) -> StoredTables:
    """Store the hits and the quarantined lines under ``out_dir/lines``."""
    return store_lines(lines, f"{out_dir.rstrip('/')}/lines")


def clean_records_to_tables(spark: SparkSession, records: DataFrame, out_dir: str) -> StoredTables:
    """Write the usable records, one per record_id, and those set aside under ``out_dir/records``."""
    usable = F.col("request_time").isNotNull() & F.col("client_ip").isNotNull()
    return _write_split(R.tidy_records(records), usable, f"{out_dir.rstrip('/')}/records")


def ingest_access_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, timed hits of every valid line, as stored by the ingest job."""
    lines = access_lines(spark, sf_dir, ["line_id", "file_name", "line"])
    stored = ingest_to_tables(spark, lines, scratch_dir(spark, "ingested-logs"))
    return spark.read.parquet(stored.kept).select(*HIT_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line that is not a hit, with its raw text and reason, as stored by the ingest job."""
    lines = access_lines(spark, sf_dir, ["line_id", "file_name", "line"])
    stored = ingest_to_tables(spark, lines, scratch_dir(spark, "ingested-logs"))
    return spark.read.parquet(stored.set_aside).select("line_id", "file_name", "line", "reason")


def clean_request_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable shipper records, one per record_id, as stored by the cleaning job."""
    stored = clean_records_to_tables(spark, read_table(spark, sf_dir, "request_records"), scratch_dir(spark, "clean-records"))
    return spark.read.parquet(stored.kept).select(*R.RECORD_COLUMNS)
