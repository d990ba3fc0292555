"""Delivered log files: a folder of (gzip) text files, one row per line.

Spark decompresses by file extension (``.gz``), reads every file under the
folder (sub-folders included), and skips names starting with ``_`` or ``.``.
Lines end only at ``\\n``, so a carriage return or trailing space inside a
line is kept.  A gzip file cannot be split, so each file is one task: large
deployments should deliver many moderate files rather than one huge one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``value``: every line of every file under ``folder``, without its newline."""
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with ``line_id``, ``file_name`` and ``line``, ready for ingestion.

    ``line_id`` is unique within one read (it depends on the input splits,
    which are fixed for a given set of files).
    """
    raw = scan_log_folder(spark, folder)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )
