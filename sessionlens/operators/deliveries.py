"""Delivery audits: repeated lines and the file manifest check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """line, copies, first_line_id, files for every line text seen two or more times.

    A count per hash finds the few lines that may be repeated, and only those
    are grouped by their text.
    """
    hashed = lines.withColumn("_hash", F.xxhash64("line"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash")
    per = hashed.join(repeated, "_hash", "left_semi").groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_id").alias("first_line_id"),
        F.count_distinct("file_name").alias("files"),
    )
    return per.filter(F.col("copies") >= 2)


def reconcile_deliveries(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (file_name, delivered_at) listed or found, with expected and found lines.

    status: 'unlisted' (not in the manifest), 'missing' (no lines), 'short',
    'extra' or 'complete'; copy_no numbers the deliveries of a file by time.
    """
    listed = manifest.groupBy("file_name", "delivered_at").agg(F.max("line_count").alias("expected_lines"))
    found = lines.groupBy("file_name", "delivered_at").agg(F.count(F.lit(1)).alias("found_lines"))
    both = listed.join(found, ["file_name", "delivered_at"], "full_outer").withColumn(
        "found_lines", F.coalesce("found_lines", F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("expected_lines").isNull(), "unlisted")
        .when(F.col("found_lines") == 0, "missing")
        .when(F.col("found_lines") < F.col("expected_lines"), "short")
        .when(F.col("found_lines") > F.col("expected_lines"), "extra")
        .otherwise("complete")
    )
    copies = Window.partitionBy("file_name").orderBy("delivered_at")
    return both.select(
        "file_name",
        "delivered_at",
        "expected_lines",
        "found_lines",
        status.alias("status"),
        F.row_number().over(copies).cast("int").alias("copy_no"),
    )
