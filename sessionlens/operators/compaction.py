"""Merge the small files of a stored dataset into few large ones.

Frequent deliveries leave many small files in each day's folder, which makes
every later read slow.  ``compact_days`` writes the days that have more files
than they need anew.  The new files are complete in a journal folder, and
compared with the old ones, before any old file goes.  A run that stops while
days are being replaced is finished by the next one from that folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from sessionlens.context import stored

JOURNAL_SCHEMA = "staged string, state string"


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """(day, files): the data files in each day's folder.  Folders are listed; no file is read."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    day = F.regexp_extract("path", "/day=([^/]+)/", 1).cast("date")
    return listed.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("files"))


def _digests(rows: DataFrame) -> DataFrame:
    """(day, hits, digest): equal for equal rows, in whatever order and files they are stored."""
    digest = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("hits"), digest.alias("digest"))


def _write_days(rows: DataFrame, path: str, most_rows: int) -> None:
    # Only a day's last file is not full, so a task that gets the rows of several still writes full files.
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
        "maxRecordsPerFile", most_rows).partitionBy("day").parquet(path)


def _stage_full_files(rows: DataFrame, files: DataFrame, path: str, most_rows: int) -> None:
    """Copy stored ``rows`` to ``path``, in the fewest files of at most ``most_rows``.

    A row's place in its day is its place in its present file after the rows of
    the files before, so no day is sorted or numbered in one task.  ``files``
    has the number of rows of each file.
    """
    earlier = Window.partitionBy("day").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select("day", "_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    part = F.floor((F.col("_before") + F.col("_at")) / most_rows)
    _write_days(placed.join(begins, ["day", "_file"]).repartition("day", part).select(*rows.columns), path, most_rows)


def _write_full_files(rows: DataFrame, path: str, most_rows: int) -> None:
    """Write staged ``rows`` over their days at ``path``.  Their files are full already, so each stays together."""
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"))
    _write_days(placed.repartition("day", "_file").select(*rows.columns), path, most_rows)


def _finish_interrupted(spark: SparkSession, path: str, schema: StructType, journal: str, most_rows: int) -> None:
    """Put days in place that an earlier run had staged, but not all replaced."""
    entries = spark.read.schema(JOURNAL_SCHEMA).parquet(journal)
    left = entries.groupBy("staged").agg(F.max(F.col("state") == "done").alias("done")).filter(~F.col("done"))
    for entry in left.collect():
        staged, stored = (spark.read.schema(schema).parquet(p) for p in (entry["staged"], path))
        differing = [r["day"] for r in _digests(staged).join(_digests(stored), ["day", "hits", "digest"], "left_anti").collect()]
        if differing:
            lost, present = (rows.filter(F.col("day").isin(differing)) for rows in (staged, stored))
            if not present.exceptAll(lost).isEmpty():
                raise RuntimeError(f"{path} has new rows in days that a stopped run left incomplete; their old rows are in {entry['staged']}")
            _write_full_files(lost, path, most_rows)
        _note(spark, journal, entry["staged"], "done")


def _note(spark: SparkSession, journal: str, staged: str, state: str) -> None:
    spark.createDataFrame([(staged, state)], JOURNAL_SCHEMA).write.mode("append").parquet(journal)


def compact_days(spark: SparkSession, path: str, schema: StructType, work: str, most_rows: int = 1_000_000) -> DataFrame:
    """(day, files_before, files_after, hits) after leaving each day the fewest files of at most ``most_rows`` rows.

    ``path`` is a Parquet dataset of ``schema`` in folders named by the date
    ``day``, and ``work`` a folder that all runs over it share.  All rows stay,
    verbatim copies too.  Days that have no file too many are not touched, so a
    second run writes nothing.  No other job may write to ``path`` meanwhile.
    The report has a row for each day with rows, counted afterwards.
    """
    journal = f"{work.rstrip('/')}/journal"
    spark.createDataFrame([], JOURNAL_SCHEMA).write.mode("append").parquet(journal)
    _finish_interrupted(spark, path, schema, journal, most_rows)
    rows = spark.read.schema(schema).parquet(path)
    files = stored(rows.groupBy("day", F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("_n")), "file-sizes")
    # One row per day.
    before = data_files(spark, path).join(files.groupBy("day").agg(F.sum("_n").alias("hits")), "day").collect()
    crowded = [r["day"] for r in before if r["files"] > -(-r["hits"] // most_rows)]
    if crowded:
        old = rows.filter(F.col("day").isin(crowded))
        staged = f"{work.rstrip('/')}/days-{uuid.uuid4().hex}"
        _stage_full_files(old, files, staged, most_rows)
        new = spark.read.schema(schema).parquet(staged)
        if not _digests(old).exceptAll(_digests(new)).isEmpty():
            raise RuntimeError(f"the files in {staged} do not hold the rows of {path}; nothing was replaced")
        _note(spark, journal, staged, "ready")
        _write_full_files(new, path, most_rows)
        _note(spark, journal, staged, "done")
        # The staged copies have served; an empty table takes their place.
        new.limit(0).drop("day").write.mode("overwrite").parquet(staged)
    counted = spark.read.schema(schema).parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("hits"))
    had = spark.createDataFrame([(r["day"], r["files"]) for r in before], "day date, files_before bigint")
    after = data_files(spark, path).withColumnRenamed("files", "files_after")
    return counted.join(had, "day").join(after, "day").select("day", "files_before", "files_after", "hits")
