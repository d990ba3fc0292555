"""Read the project's Parquet tables.

Tables live in one folder as ``<name>.parquet``.  Selecting the needed columns
here keeps the Parquet scan's ``ReadSchema`` narrow; filters written later on
the returned DataFrame are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Load table ``name`` from ``base_dir``, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def access_lines(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Raw log lines: line_id, file_name, line_no, line, delivered_at."""
    return read_table(spark, base_dir, "access_lines", columns)

