"""Tab-separated report datasets.

A dataset is a folder of text part files: one line per row, the values in
column order joined by one tab, numbers as Spark prints them, text verbatim, a
null as an empty field; no header, no quoting, no escaping.  The schema is
stored as JSON in ``_schema`` inside the folder, a name every Spark reader
skips, so the parts can still be read as one dataset.

Writes replace the folder's earlier contents, so a rerun never adds to an
older output.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

SCHEMA_DIR = "_schema"
# Marks, in the stored schema, text columns that were written without a null.
NEVER_NULL = "never_null"


# Timestamps are written as ISO-8601 with an explicit offset, so the text names
# the same instant whatever the session time zone of the writer or reader.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _as_text(df: DataFrame, name: str) -> F.Column:
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.date_format(col, TIMESTAMP_FORMAT)
    return col.cast("string")


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``text`` column per row: the values joined by tabs, nulls as empty fields."""
    fields = [F.coalesce(_as_text(df, c), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws("\t", *fields).alias("text"))


def write_tsv(df: DataFrame, path: str, observe_rows: bool = False) -> int | None:
    """Write ``df`` to ``path`` as a tab-separated dataset, replacing what was there.

    With ``observe_rows`` the number of rows written is returned, counted
    during the write itself rather than by a second pass.
    """
    obs = Observation()
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    values = [F.count(F.col(f"`{c}`")).alias(f"text{i}") for i, c in enumerate(texts)]
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"), *values)
    tsv_lines(counted).write.mode("overwrite").option("lineSep", "\n").text(path)
    spark, seen = df.sparkSession, obs.get
    never_null = {c for i, c in enumerate(texts) if seen[f"text{i}"] == seen["rows"]}
    schema_json = StructType(
        [StructField(f.name, f.dataType, f.nullable, {NEVER_NULL: True} if f.name in never_null else {}) for f in df.schema]
    ).json()
    spark.createDataFrame([(schema_json,)], "text string").coalesce(1).write.mode("overwrite").text(
        f"{path.rstrip('/')}/{SCHEMA_DIR}"
    )
    return int(seen["rows"]) if observe_rows else None


def read_schema(spark: SparkSession, path: str) -> StructType:
    """The schema stored beside a tab-separated dataset."""
    text = spark.read.text(f"{path.rstrip('/')}/{SCHEMA_DIR}").first()[0]
    return StructType.fromJson(json.loads(text))


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by ``write_tsv`` with its stored schema.

    An empty field is an empty text where the column was written without any
    null, and a null elsewhere.
    """
    stored = read_schema(spark, path)
    schema = StructType([StructField(f.name, f.dataType, f.nullable) for f in stored])
    never_null = {f.name for f in stored if f.metadata.get(NEVER_NULL)}
    rows = (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", False)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return rows.select(*[
        F.when(F.col(f"`{c}`").isNull(), "").otherwise(F.col(f"`{c}`")).alias(c) if c in never_null else F.col(f"`{c}`")
        for c in rows.columns
    ])
