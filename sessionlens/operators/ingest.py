"""Ingestion: raw log lines to typed, timed hits, with a quarantine for the rest.

Every step is a projection or a filter over the line table, so Spark runs it
as one pipelined, code-generated stage per input split: no shuffle.  The
line pattern is applied once per line (see ``functions.logformat``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.logformat import (
    FIELD_NAMES,
    epoch_ms,
    field_columns,
    iso_instant,
    joined_groups,
    split_groups,
    typed,
)

HIT_COLUMNS = ["line_id", *FIELD_NAMES, "ts", "ts_ms"]


def parse_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Split each line into its sixteen text fields; all sixteen are null when it does not match.

    ``keep`` names input columns carried through (default: ``line_id``).
    No casting and no time check happens here.
    """
    keep = ["line_id"] if keep is None else keep
    line = F.col(line_col)
    staged = lines.select(*keep, line.alias("_line"), joined_groups(line).alias("_joined"))
    matched, parts = split_groups(F.col("_line"), F.col("_joined"))
    split = staged.select(*keep, matched.alias("_matched"), parts.alias("_parts"))
    return split.select(*keep, *field_columns(F.col("_matched"), F.col("_parts")))


def _classified(lines: DataFrame, line_col: str, keep: list[str], keep_line: bool = True) -> DataFrame:
    """Parsed, typed and timed rows plus a reject reason (null for a valid hit)."""
    parsed = parse_lines(lines, line_col, keep=[*keep, line_col])
    ts = iso_instant(F.col("ts_iso"))
    typed_cols = [typed(name, F.col(name)).alias(name) for name in FIELD_NAMES]
    raw = [F.col(line_col)] if keep_line else []
    staged = parsed.select(*keep, *raw, *typed_cols, ts.alias("ts"))
    reason = (
        F.when(F.col("ts_iso").isNull(), F.lit("format"))
        .when(F.col("ts").isNull(), F.lit("time"))
    )
    timed = staged.withColumn("ts_ms", epoch_ms(F.col("ts"))).withColumn("reject_reason", reason)
    return _evaluated_once(timed)


def _evaluated_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element explode so filters stay above it.

    Without it, Catalyst pushes a filter on parsed values (such as
    ``reject_reason IS NULL``) below the projection by inlining the parse,
    and the line pattern would then run once in the filter and again in the
    projection.  A predicate on generator output cannot be pushed below the
    generator, so the pattern runs exactly once per line.
    """
    row = F.explode(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))).alias("_row")
    return df.select(row).select("_row.*")


def ingest_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed hits: every line that matches the grammar and names a real UTC instant.

    Verbatim copies each give a row.  Columns: ``keep`` (default ``line_id``),
    the sixteen typed fields, ``ts`` (microseconds) and ``ts_ms`` (epoch ms,
    rounded toward earlier time).
    """
    keep = ["line_id"] if keep is None else keep
    rows = _classified(lines, line_col, keep, keep_line=False)
    return rows.filter(F.col("reject_reason").isNull()).select(*keep, *FIELD_NAMES, "ts", "ts_ms")


def quarantine_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Every line that is not a hit, verbatim, with ``reason`` 'format' or 'time'.

    'format': the line does not match the grammar as a whole (empty lines
    included); 'time': it matches but its first field is not a real instant.
    """
    keep = ["line_id", "file_name"] if keep is None else keep
    rows = _classified(lines, line_col, keep)
    return rows.filter(F.col("reject_reason").isNotNull()).select(
        *keep, F.col(line_col), F.col("reject_reason").alias("reason")
    )


def classify_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per line: ``keep``, the typed hit columns and ``reason`` (null for hits).

    Use this when both the hits and the quarantine are needed from one scan:
    persist or write it once, then filter on ``reason``.
    """
    keep = ["line_id", "file_name"] if keep is None else keep
    rows = _classified(lines, line_col, keep)
    return rows.select(*keep, F.col(line_col), *FIELD_NAMES, "ts", "ts_ms", F.col("reject_reason").alias("reason"))
