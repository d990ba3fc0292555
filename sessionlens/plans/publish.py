"""The session report job: log lines in, eight tab-separated datasets out.

Run it from the command line::

    spark-submit --py-files sessionlens.zip sessionlens/plans/publish.py \
        --input <log folder> --output <folder> [--timeout 15m]

or call ``publish_reports`` with a DataFrame of lines.  The job parses every
line once, sessionizes the valid hits once, and derives all datasets from
those two staged tables, so session ids agree across every output.  Where the
hits are stored already, ``reports_from_hits`` starts from them and parses
nothing; on the command line, give their folder as ``--hits``.  Staged
tables are written as Parquet under the session's checkpoint folder, which
both cuts the lineage and lets a lost executor's work be re-read rather than
recomputed from the raw logs.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.context import scratch_dir
from sessionlens.functions.periods import timeout_ms as parse_timeout
from sessionlens.operators import metrics as M
from sessionlens.operators.ingest import HIT_COLUMNS
from sessionlens.operators.sessions import sessionize_gap
from sessionlens.plans.ingest import store_lines
from sessionlens.sinks.tsv import read_tsv, write_tsv
from sessionlens.sources.log_text import log_lines
from sessionlens.sources.tables import access_lines

# Names of the eight stored datasets, in the order they are written.
DATASETS = [
    "labelled_hits",
    "badrecords",
    "ipDistSesions",
    "morethantwo",
    "session_time_per_ip_per_session",
    "avgSessionTimePerIp",
    "hitCnt_per_Disturl_per_session",
    "longestSessionTimePerIp",
]

# The published counts show the first dataset's name masked.
REPORTED_NAMES = {"labelled_hits": "***"}

# The query that each dataset derived from hits equals, and the control sum over its rows.
CONTROL_SUMS = {
    "labelled_hits": ("sessionize_log", "count(DISTINCT session_id)"),
    "ipDistSesions": ("sessions_per_visitor", "sum(sessions)"),
    "morethantwo": ("returning_visitors", "sum(sessions)"),
    "session_time_per_ip_per_session": ("session_durations", "sum(duration_ms)"),
    "avgSessionTimePerIp": ("avg_session_per_visitor", "sum(avg_ms)"),
    "hitCnt_per_Disturl_per_session": ("url_hits_per_session", "sum(hits)"),
    "longestSessionTimePerIp": ("longest_session_per_visitor", "sum(longest_ms)"),
}

LABELLED_COLUMNS = [*HIT_COLUMNS, "session_id"]


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_reports(
    spark: SparkSession, lines: DataFrame, out_dir: str, timeout: int | str = "15m", returning_min: int = 1
) -> dict[str, int]:
    """Write the eight datasets under ``out_dir`` and return the rows written to each.

    ``lines`` needs line_id, file_name and line.  Earlier output under
    ``out_dir`` is replaced dataset by dataset.
    """
    stored = store_lines(lines, scratch_dir(spark, "report-lines"))
    rejected = spark.read.parquet(stored.set_aside).select("line_id", "file_name", "line", "reason")
    counts = reports_from_hits(spark.read.parquet(stored.kept), out_dir, timeout, returning_min)
    counts["badrecords"] = write_tsv(rejected, f"{out_dir.rstrip('/')}/badrecords", True)
    return {name: counts[name] for name in DATASETS}


def reports_from_hits(hits: DataFrame, out_dir: str, timeout: int | str = "15m", returning_min: int = 1) -> dict[str, int]:
    """Write the datasets that follow from a stored table of hits, all but the rejected lines; return the rows of each."""
    timeout = parse_timeout(timeout)
    stage = scratch_dir(hits.sparkSession, "session-reports")
    hits = hits.select(*HIT_COLUMNS)
    labelled = _stage(sessionize_gap(hits, timeout).select(*LABELLED_COLUMNS, "session_start_ms"), f"{stage}/labelled")
    durations = _stage(M.session_durations(labelled), f"{stage}/durations")
    per_visitor = M.sessions_per_visitor(durations)

    outputs = {
        "labelled_hits": labelled.select(*LABELLED_COLUMNS),
        "ipDistSesions": per_visitor,
        "morethantwo": M.returning_visitors(per_visitor, returning_min),
        "session_time_per_ip_per_session": durations,
        "avgSessionTimePerIp": M.avg_session_per_visitor(durations),
        "hitCnt_per_Disturl_per_session": M.url_hits_per_session(labelled),
        "longestSessionTimePerIp": M.longest_session_per_visitor(durations),
    }
    base = out_dir.rstrip("/")
    # The datasets only read the staged tables, so their writes run as
    # concurrent Spark jobs and share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = {name: pool.submit(write_tsv, outputs[name], f"{base}/{name}", True) for name in outputs}
        return {name: future.result() for name, future in futures.items()}


def publish_session_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """dataset, rows: run the report job over ``access_lines`` into a fresh folder."""
    lines = access_lines(spark, sf_dir, ["line_id", "file_name", "line"])
    counts = publish_reports(spark, lines, scratch_dir(spark, "published-reports"))
    return spark.createDataFrame([(REPORTED_NAMES.get(k, k), counts[k]) for k in DATASETS], "dataset string, rows bigint")


def reports_from_stored_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """dataset, rows, total: the session reports derived from a stored table of hits alone, with a control sum of each.

    The ingest job stores the hits of ``access_lines`` first.  The sums are
    taken from the written datasets.
    """
    lines = access_lines(spark, sf_dir, ["line_id", "file_name", "line"])
    hits = spark.read.parquet(store_lines(lines, scratch_dir(spark, "stored-hits")).kept)
    out_dir = scratch_dir(spark, "reports-from-hits")
    counts = reports_from_hits(hits, out_dir)
    return reduce(DataFrame.union, [
        read_tsv(spark, f"{out_dir}/{name}").agg(F.coalesce(F.expr(total), F.lit(0)).cast("long").alias("total")).select(
            F.lit(query).alias("dataset"), F.lit(counts[name]).cast("long").alias("rows"), "total")
        for name, (query, total) in CONTROL_SUMS.items()
    ])


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: publish the eight datasets for a folder of log files."""
    parser = argparse.ArgumentParser(description="Publish the session reports for a folder of access logs.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder of (gzip) log files")
    source.add_argument("--hits", help="folder of hits that the ingest job stored")
    parser.add_argument("--output", required=True, help="folder to write the eight datasets into")
    parser.add_argument("--timeout", default="15m", help="inactivity timeout, such as 15m or 1h30m")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("session-reports").getOrCreate()
    if args.hits:
        counts = reports_from_hits(spark.read.parquet(args.hits), args.output, args.timeout)
    else:
        counts = publish_reports(spark, log_lines(spark, args.input), args.output, args.timeout)
    for name, rows in counts.items():
        print(f"{name}\t{rows}")


if __name__ == "__main__":
    main()


def _dataset_sql() -> dict[str, str]:
    from sessionlens.plans import base, hits, sessions

    return {
        "labelled_hits": sessions.SESSIONIZE_LOG_SQL,
        "badrecords": hits.QUARANTINE_BAD_LINES_SQL,
        "ipDistSesions": sessions.SESSIONS_PER_VISITOR_SQL,
        "morethantwo": sessions.RETURNING_VISITORS_SQL,
        "session_time_per_ip_per_session": base.SESSION_DURATIONS_SQL,
        "avgSessionTimePerIp": sessions.AVG_SESSION_PER_VISITOR_SQL,
        "hitCnt_per_Disturl_per_session": sessions.URL_HITS_PER_SESSION_SQL,
        "longestSessionTimePerIp": sessions.LONGEST_SESSION_PER_VISITOR_SQL,
    }


# Reference SQL (DuckDB): each dataset's row count, and control sum, from its query's own reference SQL.
PUBLISH_SESSION_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{REPORTED_NAMES.get(k, k)}' AS dataset, count(*) AS rows FROM ({sql}) q" for k, sql in _dataset_sql().items()
)
REPORTS_FROM_STORED_HITS_SQL = " UNION ALL ".join(
    f"SELECT '{query}' AS dataset, count(*) AS rows, CAST(coalesce({total}, 0) AS BIGINT) AS total FROM ({_dataset_sql()[k]}) q"
    for k, (query, total) in CONTROL_SUMS.items()
)
