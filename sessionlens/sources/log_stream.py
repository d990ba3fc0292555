"""Streaming inputs: log lines and shipper records as they land in a folder.

Each file landing in the folder is new input; ``files_per_batch`` bounds a
micro-batch.  Besides data rows the producer may write *heartbeat* rows: rows
whose ``clock`` column is set and whose data is null.  A heartbeat moves
event time forward without being data, so an idle or finished source still
advances the watermark and closes the sessions waiting on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_STREAM_SCHEMA = "line_id bigint, file_name string, line string, clock timestamp"

RECORD_STREAM_SCHEMA = (
    "record_id bigint, request_time timestamp, balancer string, client_ip string, client_port int, "
    "backend_ip string, backend_port int, request_secs double, backend_secs double, response_secs double, "
    "balancer_status string, backend_status string, received_bytes bigint, sent_bytes bigint, "
    "method string, url string, protocol string, user_agent string, ingested_at timestamp, clock timestamp"
)

#: What sessions need of a parsed hit.
HIT_STREAM_SCHEMA = "client_ip string, ts_ms bigint, clock timestamp"


def line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming rows of (line_id, file_name, line, clock) from Parquet files in ``folder``."""
    return (
        spark.readStream.schema(LINE_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def record_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming request records (plus ``clock`` heartbeats) from Parquet files in ``folder``."""
    return (
        spark.readStream.schema(RECORD_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def stored_hit_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming hits of (client_ip, ts_ms, clock) that another stream has parsed and stored in ``folder``."""
    return (
        spark.readStream.schema(HIT_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
