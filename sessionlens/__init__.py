"""sessionlens: web-session analytics for load-balancer access logs, on Spark.

The library turns raw access-log lines into typed hits, sets malformed lines
aside, groups each visitor's hits into sessions and reports session counts,
durations, averages, unique URLs and the most engaged visitors.  Every
operator is a ``DataFrame -> DataFrame`` function meant for ``df.transform``;
Spark plans and runs all of the work.

Modules:

- ``sources``   tables and log folders in, batch and streaming
- ``functions`` column expressions: the log-line grammar, event time, ids
- ``operators`` ingestion, sessionization, session metrics, audits
- ``sinks``     tab-separated reports with a schema file beside them
- ``plans``     whole jobs: the named queries and the report publisher
- ``streaming`` the same session metrics over logs that keep arriving
"""

from sessionlens.operators.ingest import ingest_lines, parse_lines, quarantine_lines
from sessionlens.operators.sessions import sessionize_anchored, sessionize_gap

__all__ = [
    "ingest_lines",
    "parse_lines",
    "quarantine_lines",
    "sessionize_anchored",
    "sessionize_gap",
]
