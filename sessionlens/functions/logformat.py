"""The access-log line grammar and the expressions that apply it.

A load-balancer log line is space separated::

    time balancer client_ip:port backend_ip:port request_secs backend_secs
    response_secs balancer_status backend_status received_bytes sent_bytes
    "method url protocol" "user agent" cipher tls

Only the first sixteen fields are kept; whatever follows the quoted request
is ignored.  A line is a hit only when the pattern below matches the *whole*
line, with nothing trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The log-line pattern: sixteen capture groups, from the time stamp to the
# protocol, then the rest of the line.  Greedy groups take the longest match,
# so an IPv6 client keeps everything before the last colon.
LINE_PATTERN = (
    r'([^ ]*) ([^ ]*) ([^ ]*):([0-9]*) ([^ ]*):([0-9]*) ([.0-9]*) ([.0-9]*) ([.0-9]*) '
    r'(-|[0-9]*) (-|[0-9]*) ([-0-9]*) ([-0-9]*) "([^ ]*) ([^ ]*) (- |[^ ]*)".*'
)

# Whole-line form for Java regex: dot matches every character, \A and \z pin
# the match to the first and last character.
WHOLE_LINE_PATTERN = r"(?s)\A(?:" + LINE_PATTERN + r")\z"

# The sixteen captured fields with their column names and Spark types.
FIELDS: list[tuple[str, str]] = [
    ("ts_iso", "string"),
    ("balancer", "string"),
    ("client_ip", "string"),
    ("client_port", "int"),
    ("backend_ip", "string"),
    ("backend_port", "int"),
    ("request_secs", "double"),
    ("backend_secs", "double"),
    ("response_secs", "double"),
    ("balancer_status", "string"),
    ("backend_status", "string"),
    ("received_bytes", "bigint"),
    ("sent_bytes", "bigint"),
    ("method", "string"),
    ("url", "string"),
    ("protocol", "string"),
]
FIELD_NAMES = [name for name, _ in FIELDS]

# ISO-8601 UTC time text: seconds, an optional 1-9 digit fraction, then Z.
ISO_UTC_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"

# Joins the sixteen groups with single spaces in one regex pass.  No group but
# the last can hold a space, and the last holds one only when it is "- ", so
# splitting on spaces gives the groups back exactly: sixteen parts, or
# seventeen when the protocol is "- ".  A matching line always loses
# characters (15 spaces replace at least 17 delimiters), so "unchanged" means
# "did not match".
_JOINED_GROUPS = " ".join(f"${i}" for i in range(1, 17))


def joined_groups(line: Column) -> Column:
    """The sixteen groups joined by spaces, or the line itself when it does not match."""
    return F.regexp_replace(line, F.lit(WHOLE_LINE_PATTERN), F.lit(_JOINED_GROUPS))


def split_groups(line: Column, joined: Column) -> tuple[Column, Column]:
    """(matched, parts): whether the line matched, and its joined groups split apart."""
    return (joined != line), F.split(joined, " ", -1)


def field_columns(matched: Column, parts: Column) -> list[Column]:
    """Sixteen string columns from ``split_groups``; all null when the line does not match."""
    cols = []
    for i, name in enumerate(FIELD_NAMES):
        value = F.get(parts, i)
        if i == len(FIELD_NAMES) - 1:
            value = F.when(F.size(parts) == 17, F.lit("- ")).otherwise(value)
        cols.append(F.when(matched, value).alias(name))
    return cols


def typed(field: str, text: Column) -> Column:
    """Cast one field's text to its type; empty or malformed numbers become null."""
    kind = dict(FIELDS)[field]
    return text if kind == "string" else text.try_cast(kind)


def iso_instant(ts_iso: Column) -> Column:
    """The UTC instant named by ISO text, or null when the text is not a real instant.

    Microseconds are kept and further fraction digits dropped; the parse does
    not depend on the session time zone because the text carries its ``Z``.
    """
    shaped = ts_iso.rlike(ISO_UTC_PATTERN)
    return F.when(shaped, F.try_to_timestamp(ts_iso, F.lit(ISO_UTC_FORMAT)))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded toward earlier time."""
    return F.unix_millis(ts)


def utc_hour(ts_ms: Column) -> Column:
    """Start of the UTC hour holding an epoch-ms instant, as a timestamp."""
    return F.timestamp_millis(ts_ms - F.pmod(ts_ms, F.lit(3_600_000)))


def utc_day(ts_ms: Column) -> Column:
    """UTC calendar day of an epoch-ms instant, independent of the session time zone."""
    return F.date_from_unix_date(((ts_ms - F.pmod(ts_ms, F.lit(86_400_000))) / 86_400_000).cast("int"))
