"""The page that a URL names: its path, without scheme, host, port, query and fragment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, host and port, then the path up to the first '?' or '#'.
PAGE_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+([^?#]*)"


def page_of(url: Column) -> Column:
    """The path of ``url``, case kept; empty where the text doesn't begin with a scheme and a host."""
    return F.regexp_extract(url, PAGE_PATTERN, 1)
