"""Keyed pseudonyms: the same name for the same value, not to be traced back without the secret."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text's UTF-8 bytes as 64 lower-case hex digits; null for null.

    The secret travels inside the function.  As part of a built-in expression
    it would stand in query plans, and so in Spark's event logs.
    """

    @F.pandas_udf("string")
    def named(values: pd.Series) -> pd.Series:
        known = {v: hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values.dropna().unique()}
        return values.map(known)

    return named(value)
