"""Deterministic session ids.

A session is named ``<start ms>.<md5 hex of the visitor key>``: the epoch
milliseconds of its first hit, a dot, and the lower-case hex MD5 of the key's
UTF-8 bytes.  The id is a pure function of the data, so every dataset derived
from one run (or from a retried task) names a session the same way.

The MD5 only shortens the key; an unsalted hash of an IPv4 address can be
reversed by enumeration, so it is not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def session_id(start_ms: Column, key: Column) -> Column:
    """The id of the session starting at ``start_ms`` for visitor ``key``."""
    return F.concat(start_ms.cast("string"), F.lit("."), F.md5(key.cast("binary")))
