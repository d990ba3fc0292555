"""Session timeouts written as the time part of an ISO-8601 period.

``15m``, ``PT15M``, ``1h30m``, ``90s`` and ``2h`` are accepted, in either case:
hours, minutes and seconds, each at most once and in that order.  Fractions of
a second are dropped.  Milliseconds are given as an integer, not as text.
"""

from __future__ import annotations

import re

_PERIOD = re.compile(r"(?:PT)?(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:[.][0-9]+)?S)?", re.IGNORECASE)
_UNITS_MS = (3_600_000, 60_000, 1_000)


def timeout_ms(value: str | int) -> int:
    """Milliseconds in a timeout such as ``15m``; integers pass through."""
    if isinstance(value, int):
        if value < 0:
            raise ValueError("timeout must not be negative")
        return value
    parts = _PERIOD.fullmatch(value.strip())
    if not parts:
        raise ValueError(f"not a timeout period: {value!r}")
    return sum(int(amount or 0) * unit for amount, unit in zip(parts.groups(), _UNITS_MS))
