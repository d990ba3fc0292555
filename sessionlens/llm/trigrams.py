"""Which trigrams a text must hold for a regular expression to match it.

A query is a list of alternatives, each a set of trigrams in lower case; a text
that matches the expression holds all trigrams of at least one of them.  An
empty set means that any text may match.
"""

from __future__ import annotations

from re import _constants as K
from re import _parser as parser

#: Beyond this many different strings or alternatives, a part of an expression says nothing.
MOST = 64
ANYTHING = [frozenset()]


def _simplest(alternatives: set[frozenset[str]]) -> list[frozenset[str]]:
    """Without the alternatives that another one is part of."""
    kept = [a for a in alternatives if not any(b < a for b in alternatives)]
    return sorted(kept, key=sorted) if len(kept) <= MOST else ANYTHING


def _both(left: list[frozenset[str]], right: list[frozenset[str]]) -> list[frozenset[str]]:
    return _simplest({a | b for a in left for b in right})


def _held(strings: set[str]) -> list[frozenset[str]]:
    """Query for texts that hold one of the strings."""
    return _simplest({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})


def _strings(kind: object, value: object) -> set[str] | None:
    """All strings that a part can match, or None if they are too many to list."""
    if kind is K.LITERAL:
        return {chr(value).lower()}
    if kind is K.IN:
        found = {chr(v).lower() for k, v in value if k is K.LITERAL}
        return found if all(k is K.LITERAL for k, _ in value) and len(found) <= 4 else None
    if kind is K.MAX_REPEAT and value[1] == 1:
        inner = _sequence_strings(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    if kind is K.SUBPATTERN:
        return _sequence_strings(value[-1])
    if kind is K.BRANCH:
        parts = [_sequence_strings(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    return None


def _sequence_strings(parts: object) -> set[str] | None:
    found = {""}
    for kind, value in parts:
        more = _strings(kind, value)
        if more is None or len(found) * len(more) > MOST:
            return None
        found = {a + b for a in found for b in more}
    return found


def _query(parts: object) -> list[frozenset[str]]:
    query, run = ANYTHING, {""}
    for kind, value in parts:
        strings = _strings(kind, value)
        if strings is not None and len(run) * len(strings) <= MOST:
            run = {a + b for a in run for b in strings}
            continue
        # The strings so far stand together in the text; what follows starts a new run.
        query, run = _both(query, _held(run)), strings or {""}
        if strings is None and kind is K.SUBPATTERN:
            query = _both(query, _query(value[-1]))
        elif strings is None and kind is K.BRANCH:
            query = _both(query, _simplest({a for p in value[1] for a in _query(p)}))
        elif strings is None and kind is K.MAX_REPEAT and value[0] > 0:
            query = _both(query, _query(value[2]))
    return _both(query, _held(run))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, one of which every text matching ``pattern`` holds in full."""
    return _query(parser.parse(pattern))
