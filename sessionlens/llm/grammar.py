"""Re-Pair grammars over token ids.

A frequent pair of neighbouring ids is replaced by a new id, again and again,
until no pair is frequent enough.  Each round replaces all pairs that are
nearly as frequent as the most frequent one, so a long sequence needs few
passes, and only looks where a frequent pair can still be.  The rules, with the number of original ids that each new id stands
for, allow decoding from any position.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

#: Ids from here on stand for pairs.
FIRST_RULE = 1 << 24
HASH_BITS = 20


@dataclass
class Grammar:
    """``sequence`` of ids; id FIRST_RULE + i stands for the two ids in ``rules[i]`` and for ``lengths[i]`` original ids."""

    sequence: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys * np.int64(-7046029254386353131)) >> np.int64(64 - bits)) & ((1 << bits) - 1)


def _frequent_pairs(keys: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each key that owns one (others: -1), the key that each slot stands for, and how often that key occurs.

    If any key occurs ``least`` times, so does one that owns a slot.
    """
    bits = min(HASH_BITS, len(keys).bit_length() + 1)
    wanted = _slots(keys, bits)
    owner = np.full(1 << bits, -1, dtype=np.int64)
    owner[wanted] = keys

    def tally() -> tuple[np.ndarray, np.ndarray]:
        slots = np.where(owner[wanted] == keys, wanted, -1)
        return slots, np.bincount(slots + 1, minlength=(1 << bits) + 1)[1:]

    slots, counts = tally()
    if counts.max() < least:
        # Frequent keys may have lost their slots to rare ones.
        lost, times = np.unique(keys[slots < 0], return_counts=True)
        lost = lost[times >= least]
        if len(lost):
            owner[_slots(lost, bits)] = lost
            slots, counts = tally()
    return slots, owner, counts


def compress(ids: np.ndarray, least: int = 32, step: int = 8, rounds: int | None = None) -> Grammar:
    """Grammar of ``ids`` (each below FIRST_RULE); pairs seen fewer than ``least`` times stay as they are.

    A round takes every pair that occurs at least 1 / ``step`` as often as the
    most frequent one.  Without a number of ``rounds`` they go on until no pair
    is seen ``least`` times.
    """
    sequence = np.array(ids, dtype=np.uint32)
    rules, lengths = [np.zeros((0, 2), dtype=np.int64)], np.zeros(0, dtype=np.int64)
    # Where a pair begins that may be frequent.  A rare pair never becomes frequent again: only pairs with a new id do.
    candidates = np.arange(len(sequence) - 1)
    for _ in count() if rounds is None else range(rounds):
        if not len(candidates):
            break
        keys = (sequence[candidates].astype(np.int64) << 32) | sequence[candidates + 1]
        slots, owner, counts = _frequent_pairs(keys, least)
        top = int(counts.max())
        if top < least:
            break
        chosen = np.append(counts >= max(least, top // step), False)
        picked = np.flatnonzero(chosen[slots])
        at = candidates[picked]
        # Of overlapping pairs, every other one is replaced, from the left.
        places = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, places, 0))
        alternate = (places - run_start) % 2 == 0
        at, picked = at[alternate], picked[alternate]
        named = np.flatnonzero(chosen[:-1])
        pairs, first = owner[named], FIRST_RULE + len(lengths)
        added = np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF])
        lengths = np.concatenate([lengths, _spans(added[:, 0], lengths) + _spans(added[:, 1], lengths)])
        rules.append(added)
        sequence[at] = first + np.searchsorted(named, slots[picked])
        # Pairs without a slot were not counted, so they stay open.
        candidate = np.zeros(len(sequence), dtype=bool)
        candidate[candidates[np.append(counts >= least, True)[slots]]] = True
        candidate[at] = candidate[np.maximum(at - 1, 0)] = True
        left = np.ones(len(sequence), dtype=bool)
        left[at + 1] = False
        sequence, candidate = sequence[left], candidate[left]
        candidates = np.flatnonzero(candidate[:-1])
    return Grammar(sequence.astype("<u4"), np.concatenate(rules).astype("<u4"), lengths.astype("<u4"))


def _spans(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many original ids each id stands for."""
    spans = np.ones(len(ids), dtype=np.int64)
    made = ids >= FIRST_RULE
    spans[made] = lengths[ids[made].astype(np.int64) - FIRST_RULE]
    return spans


def _expansions(grammar: Grammar) -> tuple[np.ndarray, np.ndarray]:
    """The original ids of all rules one after the other, and where each rule's begin."""
    begins = np.cumsum(grammar.lengths, dtype=np.int64) - grammar.lengths
    table = np.zeros(max(1, int(np.sum(grammar.lengths, dtype=np.int64))), dtype="<u4")
    for at, pair in zip(begins.tolist(), grammar.rules.tolist()):
        for side in pair:
            if side < FIRST_RULE:
                table[at] = side
                at += 1
            else:
                begin, length = begins[side - FIRST_RULE], grammar.lengths[side - FIRST_RULE]
                table[at:at + length] = table[begin:begin + length]
                at += length
    return table, begins


def decode(grammar: Grammar, start: int = 0, end: int | None = None) -> np.ndarray:
    """Original ids from position ``start`` up to ``end``; only the part of the sequence that holds them is expanded."""
    reach = np.cumsum(_spans(grammar.sequence, grammar.lengths))
    total = int(reach[-1]) if len(reach) else 0
    end = total if end is None else min(end, total)
    if start >= end:
        return np.zeros(0, dtype="<u4")
    low, high = np.searchsorted(reach, start, side="right"), np.searchsorted(reach, end, side="left") + 1
    skipped = int(reach[low - 1]) if low else 0
    part, table, begins = grammar.sequence[low:high], *_expansions(grammar)
    spans = _spans(part, grammar.lengths)
    ends = np.cumsum(spans)
    # Where each id's expansion begins in the table; plain ids are filled in afterwards.
    made = part >= FIRST_RULE
    source = np.zeros(len(part), dtype=np.int64)
    source[made] = begins[part[made] - FIRST_RULE]
    ids = table[np.repeat(source - ends + spans, spans) + np.arange(ends[-1])]
    ids[ends[~made] - 1] = part[~made]
    return ids[start - skipped:end - skipped]
