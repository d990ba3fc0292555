"""Shard sizes, slots and groups of equal texts."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from sessionlens.llm.sharding import assign_shards


def check(frame, rows, shards, largest=None):
    got = assign_shards(frame, shards).collect()
    assert Counter((r["id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows
    )
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(0 <= s < shards for s in slots)
    mean = sum(sizes.values()) / shards
    assert all(abs(sizes[s] - mean) <= 0.01 * mean + (largest or 0) for s in range(shards))
    return got


def test_hot_text_is_spread_and_small_groups_stay_together(spark):
    rows = [(i, f"text {i // 3} " * (1 + i // 3 % 40), i) for i in range(9000)] + [(10_000 + i, "the same text again", i) for i in range(20_000)]
    got = check(spark.createDataFrame(rows, "doc_id long, text string, shard int"), rows, 10)
    homes = defaultdict(set)
    for r in got:
        homes[r["text_crc32"]].add(r["shard"])
    hot = zlib.crc32(b"the same text again")
    assert len(homes.pop(hot)) > 1 and all(len(s) == 1 for s in homes.values())


@pytest.mark.parametrize("shards", [1, 7])
def test_odd_rows(spark, shards):
    rows = [(i, "word " * (i % 90), i) for i in range(1500)] + [(2000, None, 1), (2001, "", 1), (None, "é 😀", 2), (None, None, 3), (2002, "long " * 20_000, 4)]
    rows += [rows[5], rows[5]]
    check(spark.createDataFrame(rows, "doc_id long, text string, slot int"), rows, shards, largest=100_016)


def test_no_documents(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 40).collect() == []
