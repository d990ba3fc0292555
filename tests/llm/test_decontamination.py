"""Benchmark passages in documents against a word-by-word search."""

from __future__ import annotations

import random
import re

import pytest

from sessionlens.llm import decontamination
from sessionlens.llm.decontamination import benchmark_hits, drop_contaminated


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items, size=10):
    own, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        w = plain_words(passage)
        for s in range(max(1, len(w) - size + 1)) if w else []:
            window = w[s:s + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


def tables(spark):
    rng = random.Random(3)
    vocabulary = [f"{c}{i}" for i in range(12) for c in "aéZ"]

    def some(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(some(n))) for i, n in enumerate([1, 2, 3, 9, 10, 11, 25, 40, 40, 12])]
    items += [(10, None), (11, ""), (12, "--"), (13, items[6][1]), (6, items[7][1]), (None, items[5][1]), items[6]]
    rows = []
    for i in range(60):
        words = some(rng.randint(0, 60))
        if i % 2:
            passage = re.split(" ", rng.choice(items[:10])[1])
            start = rng.randrange(len(passage))
            words[len(words) // 2:0] = passage[start:start + rng.choice([5, 10, 14, 40])]
        rows.append((i, rng.choice([" ", ", ", "-\n"]).join(words).upper() if i % 5 == 0 else " ".join(words), i))
    long = some(30_000) + items[7][1].split() + some(10)
    rows += [(100, None, 1), (101, "", 1), (102, "!?", 1), (103, " ".join(long), 1), (104, items[4][1], 1), rows[1], rows[1], (1, "other", 2), (None, items[8][1], 3)]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, window int"),
        spark.createDataFrame(items, "item_id long, text string"), rows, items,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 2_000_000])
def test_hits_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    documents, benchmark, rows, items = tables(spark)
    got = benchmark_hits(documents, benchmark).select("id", "n_words", "n_hit", "items").collect()
    want = [(r[0], *plain_hits(r[1], items)) for r in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert any(w[2] for w in want) and not all(w[2] for w in want)


def test_contaminated_rows_go_and_others_stay(spark):
    documents, benchmark, rows, items = tables(spark)
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if not plain_hits(r[1], items)[1]), key=str)


def test_empty_tables(spark):
    documents, benchmark, rows, _ = tables(spark)
    assert benchmark_hits(documents.limit(0), benchmark).collect() == []
    assert {r["n_hit"] for r in benchmark_hits(documents, benchmark.limit(0)).collect()} == {0}
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(rows)


def test_candidates_are_not_broadcast(spark):
    documents, benchmark, _, _ = tables(spark)
    hits = benchmark_hits(documents, benchmark)
    hits.collect()  # Spark may still choose a broadcast while the query runs.
    plan = hits._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "found_hash" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
