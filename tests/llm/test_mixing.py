"""The apportionment against a plain one, and the mix against its targets."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import mix_sources
from sessionlens.llm import mixing
from sessionlens.llm.mixing import fill_targets, mix_documents, mix_plan, sainte_lague, shard_count, shard_quotas

WORD = r"[^\x20\x09-\x0D]+"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1000), max_size=12), st.integers(0, 400))
def test_seats_go_to_the_highest_quotients(votes, seats):
    won = [0] * len(votes)
    for _ in range(seats if sum(votes) else 0):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    assert sainte_lague(votes, seats) == won


def test_targets_stop_at_twice_the_size():
    assert fill_targets([100, 100, 100], [5, 2, 1], 450) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert fill_targets([10, 0, 1000], [5, 2, 1], 1515) == [20.0, 0.0, 1495.0]
    assert fill_targets([], [], 0) == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 500), min_size=1, max_size=12), st.integers(1, 40), st.floats(0, 2))
def test_shard_quotas_add_up_and_are_whole_blocks(words, block, share):
    words = np.array(words)
    quota = int(share * words.sum()) // block * block
    quotas = shard_quotas(words, quota, block)
    assert quotas.sum() == quota and (quotas >= 0).all() and (quotas <= 2 * words).all()
    room = 2 * words // block
    if room.sum() >= quota // block:
        assert (quotas % block == 0).all()
        # No shard with room has a higher quotient than one that won its last block.
        won = quotas // block
        bidders = [w / (2 * n + 1) for w, n, r in zip(words, won, room) if n < r]
        assert all(max(bidders, default=0) <= w / (2 * n - 1) + 1e-9 for w, n in zip(words, won) if n)


def test_shards_grow_in_number_and_size():
    assert [shard_count(n) for n in (0, 1, 50_000, 30_000_000_000)] == [1, 1, 85, 603_431]


def corpus(spark):
    rows = [(i, " ".join(f"w{i}.{k}" for k in range((i * 7) % 50)), ("b", "a", "ü", None, "B")[i % 5], i) for i in range(600)]
    rows += [(1000, None, "a", 0), (1001, "", None, 1), (1002, " \n", "", 2), (1003, "long " * 30_000, "a", 3), rows[8], rows[8], (None, "x y", "b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int"), rows


def count(text):
    return len(re.findall(WORD, text or ""))


def test_each_source_comes_near_its_target(spark):
    frame, rows = corpus(spark)
    plan = mix_plan(frame).collect()
    assert sorted((tuple(r["row"]) for r in plan), key=str) == sorted(rows, key=str)
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += count(r[1])
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = dict(zip(sources, fill_targets([sizes[s] for s in sources], [(5, 2, 1)[i % 3] for i in range(len(sources))], 1.5 * sum(sizes.values()))))
    taken = Counter()
    for r in plan:
        assert r["size"] == count(r["row"]["text"]) and r["source_size"] == sizes[r["row"]["source"]]
        assert r["target"] == pytest.approx(want[r["row"]["source"]]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["row"]["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 20 for s in sources)
    again = mix_plan(frame.repartition(7)).collect()
    assert Counter((tuple(r["row"]), r["taken"]) for r in again) == Counter((tuple(r["row"]), r["taken"]) for r in plan)


def test_texts_are_not_shuffled_by_source(spark):
    plan = mix_plan(corpus(spark)[0])._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "source" in line]
    assert not shuffles


def test_many_sources_are_joined_without_a_broadcast(spark, monkeypatch):
    frame, _ = corpus(spark)
    want = Counter((tuple(r["row"]), r["taken"]) for r in mix_plan(frame).collect())
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    assert Counter((tuple(r["row"]), r["taken"]) for r in mix_plan(frame).collect()) == want


def test_small_sources_beside_a_huge_one_reach_their_targets(spark):
    rows = [(i, "word " * 50, "huge") for i in range(4000)] + [(i, "word " * 10, "small") for i in range(4000, 4020)] + [(5000, "a b c", "tiny")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Blocks of 300 words, larger than the small sources, as in a large corpus.
    options = {"blocks": 1000}
    taken = Counter()
    for r in mix_plan(frame, **options).collect():
        taken[r["row"]["source"]] += r["taken"]
    assert taken["small"] == 400 and taken["tiny"] == 6
    assert abs(taken["huge"] - (1.5 * 200_203 - 406)) <= 301
    kept = {r["doc_id"] for r in mix_documents(frame, **options).collect()}
    assert kept == {r[0] for r in rows}


def test_mixed_documents_hold_the_words_taken(spark):
    frame, rows = corpus(spark)
    mixed = mix_documents(frame)
    assert mixed.columns == frame.columns
    words = Counter()
    for r in mixed.collect():
        words[r["doc_id"]] += count(r["text"])
        assert any(r["doc_id"] == o[0] and (r["text"] or "") in (o[1] or "") for o in rows)
    taken = Counter()
    for r in mix_plan(frame).collect():
        taken[r["row"]["doc_id"]] += r["taken"]
    assert +words == +taken


def test_the_pipeline_mixes_whole_documents(spark):
    frame, rows = corpus(spark)
    mixed = mix_sources(spark, frame, "").collect()
    assert {tuple(r) for r in mixed} <= set(rows)
    taken, words = Counter(), Counter()
    for r in mix_plan(frame, whole_texts=True).collect():
        taken[r["row"]["source"]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    for r in mixed:
        words[r["source"]] += count(r["text"])
    assert +words == +taken


def test_no_documents(spark):
    frame, _ = corpus(spark)
    assert mix_plan(frame.limit(0)).collect() == [] and mix_documents(frame.limit(0)).collect() == []
    assert [r["taken"] for r in mix_plan(frame.filter("size = 0 and text is null")).collect()] == [0]
