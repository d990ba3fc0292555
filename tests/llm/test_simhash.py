"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from sessionlens.llm.components import connected_components
from sessionlens.llm.simhash import drop_near_duplicates, near_pairs, simhash_groups, text_fingerprint


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    left, found = set(nodes), {}
    while left:
        group, queue = set(), [min(left)]
        while queue:
            x = queue.pop()
            group.add(x)
            near = {y for y in left - group if linked(x, y)}
            group |= near
            queue += near
        left -= group
        found |= {x: group for x in group}
    return found


def signed(value):
    return value - (1 << 64) if value >> 63 else value


TEXTS = [None, "", " \t\n", "One", "one", "Two words", "É È the The THE", "a b c d", "a b c\x0bd e", "x " * 70_000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_matches_its_definition(text):
    assert text_fingerprint(text, 3) == signed(plain_fingerprint(text))


def test_spark_hashes_shingles_alike(spark):
    got = spark.range(1).select(F.xxhash64(F.lit("the quick brown"))).first()[0]
    assert got == signed(xxhash.xxh64_intdigest(b"the quick brown", 42))


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_near_pairs_finds_every_pair(spark, bits):
    rng = random.Random(bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints.add(base)
        for _ in range(6):
            changed = base
            for b in rng.sample(range(64), rng.randint(1, 5)):
                changed ^= 1 << b
            prints.add(changed)
    frame = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    got = {tuple(r) for r in near_pairs(frame, bits).collect()}
    want = {
        tuple(sorted((signed(a), signed(b)))) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits
    }
    assert got == want


def test_near_pairs_are_not_gathered_in_one_place(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(str(tmp_path / "prints"))
    plan = near_pairs(spark.read.parquet(str(tmp_path / "prints")))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_more_bits_than_the_segments_allow_are_refused(spark):
    with pytest.raises(ValueError):
        near_pairs(spark.createDataFrame([(1,)], "fp long"), 4)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, x) for x in range(200, 260)] + [(1, 2), (2, 3), (3, 1), (3, 3), (1, 2)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {x: 7 for x in [7, *range(200, 260)]} | {1: 1, 2: 1, 3: 1}
    assert got == want


def documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for i in range(40):
        text = [rng.choice(words) for _ in range(rng.choice([1, 2, 30, 200]))]
        for copy in range(rng.choice([1, 1, 2, 5])):
            changed = list(text)
            if copy:
                changed[rng.randrange(len(text))] = rng.choice(words)
            rows.append((rng.randrange(10_000), " ".join(changed), None if i % 3 else "x", i))
    rows += [(20_001, None, None, 1), (20_002, "", "y", 2), (20_003, " ", "y", None), rows[0], rows[0], (rows[1][0], "other text", "z", 3)]
    rows += [(None, "no id here at all", "z", 3), (None, "no id here at all", "z", 3)]
    # Extra columns are named like columns that the operator makes itself.
    return spark.createDataFrame(rows, "doc_id long, text string, component string, row int"), rows


def test_groups_match_brute_force_and_one_of_each_stays(spark):
    frame, rows = documents(spark)
    prints = {r[1]: plain_fingerprint(r[1]) for r in rows}
    groups = plain_components(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 3)
    lowest = {
        p: min((r[0] for r in rows if r[0] is not None and prints[r[1]] in groups[p]), default=None) for p in groups
    }
    want = sorted(((r[0], signed(prints[r[1]]), lowest[prints[r[1]]]) for r in rows), key=str)
    got = simhash_groups(frame).select("id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == want

    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    kept = [tuple(r) for r in kept.collect()]
    assert set(kept) <= set(rows)
    assert len(kept) == len({min(groups[prints[r[1]]]) for r in rows}) == len({min(groups[prints[r[1]]]) for r in kept})
    assert all(r[0] == lowest[prints[r[1]]] for r in kept)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert simhash_groups(empty).collect() == []
    assert drop_near_duplicates(empty).collect() == []


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    frame, _ = documents(spark)
    for result in (drop_near_duplicates(frame), connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))):
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
