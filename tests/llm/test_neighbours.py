"""Neighbours against brute force: exact where everything is examined, recall where it is not."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sessionlens.llm.neighbours import PrefixForest, block_search, nearest_neighbours
from sessionlens.llm.queries import similar_vectors


def brute_force(rows, queries, k=5):
    want = {}
    usable = [(i, np.array(v, dtype=float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for name in queries:
        for q in [v for i, v in usable if i == name][:1]:
            scored = [(-(v @ q) / np.linalg.norm(v) / np.linalg.norm(q), i) for i, v in usable if i != name and len(v) == len(q)]
            want[name] = sorted((round(s, 12), i) for s, i in scored)[:k]
    return want


def found(frame):
    got = {}
    for r in frame.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((round(-r["score"], 12), r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


def test_all_blocks_together_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(300)]
    rows += [(300 + i, [1.0, 2.0, 3.0, 0.0, 0.0, 1.0]) for i in range(100)]
    rows += [(500, None), (501, [0.0] * 6), (502, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (503, [float("nan")] * 6), (504, [float("inf")] * 6), (505, []), (506, [1.0, 2.0]), (None, [1.0] * 6)]
    frame = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, rank long")
    asked = [0, 7, 300, 350, 399, 500, 501, 502, 506]
    got = found(nearest_neighbours(frame, frame.filter(F.col("vec_id").isin(asked)), examined=1.0, block_rows=90, batch_queries=3))
    want = brute_force(rows, asked)
    assert got == {q: n for q, n in want.items() if n}
    assert nearest_neighbours(frame.limit(0), frame).collect() == [] == nearest_neighbours(frame, frame.limit(0)).collect()


def test_the_forest_offers_a_part_of_the_vectors():
    vectors = np.random.default_rng(4).normal(size=(3000, 64))
    offered = PrefixForest(vectors, trees=100, seed=42).candidates(vectors[:50], least=600)
    assert all(600 <= len(near) <= 1500 and i in near for i, near in enumerate(offered))


def test_a_large_batch_of_queries_takes_little_memory():
    rng = np.random.default_rng(5)
    block, queries = (pd.DataFrame({"id": range(n), "vector": list(rng.normal(size=(n, 8)))}) for n in (4000, 3000))
    search = block_search(k=5, trees=20, examined=0.4, seed=42)
    tracemalloc.start()
    try:
        assert len(search(block, queries)) == 5 * 3000
        # The offers to all queries together take at least 3000 * 1600 * 8 bytes.
        assert tracemalloc.get_traced_memory()[1] < 3000 * 1600 * 8 / 2
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_recall_of_the_query_as_it_runs(spark, data_root, tables):
    vectors = spark.read.parquet(f"{data_root}/{tables}/embeddings.parquet")
    rows = [(r["vec_id"], list(r["embedding"])) for r in vectors.select("vec_id", "embedding").collect()]
    asked = [i for i, _ in rows if i % 50 == 0]
    got = found(similar_vectors(spark, f"{data_root}/{tables}"))
    want = brute_force(rows, asked)
    right = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert right >= 0.9 * sum(map(len, want.values()))
