from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sessionlens.llm.periodic_runs import periodic_runs, runs_of_texts
from sessionlens.llm.recompression import Recompressed


def runs_by_trial(words: list, min_length: int) -> tuple[list, bytes]:
    """Every run and the collapsed text, found by comparing all words of every distance."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(min_length, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    runs = sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))
    repeated = {k for s, n, q in runs for k in range(s + q, s + n)}
    return runs, b" ".join(w for k, w in enumerate(words) if k not in repeated)


def test_runs_equal_those_found_by_trial():
    draw = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 5)):
            words = [b"w%d" % draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.choice([0, 1, 7, 30, 150]))]
            if len(words) > 8:
                start, period = draw.randrange(len(words) // 2), draw.randint(1, 4)
                words[start:] = [words[start + k % period] for k in range(len(words) - start)]
            texts.append(words)
        least = draw.choice([1, 12])
        assert runs_of_texts([b" ".join(t) for t in texts], least) == [runs_by_trial(t, least) for t in texts]


def test_extensions_equal_a_plain_comparison():
    draw = np.random.default_rng(3)
    for size in (2, 40, 700):
        for alphabet in (1, 2, 5):
            symbols = np.append(draw.integers(0, alphabet, size), alphabet)
            i = np.repeat(np.arange(size), 3)
            j = draw.integers(0, size + 1, len(i))
            i, j = i[i != j], j[i != j]
            got = Recompressed(symbols, alphabet).extension(i, j)
            for a, b, n in zip(i, j, got):
                plain = next(k for k in range(size + 1) if symbols[a + k] != symbols[b + k])
                assert n == plain


def test_odd_rows(spark):
    long = " ".join(["again"] * 50_000)
    rows = [(1, None), (2, ""), (2, " \t\n"), (3, long), (3, long), (4, "a b " * 6), (5, "one word")]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id int, text string, runs int, collapsed string")
    got = df.select("doc_id", periodic_runs(F.col("text")).alias("found"), F.col("runs").alias("own")).collect()
    found = [([tuple(r) for r in g.found.runs], g.found.collapsed) for g in got]
    assert found == [([], ""), ([], ""), ([], ""), *[([(0, 50_000, 1)], "again")] * 2, ([(0, 12, 2)], "a b"), ([], "one word")]
    assert df.limit(0).select(periodic_runs(F.col("text"))).collect() == []
