"""Piece counts against greedy splitting that builds the pieces."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionlens.llm.token_counts import PieceCounter, piece_count, read_vocabulary


def greedy(word, vocabulary):
    at, pieces = 0, 0
    while at < len(word):
        length = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in vocabulary), None)
        if length is None:
            return 1
        at, pieces = at + length, pieces + 1
    return pieces


@settings(max_examples=500, deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=5).map(lambda b: bytes(x % 3 for x in b)), max_size=12), st.lists(st.integers(0, 2), max_size=20))
def test_counts_equal_greedy_splitting(vocabulary, word):
    assert PieceCounter(vocabulary).count(bytes(word)) == greedy(bytes(word), vocabulary)


def test_whole_texts(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = set(vocabulary)
    texts = [None, "", " \n", "The same words, the same WORDS.", "déjà 北京 😀", "a" * 3000, "many words " * 30_000]
    frame = spark.createDataFrame([(t, i) for i, t in enumerate(texts)] * 2, "text string, count int")
    got = frame.select("text", piece_count(F.col("text"), vocabulary).alias("n")).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        words = (r["text"] or "").encode().split()
        assert r["n"] == sum(greedy(b" " + w, known) * words.count(w) for w in set(words))
    assert frame.limit(0).select(piece_count(F.col("text"), vocabulary)).collect() == []
