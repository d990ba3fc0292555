"""Token files: an exact round trip against plain encoding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessionlens.llm import grammar
from sessionlens.llm.grammar import FIRST_RULE, compress, decode
from sessionlens.llm.queries import tokenizer_json
from sessionlens.llm.token_files import document_ids, encoder, read_token_files, write_token_files

TEXTS = [
    None, "", " ", "a", " a", "a ", "two  spaces", "a \n b", "line\nbreak here\n", "it's <|endoftext|> fine", "déjà vu, 北京 😀 x",
    "non breaking   space", "tab\there too", "Word Word Word Word word", "a b " * 20_000, "x" * 5000, "\x1c y \x85z w",
]


def plain():
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=300), st.data())
def test_grammar_decodes_any_range(ids, data):
    grammar = compress(np.array(ids, dtype="<u4"), least=2, rounds=20)
    assert decode(grammar).tolist() == ids
    a, b = sorted((data.draw(st.integers(0, len(ids))), data.draw(st.integers(0, len(ids)))))
    assert decode(grammar, a, b).tolist() == ids[a:b]


def test_grammar_shortens_repetitions():
    ids = np.tile(np.arange(16), 4096)
    grammar = compress(ids)
    assert len(grammar.sequence) < len(ids) / 10 and grammar.sequence.max() >= FIRST_RULE
    assert (decode(grammar) == ids).all()


@pytest.mark.parametrize("hash_bits", [20, 6])
def test_no_frequent_pair_is_left(monkeypatch, hash_bits):
    monkeypatch.setattr(grammar, "HASH_BITS", hash_bits)
    rng = np.random.default_rng(1)
    passage = rng.permutation(3000)
    ids = np.concatenate([np.append(passage, rng.integers(3000, 50_000, 9)) for _ in range(100)])
    short = compress(ids)
    pairs = np.unique(np.column_stack([short.sequence[:-1], short.sequence[1:]]), axis=0, return_counts=True)[1]
    assert pairs.max() < 32 and len(short.sequence) < 3000
    assert (decode(short) == ids).all()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*" \n\t\x1c\x85aZé'1.<|>\xa0\u2003s", "<|endoftext|>"]), max_size=40).map("".join))
def test_encoding_by_pieces_equals_whole_texts(text):
    encode, whole = ENCODERS
    assert np.frombuffer(encode([text, text])[1], dtype="<u4").tolist() == whole(text)


ENCODERS = (encoder(tokenizer_json()), plain())


@pytest.mark.parametrize("shard_ids", [500, 1 << 20])
def test_files_hold_every_document_in_order(spark, tmp_path, shard_ids):
    rows = [(i * 3 % 17, t, f"s{i}") for i, t in enumerate(TEXTS)] + [(100 + i, f"text number {i} of many", None) for i in range(50)]
    rows += [rows[3], (None, "no id", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, part string")
    write_token_files(frame, str(tmp_path / "tokens"), tokenizer_json(), shard_ids=shard_ids, partitions=4)
    files = spark.read.parquet(str(tmp_path / "tokens"))
    got = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    encode = plain()
    want = sorted(([r[0], encode(r[1]) + [2]] for r in rows), key=str)
    assert sorted(([r["doc_id"], r["ids"]] for r in got), key=str) == want
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    start = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (start, len(r["ids"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
        start += r["n_tokens"]
    shard = next(s for _, s in files.toPandas().iterrows() if 110 in list(s["doc_ids"]))
    assert document_ids(shard, 110).tolist() == encode("text number 10 of many") + [2]


def test_a_spelled_out_end_mark_is_one_id():
    ids = np.frombuffer(ENCODERS[0](["it's <|endoftext|> fine"])[0], dtype="<u4").tolist()
    assert ids.count(50256) == 1 and ids == ENCODERS[1]("it's <|endoftext|> fine")


def test_no_documents(spark, tmp_path):
    frame = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(frame, str(tmp_path / "none"), tokenizer_json())
    assert read_token_files(spark.read.parquet(str(tmp_path / "none"))).collect() == []


def test_tokenizer_folder_can_be_given():
    assert tokenizer_json(os.environ["TOKENIZER_DIR"]) == tokenizer_json()
