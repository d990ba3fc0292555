"""Token-id files compressed with a grammar per shard.

The file format is a Parquet dataset with one row per shard of about a million
ids.  A row holds the shard's Re-Pair grammar (sequence, rules and the
expansion length of every rule, little-endian unsigned 32-bit numbers) and
each document's id and number of tokens.  Spark's writer commits whole files
only, so a lost executor leaves none half written.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.llm.grammar import Grammar, compress, decode

END_ID = 2
SHARD_IDS = 1 << 20
#: A worker remembers the ids of up to twice as many pieces of text, none longer than the given characters.
REMEMBERED_PIECES, LONGEST_REMEMBERED = 600_000, 40
#: Texts encoded together, so that what is new in them is looked up in one go.
TEXTS_AT_ONCE = 32
#: A word with the space before it, or white space up to the last character before a word.
PIECE = re.compile(r" ?\S+|\s+(?!\S)|\s")
#: Python takes these for white space, tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """A function that encodes texts, adding no special tokens, as little-endian unsigned 32-bit ids.

    A byte-level BPE tokenizer never joins what stands on both sides of white
    space.  With such a tokenizer, texts are encoded in the pieces that white
    space sets apart, and frequent pieces are remembered, also from task to
    task of the same worker.  Other tokenizers encode whole texts, and so are
    texts that spell out a token of the tokenizer's own, such as its end mark.
    """
    from tokenizers import Tokenizer

    # Spark keeps every core busy already; the library's own threads would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    opens_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    opens_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
    unusual = [*SEPARATORS, *[token.content for token in tokenizer.get_added_tokens_decoder().values()]]
    # When the recent pieces are full, they become the older ones, and what is met again moves back.
    recent: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece; words with a space are encoded in one go and the ids cut where a new word opens."""
        spaced = [p for p in pieces if p[0] == " " and not p.isspace()]
        others = [p for p in pieces if p[0] != " " or p.isspace()]
        found = dict(zip(others, whole(others)))
        for i in range(0, len(spaced), 1000):
            some = spaced[i:i + 1000]
            data = whole(["".join(some)])[0]
            opens = (np.flatnonzero(opens_word[np.frombuffer(data, dtype="<u4")]) * 4).tolist()
            found.update((p, data[a:b]) for p, a, b in zip(some, opens, [*opens[1:], len(data)]))
        return found

    def by_pieces(texts: list[str]) -> list[bytes]:
        nonlocal recent, older
        plain = [not any(mark in text for mark in unusual) for text in texts]
        pieces = [PIECE.findall(text) if own else [] for text, own in zip(texts, plain)]
        ids = [list(map(recent.get, own)) for own in pieces]
        missing = {p for own, known in zip(pieces, ids) if None in known for p, i in zip(own, known) if i is None}
        if missing:
            met = {p: older[p] for p in missing if p in older}
            met |= learn([p for p in missing if p not in met])
            ids = [[met[p] if i is None else i for p, i in zip(own, known)] if None in known else known for own, known in zip(pieces, ids)]
            if len(recent) > REMEMBERED_PIECES:
                recent, older = {}, recent
            if max(map(len, met)) > LONGEST_REMEMBERED:
                met = {p: i for p, i in met.items() if len(p) <= LONGEST_REMEMBERED}
            recent.update(met)
        return [b"".join(known) if own else whole([text])[0] for text, own, known in zip(texts, plain, ids)]

    described = json.loads(tokenizer_json)
    before = described.get("pre_tokenizer") or {}
    splits_words = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    return by_pieces if splits_words and described.get("normalizer") is None else whole


SHARD_FIELDS = "part int, shard int, doc_ids {id}, n_tokens array<int>, sequence binary, rules binary, lengths binary"


def write_token_files(
    documents: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, shard_ids: int = SHARD_IDS, partitions: int | None = None,
) -> None:
    """Encode every text and write the shards to ``path``, in ascending order of the documents' ids.

    Each document's ids end with ``end_id``; a null text has no other.  Null
    ids come first, and rows with equal ids are ordered by their texts' hashes.
    A shard is closed when it holds ``shard_ids`` ids, so it exceeds that by
    less than one document.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    schema = SHARD_FIELDS.format(id=f"array<{id_type}>")

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, number = encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        names, texts, held = [], [], 0

        def shard() -> pd.DataFrame:
            grammar = compress(np.frombuffer(b"".join(texts), dtype="<u4"))
            row = (part, number, names, [len(t) // 4 for t in texts]) + tuple(
                x.tobytes() for x in (grammar.sequence, grammar.rules, grammar.lengths)
            )
            return pd.DataFrame([row], columns=["part", "shard", "doc_ids", "n_tokens", "sequence", "rules", "lengths"])

        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[start:start + TEXTS_AT_ONCE]
                for name, ids in zip(some["id"], encode([text or "" for text in some["text"]])):
                    names.append(None if pd.isna(name) else name)
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= shard_ids:
                        yield shard()
                        names, texts, held, number = [], [], 0, number + 1
        if names:
            yield shard()

    count = partitions or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    ordered = rows.repartitionByRange(count, "id", "text_hash").sortWithinPartitions("id", "text_hash").select("id", "text")
    ordered.mapInPandas(shards, schema).write.parquet(path)


def _grammar(row: pd.Series) -> Grammar:
    sequence, rules, lengths = (np.frombuffer(row[c], dtype="<u4") for c in ("sequence", "rules", "lengths"))
    return Grammar(sequence, rules.reshape(-1, 2), lengths.astype(np.int64))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of every document in the token files.

    ``start`` is the number of ids of all documents before it, ``ids_crc32``
    the checksum of its ids as stored in the binary format, and ``ids`` the
    ids themselves.
    """
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    sizes = files.select("part", "shard", size.alias("size"))
    # Shards are numbered within a part, so only one total per part meets in one task.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start")
    )
    offsets = sizes.withColumn(
        "shard_start", F.sum("size").over(Window.partitionBy("part").orderBy("shard")) - F.col("size")
    ).join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("offset"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                ids = decode(_grammar(row))
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                found = [ids[a:b] for a, b in zip(starts, ends)]
                out = pd.DataFrame({
                    "part": row["part"], "shard": row["shard"], "doc_id": pd.Series(list(row["doc_ids"]), dtype=object),
                    "place": starts, "n_tokens": row["n_tokens"], "ids_crc32": [zlib.crc32(x.tobytes()) for x in found],
                })
                yield out.assign(ids=found) if with_ids else out

    schema = f"part int, shard int, doc_id {id_type}, place long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return files.mapInPandas(documents, schema).join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )


def document_ids(shard: pd.Series, doc_id: object) -> np.ndarray:
    """Ids of one document from one row of the token files, without expanding the rest of the shard."""
    at = list(shard["doc_ids"]).index(doc_id)
    start = int(np.sum(shard["n_tokens"][:at]))
    return decode(_grammar(shard), start, start + int(shard["n_tokens"][at]))
