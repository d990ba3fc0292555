"""What the jobs over a folder of tables return, column by column, and the pipeline from end to end."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from sessionlens.llm import queries
from llm.test_decontamination import plain_hits
from llm.test_simhash import plain_components, plain_fingerprint

RNG = random.Random(8)
WORDS = [f"{c}{i}" for i in range(300) for c in "bEé"]


def some(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


PASSAGE, COPIED = some(14), some(120)
ITEMS = [("q1", PASSAGE), ("q10", PASSAGE), ("q2", some(12)), ("q3", None), ("q4", "Only Three Words")]
# The credentials are made up for the test.
DOCUMENTS = [
    (1, f"{some(30)} {PASSAGE} {some(5)}"), (2, some(40) + " only THREE words, " + some(3)), (3, COPIED), (4, COPIED), (5, COPIED.replace("b", "B")),
    (6, None), (7, ""), (8, " \n"), (9, "é password='hunter22' secret: abc"), (10, "AKIA" + "Q7" * 9 + " token=abcdefgh " + "0af3" * 7),
    *[(i, some(20 + i)) for i in range(11, 60)],
]


def write_tables(spark, folder, documents, labels=()):
    sources = "doc_id long, text string, lang string, source string, n_chars int"
    rows = [(i, t, "en", "web", len(t or "")) for i, t in documents]
    spark.createDataFrame(rows, sources).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), DOCUMENTS)


def by_id(frame):
    rows = {r["doc_id"]: r.asDict() for r in frame.collect()}
    assert set(rows) == {i for i, _ in DOCUMENTS}
    return rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_leaks(spark, folder):
    got = by_id(queries.benchmark_leaks(spark, folder))
    for i, text in DOCUMENTS:
        words, hit, items = plain_hits(text, ITEMS)
        assert got[i] == {
            "doc_id": i, "n_words": words, "n_hit": hit, "n_items": len(items), "items_sha256": sha(",".join(items)), "contaminated": hit > 0,
        }
    assert got[1]["n_items"] == 2 and got[2]["n_hit"] == 3


def test_document_secrets(spark, folder):
    kinds = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24),
    }
    got = by_id(queries.document_secrets(spark, folder))
    for i, text in DOCUMENTS:
        found = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "") if len(m[group]) >= least
        ]
        spans = [s for _, _, s in sorted(found)]
        assert got[i]["base_sha256"] == sha(",".join(spans)) and set(spans) <= set(got[i]["spans"].split(","))
        assert [got[i][f"n_{k}"] for k in kinds] == [sum(s.startswith(k) for s in spans) for k in kinds]
    assert got[9]["n_assign"] == 1 and got[10]["n_access"] == got[10]["n_hex"] == 1


def test_near_duplicate_groups(spark, folder):
    prints = {i: plain_fingerprint(t) for i, t in DOCUMENTS}
    groups = plain_components(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 3)
    for i, row in by_id(queries.near_duplicate_groups(spark, folder)).items():
        lowest = min(j for j, p in prints.items() if p in groups[prints[i]])
        assert row == {"doc_id": i, "fingerprint": f"{prints[i]:016x}", "component_id": lowest}


def test_document_shards(spark, folder):
    slots = defaultdict(list)
    texts = dict(DOCUMENTS)
    for i, row in by_id(queries.document_shards(spark, folder)).items():
        data = (texts[i] or "").encode()
        assert row["size"] == len(data) + 16 and row["law"] == "bytes" and row["grown_shard"] is None and 0 <= row["shard"] < 40
        assert row["text_crc32"] == zlib.crc32(data)
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(min(s), min(s) + len(s))) for s in slots.values())


def test_pipeline_keeps_clean_documents_once_and_drops_the_rest(spark, folder):
    """Without labels no text is rejected; of copies and of texts without words the first stays; passages of the benchmark go."""
    got = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert got == {i for i, _ in DOCUMENTS} - {1, 2, 4, 5, 7, 8}


def test_pipeline_rejects_what_labels_call_bad(spark, tmp_path):
    bad = [(i, "zzz qqq " * RNG.randint(20, 40) + f"{i}") for i in range(100, 160)]
    good = DOCUMENTS[10:]
    folder = write_tables(spark, tmp_path / "t", good + bad, [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in bad])
    documents = queries.read_table(spark, folder, "documents")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good_text(spark, documents, folder).collect()}
    assert kept == {i for i, _ in good}


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path / "t", [])).collect() == []
