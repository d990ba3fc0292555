from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sessionlens.llm import queries
from sessionlens.llm.languages import fit_languages

#: Syllables of two languages made up for this test, and of one in another script.
SYLLABLES = {"aa": ["ka", "to", "mi", "rau"], "bb": ["schl", "ost", "ern", "ig"], "cc": ["да", "ро", "ми", "вет"]}


def prose(lang: str, words: int, draw: random.Random) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(2)
    rows = [(k, prose(lang, 60, draw), lang) for k, lang in enumerate(sorted(SYLLABLES) * 40)]
    rows += [(900, None, "aa"), (901, "no language", None), (None, "", "bb")]
    return fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))


def judged(spark, model, texts):
    df = spark.createDataFrame([(k, t, "zz") for k, t in enumerate(texts)], "doc_id int, text string, lang string")
    rows = df.select("doc_id", model.mixture(F.col("text")).alias("found")).orderBy("doc_id").collect()
    return [[(m.lang, m.share) for m in r.found] for r in rows]


def test_proportions_of_mixed_texts(spark, model):
    draw = random.Random(3)
    texts = [prose("aa", 300, draw) + " " + prose("cc", 100, draw), prose("bb", 5, draw).upper(), prose("aa", 20_000, draw)]
    mixed, short, long = judged(spark, model, texts)
    assert [lang for lang, _ in mixed] == ["aa", "cc"] and abs(mixed[0][1] - 0.75) < 0.02
    assert [lang for lang, _ in short] == ["bb"] and [lang for lang, _ in long] == ["aa"]
    assert sum(share for _, share in mixed) == pytest.approx(1)


def test_texts_without_letters(spark, model):
    assert judged(spark, model, [None, "", "12, 3 !? ²", "ka"])[:3] == [[], [], []]
    assert judged(spark, model, []) == []


def test_nothing_learned(spark):
    empty = fit_languages(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert judged(spark, empty, ["ka to", None]) == [[], []]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(truth, "doc_id").filter("held_out").collect()
    assert len(rows) > 150 and sum(r.lang_pred == r.lang for r in rows) / len(rows) >= 0.98
