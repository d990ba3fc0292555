"""The compression classifier: held-out accuracy and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sessionlens.llm.quality import fit_quality
from sessionlens.llm.queries import document_quality


def labelled(spark, n=150):
    """Made-up texts: good ones of joined syllables, bad ones shouted or cut up by symbols."""
    rng = random.Random(1)

    def text(good):
        words = ["".join(rng.choice(["lo", "mi", "ra", "ten", "so", "ka"]) for _ in range(rng.randint(1, 3))) for _ in range(80)]
        return " ".join(words) if good else "## ".join(words).upper()

    return spark.createDataFrame([(i, text(i % 2), i % 2, "x") for i in range(n)], "doc_id long, text string, quality int, score string")


def test_scores_tell_unseen_texts_apart(spark):
    rows = labelled(spark)
    model = fit_quality(rows.select("doc_id", "text"), rows.filter("doc_id < 100"))
    scored = rows.filter("doc_id >= 100").select("quality", model.score(F.col("text")).alias("s")).collect()
    assert all((r["s"] >= 0.5) == bool(r["quality"]) for r in scored)


def test_odd_texts_and_labels(spark):
    rows = labelled(spark)
    odd = spark.createDataFrame([(1, None, 1, ""), (2, "", 0, None), (3, "?", None, ""), (None, "x " * 300_000, 7, "")], rows.schema)
    model = fit_quality(rows.union(odd).union(rows), odd.union(rows).union(odd))
    scores = [r[0] for r in odd.select(model.score(F.col("text"))).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    for few in (rows.limit(0), rows.filter("quality = 1").limit(3), rows.filter("quality = 0").limit(1)):
        assert all(0 <= r[0] <= 1 for r in rows.select(fit_quality(rows, few).score(F.col("text"))).collect())
    assert rows.limit(0).select(model.score(F.col("text"))).collect() == []


def test_held_out_documents_are_classified_well(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    right = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
