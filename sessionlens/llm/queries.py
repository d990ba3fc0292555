"""The jobs of this package over a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.context import scratch_dir
from sessionlens.llm import (
    decontamination, languages, mixing, neighbours, periodic_runs, perspectives, quality, secret_scan, sharding, simhash,
    token_counts, token_files,
)
from sessionlens.sources.tables import read_table

TOKENIZER, PIECES = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
SHARDS = 40
#: One document in this many classes of a hash of its id is kept out of the fit, to measure the classifier on.
FOLDS, HELD_OUT = 3, 1
#: The same for the language model.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0


def held_out(doc_id: str, folds: int = FOLDS, fold: int = HELD_OUT) -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def quality_model(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> quality.CompressionClassifier:
    """The compression classifier, fitted on labelled documents outside the held-out fold."""
    documents = read_table(spark, folder, "documents") if documents is None else documents
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).filter(~held_out("doc_id"))
    return quality.fit_quality(documents, labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely each document is a good one, by the compression classifier."""
    model = quality_model(spark, folder)
    scored = read_table(spark, folder, "documents", ["doc_id", "text"]).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, fingerprint, component_id: each document's SimHash and its group of near duplicates."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the benchmark items it leaks."""
    hits = decontamination.benchmark_hits(
        read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark")
    )
    return hits.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    plan = mixing.mix_plan(read_table(spark, folder, "documents", ["doc_id", "text", "source"]))
    return plan.select("row.doc_id", "size", "source_size", "target", "taken")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's text; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_index(documents: DataFrame) -> DataFrame:
    """Write the documents' token files and list, from those files, where each document lies and its checksum."""
    spark = documents.sparkSession
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(documents, path, tokenizer_json())
    return token_files.read_token_files(spark.read.parquet(path), with_ids=False)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of every document, read back from the token files."""
    return token_index(read_table(spark, folder, "documents", ["doc_id", "text"]))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, rank, vec_id, score: the 5 nearest vectors of every 50th one."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard: all documents in 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents", ["doc_id", "text"]), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, a digest of those, and where all secrets stand."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents", ["doc_id", "text"]))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        F.col("id").alias("doc_id"), *[_count_of(k).alias(f"n_{k}") for k in kinds],
        F.sha2(secret_scan.written(base), 256).alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"),
    )


def _count_of(kind: str) -> F.Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_tokens: the number of word pieces of each document."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return read_table(spark, folder, "documents", ["doc_id", "text"]).select(
        "doc_id", token_counts.piece_count(F.col("text"), vocabulary).alias("n_tokens")
    )


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """conv_id, perspective, part, text, learnt: every conversation from each participant's side."""
    return perspectives.rotate_perspectives(read_table(spark, folder, "conversations")).withColumnRenamed("dialogue", "conv_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score: the language that most of each text is in, and its share."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    aside = F.coalesce(held_out("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT), F.lit(False))
    model = languages.fit_languages(documents.filter(~aside))
    first = F.get(F.col("mixture"), F.lit(0))
    judged = documents.select("doc_id", aside.alias("held_out"), model.mixture(F.col("text")).alias("mixture"))
    return judged.select(
        "doc_id", "held_out", F.coalesce(first["lang"], F.lit("und")).alias("lang_pred"), F.coalesce(first["share"], F.lit(0.0)).alias("score")
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): how many periodic runs it has, the longest one, and digests of all runs and of the collapsed text."""
    found = documents.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.rank")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.rank") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
