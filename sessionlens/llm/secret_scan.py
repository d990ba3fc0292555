"""Find credentials in texts with a trigram index in front of the patterns.

From each rule's pattern follows which trigrams a matching text must hold.  The
index lists, for each such trigram, the texts that hold it; a rule is tried
only on texts found under all trigrams of one of its alternatives.  A rule
whose pattern demands no trigram is tried on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if their group ``value_group`` (0: all of it) has ``least`` characters or more."""

    kind: str
    pattern: str
    value_group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of fewer digits cannot count, and runs do not overlap, so the pattern may ask for the length itself.
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("service_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(id, text_hash, kinds): the rules, of those that demand trigrams, that each text may match."""
    clauses = [(r.kind, sorted(clause)) for r in rules for clause in trigram_query(r.pattern) if clause]
    wanted = sorted({t for _, clause in clauses for t in clause})
    # One scan of the text for each trigram; the index holds only trigrams that some rule asks for.
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in wanted]))
    postings = texts.withColumn("folded", F.lower("text")).select("id", "text_hash", F.explode(present).alias("trigram"))
    queries = texts.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("clause"), F.lit(kind).alias("kind"), F.lit(len(clause)).alias("needed"), F.lit(t).alias("trigram"))
        for n, (kind, clause) in enumerate(clauses) for t in clause
    ])))
    return (
        postings.distinct().join(F.broadcast(queries), "trigram")
        .groupBy("id", "text_hash", "clause", "kind", "needed").agg(F.count("*").alias("held"))
        .filter("held = needed")
        .groupBy("id", "text_hash").agg(F.collect_set("kind").alias("kinds"))
    )


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, kind, end) of a rule's matches, leftmost first, in characters.

    Each match is taken with the text between it and the one before, so that
    lengths add up to positions.
    """
    flags = "(?i)" if rule.pattern.startswith("(?i)") else ""
    pattern = F.lit(rf"\G(?s:.*?)({flags}{rule.pattern.removeprefix('(?i)')})")
    steps = F.regexp_extract_all(text, pattern, F.lit(0))
    matches = F.regexp_extract_all(text, pattern, F.lit(1))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value_group + 1))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(state: Column, match: Column) -> Column:
        end = state["at"] + F.length(match["step"])
        span = F.struct(
            (end - F.length(match["match"])).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        kept = F.length(match["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    zipped = F.arrays_zip(steps.alias("step"), matches.alias("match"), values.alias("value"))
    return F.when(text.rlike(rule.pattern), F.aggregate(zipped, start, add)["spans"]).otherwise(none)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, spans) for every row of ``documents``: where credentials stand in its text.

    ``spans`` holds (start, order, kind, end) in characters, end exclusive,
    sorted by start and then by the rules' order.  Matches of one rule do not
    overlap.  A null text is an empty one; repeated rows come back as often as
    given.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    found = candidates(texts, rules).withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    joined = texts.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    spans = []
    for order, rule in enumerate(rules):
        matched = rule_spans(F.col("text"), rule, order)
        if all(trigram_query(rule.pattern)):
            possible = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
            matched = F.when(possible, matched).otherwise(F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>"))
        spans.append(matched)
    return joined.select("id", F.array_sort(F.concat(*spans)).alias("spans"))
