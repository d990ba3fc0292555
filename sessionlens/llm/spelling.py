"""Spelling variants: words one edit apart, grouped under the most frequent spelling.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  To find such pairs without comparing all words, the longer
word (either one, if both are as long) contributes two disjoint chunks, its
halves; the other one contributes its grams of the same length and position,
moved by at most one.  One edit lies in one half only, so the other half is
found among the grams.  The halves of a large vocabulary are shared by many
words, so the same argument is applied once more to the half with the edit:
one of its own two chunks must agree as well.  What agrees in both chunks is
then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.context import stored

#: Letters of a word: A to Z and the Latin-1 letters, in either case.
WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in order, with A to Z lower-cased; none for a null text."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def word_counts(documents: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` characters occurs, if ``min_count`` times at least."""
    words = documents.select(F.explode(words_of(F.col(text_col))).alias("word")).filter(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _agreeing(word: Column, length: Column) -> Column:
    """Four keys of a word taken as a spelling of ``length`` characters, or of one character less.

    The characters are cut into four chunks, two in each half.  Each key
    leaves out one chunk, so it joins the undamaged half with the undamaged
    chunk of the other half, wherever the left-out one begins and ends.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*[
        F.xxhash64(length, F.lit(k), F.left(word, cuts[k]), F.right(word, length - cuts[k + 1])) for k in range(4)
    ])


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): every two words that are exactly one edit apart, in both directions, each pair once."""
    length = F.length("word").cast("long")
    chunked = counts.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_agreeing(F.col("word"), length)).alias("key"))
    grams = counts.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"),
        F.explode(F.concat(_agreeing(F.col("word"), length), _agreeing(F.col("word"), length + 1))).alias("key"),
    )
    longer = F.length("a") > F.length("b")
    pairs = (
        chunked.join(grams, "key")
        .filter(longer | (F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
        .filter(F.levenshtein("a", "b", 1) == 1)
        # A letter missing from a row of equal ones may be missing from either of two chunks.
        .select("a", "a_n", "b", "b_n").distinct()
    )
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    ))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: where the forms of forms end.

    Each pass doubles the steps taken.  Counts rise from step to step, so there
    is no circle.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        on = ahead.select(F.col("word").alias("root"), F.col("root").alias("farther"))
        ahead = stored(
            ahead.join(on, "root", "left").select(
                "word", F.coalesce("farther", "root").alias("root"), F.col("farther").isNotNull().alias("moved")
            ),
            "spelling-roots",
        )
        if ahead.filter("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.select("word", "root")


def spelling_variants(
    documents: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, times: int = 5
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of the texts.

    ``n`` counts the word's occurrences and ``n_near`` the words one edit away.
    ``form`` is the near word that occurs most often (the first in code-point
    order if several do), provided that it occurs ``times`` as often as the
    word; otherwise ``form`` and ``form_n`` are null.  ``root`` follows the
    forms to the last one and is the word itself if it has none.  Null and
    empty texts have no words; without any word the result is empty.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    counts = stored(word_counts(documents, text_col, min_length, min_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    strong = -F.col("best.rank") >= times * F.col("n")
    named = stored(
        counts.join(near, "word", "left").select(
            "word", F.when(strong, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(strong, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(named.filter("form IS NOT NULL"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
