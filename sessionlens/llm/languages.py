"""Which languages a text is written in, and in which proportions.

Each language is a distribution over letter trigrams, counted on texts of
known language.  A document is a mixture: every word comes from one of its
languages.  Expectation-maximisation finds the proportions that explain the
words best.  A further language always explains them a little better, so each
one has to raise the likelihood by more than a penalty that grows with the
length of the text; the set with the best penalised likelihood is the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trigrams are counted by a hash of this many values.
BUCKETS = 1 << 16
#: Letters after which a word without end (as in scripts without spaces) counts as several.
UNIT = 32
#: Texts are judged together up to this many (letter, language) pairs, which bounds the memory beside the longest text.
CELLS_AT_ONCE = 1 << 21
STEPS = 12
NOT_LETTERS = re.compile(r"[\W\d_]+")

MIXTURE = "array<struct<lang: string, share: double>>"


def portioned(texts: list[str], most: int) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``most`` letters or one text."""
    start, letters = 0, 0
    for k, text in enumerate(texts):
        if k > start and letters + len(text) > most:
            yield texts[start:k]
            start, letters = k, 0
        letters += len(text)
    if start < len(texts):
        yield texts[start:]


def grams_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all texts, where each word begins among them, and how many words each text has."""
    spaced = [f" {NOT_LETTERS.sub(' ', t.lower())} " for t in texts]
    codes = np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    # Of the grams, those around a letter count; a space stands for a word's edge.
    letter = codes != 32
    middle = np.flatnonzero(letter)
    if not len(middle):
        return middle, middle, np.zeros(len(texts), dtype=np.int64)
    mixed = (codes[middle - 1] * np.uint64(0x1F3D5B79) + codes[middle]) * np.uint64(0x9E3779B97F4A7C15) + codes[middle + 1]
    buckets = ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64)
    first = ~letter[middle - 1] | (middle % UNIT == 0)
    begins = np.flatnonzero(first)
    ends = np.cumsum([len(s) for s in spaced])
    words = np.diff(np.searchsorted(middle[begins], ends), prepend=0)
    return buckets, begins, words


def mixtures(likelihood: np.ndarray, words: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document, and the log-likelihood of its words under them.

    ``likelihood`` has a row for each word; ``words`` says how many belong to
    each document, none to no document.
    """
    begins = np.concatenate([[0], np.cumsum(words)[:-1]])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(steps):
        each = likelihood * np.repeat(share, words, axis=0)
        each /= each.sum(axis=1, keepdims=True)
        share = np.add.reduceat(each, begins) / words[:, None]
    total = (likelihood * np.repeat(share, words, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(total), begins)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the trigram buckets, one column for each language."""

    languages: list[str]
    weights: np.ndarray
    penalty: float
    most: int

    def judge(self, texts: list[str]) -> list[list[tuple[str, float]]]:
        """The languages of each text with their shares, largest first; none for a text without letters."""
        buckets, begins, words = grams_of(texts)
        found: list[list[tuple[str, float]]] = [[] for _ in texts]
        written = np.flatnonzero(words)
        if not len(written) or not self.languages:
            return found
        words = words[written]
        scores = np.add.reduceat(self.weights[buckets], begins)
        scores -= scores.max(axis=1, keepdims=True)
        # A word unknown to a language is never impossible in it.
        likelihood = np.exp(np.maximum(scores, -60.0)).astype(np.float64)
        full, fullest = mixtures(likelihood, words, np.ones((len(words), len(self.languages))), STEPS)
        ranked = np.argsort(-full, axis=1, kind="stable")
        price = self.penalty * np.log(words + 1.0)

        def of_first(k: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The mixture of only the k largest languages of some documents, and its penalised likelihood."""
            allowed = np.zeros((len(rows), len(self.languages)))
            np.put_along_axis(allowed, ranked[rows, :k], 1.0, axis=1)
            own = np.zeros(len(words), dtype=bool)
            own[rows] = True
            shares, fit = mixtures(likelihood[np.repeat(own, words)], words[rows], allowed, STEPS if k > 1 else 0)
            return shares, fit - price[rows] * (k - 1)

        share, best = of_first(1, np.arange(len(words)))
        # No set explains a text better than all languages do, so most texts need no second one.
        undecided = np.flatnonzero(fullest - price > best)
        for k in range(2, min(self.most, len(self.languages)) + 1 if len(undecided) else 0):
            shares, fit = of_first(k, undecided)
            better = fit > best[undecided]
            best[undecided[better]], share[undecided[better]] = fit[better], shares[better]
        order = np.argsort(-share, axis=1, kind="stable")
        for row, document in enumerate(written.tolist()):
            found[document] = [(self.languages[l], float(share[row, l])) for l in order[row].tolist() if share[row, l] > 0]
        return found

    def mixture(self, text: Column) -> Column:
        """The languages of a text and their shares, largest first.

        Empty for a text that is null or has no letter, and where no language was learned.
        """
        model = self

        @F.arrow_udf(MIXTURE)
        def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                portions = portioned([t or "" for t in batch.to_pylist()], CELLS_AT_ONCE // max(1, len(model.languages)))
                results = [found for texts in portions for found in model.judge(texts)]
                yield pa.array(
                    [[{"lang": lang, "share": share} for lang, share in found] for found in results],
                    pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])),
                )

        # Digits such as ² are no letters, though they may stand in words.
        return F.when(text.rlike(r"\p{L}"), judged(text)).otherwise(F.array().cast(MIXTURE))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams of each language in each batch of (lang, text)."""
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            grams = sum(np.bincount(grams_of(part)[0], minlength=BUCKETS) for part in portioned(own, CELLS_AT_ONCE))
            seen = np.flatnonzero(grams)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(grams[seen])], ["lang", "gram", "n"])


def fit_languages(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    languages: int = 200,
    texts_per_language: int = 2000,
    smoothing: float = 0.1,
    penalty: float = 2.0,
    most: int = 4,
) -> LanguageModel:
    """Learn the ``languages`` most frequent languages from documents that name theirs.

    From each language about ``texts_per_language`` whole texts are counted,
    drawn by a hash of their id, so reruns agree.  Rows without a text or a
    language are not used; with no other rows, nothing is learned.  A document
    is taken to be written in at most ``most`` languages, and each but the
    first has to pay ``penalty`` times the logarithm of its number of words.
    """
    known = documents.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw")
    ).filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).orderBy(F.desc("texts"), "lang").limit(languages)
    drawn = known.join(F.broadcast(sizes), "lang").filter(
        F.pmod("draw", F.lit(1 << 30)) * F.col("texts") < F.lit(texts_per_language << 30)
    )
    grams = drawn.select("lang", "text").mapInArrow(_counted, "lang string, gram long, n long")
    counts = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((BUCKETS, len(names)), smoothing)
    place = {name: k for k, name in enumerate(names)}
    columns = np.array([place[name] for name in counts.column("lang").to_pylist()], dtype=np.int64)
    table[counts.column("gram").to_numpy(), columns] += counts.column("n").to_numpy()
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32), penalty, most)
