"""Text quality from compression.

Two Zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text that compresses better with the good
dictionary reads like the good texts.  The difference of the two compressed
sizes, divided by the text's bytes, is mapped to a probability by a logistic
curve fitted on labelled texts that built neither dictionary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are compressed in pieces of this size, so that the dictionary, not the text's own start, explains each piece.
PIECE_BYTES = 1024
LEVEL = 3


def pieces(text: str | None) -> list[bytes]:
    """All bytes of the text in pieces; a null text is an empty one, and an empty one has no piece."""
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    loaded = zstandard.ZstdCompressionDict(dictionary)
    loaded.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=loaded, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def size_difference(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Bytes that the good dictionary saves over the bad one, per byte of text; 0 for an empty text."""
    parts = pieces(text)
    if not parts:
        return 0.0
    saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in parts)
    return saved / (PIECE_BYTES * (len(parts) - 1) + len(parts[-1]))


@dataclass(frozen=True)
class CompressionClassifier:
    """Both dictionaries and the curve that turns a size difference into a probability of good."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is good; null and empty texts score at the difference 0."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            good, bad = compressor(model.good), compressor(model.bad)
            for texts in batches:
                difference = np.array([size_difference(t, good, bad) for t in texts], dtype=float)
                yield pd.Series(probability(difference, model.slope, model.offset))

        return scored(text)


def probability(difference: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(slope * difference + offset, -500.0, 500.0)))


def build_dictionary(texts: list[str], dictionary_bytes: int) -> bytes:
    """A trained dictionary, or the texts themselves when they are too few to train one."""
    parts = [p for t in texts for p in pieces(t)]
    try:
        return zstandard.train_dictionary(dictionary_bytes, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-dictionary_bytes:] or b"\0" * 8


def fit_curve(difference: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, both classes weighted equally, by Newton's method."""
    if not len(good) or good.min() == good.max():
        return 0.0, 0.0 if not len(good) else (2.0 if good[0] else -2.0)
    scale = max(float(np.std(difference)), 1e-9)
    x = np.column_stack([difference / scale, np.ones(len(difference))])
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    beta = np.zeros(2)
    for _ in range(50):
        p = probability(x @ beta, 1.0, 0.0)
        # The small ridge keeps the slope finite where the classes do not overlap.
        gradient = x.T @ (weight * (good - p)) - 1e-2 * beta
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    texts_per_class: int = 3000,
    max_sample_text: int = 20_000,
    dictionary_bytes: int = 512 * 1024,
) -> CompressionClassifier:
    """Fit on the texts of at most ``texts_per_class`` labels of each class (1 good, 0 bad).

    The sample is drawn by a hash of the id, so reruns agree; equal texts count
    once.  Texts longer than ``max_sample_text`` characters are left out of the
    sample, which bounds what reaches the driver.  Two thirds of the sample
    build the dictionaries, one third fits the curve.  Labels without a text or
    other than 0 and 1 are not used.  With one class or none, every text gets
    the same score.
    """
    known = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label")).distinct()
    drawn = [
        known.filter(F.col("label") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(texts_per_class) for label in (0, 1)
    ]
    # The labels drawn are bounded by the parameter, so the texts need not be shuffled to meet them.
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.length("text") <= max_sample_text)
    found = texts.join(F.broadcast(drawn[0].union(drawn[1])), F.col("id") == F.col("labelled")).select("label", "text").collect()
    sample = {label: sorted({r["text"] for r in found if r["label"] == label}, key=lambda t: zlib.crc32(t.encode())) for label in (0, 1)}
    built = {label: build_dictionary([t for i, t in enumerate(ts) if i % 3], dictionary_bytes) for label, ts in sample.items()}
    good, bad = compressor(built[1]), compressor(built[0])
    held = [(size_difference(t, good, bad), label) for label, ts in sample.items() for t in ts[::3]]
    slope, offset = fit_curve(np.array([d for d, _ in held]), np.array([float(y) for _, y in held]))
    return CompressionClassifier(built[1], built[0], slope, offset)
