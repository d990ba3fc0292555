from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sessionlens.llm.spelling import UPPER, LOWER, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def variants_by_trial(texts: list[str | None], min_length: int = 6, min_count: int = 5, times: int = 5) -> set[tuple]:
    """Every word compared with every other one."""
    words = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(str.maketrans(UPPER, LOWER)))]
    n = {w: k for w, k in Counter(words).items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def found(spark, texts: list[str | None]) -> list[tuple]:
    df = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    return [tuple(r) for r in spelling_variants(df).collect()]


def test_variants_equal_those_found_by_trial(spark):
    draw = random.Random(11)
    texts: list[str | None] = [None, "", "12 -- 34"]
    for _ in range(60):
        # Words made up for this test from few letters, so that many are near each other.
        word = "".join(draw.choice("abÀÿ") for _ in range(draw.randint(5, 13)))
        texts.append(" ".join([word] * draw.choice([4, 5, 30, 200])))
        for _ in range(8):
            at, kind = draw.randrange(len(word)), draw.randrange(3)
            slip = word[:at] + ("" if kind == 0 else draw.choice("abc")) + word[at + (kind != 1):]
            texts.append(", ".join([slip.upper() if slip.isascii() else slip] * draw.choice([1, 5, 6, 29, 151])))
    got = found(spark, texts)
    assert len(got) == len(set(got)) and set(got) == variants_by_trial(texts)
    assert any(form and root != form for _, form, root, *_ in got)


def test_no_words(spark):
    assert found(spark, [None, "", "short"]) == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("x",)], "text string"), times=1)
