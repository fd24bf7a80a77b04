"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from crawlsift.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(texts, ratio=5):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    forms, out = {}, set()
    beside = {w: [v for v in counts if near(v, w)] for w in counts}
    for w, found in beside.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, counts[w], len(beside[w]), counts.get(forms[w])))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abÀé", k=rng.randint(5, 8))) for _ in range(150)] + ["ÿ" * 6, "a" * 70, "a" * 71, "a" * 69 + "b", "b" * 130]
    out = [None, "", " 1 ", "chained " * 5, "chaine " * 700, "Chainel " * 26, "chainels " * 5, "x×y÷z " * 9]
    for w in words:
        edits = [w[:i] + c + w[i + k :] for i in range(len(w)) for c, k in (("", 1), ("b", 1), ("é", 0))]
        for v in [w, *rng.sample(edits, 3)]:
            out.append(" ".join([v] * rng.choice([1, 4, 5, 6, 30, 200])) + ", " + v.upper()[:3])
    return out


@pytest.mark.parametrize("most_bits", [spelling.MOST_BITS, 64])
def test_variants(spark, texts, monkeypatch, most_bits):
    monkeypatch.setattr(spelling, "MOST_BITS", most_bits)
    docs = spark.createDataFrame([(t, 1, "f") for t in texts], "text string, n int, form string").repartition(4)
    got = spelling.spelling_variants(docs).collect()
    want = brute_variants(texts)
    assert len(got) == len(want) and set(map(tuple, got)) == want and len(want) > 200
    assert any(r.root not in (r.word, r.form) for r in got)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
