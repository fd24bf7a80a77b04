"""Phrase lists of any length find the same phrases."""

from pyspark.sql import functions as F

from crawlsift.functions.text import FEW_PHRASES, contains_all, contains_any, phrases_found

TEXTS = [None, "", "a red fox", "the redder foxes, a fox", "été \U0001f98a fox", "phrase 7 and phrase 4321."]


def held(text, phrases):
    return None if text is None else sorted({p for p in phrases if p in text})


def test_overlapping_phrases(spark):
    phrases = ["fox", "red", "redder", "edde", "x", "\U0001f98a", "fox", "missing"]
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    found = texts.select("text", phrases_found("text", phrases).alias("found"), phrases_found("text", []).alias("none")).collect()
    assert [(r.text, r.found, r.none) for r in found] == [(t, held(t, phrases), None if t is None else []) for t in TEXTS]


def test_long_lists_agree_with_plain_search(spark):
    numbered = [f"phrase {i}" for i in range(10_000)]
    long_text = " ".join(numbered[:FEW_PHRASES + 1])
    texts = spark.createDataFrame([(t,) for t in [*TEXTS, long_text]], "text string")
    found = texts.select("text", contains_any("text", numbered).alias("any"), contains_all("text", numbered[:FEW_PHRASES + 1]).alias("all"))
    for row in found.collect():
        hits = held(row.text, numbered)
        assert row.any == (None if hits is None else bool(hits))
        assert row.all == (None if hits is None else set(numbered[:FEW_PHRASES + 1]) <= set(hits))
    assert "phrase 9999" not in found._jdf.queryExecution().optimizedPlan().toString()
