"""Line cleaning, gates and whitespace handling on hand-made lines (all text is made up)."""

import tracemalloc
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlsift.functions import text as T
from crawlsift.operators.lines import low_value_reason, too_punctuated

CLEAN_CASES = [
    ("“Hi” — it’s ﬁne…", "\"Hi\" - it's fine..."),
    ("see HTTPS://a.test/x, then www.b.test now", "see then now"),
    ("awww.nice day", "a day"),
    ("run `ls -l` or ```x y``` now", "run or now"),
    ("```python", "```python"),
    ("<b>bold</b> &amp; more", "bold &amp; more"),
    ("if a < b and c > d", "if a d"),
    ("see <a href=\"http://x.y\">link</a> now", "see <a href=\" now"),
    ("café\tau lait", "cafau lait"),
    ("one two three", "one two three"),
    ("non‑stop", "nonstop"),
    ("go ww<i>w.a.test now", "go www.a.test now"),
]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "line string")
    return df.select(expr(F.col("line")).alias("out")).first().out


@pytest.mark.parametrize("raw,expected", CLEAN_CASES)
def test_clean_unicode_then_clean_line(spark, raw, expected):
    assert _one(spark, raw, lambda c: T.clean_line(T.clean_unicode(c), [])) == expected


def test_normalize_line_reaches_urls_formed_by_deletions(spark):
    assert _one(spark, "go www.a.test now", T.normalize_line) == "go now"


def test_boilerplate_blanks_the_line(spark):
    assert _one(spark, "Read our Cookie policy today", lambda c: T.clean_line(c, ["cookie"])) == ""


def test_strip_uses_unicode_whitespace(spark):
    assert _one(spark, "　\t x y  \x85", T.strip_ws) == "x y"


@pytest.mark.parametrize(
    "line,reason",
    [
        ("a b c d e", None),
        ("a b c d", "few_words"),
        ("a, b, c, d e f", None),
        ("a, b, c, d, e f", "punctuation"),
        ("one two three four license", "boilerplate"),
        ("one two\tthree four five", None),
    ],
)
def test_low_value_reason(spark, line, reason):
    assert _one(spark, line, lambda c: low_value_reason(c, ["license"])) == reason


def test_punctuation_gate_passes_lines_without_words(spark):
    assert _one(spark, "", too_punctuated) is False


def test_min_length_counts_code_points(spark):
    df = spark.createDataFrame([("abcde",), ("abcd",), ("ééééé",)], "line string")
    kept = [r.line for r in df.where(F.char_length("line") >= 5).collect()]
    assert kept == ["abcde", "ééééé"]


def test_decoding_keeps_real_replacement_characters(spark):
    # Made-up payloads: valid, damaged, and damaged with a real U+FFFD in it.
    from crawlsift.sources.wet import decode_utf8

    payloads = [b"plain", "é�".encode(), b"a\xef\xbf\xbdb\xff", b"\xe2\x82", b"", None]
    df = spark.createDataFrame([(p,) for p in payloads], "p binary").select(decode_utf8("p").alias("t"))
    assert [r.t for r in df.collect()] == [p if p is None else p.decode("utf-8", "ignore") for p in payloads]


def test_normalizing_many_pages_holds_few_of_them_as_strings():
    pages = pa.array([None, "plain", "caf\u00e9 \ufb01ne"] + [f"{i} \ufb01ne words " * 1000 for i in range(1000)])
    tracemalloc.start()
    found = T.nfkc.func(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [p and unicodedata.normalize("NFKC", p) for p in pages.to_pylist()]
    assert peak < 4_000_000


def test_a_very_long_word_is_one_word(spark):
    word = "\u00e9!" * 200_000
    assert _one(spark, f" {word}\u00a0end", T.word_count) == 2
