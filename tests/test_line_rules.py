"""Line cleaning and low-value tests on lines worked out by hand, one for each rule and some for several."""

from crawlsift.functions.text import scrub_line
from crawlsift.operators.lines import low_value_reason

CLEANED = {
    "see https://a.test/x?y=1 now": "see now",
    "WWW.a.test, next": "next",
    "call `f(x)` first": "call first",
    "a `` b": "a `` b",
    "<b>bold</b> &amp; more": "bold &amp; more",
    "1 < 2 and 3 > 2": "1 2",
    "café — ok": "caf ok",
    "  two \t spaces  ": "two spaces",
    "`<i>` <a href='http://a.test'>link</a>": "<a href='",
    "": "",
}
# Lines that hold "cookie notice" count as boilerplate here.
REASONS = {
    "only four words here": "few_words",
    "now there are five words": None,
    "one, two, three, four five": "punctuation",
    "one, two, three four five": None,
    "one two three four $%": None,
    "one two three four ^_~": "punctuation",
    "please read our Cookie Notice today": "boilerplate",
    "cookie notice!!!": "few_words",
    "!!! the cookie notice of today": "boilerplate",
    "!!!! the cookie notice of today": "punctuation",
}


def test_cleaned_lines(spark):
    rows = spark.createDataFrame([(t,) for t in CLEANED], "line string").select("line", scrub_line("line").alias("out"))
    assert dict(map(tuple, rows.collect())) == CLEANED


def test_low_value_reasons(spark):
    rows = spark.createDataFrame([(t,) for t in REASONS], "line string").select("line", low_value_reason("line", ["cookie notice"]).alias("out"))
    assert dict(map(tuple, rows.collect())) == REASONS
