"""Scalar text transforms as Spark ``Column`` expressions.

Everything here compiles to built-in JVM expressions (regular expressions, ``translate``,
``btrim``) except Unicode compatibility normalization, which Spark lacks and which runs as an
Arrow-batched function over whole columns.

Whitespace follows Python's ``str.isspace`` / ``str.split`` definition (29 characters), not Java's
``\\s`` (6 characters), so that text is split and stripped the same way as in typical Python tooling.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 29 Unicode whitespace characters, as a Java regex character-class body.
WS_CLASS = (
    "\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)
# The same 29 characters as a literal set, for btrim.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Web addresses: a scheme or "www." prefix in any case, up to the next whitespace.
URL_PATTERN = f"(?i)(?:https?://|www\\.)[^{WS_CLASS}]+"
# Inline code: a backtick span, or a triple-backtick span up to the nearest closing triple backtick.
CODE_PATTERN = "`[^`]+`|```[\\s\\S]+?```"
# Anything that looks like a markup tag.
TAG_PATTERN = "<[^>]+>"
# Characters outside printable ASCII (0x20-0x7E).
NON_ASCII_PATTERN = "[^ -~]+"
SPACES_PATTERN = f"[{WS_CLASS}]+"
# Maximal runs of other characters than whitespace. Printable ASCII is tested first, as the long class of
# whitespace is slow, and nothing is tried twice, so words of any length need no deep stack.
WORD_PATTERN = f"(?:[!-~]++|[^ -~{WS_CLASS}]++)++"
# ASCII punctuation: codes 33-47, 58-64, 91-96 and 123-126.
PUNCT_PATTERN = "[!-/:-@\\[-`{-~]"
# Line breaks as a text-mode reader splits them.
NEWLINE_PATTERN = "\\r\\n|\\r|\\n"

# Typographic characters replaced before compatibility normalization, with their plain forms:
# line and paragraph separators, curly double quotes, curly single quotes, en and em dashes.
TYPOGRAPHIC_FROM = "\u2028\u2029\u201c\u201d\u2018\u2019\u2013\u2014"
TYPOGRAPHIC_TO = "  \"\"''--"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip``)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def url_match_form(url) -> Column:
    """Lower-case a URL and turn ``_`` and ``-`` into spaces; used only for keyword matching."""
    return F.translate(F.lower(_col(url)), "_-", "  ")


# Texts normalized at once, which bounds their copies in memory: a batch can hold thousands of whole pages.
TEXTS_AT_ONCE = 32


@F.arrow_udf(T.StringType())
def nfkc(values: pa.Array) -> pa.Array:
    """Unicode NFKC normalization of a string column, batch by batch; ASCII strings pass through uncopied."""
    if pc.all(pc.string_is_ascii(values)).as_py() is not False:
        return values
    return pa.concat_arrays([_normalized(values.slice(at, TEXTS_AT_ONCE)) for at in range(0, len(values), TEXTS_AT_ONCE)])


def _normalized(values: pa.Array) -> pa.Array:
    other = pc.invert(pc.string_is_ascii(values)).fill_null(False)
    if not pc.any(other).as_py():
        return values
    plain = [unicodedata.normalize("NFKC", v) for v in values.filter(other).to_pylist()]
    return pc.replace_with_mask(values, other, pa.array(plain, values.type))


def plain_typography(c) -> Column:
    """Replace line separators, curly quotes and dashes with plain ASCII forms."""
    return F.translate(_col(c), TYPOGRAPHIC_FROM, TYPOGRAPHIC_TO)


def clean_unicode(c) -> Column:
    """Plain typography, then NFKC (ligatures, ellipses and no-break spaces become plain text)."""
    return nfkc(plain_typography(c))


def strip_urls(c) -> Column:
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_code(c) -> Column:
    return F.regexp_replace(_col(c), CODE_PATTERN, "")


def strip_tags(c) -> Column:
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_non_ascii(c) -> Column:
    return F.regexp_replace(_col(c), NON_ASCII_PATTERN, "")


def collapse_whitespace(c) -> Column:
    """Each whitespace run becomes one space; both ends are trimmed."""
    return F.btrim(F.regexp_replace(_col(c), SPACES_PATTERN, " "), F.lit(" "))


def scrub_line(c) -> Column:
    """Delete URLs, code spans, tags and non-ASCII, then collapse whitespace (case is kept)."""
    return collapse_whitespace(strip_non_ascii(strip_tags(strip_code(strip_urls(c)))))


# Phrase lists up to this length are tested phrase by phrase on the JVM; longer ones by an automaton.
FEW_PHRASES = 64


@lru_cache(maxsize=16)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    """The search automaton of a phrase list, built once in each Python worker."""
    built = ahocorasick.Automaton()
    for phrase in phrases:
        built.add_word(phrase, phrase)
    built.make_automaton()
    return built


def phrases_found(lowered, phrases: list[str]) -> Column:
    """The distinct phrases that the (already lower-cased) column contains, in order; null for a null text.

    One pass over a text finds the phrases of a list of any length. Phrases must not be empty.
    """
    wanted = tuple(sorted(set(phrases)))
    if not wanted:
        return F.when(_col(lowered).isNotNull(), F.array().cast("array<string>"))

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def find(texts: pa.Array) -> pa.Array:
        search = _automaton(wanted)
        found = [None if t is None else sorted({phrase for _, phrase in search.iter(t)}) for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.string()))

    return find(_col(lowered))


def contains_any(lowered, phrases: list[str]) -> Column:
    """True if the (already lower-cased) column contains any phrase; false for an empty list."""
    col = _col(lowered)
    if not phrases:
        return F.lit(False)
    if len(phrases) > FEW_PHRASES:
        return F.array_size(phrases_found(col, phrases)) > 0
    return reduce(lambda a, b: a | b, [col.contains(F.lit(p)) for p in phrases])


def contains_all(lowered, phrases: list[str]) -> Column:
    """True if the (already lower-cased) column contains every phrase; true for an empty list."""
    col = _col(lowered)
    if not phrases:
        return F.lit(True)
    if len(phrases) > FEW_PHRASES:
        return F.array_size(phrases_found(col, phrases)) == len(set(phrases))
    return reduce(lambda a, b: a & b, [col.contains(F.lit(p)) for p in phrases])


def clean_line(c, boilerplate: list[str]) -> Column:
    """Line cleaning for filtering: scrub, then blank the line if it holds a boilerplate phrase."""
    scrubbed = scrub_line(c)
    return F.when(contains_any(F.lower(scrubbed), boilerplate), F.lit("")).otherwise(scrubbed)


def normalize_line(c) -> Column:
    """Plain typography and NFKC, URLs and non-ASCII removed, single spaces; case, tags and code kept."""
    return collapse_whitespace(strip_non_ascii(strip_urls(clean_unicode(c))))


def normalize_lower(c) -> Column:
    """Full normalization for comparison: like ``normalize_line`` but also without tags, lower-cased."""
    return F.lower(collapse_whitespace(strip_non_ascii(strip_tags(strip_urls(clean_unicode(c))))))


def word_count(c) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.regexp_count(_col(c), F.lit(WORD_PATTERN)).cast("int")


def punct_count(c) -> Column:
    return F.regexp_count(_col(c), F.lit(PUNCT_PATTERN)).cast("int")


def distinct_words(c) -> Column:
    """The set of distinct words (case-sensitive, punctuation attached) as an array."""
    return F.array_distinct(F.regexp_extract_all(_col(c), F.lit(f"({WORD_PATTERN})"), 1))


def split_lines(c) -> Column:
    """Split text at line breaks (``\\r\\n``, ``\\r`` or ``\\n``) keeping empty lines."""
    return F.split(_col(c), NEWLINE_PATTERN, -1)
