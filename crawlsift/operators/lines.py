"""Line gates and the section cutoff.

Gates annotate each line with a reason instead of filtering it away, so kept lines and the counts
of removed lines come from one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.functions.text import clean_unicode, contains_any, punct_count, strip_ws, word_count

# Defaults of the line gates.
MIN_CHARS = 5
MIN_WORDS = 5
MAX_PUNCT_PER_WORD = 0.5


def punct_ratio(line) -> Column:
    """ASCII punctuation marks per word; null for a line with no words."""
    return F.try_divide(punct_count(line).cast("double"), word_count(line).cast("double"))


def too_punctuated(line, threshold: float = MAX_PUNCT_PER_WORD) -> Column:
    return F.coalesce(punct_ratio(line) > F.lit(threshold), F.lit(False))


def low_value_reason(
    line,
    boilerplate: list[str],
    min_words: int = MIN_WORDS,
    max_punct: float = MAX_PUNCT_PER_WORD,
) -> Column:
    """The first low-value test a line fails (few_words, punctuation, boilerplate), or null."""
    col = F.col(line) if isinstance(line, str) else line
    return (
        F.when(word_count(col) < min_words, F.lit("few_words"))
        .when(too_punctuated(col, max_punct), F.lit("punctuation"))
        .when(contains_any(F.lower(col), boilerplate), F.lit("boilerplate"))
    )


def cutoff_hit(line, phrases_lower: list[str]) -> Column:
    """True if the line, with plain typography, NFKC and stripping, equals a cutoff phrase in any case."""
    if not phrases_lower:
        return F.lit(False)
    return F.lower(strip_ws(clean_unicode(line))).isin(phrases_lower)


def cut_sections(lines: DataFrame, doc_cols: list[str], order_col: str, phrases_lower: list[str], line: str = "line") -> DataFrame:
    """Drop, per document, the first line equal to a cutoff phrase and every later line.

    The window is partitioned by document, so one task holds at most one page's lines.
    """
    w = Window.partitionBy(*doc_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    flagged = lines.withColumn("__hit", F.max(cutoff_hit(F.col(line), phrases_lower).cast("int")).over(w))
    return flagged.where(F.col("__hit") == 0).drop("__hit")


def cut_sections_in_array(clean_lines: Column, phrases_lower: list[str]) -> Column:
    """The cutoff on an array holding one page's lines, without any shuffle: keep the lines before
    the first hit. Elements must already have plain typography, NFKC and stripping applied."""
    if not phrases_lower:
        return clean_lines
    hits = F.transform(clean_lines, lambda x: F.lower(x).isin(phrases_lower))
    first = F.array_position(hits, F.lit(True))
    return F.when(first == 0, clean_lines).otherwise(F.slice(clean_lines, 1, first - 1))
