"""Page selection: URL keyword tests on the URL's matching form and keyword tests on page text.

All tests are case-insensitive literal substring tests with no word boundaries. Keywords are
not put into the URL matching form, so a keyword holding ``-`` or ``_`` never matches a URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.text import contains_all, contains_any, url_match_form
from crawlsift.sources.tables import PageSelection


def url_included(url, keywords: list[str]) -> Column:
    return contains_any(url_match_form(url), keywords)


def url_excluded(url, keywords: list[str]) -> Column:
    return contains_any(url_match_form(url), keywords)


def has_all_keywords(text, keywords: list[str]) -> Column:
    return contains_all(F.lower(F.col(text) if isinstance(text, str) else text), keywords)


def has_any_keyword(text, keywords: list[str]) -> Column:
    return contains_any(F.lower(F.col(text) if isinstance(text, str) else text), keywords)


def selection_verdict(sel: PageSelection, url: str = "url", text: str = "text") -> Column:
    """The first selection test a page fails, or null if it is kept.

    Tests run in order: URL include, URL exclude, required keywords, excluded keywords; the URL is
    tested before the text is lower-cased, so a rejected URL never costs a text scan.
    """
    lowered = F.lower(F.col(text))
    return (
        F.when(~url_included(url, sel.url_includes), F.lit("url_include"))
        .when(url_excluded(url, sel.url_excludes), F.lit("url_exclude"))
        .when(~contains_all(lowered, sel.required), F.lit("required_keywords"))
        .when(contains_any(lowered, sel.excluded), F.lit("excluded_keywords"))
    )


def select_pages(pages: DataFrame, sel: PageSelection) -> DataFrame:
    """Keep pages that pass every selection test."""
    return pages.where(selection_verdict(sel).isNull())
