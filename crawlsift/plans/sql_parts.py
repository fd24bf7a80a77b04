"""Shared fragments of the DuckDB SQL that restates query results over the input tables.

The SQL is used to cross-check the Spark jobs on small data; it is written for clarity, not speed.
"""

from __future__ import annotations

from crawlsift.functions.text import PUNCT_PATTERN, WS_CHARS, WS_CLASS

# The 29 whitespace characters as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WS_CHARS) + ")"
WS_CLASS_RE = WS_CLASS
WORD_RE = f"[^{WS_CLASS}]+"
PUNCT_RE = PUNCT_PATTERN


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def word_count(expr: str) -> str:
    return f"len(regexp_extract_all({expr}, '{WORD_RE}'))"


def punct_count(expr: str) -> str:
    return f"length(regexp_replace({expr}, '[^!-/:-@\\[-`{{-~]', '', 'g'))"


def keyword_cte(name: str, list_name: str) -> str:
    """A CTE of one configuration list, trimmed, lower-cased, without null or empty entries."""
    return (
        f"{name} AS (SELECT DISTINCT lower({strip('keyword')}) AS kw FROM keyword_lists "
        f"WHERE list_name = '{list_name}' AND keyword IS NOT NULL AND {strip('keyword')} <> '')"
    )


CLASSIFIED_CTE = f"""classified AS (
  SELECT file_name, line_no, line, {strip('line')} AS s,
         CASE WHEN {strip('line')} = '[DOC_START]' THEN 'marker'
              WHEN starts_with({strip('line')}, 'URL:') THEN 'url'
              WHEN {strip('line')} = '' THEN 'blank'
              ELSE 'body' END AS kind
  FROM stage_lines)"""

BODY_CTE = "body AS (SELECT file_name, line_no, s AS line FROM classified WHERE kind = 'body')"

DOCS_CTE = """framed AS (
  SELECT *, coalesce(max(CASE WHEN kind = 'marker' THEN line_no END)
            OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS doc_line
  FROM classified)"""


def low_value_case(line: str = "line") -> str:
    return (
        f"CASE WHEN {word_count(line)} < 5 THEN 'few_words' "
        f"WHEN {punct_count(line)}::DOUBLE / {word_count(line)} > 0.5 THEN 'punctuation' "
        f"WHEN EXISTS (SELECT 1 FROM bp WHERE contains(lower({line}), bp.kw)) THEN 'boilerplate' END"
    )


__all__ = [
    "WS",
    "WS_CLASS_RE",
    "WORD_RE",
    "PUNCT_RE",
    "strip",
    "word_count",
    "punct_count",
    "keyword_cte",
    "CLASSIFIED_CTE",
    "BODY_CTE",
    "DOCS_CTE",
    "low_value_case",
]
