"""Framed stage files: one row per line (``file_name``, ``line_no``, ``line``).

A document starts at a ``[DOC_START]`` line, a ``URL:`` line carries its address, and the other
non-blank lines are its body. Markers are recognized once, on read, and become columns, so body text
is never mistaken for metadata later on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.text import strip_ws
from crawlsift.operators.ordered import running_max

MARKER = "[DOC_START]"
URL_PREFIX = "URL:"


def classify_lines(stage_lines: DataFrame) -> DataFrame:
    """Add ``s`` (the stripped line) and ``kind``: marker, url, blank or body."""
    s = strip_ws("line")
    kind = (
        F.when(s == MARKER, F.lit("marker"))
        .when(s.startswith(URL_PREFIX), F.lit("url"))
        .when(s == "", F.lit("blank"))
        .otherwise(F.lit("body"))
    )
    return stage_lines.withColumn("s", s).withColumn("kind", kind)


def body_lines(stage_lines: DataFrame) -> DataFrame:
    """Body lines: stripped, not blank, not a marker, not starting with ``URL:``."""
    return (
        classify_lines(stage_lines)
        .where(F.col("kind") == "body")
        .select("file_name", "line_no", F.col("s").alias("line"))
    )


def text_lines(stage_lines: DataFrame) -> DataFrame:
    """Body lines without those that start with a marker but go on after it, which are damaged framing."""
    return body_lines(stage_lines).where(~F.col("line").startswith(MARKER))


def with_documents(stage_lines: DataFrame) -> DataFrame:
    """Classify lines and add ``doc_line``: the line number of the last marker at or before each line,
    or 1 for lines before a file's first marker."""
    classified = classify_lines(stage_lines)
    marker_no = F.when(F.col("kind") == "marker", F.col("line_no"))
    out = running_max(classified, ["file_name"], "line_no", marker_no, "doc_line", inclusive=True)
    return out.withColumn("doc_line", F.coalesce("doc_line", F.lit(1).cast("bigint")))


def documents(stage_lines: DataFrame, sep: str = "\n") -> DataFrame:
    """Documents of framed stage files.

    One row per marker, plus one for text before a file's first marker if it has a body line.
    ``url`` is the text after ``URL:`` of the document's first URL line, stripped (null if none);
    ``text`` joins the body lines in order with ``sep``; ``n_lines`` counts them.
    """
    lines = with_documents(stage_lines)
    url_text = F.when(F.col("kind") == "url", strip_ws(F.substring("s", len(URL_PREFIX) + 1, 1 << 30)))
    body = F.when(F.col("kind") == "body", F.struct("line_no", F.col("s").alias("line")))
    docs = lines.groupBy("file_name", "doc_line").agg(
        F.max(F.col("kind") == "marker").alias("has_marker"),
        F.min_by(url_text, F.when(F.col("kind") == "url", F.col("line_no"))).alias("url"),
        F.sort_array(F.collect_list(body)).alias("body"),
    )
    return docs.where(F.col("has_marker") | (F.size("body") > 0)).select(
        "file_name",
        "doc_line",
        "url",
        F.array_join(F.transform("body", lambda x: x["line"]), sep).alias("text"),
        F.size("body").alias("n_lines"),
    )
