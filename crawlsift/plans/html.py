"""Jobs over fetched HTML pages: main-content extraction and the HTML page stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import clean_unicode, contains_any, scrub_line, strip_ws
from crawlsift.operators.html import main_paragraphs
from crawlsift.operators.lines import MIN_CHARS
from crawlsift.operators.pages import url_excluded, url_included
from crawlsift.sources.tables import PageSelection, keyword_list, read_table

PAGE_COLS = ["page_id", "url"]


def main_content(spark: SparkSession, folder: str) -> DataFrame:
    """Main article text of each fetched page (paragraphs joined by newlines); pages whose fetch
    failed or that hold no main text get an empty text."""
    pages = read_table(spark, folder, "html_pages").select("page_id", "url", "html")
    paras = main_paragraphs(pages, PAGE_COLS)
    joined = paras.groupBy(*PAGE_COLS).agg(
        F.sort_array(F.collect_list(F.struct("para_no", "text"))).alias("p")
    )
    out = pages.select(*PAGE_COLS).join(joined, PAGE_COLS, "left")
    return out.select(
        "page_id",
        "url",
        F.coalesce(F.array_join(F.transform("p", lambda x: x["text"]), "\n"), F.lit("")).alias("text"),
        F.coalesce(F.size("p"), F.lit(0)).cast("int").alias("n_paragraphs"),
    ).withColumn("n_paragraphs", F.when(F.col("n_paragraphs") < 0, F.lit(0)).otherwise(F.col("n_paragraphs")))


def latest_fetches(html_pages: DataFrame) -> DataFrame:
    """The most recent successful fetch of each URL (re-fetched pages keep their newest copy)."""
    ok = html_pages.where(F.col("html").isNotNull() & (F.col("html") != ""))
    newest = ok.groupBy("url").agg(F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id")).alias("f"))
    return newest.select(F.col("f.page_id").alias("page_id"), "url", F.col("f.fetched_at").alias("fetched_at"), F.col("f.html").alias("html"))


def html_page_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Select fetched pages by URL keywords, extract their main paragraphs and clean them as lines.

    Output: one row per kept line (page_id, url, para_no, line), after plain typography, NFKC,
    stripping, scrubbing, the boilerplate test and the five-character minimum.
    """
    lists = read_table(spark, folder, "keyword_lists")
    sel = PageSelection.from_table(lists)
    boilerplate = keyword_list(lists, "boilerplate_phrases")
    pages = latest_fetches(read_table(spark, folder, "html_pages"))
    chosen = pages.where(url_included("url", sel.url_includes) & ~url_excluded("url", sel.url_excludes))
    paras = main_paragraphs(chosen.select("page_id", "url", "html"), PAGE_COLS)
    lines = paras.select("page_id", "url", "para_no", scrub_line(strip_ws(clean_unicode("text"))).alias("line"))
    keep = (F.char_length("line") >= MIN_CHARS) & ~contains_any(F.lower("line"), boilerplate)
    return lines.where(keep)
