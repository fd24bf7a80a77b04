"""Line filtering of whole extracted text files, marker lines included.

Here a section heading ends the file, not only its page, and lines are known by how they look: a page line
that looks like a marker or URL line passes as one. Use this to continue a corpus that was filtered so; the
page-wise ``line_filter_stage`` loses less text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import clean_unicode, contains_any, scrub_line, strip_ws
from crawlsift.operators.lines import MIN_CHARS
from crawlsift.operators.term_models import TermLanguageModel
from crawlsift.plans.ingest import ingest_pages, page_documents
from crawlsift.session import new_work_dir
from crawlsift.sources.sinks import laid_out_lines, write_text_files
from crawlsift.sources.stage_files import MARKER
from crawlsift.sources.tables import keyword_list, read_table

URL_LINE = "URL: "


def filter_files(
    lines: DataFrame, cutoff_phrases: list[str], boilerplate: list[str], language: TermLanguageModel, target: str = "en", threshold: float = 0.5
) -> DataFrame:
    """The non-blank ``lines`` (file_name, line_no, line) of text files, cleaned, with a ``kept`` flag.

    Marker and URL lines stay unless they follow the file's first section heading. Where that heading
    stands is found by one small aggregation per file, so a file of any size spreads over many tasks.
    """
    looked = lines.select("file_name", "line_no", clean_unicode(strip_ws("line")).alias("line")).where(F.col("line") != "")
    framing = (F.col("line") == MARKER) | F.col("line").startswith(URL_LINE)
    heading = ~framing & F.lower(strip_ws("line")).isin([p.lower() for p in cutoff_phrases])
    ends = looked.where(heading).groupBy("file_name").agg(F.min("line_no").alias("end"))
    open_part = F.col("end").isNull() | (F.col("line_no") < F.col("end"))

    judged = looked.join(ends, "file_name", "left").select("file_name", "line_no", "line", framing.alias("framing"), open_part.alias("open"))
    judged = judged.withColumn("clean", F.when(F.col("open") & ~F.col("framing"), scrub_line("line")))
    judged = judged.withColumn("p", language.probabilities(F.col("clean"))[language.labels.index(target)])
    good = (F.char_length("clean") >= MIN_CHARS) & ~contains_any(F.lower("clean"), boilerplate) & (F.col("p") >= threshold)
    return judged.select(
        "file_name", "line_no", F.when(F.col("framing"), F.col("line")).otherwise(F.col("clean")).alias("line"), "framing",
        (F.col("open") & (F.col("framing") | F.coalesce(good, F.lit(False)))).alias("kept"),
    )


def original_filter_run(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the extracted text file of every archive as a whole, with the ready-made model ``lang-large``.

    Writes, under a new work folder: the judged ``lines``, one text file ``<archive>_filtered.txt`` for each
    extracted file (``files``), and its text lines kept and all lines skipped (``counts``).
    Line numbers are those of the extracted file.
    """
    out = new_work_dir(spark, "file-filter")
    lists = read_table(spark, folder, "keyword_lists")
    language = TermLanguageModel.from_table(read_table(spark, folder, "model_weights"), "lang-large")
    extracted = laid_out_lines(page_documents(ingest_pages(spark, folder)))
    extracted.write.parquet(f"{out}/extracted")
    cutoff, boilerplate = keyword_list(lists, "section_cutoff_phrases"), keyword_list(lists, "boilerplate_phrases")
    judged = filter_files(spark.read.parquet(f"{out}/extracted"), cutoff, boilerplate, language)
    judged.withColumn("file_name", F.regexp_replace("file_name", "_extracted\\.txt$", "_filtered.txt")).write.parquet(f"{out}/lines")
    judged = spark.read.parquet(f"{out}/lines")
    text = ~F.col("framing")
    judged.groupBy("file_name").agg(
        F.count_if(text & F.col("kept")).alias("kept"), F.count_if(~F.col("kept")).alias("skipped")
    ).write.parquet(f"{out}/counts")
    kept = judged.where("kept").select("file_name", "line_no", "line")
    write_text_files(kept, f"{out}/files")
    return kept
