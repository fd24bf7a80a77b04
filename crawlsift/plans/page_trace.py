"""Why a crawled page is missing from a corpus: the rule or stage that removed each page.

The trace reads what a build from archives left of its stages, so it explains that very corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import strip_ws
from crawlsift.operators.pages import selection_verdict
from crawlsift.plans.archives import FINISHED, PAGE, archive_corpus_build
from crawlsift.session import new_work_dir
from crawlsift.sources.deliveries import delivered_records
from crawlsift.sources.tables import PageSelection, read_table
from crawlsift.sources.wet import decode_utf8

# The keyword list behind each verdict of page selection.
LIST_OF_VERDICT = {
    "url_include": "url_includes", "url_exclude": "url_excludes",
    "required_keywords": "required_page_keywords", "excluded_keywords": "exclude_page_keywords",
}
# What each line stage leaves of a page, in the order of the stages.
LINES_LEFT = {"line_filter": "filtered_lines", "toxicity": "safe_lines", "line_dedup": "unique_lines"}


def finished_stage(spark: SparkSession, build_dir: str, stage: str) -> DataFrame:
    """The rows of a build's stage, wherever an earlier build may have written them."""
    log = spark.read.schema(FINISHED).parquet(f"{build_dir}/finished").where(F.col("stage") == stage)
    return spark.read.parquet(log.first().path)


def failed_rule(selection: PageSelection) -> Column:
    """The first thing that keeps a record (``url``, ``text``) from being selected, or null."""
    verdict = selection_verdict(selection)
    lists = F.create_map(*[F.lit(name) for pair in LIST_OF_VERDICT.items() for name in pair])
    return F.when(F.col("url").isNull(), "no_url").when(F.col("text") == "", "no_text").otherwise(lists[verdict])


def lines_left(spark: SparkSession, build_dir: str) -> DataFrame:
    """Per page, its non-blank lines and those left after each line stage.

    Lines become counts before the shuffle, so a page of any length costs one short row for each task.
    """
    kept = F.col("drop_reason").isNull().cast("bigint")
    counted = []
    for stage, column in LINES_LEFT.items():
        every = F.lit(1 if stage == "line_filter" else 0).cast("bigint").alias("page_lines")
        left = [(kept if c == column else F.lit(0).cast("bigint")).alias(c) for c in LINES_LEFT.values()]
        counted.append(finished_stage(spark, build_dir, stage).select(*PAGE, every, *left))
    return reduce(DataFrame.unionAll, counted).groupBy(*PAGE).agg(*[F.sum(c).alias(c) for c in ("page_lines", *LINES_LEFT.values())])


def trace_pages(files: DataFrame, selection: PageSelection, build_dir: str) -> DataFrame:
    """Every conversion record of a build's archives with its ``outcome``, the lines left of it and its ``id``.

    ``files`` and ``selection`` must be those of the build. A record that came again under the same id has
    the outcome ``repeated``.
    """
    spark = files.sparkSession
    records = delivered_records(files, finished_stage(spark, build_dir, "deliveries")).where(F.col("record_type") == "conversion")
    text = F.coalesce(strip_ws(decode_utf8("payload")), F.lit(""))
    looked = records.select(*PAGE, F.nullif("target_uri", F.lit("")).alias("url"), text.alias("text"))
    judged = looked.select(*PAGE, "url", failed_rule(selection).alias("rule"))

    repeated = finished_stage(spark, build_dir, "pages").where("drop_reason = 'repeated'").select(*PAGE, F.lit(True).alias("repeated"))
    documents = finished_stage(spark, build_dir, "doc_dedup").select(*PAGE, F.col("drop_reason").alias("copy"))
    ids = finished_stage(spark, build_dir, "tokens").select(F.col("uri").alias("shard"), "doc_pos", "id")
    traced = reduce(lambda left, right: left.join(right, PAGE, "left"), [repeated, lines_left(spark, build_dir), documents, ids], judged)
    rule = F.coalesce("rule", F.when(F.col("repeated"), F.lit("repeated")))
    counts = {c: F.when(rule.isNull(), F.coalesce(c, F.lit(0))) for c in ("page_lines", *LINES_LEFT.values())}
    gone = [F.when(counts[column] == 0, F.lit(stage)) for stage, column in LINES_LEFT.items()]
    last = F.when(F.col("copy").isNotNull(), "doc_dedup").when(F.col("id").isNull(), "normalize").otherwise("corpus")
    return traced.select(
        F.col("shard").alias("uri"), "doc_pos", "url", F.coalesce(rule, *gone, last).alias("outcome"), *[n.alias(c) for c, n in counts.items()], "id"
    )


def corpus_page_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corpus of a folder's delivered archives and tell for each page whether it got there, or
    what removed it."""
    build_dir = new_work_dir(spark, "archive-build")
    archive_corpus_build(spark, folder, out_dir=build_dir)
    selection = PageSelection.from_table(read_table(spark, folder, "keyword_lists"))
    return trace_pages(read_table(spark, folder, "archive_files"), selection, build_dir)
