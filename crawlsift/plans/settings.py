"""What different thresholds would leave of a corpus, to choose them before a full run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.plans.dedup import LINE_KEY
from crawlsift.plans.stages import DOC_KEY, USUAL, CurationSettings, first_documents, tag_lines
from crawlsift.session import new_work_dir
from crawlsift.sources.stage_files import MARKER, with_documents
from crawlsift.sources.tables import keyword_list, read_table

# MinHash bands and the values in each, by the word-set similarity from which texts tend to meet.
BANDS_FOR = {0.5: (25, 5), 0.7: (14, 9), 0.8: (9, 13), 0.9: (5, 25)}
SETTINGS = {
    "loose": CurationSettings(3, 1.0, BANDS_FOR[0.9], BANDS_FOR[0.9]),
    "usual": USUAL,
    "strict": CurationSettings(8, 0.3, BANDS_FOR[0.7], BANDS_FOR[0.8]),
    "harsh": CurationSettings(8, 0.3, BANDS_FOR[0.5], BANDS_FOR[0.7]),
}


def curation_settings_compare(spark: SparkSession, folder: str, settings: dict[str, CurationSettings] = SETTINGS) -> DataFrame:
    """Per setting: lines and documents that go in, are dropped by each test, and stay."""
    out = new_work_dir(spark, "settings")
    boilerplate = keyword_list(read_table(spark, folder, "keyword_lists"), "boilerplate_phrases")
    placed = with_documents(read_table(spark, folder, "stage_lines")).where((F.col("kind") == "body") & ~F.col("s").startswith(MARKER))
    placed.select(*LINE_KEY, "doc_line", F.col("s").alias("line")).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    return reduce(DataFrame.unionAll, (_survivors(lines, boilerplate, name, chosen, f"{out}/{name}") for name, chosen in settings.items()))


def _survivors(lines: DataFrame, boilerplate: list[str], name: str, settings: CurationSettings, out: str) -> DataFrame:
    spark = lines.sparkSession
    tag_lines(lines, LINE_KEY, boilerplate, settings).write.parquet(f"{out}/lines")
    tagged = spark.read.parquet(f"{out}/lines")
    reason = F.col("drop_reason")
    bodies = tagged.where(reason.isNull()).groupBy(*DOC_KEY).agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("b"))
    text = F.array_join(F.transform("b", lambda x: x["line"]), " ").alias("text")
    bodies.select(*DOC_KEY, text, F.size("b").alias("n_lines")).write.parquet(f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    kept = first_documents(docs, settings).select(*DOC_KEY, F.lit(True).alias("kept"))
    line_counts = tagged.agg(
        F.count(F.lit(1)).alias("lines_in"),
        F.count_if(reason.isNotNull() & (reason != "duplicate")).alias("low_value"),
        F.count_if(reason == "duplicate").alias("duplicate_lines"),
    )
    doc_counts = docs.join(kept, DOC_KEY, "left").agg(
        F.count(F.lit(1)).alias("docs_in"),
        F.count_if(F.col("kept").isNull()).alias("duplicate_docs"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_lines"))), F.lit(0)).alias("lines_out"),
    )
    # Two single rows side by side.
    setting = F.lit(name).alias("setting")
    return line_counts.select(setting, "*").join(doc_counts.select(setting, "*"), "setting")
