"""Run-level jobs: per-stage metrics, a resumable ingest and the full corpus build.

Every run writes into its own new folder under the shared checkpoint root; nothing a run did not
create is ever removed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import normalize_line
from crawlsift.operators.tokenizer import Vocabulary
from crawlsift.plans.ingest import archive_counts, run_ingest
from crawlsift.plans.models import train_language_model, train_toxicity_model
from crawlsift.plans.stages import (
    DOC_KEY,
    NORMALIZED_FILE,
    corpus_file_lines,
    deduped_name,
    detoxify,
    file_counts,
    filter_lines,
    first_documents,
    line_dedup,
    page_stage_documents,
    surviving_lines,
    tokenized_documents,
)
from crawlsift.session import materialize, new_work_dir, store
from crawlsift.sources.sinks import read_text_files, write_framed_files, write_metrics, write_text_files, write_token_jsonl
from crawlsift.sources.stage_files import MARKER, body_lines, classify_lines, documents
from crawlsift.sources.tables import PageSelection, keyword_list, read_table

METRICS_SCHEMA = "run_id string, stage string, shard string, unit string, total bigint, kept bigint, removed bigint"


def _metric_rows(df: DataFrame, run_id: str, stage: str, unit: str, shard_col: str | None = None) -> DataFrame:
    """Metrics from rows of ``total`` and ``kept``."""
    shard = F.col(shard_col) if shard_col else F.lit(None).cast("string")
    total, kept = F.col("total").cast("bigint"), F.col("kept").cast("bigint")
    removed = F.col("removed").cast("bigint") if "removed" in df.columns else total - kept
    return df.select(
        F.lit(run_id).alias("run_id"), F.lit(stage).alias("stage"), shard.alias("shard"), F.lit(unit).alias("unit"),
        total.alias("total"), kept.alias("kept"), removed.alias("removed"),
    )


def _totals(rows: DataFrame, kept: Column, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), F.count_if(kept).alias("kept"))


def corpus_stage_metrics(stage_lines: DataFrame, boilerplate: list[str], run_id: str) -> DataFrame:
    """Metrics of the deterministic corpus stages over framed stage files."""
    line_rows = file_counts(line_dedup(stage_lines, boilerplate), stage_lines)
    # Three counts need the documents, so they are put together once.
    docs = store(documents(stage_lines, sep=" ").select(*DOC_KEY, "text", "n_lines"))
    filled = docs.where(F.col("n_lines") > 0).select(*DOC_KEY, "text")
    unique = first_documents(filled).select(*DOC_KEY, F.lit(True).alias("unique"))
    doc_rows = _totals(filled.select(*DOC_KEY).join(unique, DOC_KEY, "left"), F.col("unique"))
    norm_rows = _totals(body_lines(stage_lines).select(normalize_line("line").alias("n")), F.col("n") != "")
    tok_rows = _totals(docs, F.col("n_lines") > 0)
    return (
        _metric_rows(line_rows, run_id, "line_dedup", "line", "file_name")
        .unionByName(_metric_rows(doc_rows, run_id, "doc_dedup", "document"))
        .unionByName(_metric_rows(norm_rows, run_id, "normalize", "line"))
        .unionByName(_metric_rows(tok_rows, run_id, "tokenize", "document"))
    )


def ingest_metrics(counts: DataFrame, run_id: str) -> DataFrame:
    rows = counts.select("shard", "total", "kept", (F.col("skipped") + F.col("filtered")).alias("removed"))
    return _metric_rows(rows, run_id, "ingest", "record", "shard")


def stage_metrics_write(spark: SparkSession, folder: str, run_id: str = "run-1") -> DataFrame:
    """Collect the kept and removed counts of every deterministic stage for one run, write them
    partitioned by run and stage, and return the table read back."""
    wet = read_table(spark, folder, "wet_records")
    manifest = read_table(spark, folder, "crawl_manifest")
    lists = read_table(spark, folder, "keyword_lists")
    sel = PageSelection.from_table(lists)
    metrics = ingest_metrics(archive_counts(wet, manifest, sel), run_id).unionByName(
        corpus_stage_metrics(read_table(spark, folder, "stage_lines"), keyword_list(lists, "boilerplate_phrases"), run_id)
    )
    out = new_work_dir(spark, "metrics")
    write_metrics(metrics, out)
    return spark.read.schema(METRICS_SCHEMA).parquet(out).select(*[c.split()[0] for c in METRICS_SCHEMA.split(", ")])


# ---------------------------------------------------------------- resumable ingest


def _fs(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def finished_archives(spark: SparkSession, out_dir: str) -> DataFrame:
    """(shard, attempt) of every archive whose output and counts are committed.

    Each call of ``resume_ingest`` commits its archives as one small JSON table under
    ``_done/<attempt>``; only tables whose write committed (``_SUCCESS`` present) count. There is
    one such table per call, not per archive.
    """
    fs, p, _ = _fs(spark, f"{out_dir}/_done")
    schema = "shard string, attempt string"
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    committed = [
        str(st.getPath().toString())
        for st in fs.listStatus(p)
        if st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS"))
    ]
    if not committed:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(committed)


def resume_ingest(spark: SparkSession, wet: DataFrame, manifest: DataFrame, sel: PageSelection, out_dir: str,
                  max_archives: int | None = None) -> int:
    """Process archives of the manifest that have no commit marker yet (at most ``max_archives``).

    The archives of this call are landed first under ``_plan/<attempt>``, so every later step sees
    the same batch. Each call writes its page table, framed page files and counts to
    a new folder ``attempt=<attempt>``; only after all are written does it commit the batch's archives as
    finished. An archive that was half-written by an interrupted call has no marker, so it is
    processed again in a new attempt and its partial output is never read. The records are read once
    for each call, so a call should take as many archives as may be lost at once. Returns the number of
    archives processed.
    """
    done = finished_archives(spark, out_dir)
    todo = manifest.select("shard").distinct().join(done.select("shard"), "shard", "left_anti")
    if max_archives:
        todo = todo.orderBy("shard").limit(max_archives)
    attempt = uuid.uuid4().hex[:12]
    todo.write.mode("errorifexists").parquet(f"{out_dir}/_plan/{attempt}")
    batch = spark.read.parquet(f"{out_dir}/_plan/{attempt}")
    n = batch.count()
    if not n:
        return 0
    batch_manifest = manifest.join(batch, "shard", "left_semi")
    run_ingest(wet, batch_manifest, sel, f"{out_dir}/attempt={attempt}")
    batch.select("shard", F.lit(attempt).alias("attempt")).write.mode("errorifexists").json(f"{out_dir}/_done/{attempt}")
    return n


def _committed(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """``table`` of all attempts that committed; each holds just the archives that it finished."""
    attempts = [r.attempt for r in finished_archives(spark, out_dir).select("attempt").distinct().collect()]
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{out_dir}/attempt={a}/{table}" for a in attempts])


def committed_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pages of finished archives only, each from its committing attempt."""
    return _committed(spark, out_dir, "pages", "shard string, doc_pos bigint, url string, text string")


def committed_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _committed(spark, out_dir, "ingest_counts", "shard string, total bigint, kept bigint, skipped bigint, filtered bigint")


def ingest_resume(spark: SparkSession, folder: str, archives_per_call: int | None = None) -> DataFrame:
    """Run the resumable ingest until every listed archive is finished, and return the committed pages.

    By default one call takes all archives that aren't finished, so the records are read once.
    """
    wet = read_table(spark, folder, "wet_records")
    manifest = read_table(spark, folder, "crawl_manifest")
    sel = PageSelection.from_table(read_table(spark, folder, "keyword_lists"))
    out = new_work_dir(spark, "resumable-ingest")
    while resume_ingest(spark, wet, manifest, sel, out, archives_per_call):
        pass
    return committed_pages(spark, out)


# ---------------------------------------------------------------- full corpus build


def corpus_build_run(spark: SparkSession, folder: str, run_id: str = "build-1") -> DataFrame:
    """Run every stage from the archive manifest to token records, keeping each stage's files and
    counts, and return the run's metrics."""
    out = new_work_dir(spark, "build")
    wet = read_table(spark, folder, "wet_records")
    manifest = read_table(spark, folder, "crawl_manifest")
    lists = read_table(spark, folder, "keyword_lists")
    sel = PageSelection.from_table(lists)
    boilerplate = keyword_list(lists, "boilerplate_phrases")
    cutoff = keyword_list(lists, "section_cutoff_phrases")

    pages = run_ingest(wet, manifest, sel, f"{out}/ingest")
    metrics = [ingest_metrics(spark.read.parquet(f"{out}/ingest/ingest_counts"), run_id)]
    is_kept = F.col("drop_reason").isNull()

    filtered = materialize(filter_lines(pages, cutoff, boilerplate, train_language_model(spark, folder)))
    metrics.append(_metric_rows(_totals(filtered, is_kept, "shard"), run_id, "line_filter", "line", "shard"))
    english = filtered.where(is_kept).select("shard", "doc_pos", "line_no", "line")
    write_framed_files(page_stage_documents(english, pages, "_filtered.txt"), f"{out}/filtered")

    scored = materialize(detoxify(english, train_toxicity_model(spark, folder)))
    metrics.append(_metric_rows(_totals(scored, is_kept, "shard"), run_id, "toxicity", "line", "shard"))
    clean = scored.where(is_kept).select("shard", "doc_pos", "line_no", "line")
    write_framed_files(page_stage_documents(clean, pages, "_detoxified.txt"), f"{out}/detoxified")
    stage_files = materialize(read_text_files(spark, f"{out}/detoxified/files"))

    tagged = materialize(line_dedup(stage_files, boilerplate))
    metrics.append(_metric_rows(file_counts(tagged, stage_files), run_id, "line_dedup", "line", "file_name"))
    deduped = surviving_lines(stage_files, tagged.where(is_kept))
    write_text_files(deduped.withColumn("file_name", deduped_name()), f"{out}/deduplicated/files")

    docs = materialize(documents(read_text_files(spark, f"{out}/deduplicated/files")).where(F.col("n_lines") > 0))
    key = ["file_name", "doc_line"]
    unique = first_documents(docs.select(*key, "url", F.replace("text", F.lit("\n"), F.lit(" ")).alias("text")))
    unique = materialize(unique.select(*key, F.lit(True).alias("unique")))
    judged = docs.join(unique, key, "left")
    metrics.append(_metric_rows(_totals(judged, F.col("unique")), run_id, "doc_dedup", "document"))
    write_text_files(corpus_file_lines(judged.where("unique")), f"{out}/final/files")

    is_body = (F.col("kind") == "body") & ~F.col("s").startswith(MARKER)
    normalized = materialize(
        classify_lines(read_text_files(spark, f"{out}/final/files"))
        .withColumn("body", is_body)
        .select("line_no", "body", F.when(F.col("body"), normalize_line("s")).otherwise(F.col("line")).alias("line"))
    )
    metrics.append(_metric_rows(_totals(normalized.where("body"), F.col("line") != ""), run_id, "normalize", "line"))
    carried = normalized.where(~F.col("body") | (F.col("line") != ""))
    write_text_files(carried.withColumn("file_name", F.lit(NORMALIZED_FILE)), f"{out}/normalized/files")

    corpus = materialize(read_text_files(spark, f"{out}/normalized/files"))
    metrics.append(_metric_rows(_totals(documents(corpus), F.col("n_lines") > 0), run_id, "tokenize", "document"))
    vocab = Vocabulary.from_table(read_table(spark, folder, "vocab_pieces"))
    write_token_jsonl(tokenized_documents(corpus, vocab).select("id", "tokens"), f"{out}/tokenized")

    write_metrics(reduce(DataFrame.unionByName, metrics), f"{out}/metrics")
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{out}/metrics").select(
        "run_id", "stage", "shard", "unit", "total", "kept", "removed"
    )
