"""Continuous ingest and per-host crawl counts with Structured Streaming.

Both jobs read archive records as a file stream. Progress lives in the query checkpoint, so a
restarted stream neither loses nor repeats output: the file sink commits each micro-batch
exactly once, and the deduplication and count state is restored from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import strip_ws
from crawlsift.functions.urls import url_host
from crawlsift.operators.pages import selection_verdict
from crawlsift.session import new_work_dir
from crawlsift.sources.tables import PageSelection, read_table
from crawlsift.sources.wet import decode_utf8

# Archive records, as landed by the crawl.
WET_SCHEMA = (
    "record_id bigint, shard string, doc_pos bigint, record_type string, target_uri string, "
    "warc_date timestamp, content_length bigint, payload binary"
)


def record_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Archive records arriving as parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(WET_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def selected_page_stream(records: DataFrame, manifest: DataFrame, sel: PageSelection) -> DataFrame:
    """Kept pages of a record stream: the batch ingest's rules, then a stateful dedup on record_id.

    Records are filtered before the dedup, so the dedup state holds only ids of kept pages. There
    is no watermark: a record is never dropped for arriving late.
    """
    listed = manifest.select("shard").distinct()
    text = strip_ws(decode_utf8("payload"))
    pages = (
        records.where((F.col("record_type") == "conversion") & F.col("target_uri").isNotNull() & (F.col("target_uri") != ""))
        .join(listed, "shard", "left_semi")
        .select("record_id", "shard", "doc_pos", F.col("target_uri").alias("url"), text.alias("text"))
        .where(F.col("text") != "")
    )
    kept = pages.where(selection_verdict(sel).isNull())
    return kept.dropDuplicates(["record_id"]).select("shard", "doc_pos", "url", "text")


def run_streaming_ingest(spark: SparkSession, source: str, manifest: DataFrame, sel: PageSelection, out_dir: str,
                         checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every record available under ``source`` (resuming from ``checkpoint``) and return
    the pages written so far."""
    stream = selected_page_stream(record_stream(spark, source, files_per_batch), manifest, sel)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )
    query.awaitTermination()
    return spark.read.schema("shard string, doc_pos bigint, url string, text string").parquet(out_dir)


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Select pages from the archive records read as a stream; the final output equals the batch
    ingest."""
    work = new_work_dir(spark, "stream-ingest")
    manifest = read_table(spark, folder, "crawl_manifest")
    sel = PageSelection.from_table(read_table(spark, folder, "keyword_lists"))
    return run_streaming_ingest(spark, f"{folder}/wet_record[s].parquet", manifest, sel, f"{work}/pages", f"{work}/checkpoint")


# ---------------------------------------------------------------- hourly host counts


def host_hour_stream(records: DataFrame) -> DataFrame:
    """Running page counts per (host, crawl hour): distinct conversion records with a host."""
    pages = records.where((F.col("record_type") == "conversion") & F.col("target_uri").contains("://"))
    keyed = pages.select("record_id", url_host("target_uri").alias("host"), F.date_trunc("hour", "warc_date").alias("hour"))
    return keyed.dropDuplicates(["record_id"]).groupBy("host", "hour").agg(F.count(F.lit(1)).alias("pages"))


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def run_host_hourly(spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Update per-host hourly counts from every record available under ``source``."""
    query = (
        host_hour_stream(record_stream(spark, source, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_updates(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_counts(spark, out_dir)


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest count of every (host, hour) across the update batches written so far."""
    updates = spark.read.schema("host string, hour timestamp, pages bigint, batch bigint").parquet(out_dir)
    return updates.groupBy("host", "hour").agg(F.max_by("pages", "batch").alias("pages"))


def streaming_host_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per host and crawl hour, counted as records stream in (late records included)."""
    work = new_work_dir(spark, "stream-hosts")
    return run_host_hourly(spark, f"{folder}/wet_record[s].parquet", f"{work}/counts", f"{work}/checkpoint")
