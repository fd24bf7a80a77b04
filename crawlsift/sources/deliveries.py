"""Archives as a crawl announces and delivers them: URL templates on one side, files on the other.

A segment has a URL template whose ``{index}`` stands for the numbers of its archives. Files arrive one or
more times, and a transfer can leave one cut off or damaged. These functions tell what is there, and read
the records of each archive from its latest readable delivery.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.sources.tables import table_files
from crawlsift.sources.wet_archive import RAW_SCHEMA, ArchiveError, parse_archive

# Compressed archives that one task reads.
TASK_BYTES = 16 << 20


def expected_archives(segments: DataFrame) -> DataFrame:
    """The distinct ``uri`` of every archive that the segments announce."""
    index = F.explode(F.sequence(F.lit(0), F.col("n_archives").cast("int") - 1)).alias("i")
    numbered = segments.where(F.col("n_archives") > 0).select("url_template", index)
    return numbered.select(F.replace("url_template", F.lit("{index}"), F.format_string("%05d", "i")).alias("uri")).distinct()


def write_manifest(archives: DataFrame, folder: str) -> None:
    """One JSON object whose array ``warc_urls`` lists the archives in order."""
    urls = F.sort_array(F.collect_list("uri")).alias("warc_urls")
    archives.agg(F.to_json(F.struct(urls)).alias("value")).coalesce(1).write.text(folder)


def _spread(files: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the deliveries, in parts of some ``TASK_BYTES``.

    A task gets its part at once. Whole archives are large, so the parts must not be those of the table's files.
    """
    size = sum(length for _, length, _ in table_files(files))
    return files.select(*columns).repartition(max(files.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES))


def _count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            delivery, uri, received, content = (c.slice(row, 1) for c in batch.columns)
            try:
                found = sum(part.num_rows for part in parse_archive("", io.BytesIO(content[0].as_py() or b"")))
                readable = bool(content[0].as_py())
            except ArchiveError:
                found, readable = 0, False
            yield pa.RecordBatch.from_arrays(
                [delivery, uri, received, pa.array([found if readable else None], pa.int64())], ["delivery_id", "uri", "received_at", "n_records"]
            )


def checked_deliveries(files: DataFrame) -> DataFrame:
    """Every delivery with the number of its records; null if it can't be read to its end."""
    types = dict(files.dtypes)
    schema = f"delivery_id {types['delivery_id']}, uri string, received_at {types['received_at']}, n_records bigint"
    return _spread(files, "delivery_id", "uri", "received_at", "content").mapInArrow(_count_records, schema)


def delivery_status(expected: DataFrame, checked: DataFrame) -> DataFrame:
    """Per archive expected or delivered: ``status``, ``deliveries``, and ``n_records`` and ``delivery_id`` of
    its latest readable delivery.

    The status is ``unexpected``, ``missing`` (nothing arrived), ``damaged`` (nothing readable) or ``ok``.
    """
    when = F.when(F.col("n_records").isNotNull(), F.struct("received_at", "delivery_id"))
    arrived = checked.groupBy("uri").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max_by("n_records", when).alias("n_records"), F.max(when)["delivery_id"].alias("delivery_id")
    )
    both = expected.withColumn("expected", F.lit(True)).join(arrived, "uri", "full")
    status = (
        F.when(F.col("expected").isNull(), "unexpected").when(F.col("deliveries").isNull(), "missing")
        .when(F.col("n_records").isNull(), "damaged").otherwise("ok")
    )
    return both.select("uri", status.alias("status"), F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"), "n_records", "delivery_id")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, content in zip(*batch.columns):
            yield from parse_archive(uri.as_py(), io.BytesIO(content.as_py()))


def delivered_records(files: DataFrame, status: DataFrame) -> DataFrame:
    """Records of the archives that are ``ok``, in the columns of ``read_archives``; ``shard`` is the URI."""
    chosen = status.where(F.col("status") == "ok").select("delivery_id")
    wanted = _spread(files, "delivery_id", "uri", "content").join(F.broadcast(chosen), "delivery_id", "left_semi")
    records = wanted.select("uri", "content").mapInArrow(_records, RAW_SCHEMA)
    return records.withColumn("record_id", F.coalesce("warc_record_id", F.concat_ws("#", "shard", "doc_pos")))
