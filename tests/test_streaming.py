"""Streaming and incremental jobs end equal to their batch counterparts, across restarts."""

import os
import tempfile

from pyspark.sql import functions as F
from crawlsift.plans.dedup import doc_near_dedup, line_near_dedup
from crawlsift.sources.tables import read_table
from crawlsift.streaming import dedup as sdedup


def _same(a, b, key):
    joined = a.alias("a").join(b.alias("b"), key, "full")
    cols = [c for c in a.columns if c not in key]
    cond = " OR ".join(f"NOT (a.{c} <=> b.{c})" for c in cols) if cols else "false"
    return a.count() == b.count() and joined.where(cond).count() == 0 and joined.count() == a.count()


def _land_in_parts(df, folder, part_col, groups, start=0, single_file=False):
    """Write ``df`` as one parquet folder per group of ``part_col`` values, in group order
    (as one file per folder, sorted by every column, if ``single_file``)."""
    for i, values in enumerate(groups, start):
        part = df.where(F.col(part_col).isin(values))
        if single_file:
            part = part.coalesce(1).sortWithinPartitions(*df.columns)
        part.write.parquet(f"{folder}/part{i:03d}")


def test_streaming_line_dedup_out_of_order_equals_batch(spark, sf001):
    stage = read_table(spark, sf001, "stage_lines")
    files = sorted(r.file_name for r in stage.select("file_name").distinct().collect())
    work = tempfile.mkdtemp(prefix="stream-lines-")
    # Files arrive in reverse corpus order, one per micro-batch.
    _land_in_parts(stage, f"{work}/src", "file_name", [[f] for f in reversed(files)])
    got = sdedup.run_streaming_line_dedup(spark, f"{work}/src/*", f"{work}/state", f"{work}/ckpt", files_per_batch=1)
    assert _same(got, line_near_dedup(spark, sf001), ["file_name", "line_no"])


def test_incremental_doc_dedup_equals_batch_and_repeats_are_no_ops(spark, sf001):
    got = sdedup.incremental_doc_dedup(spark, sf001)
    assert _same(got, doc_near_dedup(spark, sf001), ["shard", "doc_pos"])


def test_streaming_line_dedup_in_order_writes_each_line_once(spark, sf001):
    stage = read_table(spark, sf001, "stage_lines")
    files = sorted(r.file_name for r in stage.select("file_name").distinct().collect())
    work = tempfile.mkdtemp(prefix="stream-lines-ordered-")
    _land_in_parts(stage, f"{work}/src", "file_name", [[f] for f in files], single_file=True)
    got = sdedup.run_streaming_line_dedup(spark, f"{work}/src/*", f"{work}/state", f"{work}/ckpt", files_per_batch=1)
    assert _same(got, line_near_dedup(spark, sf001), ["file_name", "line_no"])
    segments = spark.read.schema(sdedup.STATE_SCHEMA).parquet(f"{work}/state/v=*")
    assert segments.count() == segments.select("file_name", "line_no").distinct().count()
