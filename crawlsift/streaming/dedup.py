"""Near-duplicate removal that keeps up with arriving data.

**Streaming line dedup.** Stage-file lines arrive as a file stream, possibly out of corpus order.
Each micro-batch merges its body lines into the state: every line seen, its band keys and its
current keep decision. Decisions of lines earlier than the batch's first line (its cut) cannot
change; lines from there on are re-decided against the band index of the kept earlier lines, then
by first-wins dedup among themselves. Each batch writes only the lines it decided, as one segment
per batch id with its cut, so when data arrives in order a batch writes only its new lines; the
state is the union of the segments, each up to the cuts of later batches. A replayed batch
rewrites its own segment and a restarted stream resumes from the last committed one.

**Incremental document dedup.** Archives arrive in batches in ascending order. Each batch's pages
are checked against the band index stored with the kept-page table, then deduplicated among
themselves; only the newly kept pages are appended, as a new batch folder, and the batch is marked
merged afterwards, so a repeated batch is a no-op.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.minhash import band_keys, minhash
from crawlsift.operators.near_dedup import first_wins_dedup
from crawlsift.session import materialize, new_work_dir
from crawlsift.sources.stage_files import body_lines
from crawlsift.sources.tables import read_table
from crawlsift.sources.wet import valid_pages

STAGE_SCHEMA = "file_name string, line_no bigint, line string"
STATE_SCHEMA = "file_name string, line_no bigint, line string, bands array<array<int>>, kept boolean"


def _fs(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


CUT_SCHEMA = "file_name string, line_no bigint"


def _versions(spark: SparkSession, state_dir: str) -> list[int]:
    """Committed batch ids: those whose cut (written last) has committed."""
    fs, p, _ = _fs(spark, f"{state_dir}/cut")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("bands", band_keys(minhash("line")))


def _key():
    return F.struct("file_name", "line_no")


def _before(cut) -> Column:
    return _key() < F.struct(F.lit(cut[0]).alias("file_name"), F.lit(cut[1]).cast("bigint").alias("line_no"))


def line_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """Every line seen so far with its bands and current decision, from the committed segments
    (of batches before ``before``, if given).

    Batch ``v`` wrote only the lines it decided, which are those from its cut (its first new line)
    on; so a segment's rows are current up to the earliest cut of any later batch. The cuts are one
    row per batch.
    """
    versions = [v for v in _versions(spark, state_dir) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], STATE_SCHEMA)
    cuts = {}
    for v in versions:
        row = spark.read.schema(CUT_SCHEMA).parquet(f"{state_dir}/cut/v={v}").first()
        cuts[v] = (row.file_name, row.line_no) if row is not None and row.file_name is not None else None
    parts = []
    for i, v in enumerate(versions):
        seg = spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/v={v}")
        later = [cuts[w] for w in versions[i + 1:] if cuts[w] is not None]
        parts.append(seg.where(_before(min(later))) if later else seg)
    return reduce(DataFrame.unionByName, parts)


def redecide(state: DataFrame, new_lines: DataFrame, first_new) -> DataFrame:
    """Decide new body lines (with bands) and re-decide every known line from ``first_new`` (the
    earliest new key) on; returns only those decided rows. Lines before ``first_new`` keep their
    decisions and only contribute the band index of the kept ones."""
    before = _before(first_new)
    index = state.where(before & F.col("kept")).select(F.posexplode("bands").alias("band", "bucket")).distinct()
    reopened = state.where(~before).drop("kept")
    pending = reopened.unionByName(new_lines.select("file_name", "line_no", "line", "bands"))
    pending = pending.dropDuplicates(["file_name", "line_no"])
    exploded = pending.select("file_name", "line_no", F.posexplode("bands").alias("band", "bucket"))
    blocked = exploded.join(index, ["band", "bucket"], "left_semi").select("file_name", "line_no").distinct()
    open_rows = pending.join(blocked, ["file_name", "line_no"], "left_anti")
    kept = first_wins_dedup(open_rows, ["file_name", "line_no"]).withColumn("kept", F.lit(True))
    decided = pending.join(kept, ["file_name", "line_no"], "left").withColumn("kept", F.coalesce("kept", F.lit(False)))
    return decided.select("file_name", "line_no", "line", "bands", "kept")


def _merge_batch(state_dir: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        # A segment holds only this batch's decided lines; its cut is written last and commits it.
        # A replayed batch rewrites its own segment and cut and reads only earlier batches.
        spark = batch.sparkSession
        lines = materialize(_keyed(body_lines(batch)))
        state = line_state(spark, state_dir, before=batch_id)
        first = lines.agg(F.min(_key()).alias("m")).first().m
        if first is None:
            decided, cut = spark.createDataFrame([], STATE_SCHEMA), (None, None)
        else:
            cut = (first.file_name, first.line_no)
            decided = redecide(state, lines, cut)
        decided.write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")
        spark.createDataFrame([cut], CUT_SCHEMA).write.mode("overwrite").parquet(f"{state_dir}/cut/v={batch_id}")

    return merge


def run_streaming_line_dedup(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Merge every stage-file batch available under ``source`` into the dedup state and return the
    kept lines."""
    reader = spark.readStream.schema(STAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_batch(state_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return kept_lines(spark, state_dir)


def kept_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return line_state(spark, state_dir).where("kept").select("file_name", "line_no", "line")


def streaming_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Body lines kept by first-wins line dedup, computed as stage files stream in."""
    work = new_work_dir(spark, "stream-lines")
    return run_streaming_line_dedup(spark, f"{folder}/stage_line[s].parquet", f"{work}/state", f"{work}/checkpoint")


# ---------------------------------------------------------------- incremental document dedup

PAGE_TABLE_SCHEMA = "shard string, doc_pos bigint, url string, text string, bands array<array<int>>"


def _committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    fs, p, jvm = _fs(spark, f"{table_dir}/_merged")
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def kept_page_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The kept-page table: the union of all committed batch folders."""
    batches = _committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], PAGE_TABLE_SCHEMA)
    return spark.read.schema(PAGE_TABLE_SCHEMA).parquet(*[f"{table_dir}/batch={b}" for b in batches])


def merge_page_batch(spark: SparkSession, table_dir: str, batch_name: str, pages: DataFrame) -> DataFrame:
    """Merge a batch of pages (shard, doc_pos, url, text) into the kept-page table.

    Every page of the batch must come after every page already merged. A batch already merged is
    skipped. Returns the table after the merge.
    """
    if batch_name in _committed_batches(spark, table_dir):
        return kept_page_table(spark, table_dir)
    current = kept_page_table(spark, table_dir)
    keyed = materialize(pages.select("shard", "doc_pos", "url", "text").withColumn("bands", band_keys(minhash("text"))))
    index = current.select(F.posexplode("bands").alias("band", "bucket")).distinct()
    exploded = keyed.select("shard", "doc_pos", F.posexplode("bands").alias("band", "bucket"))
    blocked = exploded.join(index, ["band", "bucket"], "left_semi").select("shard", "doc_pos").distinct()
    open_rows = keyed.join(blocked, ["shard", "doc_pos"], "left_anti")
    kept = first_wins_dedup(open_rows, ["shard", "doc_pos"])
    keyed.join(kept, ["shard", "doc_pos"], "left_semi").write.mode("overwrite").parquet(f"{table_dir}/batch={batch_name}")
    fs, _, jvm = _fs(spark, f"{table_dir}/_merged/{batch_name}")
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/_merged/{batch_name}"), True).close()
    return kept_page_table(spark, table_dir)


def archive_batches(manifest: DataFrame, n_batches: int) -> list[list[str]]:
    """Distinct archives of the manifest in ascending order, cut into consecutive batches.

    The archive names (one per archive, not per record) are brought to the driver to drive the
    batches.
    """
    shards = [r.shard for r in manifest.select("shard").distinct().orderBy("shard").collect()]
    size = max(1, -(-len(shards) // n_batches))
    return [shards[i : i + size] for i in range(0, len(shards), size)]


def incremental_doc_dedup(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Merge the manifest's archives batch by batch into a deduplicated page table; the last batch
    is merged twice to show that a repeated batch changes nothing."""
    work = new_work_dir(spark, "incremental")
    records = read_table(spark, folder, "wet_records")
    # Archives are chosen before copies are dropped, so a batch reads and decodes only its own.
    pages = lambda shards: valid_pages(records.where(F.col("shard").isin(shards)))
    batches = archive_batches(read_table(spark, folder, "crawl_manifest"), n_batches)
    for i, shards in enumerate(batches):
        merge_page_batch(spark, work, f"{i:06d}", pages(shards))
    if batches:
        last = len(batches) - 1
        merge_page_batch(spark, work, f"{last:06d}", pages(batches[-1]))
    return kept_page_table(spark, work).select("shard", "doc_pos", "url", "text")
