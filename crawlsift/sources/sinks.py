"""Writers for framed text files, token JSON lines and run metrics, and the matching text reader.

A text file of any size is a folder ``file_name=<name>`` of ordered parts: lines are range-partitioned
by file and line number, so many tasks write a large file and one task writes many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.functions.text import strip_ws
from crawlsift.operators.ordered import running_sum
from crawlsift.session import materialize, new_work_dir
from crawlsift.sources.stage_files import MARKER, URL_PREFIX


def list_folder(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit the pattern, on any file system that the session can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(f.getPath()) for f in found or []]


def write_text_files(lines: DataFrame, out_dir: str, file_col: str = "file_name", order_col: str = "line_no", text_col: str = "line") -> None:
    """Write ``text_col`` in ``order_col`` order to one text file for each value of ``file_col`` under
    the new folder ``out_dir``. Reading a file's parts in name order gives its lines in order."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.select(F.col(file_col).alias("file_name"), F.col(order_col).alias("__order"), F.col(text_col).alias("value"))
        .repartitionByRange(parts, "file_name", "__order")
        .sortWithinPartitions("file_name", "__order")
        .select("file_name", "value")
        .write.partitionBy("file_name")
        .text(out_dir)
    )


def read_text_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the files written by ``write_text_files`` back as (file_name, line_no from 1, line).

    Files are read in ordinary splits, so one archive-sized file is read by many tasks. Lines
    break at ``\n`` only (a carriage return stays part of its line). A line's number is its
    position inside its split plus the number of lines in the earlier splits of the same file.

    The files are scanned once, into a new folder, and both lines and counts per split come from there: a
    second scan could be split in other places, as splits depend on settings and on the cores there are.
    """
    if not list_folder(spark, f"{out_dir}/file_name=*"):
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    raw = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(out_dir).select(
        "file_name",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value").alias("line"),
    )
    landed = f"{new_work_dir(spark, 'text-lines')}/lines"
    raw.write.parquet(landed)
    raw = spark.read.schema(raw.schema).parquet(landed)
    # Rows of one split are read by one task, in file order, so their ids are consecutive.
    splits = raw.groupBy("file_name", "path", "__split").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    part = F.regexp_extract("path", "/part-([0-9]+)[^/]*$", 1).cast("int")
    earlier = Window.partitionBy("file_name").orderBy(part, "path", "__split").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialize(splits.select("path", "__split", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    numbered = raw.join(splits, ["path", "__split"])
    line_no = F.col("__before") + F.col("__row") - F.col("__first") + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def breaks_framing(body: str = "body") -> Column:
    """True for a document with a body line that would be read back as a marker or a URL line."""
    framing = lambda line: (strip_ws(line) == MARKER) | strip_ws(line).startswith(URL_PREFIX)
    return F.coalesce(F.exists(body, framing), F.lit(False))


def write_framed_files(docs: DataFrame, out_dir: str) -> None:
    """Write documents (``file_name, doc_pos, url, body``) as framed text under ``out_dir/files``.

    Documents that framed text can't hold (see ``breaks_framing``) are listed in ``out_dir/refused``
    instead, so that one of them doesn't stop a run.
    """
    docs.where(breaks_framing()).select("file_name", "doc_pos", "url", "body").write.parquet(f"{out_dir}/refused")
    write_text_files(framed_lines(docs), f"{out_dir}/files")


def framed_lines(pages: DataFrame, file_col: str = "file_name", order_col: str = "doc_pos", url_col: str = "url",
                 body_col: str = "body", trailing_blank: bool = True) -> DataFrame:
    """Documents as framed lines (see ``laid_out_lines``), without those that framed text can't hold."""
    return laid_out_lines(pages.where(~breaks_framing(body_col)), file_col, order_col, url_col, body_col, trailing_blank)


def laid_out_lines(pages: DataFrame, file_col: str = "file_name", order_col: str = "doc_pos", url_col: str = "url",
                   body_col: str = "body", trailing_blank: bool = True) -> DataFrame:
    """Lay out documents as framed lines: marker, ``URL: <url>``, body lines, then a blank line.

    ``body_col`` is an array of body lines. Line numbers (from 1) are a running sum of document
    lengths per file, computed in blocks so that one huge file still spreads over many tasks.
    """
    tail = [F.lit("")] if trailing_blank else []
    doc_lines = F.concat(F.array(F.lit(MARKER), F.concat(F.lit(URL_PREFIX + " "), F.coalesce(F.col(url_col), F.lit("")))), F.col(body_col), F.array(*tail) if tail else F.array().cast("array<string>"))
    docs = pages.select(file_col, order_col, doc_lines.alias("__lines")).withColumn("__n", F.size("__lines"))
    docs = running_sum(docs, [file_col], order_col, "__n", "__start")
    out = docs.select(file_col, "__start", F.posexplode("__lines").alias("__pos", "line"))
    return out.select(F.col(file_col).alias("file_name"), (F.col("__start") + F.col("__pos") + 1).cast("bigint").alias("line_no"), "line")


def token_json_line(id_col: str = "id", tokens_col: str = "tokens") -> Column:
    """``{"id": ID, "tokens": [T1, T2, ...]}`` built on the JVM."""
    return F.concat(
        F.lit('{"id": '),
        F.col(id_col).cast("string"),
        F.lit(', "tokens": ['),
        F.array_join(F.col(tokens_col).cast("array<string>"), ", "),
        F.lit("]}"),
    )


def write_token_jsonl(tokens: DataFrame, out_dir: str, num_files: int | None = None) -> None:
    """Write JSON lines ordered by id: range-partitioned on id and sorted inside each file, so
    reading the part files in name order yields ascending ids."""
    n = num_files or int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        tokens.select("id", token_json_line().alias("value"))
        .repartitionByRange(n, "id")
        .sortWithinPartitions("id")
        .select("value")
        .write.mode("overwrite")
        .text(out_dir)
    )


def read_token_jsonl(spark: SparkSession, out_dir: str) -> DataFrame:
    lines = spark.read.text(out_dir)
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("line"))


def write_metrics(metrics: DataFrame, out_dir: str) -> None:
    """Write metrics partitioned by run and stage; a rerun stage replaces its own partitions only."""
    (
        metrics.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "stage")
        .parquet(out_dir)
    )
