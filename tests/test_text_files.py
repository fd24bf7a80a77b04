"""Framed text files: written one per name, read back in splits with exact line numbers."""

import os
import tempfile

from crawlsift.sources.sinks import read_text_files, write_framed_files, write_text_files


def test_round_trip_across_many_splits(spark):
    rows = []
    for f, n in [("a/one.txt", 700), ("b.txt", 5), ("c.txt", 1)]:
        for i in range(1, n + 1):
            line = f"{f} line {i} " + "x" * (i % 37)
            if i % 11 == 0:
                line = ""
            if i % 13 == 0:
                line += "\r"  # a carriage return stays inside the line
            if i % 17 == 0:
                line = "é → ü " + line
            rows.append((f, i, line))
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    out = os.path.join(tempfile.mkdtemp(prefix="textfiles-"), "out")
    write_text_files(df, out)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        back = read_text_files(spark, out)
        got = sorted(map(tuple, back.collect()))
        n_parts = back.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(rows)
    assert n_parts > 3


def test_lines_stay_whole_when_splits_change_after_the_call(spark):
    rows = [(f"{i % 2}.txt", i // 2 + 1, f"line {i}") for i in range(40_000)]
    out = os.path.join(tempfile.mkdtemp(prefix="splits-"), "out")
    write_text_files(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), out)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        back = read_text_files(spark, out)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        assert sorted(map(tuple, back.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_large_and_small_files_are_written_in_ordered_parts(spark):
    rows = [("big.txt", i, f"big {i}") for i in range(1, 2001)] + [("007", i, "") for i in range(1, 4)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(7)
    out = os.path.join(tempfile.mkdtemp(prefix="bigfile-"), "out")
    write_text_files(df, out)
    assert len([n for n in os.listdir(f"{out}/file_name=big.txt") if n.startswith("part-")]) > 3
    assert sorted(map(tuple, read_text_files(spark, out).collect())) == sorted(rows)


def test_no_lines_give_no_files(spark):
    df = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    out = os.path.join(tempfile.mkdtemp(prefix="nofile-"), "out")
    write_text_files(df, out)
    assert read_text_files(spark, out).count() == 0


def test_a_page_that_looks_like_framing_is_refused_and_the_others_written(spark):
    docs = [("a.txt", 0, "u0", ["x"]), ("a.txt", 1, "u1", ["y", " URL: z"]), ("a.txt", 2, None, ["[DOC_START]"]), ("a.txt", 3, "u3", [])]
    df = spark.createDataFrame(docs, "file_name string, doc_pos bigint, url string, body array<string>")
    out = os.path.join(tempfile.mkdtemp(prefix="refused-"), "out")
    write_framed_files(df, out)
    assert sorted(r.doc_pos for r in spark.read.parquet(f"{out}/refused").collect()) == [1, 2]
    lines = [r.line for r in read_text_files(spark, f"{out}/files").orderBy("line_no").collect()]
    assert lines == ["[DOC_START]", "URL: u0", "x", "", "[DOC_START]", "URL: u3", ""]
