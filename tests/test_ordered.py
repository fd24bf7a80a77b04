"""Blocked running aggregates and dense positions equal their plain definitions."""

import random

from crawlsift.operators.ordered import dense_positions, running_count, running_max, running_sum


def _rows(n=200, files=3, seed=7):
    rnd = random.Random(seed)
    out = []
    for f in range(files):
        for i in range(1, n + 1):
            out.append((f"f{f}", i, rnd.choice([None, rnd.randint(0, 1000)])))
    return out


def test_running_aggregates_match_definitions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "file_name string, line_no long, v long")
    got_max = {(r.file_name, r.line_no): r.m for r in running_max(df, ["file_name"], "line_no", "v", "m", inclusive=False, block=7).collect()}
    got_cnt = {(r.file_name, r.line_no): r.c for r in running_count(df, ["file_name"], "line_no", "c", block=7).collect()}
    ones = df.withColumn("one", df.line_no - df.line_no + 1)
    got_sum = {(r.file_name, r.line_no): r.s for r in running_sum(ones, ["file_name"], "line_no", "one", "s", block=7).collect()}
    for f, n, _ in rows:
        earlier = [v for g, m, v in rows if g == f and m < n and v is not None]
        assert got_max[(f, n)] == (max(earlier) if earlier else None)
        assert got_cnt[(f, n)] == n - 1
        assert got_sum[(f, n)] == n - 1


def test_dense_positions_are_gap_free_in_order(spark):
    rows = [(f"f{i % 5}", i * 3) for i in range(500)]
    df = spark.createDataFrame(rows, "file_name string, doc_line long")
    got = sorted((r.id, r.file_name, r.doc_line) for r in dense_positions(df, ["file_name", "doc_line"], "id", 6).collect())
    expected = [(i, f, d) for i, (f, d) in enumerate(sorted(rows))]
    assert got == expected
