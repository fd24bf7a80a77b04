"""Reading tables: narrow scans are spread over the cores, wide ones are left as they are."""

import os
import tempfile

from crawlsift.sources.tables import GROWING_TABLES, read_table, spread_narrow


def test_spread_only_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores + 2)
    assert spread_narrow(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    spread = spread_narrow(narrow)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread.collect()) == list(range(1000))


def test_fixed_tables_are_never_spread(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.range(10).coalesce(1).write.parquet(os.path.join(folder, "keyword_lists.parquet"))
    spark.range(10).coalesce(1).write.parquet(os.path.join(folder, "stage_lines.parquet"))
    assert "keyword_lists" not in GROWING_TABLES and "stage_lines" in GROWING_TABLES
    assert read_table(spark, folder, "keyword_lists").rdd.getNumPartitions() == 1
    assert read_table(spark, folder, "stage_lines").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
