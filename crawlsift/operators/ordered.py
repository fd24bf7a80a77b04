"""Order-dependent operators that stay parallel when one partition key is huge.

A crawl archive or stage file can hold a large share of all rows, so a window partitioned by file
alone would put that share into one task. These helpers split each file into fixed-size blocks of
its order column, compute within blocks, and carry a small per-block summary across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.session import materialize

# Rows of the order column per block; bounds the rows any single window task sorts.
DEFAULT_BLOCK = 1 << 14


def running_max(
    df: DataFrame,
    part_cols: list[str],
    order_col: str,
    value,
    out_col: str,
    inclusive: bool = True,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col`` = max of ``value`` over rows of the same partition with a smaller order value
    (or equal, if ``inclusive``). Null values are ignored; the result is null if there is none.

    ``order_col`` must be a non-negative integer column (a line number or archive position).
    """
    value_col = F.col(value) if isinstance(value, str) else value
    blk = "__blk"
    val = "__val"
    staged = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block))).withColumn(val, value_col)
    upper = 0 if inclusive else -1
    in_block = Window.partitionBy(*part_cols, blk).orderBy(order_col).rangeBetween(Window.unboundedPreceding, upper)
    staged = staged.withColumn("__in_blk", F.max(val).over(in_block))
    per_block = staged.groupBy(*part_cols, blk).agg(F.max(val).alias("__blk_max"))
    earlier = Window.partitionBy(*part_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part_cols, blk, F.max("__blk_max").over(earlier).alias("__carry"))
    out = staged.join(carry, [*part_cols, blk], "left")
    return out.withColumn(out_col, F.greatest("__in_blk", "__carry")).drop(blk, val, "__in_blk", "__carry")


def dense_positions(df: DataFrame, order_cols: list[str], out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... with no gaps in the order of ``order_cols``.

    Rows are range-partitioned and sorted on the order columns; each row's position within its
    partition comes from the partition-local row counter, and partition offsets are a running sum
    over per-partition counts (one row per partition, so that table is bounded by the partition
    count). The sorted, locally numbered rows are checkpointed so that recomputation after a lost
    executor cannot renumber them.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__mid", 33))
        .withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("__mid")
    )
    local = materialize(local)
    counts = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    out = local.join(F.broadcast(offsets), "__part")
    return out.withColumn(out_col, (F.coalesce("__off", F.lit(0)) + F.col("__local")).cast("bigint")).drop(
        "__part", "__local", "__off"
    )


def with_share(df: DataFrame, value_col: str, out_col: str, group_cols: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` = ``value_col`` divided by its total (over ``group_cols`` groups, or overall).

    The totals are aggregated first and joined back on the group key (a single row for the overall
    total), so no window moves all rows into one task.
    """
    keys = list(group_cols or [])
    if keys:
        totals = df.groupBy(*keys).agg(F.sum(value_col).alias("__total"))
        joined = df.join(totals, keys)
    else:
        totals = df.agg(F.sum(value_col).alias("__total")).withColumn("__k", F.lit(1))
        joined = df.withColumn("__k", F.lit(1)).join(F.broadcast(totals), "__k").drop("__k")
    return joined.withColumn(out_col, (F.col(value_col) / F.col("__total")).cast("double")).drop("__total")


def running_count(df: DataFrame, part_cols: list[str], order_col: str, out_col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col`` = number of rows of the same partition with a smaller order value (0-based rank).

    Order values must be unique within a partition and non-negative integers.
    """
    blk = "__blk"
    staged = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)))
    in_block = Window.partitionBy(*part_cols, blk).orderBy(order_col)
    staged = staged.withColumn("__rn", F.row_number().over(in_block) - 1)
    per_block = staged.groupBy(*part_cols, blk).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*part_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part_cols, blk, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__carry"))
    out = staged.join(carry, [*part_cols, blk], "left")
    return out.withColumn(out_col, (F.col("__carry") + F.col("__rn")).cast("bigint")).drop(blk, "__rn", "__carry")


def running_sum(df: DataFrame, part_cols: list[str], order_col: str, value_col: str, out_col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows of the same partition with a smaller order
    value (0 for the first row). Order values must be unique within a partition and non-negative."""
    blk = "__blk"
    staged = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)))
    in_block = Window.partitionBy(*part_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("__in", F.coalesce(F.sum(value_col).over(in_block), F.lit(0)))
    per_block = staged.groupBy(*part_cols, blk).agg(F.sum(value_col).alias("__n"))
    earlier = Window.partitionBy(*part_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part_cols, blk, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__carry"))
    out = staged.join(carry, [*part_cols, blk], "left")
    return out.withColumn(out_col, (F.col("__carry") + F.col("__in")).cast("bigint")).drop(blk, "__in", "__carry")
