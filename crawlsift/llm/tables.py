"""Helpers shared by the training-data jobs: written intermediate tables and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.session import new_work_dir

# What separates words: the space and the control characters tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it, and joins on it
    get a shuffle of their own, so that adaptive execution can split a hot key.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame, name: str = "groups") -> DataFrame:
    """(node, group) for every node of ``links(a, b)``; ``group`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its smallest neighbour first to its
    larger neighbours, then to its smaller ones. The table never grows beyond the number of links,
    and the number of rounds grows with the logarithm of the longest path. Links with a null end
    and links of a node to itself are ignored; an empty table gives an empty result.
    """
    hi, lo = F.greatest("a", "b"), F.least("a", "b")
    edges = links.where("a != b").select(hi.alias("a"), lo.alias("b")).distinct()
    edges, seen = land(edges, name), None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
            )
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = land(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), name)
        edges = land(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), name)
        least = land(edges.groupBy("a").agg(F.min("b").alias("m")), name)
        lower = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = land(lower.union(least.select("a", F.col("m").alias("b"))).distinct(), name)
