"""Exact deduplication: frequent texts are settled without a shuffle, the rest by grouping.

Two texts are equal if they are identical once white space is deleted. A Misra-Gries summary of each
partition finds the digests that can be frequent. Their true counts and winning rows are computed
and broadcast (at most ``counters + 1`` rows, whatever the data), so their copies are removed where
they are read. No other digest has more than ``2 / (counters + 1)`` of all rows, so ordinary
shuffling by digest is even.

Of equal texts the row with the most characters stays, then the one with the smallest id. A null
text counts as empty. Rows without an id lose to rows with one. Of rows that repeat both id and text,
one stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.tables import WHITESPACE, land

COUNTERS = 4096


def text_digest(text: str) -> Column:
    """SHA-256 of the text without white space."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITESPACE, ""), 256)


def _rank(id_col: str, text: str) -> Column:
    """Sorts the row that stays first."""
    key = F.col(id_col)
    return F.struct((-F.length(F.coalesce(F.col(text), F.lit("")))).alias("chars"), key.isNull().alias("no_id"), key.alias("id"))


def misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """At most ``counters`` values of the first column, each with a count that is too low by at most
    a ``1 / (counters + 1)`` share of the rows."""
    held = pd.Series(dtype="int64")
    for batch in batches:
        held = held.add(batch.iloc[:, 0].value_counts(), fill_value=0)
        if len(held) > counters:
            held = held - held.nlargest(counters + 1).iloc[-1]
            held = held[held > 0]
    yield pd.DataFrame({"digest": held.index.astype(str), "n": held.to_numpy("int64")})


def frequent_winners(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """(frequent, size, best) for the frequent digests of ``digests(digest, rank)``."""
    summaries = digests.select("digest").mapInPandas(partial(misra_gries, counters=counters), "digest string, n long")
    least = max(2.0, digests.count() / (counters + 1))
    likely = summaries.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    counted = digests.join(F.broadcast(likely.select("digest")), "digest").groupBy("digest")
    return land(counted.agg(F.count("*").alias("size"), F.min("rank").alias("best")), "frequent").withColumnRenamed("digest", "frequent")


def _split(digests: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows beaten by a broadcast winner, and those that need a shuffle."""
    tagged = digests.join(F.broadcast(winners), F.col("digest") == F.col("frequent"), "left")
    beaten = F.col("best").isNotNull() & ~F.col("rank").eqNullSafe(F.col("best"))
    return tagged.where(beaten), tagged.where(~beaten)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the id that stays), ``group_size``, ``kept`` and
    ``text_sha256``. An empty table gives an empty result."""
    digests = land(docs.select(F.col(id_col).alias("id"), text_digest(text).alias("digest"), _rank(id_col, text).alias("rank")), "digests")
    beaten, rest = _split(digests, frequent_winners(digests, counters))
    group = Window.partitionBy("digest")
    first = group.orderBy("rank")
    settled = beaten.select("id", F.col("best.id").alias("keep_id"), "size", F.lit(False).alias("kept"), "digest")
    shuffled = rest.select(
        "id",
        F.first("id").over(first).alias("keep_id"),
        F.coalesce("size", F.count("*").over(group)).alias("size"),
        (F.row_number().over(first) == 1).alias("kept"),
        "digest",
    )
    return settled.union(shuffled).select(
        F.col("id").alias(id_col), "keep_id", F.col("size").alias("group_size"), "kept", F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row for each text, all columns unchanged.

    Copies of frequent texts are dropped before the shuffle, so only the other rows are moved.
    """
    keyed = docs.select(F.struct("*").alias("doc"), text_digest(text).alias("digest"), _rank(id_col, text).alias("rank"))
    winners = frequent_winners(land(keyed.select("digest", "rank"), "digests"), counters)
    first = Window.partitionBy("digest").orderBy("rank")
    return _split(keyed, winners)[1].withColumn("place", F.row_number().over(first)).where("place = 1").select("doc.*")
