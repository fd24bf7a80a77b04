"""Mix sources to target weights by fitting each source's word budget exactly.

Sources get a share of the wanted total by weight, at most ``most`` times their own size; what a
source can't use goes to the others by weight. A source's budget then becomes whole passes over all
of its documents and a rest. The rest is met from the number of documents of each exact length: an
even share of every length first, then single documents, and a bounded-knapsack search that chooses
the last ones anew. Within a length, a seeded hash of the id picks the documents, so reruns agree.

A source's plan has one row for each distinct length. Distinct lengths add up to no more than the
source's size, so their number grows at most with its square root. Documents of one length are told
apart by ranges of their hash, so a length that a third of all rows share is still spread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.tables import WORD, land

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
SEED = 7
# Documents taken, and as many not taken, among which the exact search chooses anew.
SEARCHED = 20
# Documents of one length and source that one task ranks.
RANKED = 512


def word_count(text: str) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """``sizes(source, source_size)`` with ``target``, the words that the mix wants of each source.

    Weights repeat over the sources by name, null last. A source is full once the common rate (words
    for a unit of weight) reaches its limit; the sources are sorted by that rate, so running sums
    tell which ones are full. There is one row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode(F.col("source"), "UTF-8"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rated = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    rated = rated.withColumn("limit", F.col("source_size") * float(most)).withColumn("rate", F.col("limit") / F.col("weight"))
    everything, up_to = Window.partitionBy(), Window.orderBy("rate").rangeBetween(Window.unboundedPreceding, 0)
    rated = rated.select(
        "*",
        (F.sum("source_size").over(everything) * share).alias("wanted"),
        F.sum("limit").over(up_to).alias("filled"),
        (F.sum("weight").over(everything) - F.sum("weight").over(up_to)).alias("open"),
    ).withColumn("full", F.col("filled") + F.col("rate") * F.col("open") <= F.col("wanted"))
    used = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise((F.col("wanted") - used) / open_weight * F.col("weight"))
    return rated.select("source", "source_size", target.alias("target"))


def reachable_sums(sums: np.ndarray, chosen: np.ndarray, size: int, bit: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """The sums up to ``budget`` with and without one more document, ascending, and for each sum the
    documents that make it, as bits."""
    more = sums[: np.searchsorted(sums, budget - size, side="right")]
    sums, first = np.unique(np.concatenate([sums, more + size]), return_index=True)
    return sums, np.concatenate([chosen, chosen[: len(more)] | (1 << bit)])[first]


def exact_rest(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget``
    from below: a bounded knapsack over all reachable sums.

    The documents go in turn to one of two tables of sums, and the best pair of sums is looked up after
    each, so the work depends on the number of documents and not on their lengths.
    """
    documents = np.repeat(np.arange(len(lengths)), np.where(lengths > 0, counts, 0))
    tables = [(np.zeros(1, np.int64), np.zeros(1, np.int64)) for _ in range(2)]
    best = pair = (0, 0)
    for turn, i in enumerate(documents):
        tables[turn % 2] = reachable_sums(*tables[turn % 2], int(lengths[i]), turn // 2, budget)
        (left, _), (right, _) = tables
        partner = np.searchsorted(right, budget - left, side="right") - 1
        at = int(np.argmax(left + right[partner]))
        best, pair = int(left[at] + right[partner[at]]), (at, int(partner[at]))
        if best == budget:
            break
    take = np.zeros(len(lengths), np.int64)
    for half, (at, (_, chosen)) in enumerate(zip(pair, tables)):
        for turn, i in enumerate(documents[half::2]):
            take[i] += int(chosen[at]) >> turn & 1
    return take


def varied(counts: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` documents of as many lengths as there are, the first lengths first."""
    pick = np.zeros_like(counts)
    while (left := most - int(pick.sum())) > 0 and len(more := np.flatnonzero(counts > pick)):
        pick[more[:left]] += 1
    return pick


def fit_source(plan: pd.DataFrame) -> pd.DataFrame:
    """Passes over all documents of one source, and how many more to take of each length. Lengths with
    equal claims go by ``turn``, so that short and long documents are drawn alike.

    The last ``SEARCHED`` documents taken and the next ones in line are left to the search for the
    exact rest, whatever their lengths. A source of so few documents is thus searched as a whole.
    """
    plan = plan.sort_values(["turn", "size"], ignore_index=True)
    size, docs = plan["size"].to_numpy("int64"), plan["docs"].to_numpy("int64")
    total, target = int((size * docs).sum()), round(float(plan["target"].iloc[0]))
    passes = target // total if total else 0
    rest = target - passes * total
    share = rest / total if total else 0.0
    docs = np.where(size > 0, docs, 0)
    take = np.floor(docs * share).astype("int64")
    rest -= int((take * size).sum())
    # One more of each length that fits, those that lost most to rounding first.
    line = np.argsort(take - docs * share, kind="stable")
    for i in line:
        if size[i] <= rest and take[i] < docs[i]:
            take[i] += 1
            rest -= int(size[i])
    back = np.zeros_like(take)
    back[line[::-1]] = varied(take[line[::-1]], SEARCHED)
    ready = np.zeros_like(take)
    ready[line] = varied((docs - take)[line], SEARCHED)
    take += exact_rest(size, back + ready, rest + int((back * size).sum())) - back
    return plan[["source", "size", "docs"]].assign(passes=passes, take=take)


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: id, ``size`` (words), ``source_size``, ``target`` and ``copies`` (how often
    the mix takes the document).

    A null source is a source of its own. Documents without words are never taken. Rows with equal
    ids and lengths may be told apart either way; rows without an id are drawn by their text. An empty
    table gives an empty result.
    """
    return draw(docs, id_col, text, source, weights, share, most, seed).select(F.col("id").alias(id_col), "size", "source_size", "target", "copies")


def draw(docs: DataFrame, id_col: str, text: str, source: str, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES, seed: int = SEED) -> DataFrame:
    """The columns of ``mix``, with the id as ``id``, and ``of_text``, a hash of the text."""
    named = F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text)))
    luck = (named.bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))).alias("luck")
    own = [F.col(id_col).alias("id"), F.xxhash64(text).alias("of_text"), F.col(source).alias("source"), word_count(text).alias("size")]
    sized = land(docs.select(*own, luck), "sizes")
    lengths = land(sized.groupBy("source", "size").agg(F.count("*").alias("docs")), "lengths")
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = land(source_targets(sizes, weights, share, most), "targets").withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    turn = F.xxhash64(F.lit(seed), "source", "size")
    fitted = lengths.join(targets, same).withColumn("turn", turn).groupBy("source").applyInPandas(
        fit_source, "source string, size long, docs long, passes long, take long"
    )
    parts = F.ceil(F.col("docs") / RANKED)
    fitted = fitted.join(targets, same).select(F.struct("source", "size").alias("length"), "source_size", "target", "passes", "take", parts.alias("parts"))
    fitted = land(fitted, "plan")

    placed = sized.select("id", "of_text", F.struct("source", "size").alias("length"), "luck").join(fitted, "length")
    placed = land(placed.withColumn("part", F.floor(F.col("luck") * F.col("parts"))), "placed")
    partial_lengths = placed.where("take > 0").groupBy("length", "part").agg(F.count("*").alias("n"), F.first("take").alias("take"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = partial_lengths.select("length", "part", F.greatest(F.lit(0), F.col("take") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("quota"))
    ranked = placed.join(land(quota, "quotas"), ["length", "part"], "left")
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("luck", "id"))
    ranked = ranked.withColumn("more", (place <= F.coalesce("quota", F.lit(0))).cast("long"))
    copies = F.when(F.col("length.size") > 0, F.col("passes") + F.col("more")).otherwise(0)
    return ranked.select("id", "of_text", F.col("length.size").alias("size"), "source_size", "target", copies.cast("long").alias("copies"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """``docs`` as the mix takes them: every row as often as its document is taken, all columns
    unchanged. Rows that share both id and text are taken equally often."""
    copies = draw(docs, id_col, text, source, **settings).where("copies > 0")
    copies = copies.groupBy(F.col("id").alias("taken"), "of_text").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"))
    taken = rows.join(land(copies, "taken"), F.col("id").eqNullSafe(F.col("taken")) & (F.col("text_key") == F.col("of_text")))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
