"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector the signs of its products with 63 random directions and sorts the
vectors of a label by these signs, so that similar vectors tend to be neighbours. The sorted rows are
cut into windows of bounded size, all pairs within a window are compared exactly, and the pairs that
pass are united over the passes.

How well that works depends on the vectors: where unrelated ones already resemble each other, many
signs are needed to tell them apart, and close pairs are split on the way. So every vector's chance to
miss a partner at the threshold is measured, from how many signs its windows are apart from the rest
of the label and how near to zero its products are. Passes are added while that is cheaper than
comparing the vectors whose chance is still above ``MISS`` with their whole label, which then settles
these exactly. Members of a group of similar vectors that is larger than a window always end there, as
no order tells them apart.

A pair is counted in the first window that it shares, so links are never listed or sorted out; each
window returns a count for each vector and one edge for each linked vector. Equal vectors are
compared once and count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.tables import connected_groups, land
from crawlsift.operators.ordered import dense_positions

WINDOW = 1024
MISS = 1e-3
SEED = 11
SIGNS = 63
# Products that one step holds in memory.
PRODUCTS = 1 << 22
# Total passes to choose from, as multiples of the first ones.
MORE = (1, 1.5, 2, 3, 4, 6, 8, 12, 16, 24, 32)


def pass_count(largest: int, threshold: float, window: int = WINDOW, miss: float = MISS) -> int:
    """Passes after which a pair at the threshold has shared a window with probability ``1 - miss``, if
    the vectors are spread evenly around zero; the least that any label needs."""
    same_sign = 1 - math.acos(min(1.0, threshold)) / math.pi
    shared = same_sign ** (1 + max(0.0, math.log2(max(1, largest) / window)))
    return max(2, math.ceil(math.log(miss) / math.log(1 - min(shared, 1 - 1e-9))))


def _products(vectors: pd.Series, passes: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and their products with the directions of each pass, for unit vectors."""
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes):
        directions = np.random.default_rng([seed, int(size)]).standard_normal((int(size), passes * SIGNS))
        rows = np.flatnonzero(sizes == size)
        for at in np.array_split(rows, -(-len(rows) * passes * SIGNS // PRODUCTS)):
            if len(at):
                found = np.stack([np.asarray(vectors.iloc[i], "float64") for i in at])
                found /= np.linalg.norm(found, axis=1, keepdims=True)
                yield at, (found @ directions).reshape(len(at), passes, SIGNS)


def projection_keys(vector: Column, passes: int, seed: int) -> Column:
    """The sort key of each pass: the signs of random projections as one integer."""

    def keys(vectors: pd.Series) -> pd.Series:
        out: list = [None] * len(vectors)
        for at, products in _products(vectors, passes, seed):
            for i, found in zip(at, (products > 0) @ (1 << np.arange(SIGNS, dtype="int64"))[::-1]):
                out[i] = found.tolist()
        return pd.Series(out)

    return F.pandas_udf(keys, "array<long>")(vector)


def log_missed(vector: Column, depths: Column, passes: int, threshold: float, seed: int) -> Column:
    """Logarithm of the chance that a partner at the threshold shares no window with the vector.

    ``depths`` has for each pass how many leading signs a partner must share to be in the same window
    for certain. A partner's product is normally distributed around ``threshold`` times the vector's
    own, so a sign is the less certain to be shared the nearer the product is to zero.
    """
    scale = threshold / math.sqrt(max(1e-12, 1 - threshold * threshold))

    def missed(vectors: pd.Series, depths: pd.Series) -> pd.Series:
        grid = np.linspace(0, 8, 2049)
        same = np.log([(1 + math.erf(x / math.sqrt(2))) / 2 for x in grid])
        out = np.zeros(len(vectors))
        for at, products in _products(vectors, passes, seed):
            depth = np.stack(depths.iloc[at].to_list())
            needed = np.arange(SIGNS) < depth[:, :, None]
            shared = np.exp(np.where(needed, np.interp(np.abs(products) * scale, grid, same), 0).sum(axis=2))
            out[at] = np.log1p(-np.minimum(np.where(depth > SIGNS, 0, shared), 1 - 1e-9)).sum(axis=1)
        return pd.Series(out)

    return F.pandas_udf(missed, "double")(vector, depths)


def place(alike: DataFrame, passes: int, threshold: float, seed: int) -> DataFrame:
    """For each node its window in every pass, and ``missed`` as ``log_missed`` gives it."""
    order = alike.select("node", "label", F.posexplode(projection_keys(F.col("vector"), passes, seed)).alias("pass", "key"))
    placed = dense_positions(order, ["pass", "label", "key", "node"], "position")
    placed = land(placed.withColumn("window", F.floor(F.col("position") / WINDOW)), "positions")
    cut = ["pass", "label", "window"]
    ends = placed.groupBy(*cut).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    along = Window.partitionBy("pass", "label").orderBy("window")
    ends = ends.select(*cut, F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))

    def depth(outside: str) -> Column:
        differs = F.col("key").bitwiseXOR(F.col(outside))
        return F.when(differs == 0, SIGNS + 1).when(differs > 0, SIGNS + 1 - F.length(F.bin(differs))).otherwise(0)

    seen = placed.join(ends, cut).select("node", F.struct("pass", "window", F.greatest(depth("before"), depth("after")).alias("depth")).alias("at"))
    seen = seen.groupBy("node").agg(F.array_sort(F.collect_list("at")).alias("at"))
    found = alike.select("node", "vector").join(seen, "node")
    missed = log_missed(F.col("vector"), F.col("at.depth"), passes, threshold, seed)
    return land(found.select("node", F.col("at.window").alias("windows"), missed.alias("missed")), "windows")


def added_passes(ready: DataFrame, passes: int) -> int:
    """How many more passes make the whole comparison cheapest, by what the first ones missed."""
    whole = ready.groupBy("label").agg((F.count("*") / WINDOW).alias("whole"))
    # A vector left open meets every window of its label, in a comparison of two windows at once.
    costs = [F.sum(m * passes + F.when(F.col("missed") * m > math.log(MISS), 4 * F.col("whole")).otherwise(0)) for m in MORE]
    costs = ready.join(whole, "label").agg(*costs).first()
    return math.ceil(passes * (min(zip(costs, MORE))[1] - 1)) if costs[0] else 0


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    group = np.arange(len(linked))
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], len(group)).min(axis=1, initial=len(group)))
        if (least == group).all():
            return group
        group = least


def compare_window(key: tuple, rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of one window: for each linked vector the number of partners, their copies included, and
    a vector of the same group to join it to.

    ``key`` is (pass, window, window), or (-1, block, window) where a block of open vectors, marked by
    ``asks``, meets a window. There the open vectors of the window count nothing, as they ask for
    themselves elsewhere."""
    turn = key[0]
    sizes = rows["vector"].map(len).to_numpy()
    vectors = np.zeros((len(rows), int(sizes.max())))
    for i, v in enumerate(rows["vector"]):
        vectors[i, : len(v)] = v
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    seen, label = np.stack(rows["windows"]), rows["label"].to_numpy()
    linked = (vectors @ vectors.T >= threshold) & (label[:, None] == label) & (sizes[:, None] == sizes)
    np.fill_diagonal(linked, False)
    still_open = rows["open"].to_numpy(bool)
    if turn < 0:
        asks = rows["asks"].to_numpy(bool)
        linked &= seen[:, None, 0] != seen[None, :, 0]
        linked &= (asks[:, None] & ~asks) | (~still_open[:, None] & asks)
    elif turn:
        linked &= ~(still_open[:, None] | still_open)
        i, j = np.nonzero(linked)
        for earlier in range(turn):
            again = seen[i, earlier] == seen[j, earlier]
            linked[i[again], j[again]] = False
            i, j = i[~again], j[~again]
    tied = linked | linked.T
    at = np.flatnonzero(tied.any(axis=1))
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    return pd.DataFrame({"node": node[at], "links": linked[at] @ copies, "joined": node[_local_groups(tied)[at]]})


def near_vectors(
    table: DataFrame, threshold: float, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", seed: int = SEED
) -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors of the same label with at least this cosine)
    and ``component_id`` (the smallest id reachable over links).

    Vectors that are null, zero or hold null or non-finite components, and rows with a null label or
    id, link with nothing. Rows that repeat an id count as vectors of their own. An empty table gives
    an empty result.
    """
    values = F.col("vector")
    # Single precision stays so until a worker compares the vectors, which halves what is shuffled.
    kind = "array<float>" if table.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = table.select(F.col(id_col).alias("id"), F.col(vector).cast(kind).alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("content", F.when(F.coalesce(usable, F.lit(False)) & F.col("id").isNotNull() & F.col("label").isNotNull(), F.sha2(F.to_json(F.struct("label", "vector")), 256)))
    rows = land(rows, "vectors")
    alike = rows.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    largest = rows.where("content IS NOT NULL").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    passes = pass_count(largest, threshold)
    # Nodes are numbered by their smallest id, so the smallest node of a group also has its smallest id.
    alike = land(dense_positions(alike, ["first_id", "content"], "node"), "distinct-vectors")

    ready = land(alike.drop("content", "first_id").join(place(alike, passes, threshold, seed), "node"), "placed-vectors")
    more = added_passes(ready, passes)
    if more:
        added = place(alike, more, threshold, seed + 1).select("node", F.col("windows").alias("more"), F.col("missed").alias("less"))
        ready = ready.join(added, "node").withColumn("windows", F.concat("windows", "more")).withColumn("missed", F.col("missed") + F.col("less")).drop("more", "less")
    ready = land(ready.withColumn("open", F.col("missed") > math.log(MISS)).withColumn("asks", F.lit(False)).drop("missed"), "ready-vectors")

    shared = ready.select("*", F.posexplode("windows").alias("pass", "one")).withColumn("other", F.col("one"))
    # Blocks of open vectors meet every window of the first pass that holds one of their labels.
    blocks = dense_positions(ready.where("open"), ["label", "node"], "position")
    blocks = land(blocks.withColumn("one", F.floor(F.col("position") / WINDOW)).withColumn("asks", F.lit(True)).drop("position"), "open-vectors")
    own = ready.withColumn("other", F.element_at("windows", 1))
    tiles = blocks.select("label", "one").distinct().join(own.select("label", "other").distinct(), "label").select("one", "other").distinct()
    tiles = land(tiles.withColumn("pass", F.lit(-1)), "open-tiles")
    meeting = blocks.join(tiles, "one").unionByName(own.join(tiles, "other"))
    compare = lambda key, group: compare_window(key, group, threshold)
    found = shared.unionByName(meeting).groupBy("pass", "one", "other").applyInPandas(compare, "node long, links long, joined long")
    found = land(found, "links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_groups(found.select(F.col("node").alias("a"), F.col("joined").alias("b")), "near-vectors")
    named = alike.select("node", "content", "copies", "first_id").join(counts, "node", "left").join(groups, "node", "left")
    heads = alike.select(F.col("node").alias("group"), F.col("first_id").alias("group_id"))
    named = named.join(heads, "group", "left")
    named = named.select(F.col("content").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group_id", "first_id").alias("component_id"))
    out = rows.join(land(named, "named-vectors"), F.col("content") == F.col("of"), "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
