"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each node of a tree projects vectors on a random direction and parts them at the median, so the leaves
hold like vectors. A search walks all trees at once: one priority queue holds the open branches of every
tree, cheapest detour first, and the leaves come out of it in the order of how likely they hold
neighbours. All rows of the leaves reached are then compared exactly.

The trees are fitted on a bounded sample, which also tells how many leaves a search must visit: the number
that finds the wanted share of the true neighbours of sampled vectors. Neighbours only get nearer as a
table grows, so the full table is searched at least as well. Every row is indexed.

To find large inner products and not just small angles, vectors get one more component that brings them
all to the length of the longest; for a query it is zero. Of equal vectors only the smallest ids can be
among the nearest, so a vector that very many rows share is compared only as often as it can count.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.tables import land

NEAREST = 20
TREES = 4
# Splits from the root to a leaf. More of them let a search skip more of a table whose vectors form groups, but
# send each query to more leaves.
DEPTH = 5
# Nodes that would leave fewer rows than this in a leaf aren't split.
LEAF = 256
SAMPLE = 20_000
# Vectors whose true neighbours tell how many leaves to visit, and the share of these to find.
TRIED = 500
FOUND = 0.97
# Rows of a leaf, and queries, that one step compares.
BLOCK = 8192
ASKED = 512
SEED = 5


def matrix(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows in double precision, shorter ones padded with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


@dataclass
class Forest:
    """Trees of equal depth. ``directions[tree, node]`` and ``medians[tree, node]`` part a node's vectors;
    the children of node ``n`` are ``2n + 1`` and ``2n + 2``."""

    directions: np.ndarray
    medians: np.ndarray
    depth: int
    length: float
    visits: int = 1

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.length**2 - (vectors**2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered over all trees."""
        points, out = self.lengthened(vectors), []
        for tree, (directions, medians) in enumerate(zip(self.directions, self.medians)):
            node = np.zeros(len(points), int)
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", points, directions[node]) > medians[node]
                node = 2 * node + 1 + right
            out.append(node - (2**self.depth - 1) + tree * 2**self.depth)
        return np.stack(out, axis=1)

    def search(self, queries: np.ndarray, visits: int) -> np.ndarray:
        """The first ``visits`` leaves that a search for each query reaches."""
        scale = self.length / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        points = np.column_stack([queries * scale, np.zeros(len(queries))])
        margins = np.einsum("ij,tnj->itn", points, self.directions, optimize=True) - self.medians
        inner = 2**self.depth - 1
        out = np.zeros((len(queries), visits), int)
        for own, found in zip(margins, out):
            margin = own.tolist()
            queue, reached = [(0.0, tree, 0) for tree in range(len(margin))], 0
            while reached < visits:
                detour, tree, node = heapq.heappop(queue)
                if node >= inner:
                    found[reached] = node - inner + tree * (inner + 1)
                    reached += 1
                    continue
                side = margin[tree][node]
                right = side > 0
                heapq.heappush(queue, (detour, tree, 2 * node + 1 + right))
                heapq.heappush(queue, (detour + side * side, tree, 2 * node + 2 - right))
        return out


def fit_forest(sample: np.ndarray, rows: int, length: float, trees: int = TREES, depth: int = DEPTH, nearest: int = NEAREST, seed: int = SEED) -> Forest:
    """Trees for a table of ``rows`` vectors, none longer than ``length``, from a sample of them."""
    depth = max(0, min(depth, int(math.log2(max(rows, 1) / LEAF))))
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((trees, 2**depth - 1, sample.shape[1] + 1))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    forest = Forest(directions, np.zeros(directions.shape[:2]), depth, length)
    points = forest.lengthened(sample)
    for tree in range(trees):
        node = np.zeros(len(points), int)
        for level in range(depth):
            value = np.einsum("ij,ij->i", points, directions[tree][node])
            for n in range(2**level - 1, 2 ** (level + 1) - 1):
                inside = value[node == n]
                forest.medians[tree, n] = np.median(inside) if len(inside) else 0.0
            node = 2 * node + 1 + (value > forest.medians[tree][node])
    forest.visits = visits_needed(forest, sample, nearest, rng)
    return forest


def visits_needed(forest: Forest, sample: np.ndarray, nearest: int, rng: np.random.Generator) -> int:
    """Leaves that a search must visit to find the share ``FOUND`` of the nearest vectors of the sample."""
    every = len(forest.directions) * 2**forest.depth
    if forest.depth == 0:
        return 1  # every tree is one leaf with all rows
    tried = rng.permutation(len(sample))[:TRIED]
    scores = sample[tried] @ sample.T
    scores[np.arange(len(tried)), tried] = -np.inf
    near = np.argpartition(-scores, nearest, axis=1)[:, :nearest]
    turn = np.argsort(forest.search(sample[tried], every), axis=1)  # when each leaf is reached
    leaves = forest.leaves(sample)
    reached = np.array([turn[i][leaves[n]].min(axis=1) for i, n in enumerate(near)])
    return int(np.quantile(reached, FOUND)) + 1


def nearest_in_block(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, nearest: int):
    """For each query its ``nearest`` rows of a block, as (query, id, score), ties to the smaller id."""
    scores = queries @ vectors.T
    scores[own[:, None] == ids] = -np.inf
    last = max(0, len(ids) - nearest)
    # Products of a whole block may differ in the last digit, so ties are settled on products taken one by one.
    least = np.partition(scores, last, axis=1)[:, last] if len(ids) else np.zeros(len(queries))
    query, row = np.nonzero((scores >= (least - 1e-9 * np.abs(least))[:, None]) & (scores > -np.inf))
    exact = (queries[query] * vectors[row]).sum(axis=1)
    order = np.lexsort([ids[row], -exact, query])
    query, row, exact = query[order], row[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = place < nearest
    return query[kept], ids[row[kept]], exact[kept]


def usable_vector(vector: Column) -> Column:
    """True for a vector that isn't null or zero and holds only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    table: DataFrame, queries: Column, id_col: str = "vec_id", vector: str = "embedding", nearest: int = NEAREST, trees: int = TREES, depth: int = DEPTH, seed: int = SEED
) -> DataFrame:
    """The ``nearest`` rows for every row that ``queries`` selects: ``query_id``, ``rank`` from 1, the row's
    id and ``score``, their inner product in double precision. Ties go to the smaller id.

    Vectors that are null, zero or hold null or non-finite components, and rows without an id, take no
    part. Shorter vectors count as padded with zeros. A row is never its own neighbour, nor are rows with
    its id; of query rows with the same id, the one with the smallest vector asks. An empty table gives an
    empty result.
    """
    spark = table.sparkSession
    asks = F.coalesce(queries, F.lit(False)).alias("asks")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"), asks)
    rows = land(rows.where(F.col("id").isNotNull() & usable_vector(F.col("vector"))), "vectors")
    # One more than can be returned, as the query itself may be among them.
    repeat = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = land(rows.select("id", "vector").distinct().withColumn("repeat", repeat).where(F.col("repeat") <= nearest + 1).drop("repeat"), "distinct-vectors")
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    count, length, width = distinct.agg(F.count("*"), F.sqrt(F.max(squared)), F.max(F.size("vector"))).first()
    result = f"query_id long, rank int, {id_col} long, score double"
    if not count:
        return spark.createDataFrame([], result)
    # At most SAMPLE rows come to the driver, chosen by a seeded hash.
    sample = distinct.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    forest = spark.sparkContext.broadcast(fit_forest(matrix(list(sample), width), count, length, trees, depth, nearest, seed))

    def indexed(vectors: pd.Series) -> pd.Series:
        return pd.Series(forest.value.leaves(matrix(list(vectors), width)).tolist())

    def visited(vectors: pd.Series) -> pd.Series:
        return pd.Series(forest.value.search(matrix(list(vectors), width), forest.value.visits).tolist())

    # A tree of one leaf has all rows, so one tree is enough then.
    used = trees if forest.value.depth else 1
    held = distinct.select("id", "vector", F.explode(F.slice(F.pandas_udf(indexed, "array<int>")("vector"), 1, used)).alias("leaf"))
    sizes = land(held.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "leaf-sizes")
    sizes = F.broadcast(sizes)  # one row for each leaf of the forest
    held = held.join(sizes, "leaf").select("leaf", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asking = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    asking = asking.select("id", "vector", F.explode(F.pandas_udf(visited, "array<int>")("vector")).alias("leaf"))
    asking = asking.join(sizes, "leaf").select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), "id", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by leaf and block, indexed ones first: these are held while the queries pass by."""
        place, ids, vectors = None, [], []
        for batch in batches:
            frame = batch.to_pandas()
            for key, part in frame.groupby(["leaf", "block", "asks"], sort=False):
                if key[:2] != place:
                    place, ids, vectors = key[:2], [], []
                part_ids, part_vectors = part["id"].to_numpy(), matrix(list(part["vector"]), width)
                if not key[2]:
                    ids.append(part_ids)
                    vectors.append(part_vectors)
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for at in range(0, len(part_ids), ASKED):
                        asked = part_ids[at : at + ASKED]
                        query, found, score = nearest_in_block(part_vectors[at : at + ASKED], ids[0], vectors[0], asked, nearest)
                        yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(found), pa.array(score)], ["query_id", "id", "score"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    meeting = held.unionByName(asking).repartition(parts, "leaf", "block").sortWithinPartitions("leaf", "block", "asks")
    found = meeting.mapInArrow(compare, "query_id long, id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("below"), "id"))), 1, nearest).alias("best"))
    ranked = best.select("query_id", F.posexplode("best").alias("rank", "near"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias(id_col), (-F.col("near.below")).alias("score"))
