"""Near-duplicate removal and grouping over LSH band buckets, written as DataFrame jobs.

**First-wins dedup.** Visiting rows in order, a row is kept if and only if it shares no band bucket
with an already kept row; dropped rows block nothing and a collision is not verified further. So in
a chain A~B~C where A and C do not collide, A and C both survive. This is the lexicographically
first maximal independent set of the collision graph, computed without building pairs:

1. Rows with identical band sets can only be kept if they come first, so each set keeps its first row.
2. Rows that share no bucket are kept. Only the others, usually few, go on, with their shared buckets.
3. While these are many, they are decided in rounds. A row that is the minimum of all its buckets is
   kept: every earlier row it collides with has already been dropped. Rows sharing a bucket with a newly
   kept row are dropped. Bucket minima are partial aggregates, so a bucket holding a large share of all
   rows costs no more than any other.
4. Once few are left, one task visits them in order. A small table thus needs no rounds, and a long
   chain of dependent decisions doesn't need one for each. Where the caller knows that all rows are few,
   this is the only step.

Each step only shuffles (order key, bucket) rows and is stored, so a lost executor recomputes at most
one step.

**Clusters.** Connected components of the collision graph by minimum-label propagation over the
bucket index, again without pairs.

**Compact index rows.** Every row appears once per band in each round, so each band's values become a
128-bit hash (two independently seeded 64-bit hashes); two different bands share a hash with
probability about 2^-128. Order keys stay a struct of the key columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.session import materialize, store

# Seed offset for the second band hash, so the two 64-bit hashes of a band are independent.
_SECOND_SEED = 1_000_003
BUCKET = ["h1", "h2"]
# Index rows that one task may decide in order; bounds its memory to some 50 MB.
FEW_ROWS = 1 << 18


def band_hashes(bands: Column) -> Column:
    """The hashes ``h1`` and ``h2`` of each band. They take a fourth of the bands' room and can stand in for them
    in ``first_wins_dedup`` and ``band_index``."""
    return F.transform(bands, lambda values, band: F.struct(
        F.xxhash64(band, values).alias("h1"), F.xxhash64(band + F.lit(_SECOND_SEED), values).alias("h2")
    ))


def _buckets(items: DataFrame, bands_col: str) -> Column:
    """The hashes of a column of bands, which may hold them already."""
    hashed = isinstance(items.schema[bands_col].dataType.elementType, T.StructType)
    return F.col(bands_col) if hashed else band_hashes(F.col(bands_col))


def _explode(df: DataFrame) -> DataFrame:
    """(ord, h1, h2): one index row per band of each row."""
    return df.select("ord", F.inline(_buckets(df, "bands")))


def band_index(items: DataFrame, bands_col: str = "bands", by: str | None = None) -> DataFrame:
    """(h1, h2): the hashed bands of rows that ``first_wins_dedup`` kept, to be kept for later calls of it.

    No two of these rows share a band, so each comes once. ``by`` names a column of the rows to add as the last.
    """
    index = _explode(items.select((F.col(by) if by else F.lit(0)).alias("ord"), F.col(bands_col).alias("bands")))
    return index.select("h1", "h2", *([F.col("ord").alias(by)] if by else []))


class StructKeys:
    """Order keys kept as a struct of the key columns (any number and type of columns)."""

    def __init__(self, key_cols: list[str]):
        self.key_cols = list(key_cols)

    def encode(self, items: DataFrame) -> DataFrame:
        rest = [c for c in items.columns if c not in self.key_cols]
        return items.select(F.struct(*self.key_cols).alias("ord"), *rest)

    def decode(self, df: DataFrame, col: str = "ord", prefix: str = "") -> DataFrame:
        rest = [c for c in df.columns if c != col]
        return df.select(*rest, *[F.col(col)[c].alias(prefix + c) for c in self.key_cols])


def first_wins_dedup(
    items: DataFrame, key_cols: list[str], bands_col: str = "bands", taken: DataFrame | None = None, few: bool = False
) -> DataFrame:
    """Key columns of the rows kept by first-wins band dedup in key order.

    ``taken`` is the ``band_index`` of rows kept before, all of which come earlier in key order. ``few`` says
    that there are at most some 100,000 rows: one job then decides them, and ``taken`` isn't shuffled.
    """
    keys = StructKeys(key_cols)
    base = keys.encode(items.select(*key_cols, _buckets(items, bands_col).alias("buckets")))
    # Rows with identical band sets: only the first can be kept (128-bit hash of the whole set).
    sets = base.groupBy(F.xxhash64(F.lit(-1), "buckets").alias("s1"), F.xxhash64(F.lit(-2), "buckets").alias("s2"))
    reps = sets.agg(F.min("ord").alias("ord"), F.first("buckets").alias("buckets")).where(F.size("buckets") > 0).select("ord", "buckets")
    if few:
        if taken is not None:
            index = reps.select("ord", F.inline("buckets"))
            # Nearly all of ``taken`` is left out by one number, which is much faster to look up than two.
            met = taken.join(F.broadcast(index.select("h1")), "h1", "left_semi").select(*BUCKET)
            blocked = index.join(met, BUCKET, "left_semi").select("ord").distinct()
            reps = reps.join(blocked, "ord", "left_anti")
        return keys.decode(_in_order(reps)).select(*key_cols)
    reps = store(reps)
    if taken is not None:
        blocked = reps.select("ord", F.inline("buckets")).join(taken, BUCKET, "left_semi").select("ord").distinct()
        reps = store(reps.join(blocked, "ord", "left_anti"))
    index = reps.select("ord", F.inline("buckets"))
    shared = store(index.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    contested = store(index.join(shared, BUCKET, "left_semi"))
    kept = reps.select("ord").join(contested.select("ord").distinct(), "ord", "left_anti").unionAll(_first_wins(contested))
    return keys.decode(kept).select(*key_cols)


def _first_wins(state: DataFrame) -> DataFrame:
    """``ord`` of the rows kept among those of an index (``ord, h1, h2``).

    Every round decides at least the first remaining row, so the rounds end. Bucket minima are
    stored before they are joined, so that adaptive execution can split a hot bucket.
    """
    kept = []
    while state.count() > FEW_ROWS:
        minima = store(state.groupBy(*BUCKET).agg(F.min("ord").alias("first")))
        state = store(state.join(minima, BUCKET))
        kept_now = store(state.groupBy("ord").agg(F.bool_and(F.col("ord") == F.col("first")).alias("leads")).where("leads").select("ord"))
        beaten = state.join(kept_now.withColumnRenamed("ord", "first"), "first", "left_semi").select("ord")
        state = store(state.drop("first").join(kept_now.union(beaten).distinct(), "ord", "left_anti"))
        kept.append(kept_now)
    rest = state.groupBy("ord").agg(F.collect_list(F.struct(*BUCKET)).alias("buckets"))
    return reduce(DataFrame.unionAll, [*kept, _in_order(rest)])


def _in_order(rows: DataFrame) -> DataFrame:
    """``ord`` of the rows (``ord, buckets``) that one task keeps when it visits them in order."""
    return rows.coalesce(1).sortWithinPartitions("ord").mapInArrow(_visit_in_order, rows.select("ord").schema)


def _visit_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (``ord, buckets``) that share no bucket with one kept before them."""
    taken = set()
    for batch in batches:
        keep, at = [], 0
        hashes = batch.column("buckets").flatten()
        hashes = list(zip(*(hashes.field(h).to_pylist() for h in BUCKET)))
        for n in batch.column("buckets").value_lengths().to_pylist():
            own = hashes[at : at + n]
            at += n
            keep.append(taken.isdisjoint(own))
            if keep[-1]:
                taken.update(own)
        yield batch.select(["ord"]).filter(pa.array(keep, pa.bool_()))


def first_blockers(items: DataFrame, kept: DataFrame, key_cols: list[str], bands_col: str = "bands") -> DataFrame:
    """For every row that first-wins dedup dropped, the first kept row that it shares a band with.

    ``kept`` holds the keys that ``first_wins_dedup`` returned for ``items``. A bucket has at most one
    kept row, so each index row meets one partner at most. Returns ``key_cols``, ``blocker`` (struct
    of the kept row's keys) and ``shared_bands``.
    """
    keys = StructKeys(key_cols)
    index = _explode(keys.encode(items.select(*key_cols, F.col(bands_col).alias("bands"))))
    winners = kept.select(F.struct(*key_cols).alias("ord"))
    owners = materialize(index.join(winners, "ord", "left_semi").withColumnRenamed("ord", "blocker"))
    dropped = materialize(index.join(winners, "ord", "left_anti"))
    shared = dropped.join(owners, ["h1", "h2"]).groupBy("ord", "blocker").agg(F.count(F.lit(1)).cast("int").alias("n"))
    first = shared.groupBy("ord").agg(F.min(F.struct("blocker", "n")).alias("f"))
    return keys.decode(first.select("ord", "f.blocker", F.col("f.n").alias("shared_bands")))


def band_components(
    items: DataFrame, key_cols: list[str], bands_col: str = "bands"
) -> DataFrame:
    """Connected components of rows linked by a shared band bucket.

    Returns ``key_cols``, ``cluster`` (struct of the component's first row in key order) and
    ``cluster_size``. Only rows sharing a bucket are iterated (the others are their own cluster).
    Labels start as each row's own key; each round a bucket takes the minimum label of its rows,
    each row the minimum label of its buckets, and then the label of the row its label names
    (pointer jumping: that row is in the same component), until nothing changes. Jumping makes
    the number of rounds grow with the logarithm of the longest chain, not its length.
    """
    keys = StructKeys(key_cols)
    base = keys.encode(items.select(*key_cols, F.col(bands_col).alias("bands")))
    edges = _explode(base)
    bucket = ["h1", "h2"]
    shared = materialize(edges.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n"))
    links = materialize(edges.join(shared, bucket, "left_semi"))
    labels = materialize(links.select("ord").distinct().withColumn("label", F.col("ord")))
    while True:
        bucket_label = materialize(links.join(labels, "ord").groupBy(*bucket).agg(F.min("label").alias("blabel")))
        proposed = links.join(bucket_label, bucket).groupBy("ord").agg(F.min("blabel").alias("cand"))
        hop = labels.join(proposed, "ord").select("ord", "label", F.least("label", "cand").alias("step"))
        jumped = hop.join(
            hop.select(F.col("ord").alias("step"), F.col("step").alias("jump")), "step", "left"
        ).select("ord", "label", F.least("step", F.coalesce("jump", "step")).alias("new"))
        updated = materialize(jumped.select("ord", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed")))
        labels = updated.drop("changed")
        if updated.where(F.col("changed")).isEmpty():
            break
    singles = base.select("ord").join(labels, "ord", "left_anti").withColumn("label", F.col("ord"))
    labels = labels.unionByName(singles)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = keys.decode(keys.decode(labels.join(sizes, "label"), "label", prefix="__c_"))
    cluster = F.struct(*[F.col("__c_" + c).alias(c) for c in key_cols])
    return out.select(*key_cols, cluster.alias("cluster"), "cluster_size")
