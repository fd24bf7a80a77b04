"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint's 64 bits form a ring of ``max_bits + 1`` segments. If two fingerprints differ in at
most ``max_bits`` bits, some segment starts a chain in which the first segment is equal, the first
two differ in at most one bit, the first three in at most two, and so on (the pigeonring principle).
Fingerprints meet on the first two segments of a chain: one side looks up its own bits and every
change of one bit in the second segment. Longer chains and the whole distance are then checked.

A bucket with more than ``crowd`` fingerprints would cost many comparisons for each member. Its
members are linked over midpoints instead: two fingerprints differ in at most ``max_bits`` bits
exactly if some value is within half of that from both. That costs each member the same number of
rows in a group of any size and loses no link.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.tables import connected_groups, land

SEED = 42
CROWD = 4096
BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the text's shingles of ``words`` words, repeats included, letters A-Z lower-cased.

    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    width = min(words, len(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(found) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, words: int) -> Column:
    """The fingerprint as a signed 64-bit integer; null counts as an empty text."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t or b"", words) for t in texts.cast(pa.binary()).to_pylist()), pa.int64())

    return F.arrow_udf(batch, "long")(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(segments: list[tuple[int, int]]) -> int:
    bits = sum(((1 << width) - 1) << low for low, width in segments)
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _flip(*bits: int) -> int:
    return _mask([(b, 1) for b in bits])


def fingerprint_links(prints: DataFrame, max_bits: int, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) of ``prints(node, bits)``, whose bits must be distinct: every pair within
    ``max_bits`` bits is linked directly or, in crowded buckets, over a chain of such pairs."""
    ring = _segments(max_bits)
    chains = [[ring[(start + k) % len(ring)] for k in range(len(ring))] for start in range(len(ring))]
    own, probes, checks = [], [], F.lit(False)
    for place, chain in enumerate(chains):
        key = F.lit(_mask(chain[:2]))
        own.append(F.struct(F.lit(place).alias("place"), F.col("bits").bitwiseAND(key).alias("key")))
        flips = [0, *(_flip(chain[1][0] + i) for i in range(chain[1][1]))] if max_bits else [0]
        probes += [F.struct(F.lit(place).alias("place"), F.col("bits").bitwiseXOR(F.lit(f)).bitwiseAND(key).alias("key")) for f in flips]
        within = F.lit(True)
        for length in range(3, len(chain)):
            within &= F.bit_count(F.col("p.bits").bitwiseXOR(F.col("o.bits")).bitwiseAND(F.lit(_mask(chain[:length])))) <= length - 1
        checks |= (F.col("o.place") == place) & within
    held = prints.select("node", "bits", F.inline(F.array(*own)))
    asked = prints.select("node", "bits", F.inline(F.array(*probes)))
    crowded = land(held.groupBy("place", "key").count().where(F.col("count") > crowd).select("place", "key"), "crowded")
    links = None
    if not crowded.isEmpty():
        members = asked.join(crowded, ["place", "key"], "left_semi").select("node", "bits").distinct()
        links = midpoint_links(members, max_bits)
        held = held.join(crowded, ["place", "key"], "left_anti")
    near = F.bit_count(F.col("p.bits").bitwiseXOR(F.col("o.bits"))) <= max_bits
    same = (F.col("p.place") == F.col("o.place")) & (F.col("p.key") == F.col("o.key"))
    pairs = asked.alias("p").join(held.alias("o"), same & (F.col("p.node") < F.col("o.node")) & checks & near)
    pairs = pairs.select(F.col("p.node").alias("a"), F.col("o.node").alias("b"))
    return pairs if links is None else pairs.union(links)


def midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join exactly the fingerprints connected by steps of at most ``max_bits`` bits.

    For an odd ``max_bits`` one side reaches one bit further, and only a value's near side is linked.
    """
    near = [_flip(*c) for k in range(max_bits // 2 + 1) for c in combinations(range(BITS), k)]
    far = [_flip(*c) for c in combinations(range(BITS), max_bits // 2 + 1)] if max_bits % 2 else []
    at = lambda flips: prints.select("node", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda f: F.col("bits").bitwiseXOR(f))).alias("mid"))
    least = land(at(near).groupBy("mid").agg(F.min("node").alias("b")), "midpoints")
    links = at(near + far).join(least, "mid").where("node != b")
    return links.select(F.col("node").alias("a"), "b").distinct()


def near_copies(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """One row per document: id, ``bits`` (the fingerprint) and ``component_id``, the smallest id
    reachable over links of at most ``max_bits`` bits.

    Rows with equal ids are one document. A row without an id links with nothing and has a null
    ``component_id``. An empty table gives an empty result.
    """
    prints = land(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text), words).alias("bits")), "fingerprints")
    nodes = land(prints.where("id IS NOT NULL").groupBy("bits").agg(F.min("id").alias("node")), "distinct-fingerprints")
    groups = land(connected_groups(fingerprint_links(nodes, max_bits, crowd), "near-copies"), "near-copies")
    named = nodes.join(groups, "node", "left").select(F.col("bits").alias("of"), F.coalesce("group", "node").alias("component_id"))
    named = land(named, "components")
    found = prints.join(named, F.col("bits") == F.col("of"), "left")
    return found.select(F.col("id").alias(id_col), "bits", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id, all columns
    unchanged. Rows without an id stay."""
    groups = near_copies(docs, words, max_bits, id_col, text)
    beaten = land(groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("beaten")).distinct(), "beaten")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    left = rows.join(beaten, F.col("id") == F.col("beaten"), "left_anti")
    # Repeated rows of one document are one; rows without an id are spread by their text.
    same = Window.partitionBy("id", F.when(F.col("id").isNull(), F.xxhash64(f"doc.{text}"))).orderBy("id")
    return left.withColumn("place", F.row_number().over(same)).where("place = 1 OR id IS NULL").select("doc.*")
