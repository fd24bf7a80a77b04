"""Exact and near-duplicate jobs over pages and stage-file lines.

Pages are the valid conversion records of the crawl archives, in (shard, doc_pos) order; lines are
the body lines of stage files, in (file_name, line_no) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.minhash import (
    BANDS,
    ROWS_PER_BAND,
    band_keys,
    bucket_text,
    differing_bits,
    minhash,
    minhash_from_hashes,
    signature_bits,
    word_hashes,
)
from crawlsift.functions.text import distinct_words
from crawlsift.operators.near_dedup import band_components, first_blockers, first_wins_dedup
from crawlsift.operators.ordered import dense_positions
from crawlsift.operators.similar_sets import nearest_earlier_sets
from crawlsift.session import materialize, store
from crawlsift.sources.stage_files import body_lines
from crawlsift.sources.tables import read_table
from crawlsift.sources.wet import page_copies

PAGE_KEY = ["shard", "doc_pos"]
LINE_KEY = ["file_name", "line_no"]


def _pages(spark, folder, *columns: Column | str) -> DataFrame:
    """What ``columns`` compute from each page's ``url`` and ``text``, one row per page.

    Redelivered copies are dropped from these columns, so that texts aren't shuffled for it.
    """
    return page_copies(read_table(spark, folder, "wet_records")).select("record_id", *PAGE_KEY, *columns).dropDuplicates(["record_id"])


def _page_bands(spark, folder) -> DataFrame:
    return _pages(spark, folder, minhash("text").alias("sig")).withColumn("bands", band_keys("sig")).drop("sig")


def with_bands(df: DataFrame, text: str = "text", banding: tuple[int, int] = (BANDS, ROWS_PER_BAND)) -> DataFrame:
    """Add the band keys ``bands`` of a text's MinHash signature; ``banding`` is the number of bands and
    of values in each, which set the similarity at which texts start to meet."""
    bands, rows = banding
    return df.withColumn("sig", minhash(text, bands * rows)).withColumn("bands", band_keys("sig", bands, rows)).drop("sig")


def content_key(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 key of each page text with its page count and first page."""
    pages = _pages(spark, folder, F.md5(F.encode("text", "UTF-8")).alias("key"))
    return pages.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.min(F.struct(*PAGE_KEY)).alias("first"),
    ).select("key", "n_pages", F.col("first.shard").alias("first_shard"), F.col("first.doc_pos").alias("first_doc_pos"))


def exact_doc_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first page of each group of pages with identical text.

    Grouping is on the text itself (exact); partial aggregation collapses copies before the shuffle, those
    of a page delivered twice included.
    """
    pages = page_copies(read_table(spark, folder, "wet_records"))
    first = pages.groupBy("text").agg(F.min(F.struct("shard", "doc_pos", "url")).alias("f"))
    return first.select("f.shard", "f.doc_pos", "f.url", "text")


def minhash_signature(spark: SparkSession, folder: str) -> DataFrame:
    """The 128-value MinHash signature of each page's word set."""
    return _pages(spark, folder, minhash("text").alias("sig")).select("record_id", "sig")


def lsh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Band buckets shared by at least two pages, with their size and earliest page."""
    pages = _page_bands(spark, folder)
    exploded = pages.select(*PAGE_KEY, F.posexplode("bands").alias("band", "values"))
    buckets = exploded.groupBy("band", "values").agg(
        F.count(F.lit(1)).alias("n_pages"), F.min(F.struct(*PAGE_KEY)).alias("first")
    )
    return buckets.where(F.col("n_pages") >= 2).select(
        F.col("band").cast("int").alias("band"),
        bucket_text(F.col("values")).alias("bucket"),
        "n_pages",
        F.col("first.shard").alias("first_shard"),
        F.col("first.doc_pos").alias("first_doc_pos"),
    )


def near_dedup_pages(pages: DataFrame) -> DataFrame:
    """Pages kept by first-wins band dedup in (shard, doc_pos) order."""
    keyed = with_bands(pages.select(*PAGE_KEY, "text"))
    kept = first_wins_dedup(keyed, PAGE_KEY)
    return pages.join(kept, PAGE_KEY, "left_semi")


def doc_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that share no band with an earlier kept page; the winner keeps its URL and text.

    Pages are judged by their bands alone; only the records of those that stay are read and decoded again.
    """
    keyed = materialize(_page_bands(spark, folder))
    kept = keyed.join(first_wins_dedup(keyed, PAGE_KEY), PAGE_KEY, "left_semi").select("record_id")
    records = read_table(spark, folder, "wet_records").join(kept, "record_id", "left_semi").dropDuplicates(["record_id"])
    return page_copies(records).select("shard", "doc_pos", "url", "text")


def near_dup_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Every page dropped as a near duplicate, with the first kept page that shares a band with it.

    ``shared_bands`` and ``jaccard`` (common words over all words of the two pages) tell how alike they
    really are, so that wrong removals stand out.
    """
    keyed = materialize(_page_bands(spark, folder))
    removed = materialize(first_blockers(keyed, first_wins_dedup(keyed, PAGE_KEY), PAGE_KEY))
    words = _pages(spark, folder, "url", distinct_words("text").alias("words"))
    blockers = words.select(F.struct(*PAGE_KEY).alias("blocker"), F.col("url").alias("kept_url"), F.col("words").alias("kept_words"))
    both = removed.join(words, PAGE_KEY).join(blockers, "blocker")
    common = F.size(F.array_intersect("words", "kept_words"))
    return both.select(
        *PAGE_KEY, "url", F.col("blocker.shard").alias("kept_shard"), F.col("blocker.doc_pos").alias("kept_doc_pos"), "kept_url",
        "shared_bands", (common / (F.size("words") + F.size("kept_words") - common)).alias("jaccard"),
    )


def nearest_earlier_duplicate(spark: SparkSession, folder: str) -> DataFrame:
    """For each page, the earlier page with the most similar set of words, if their Jaccard index is 0.8 or more.

    Of equally similar pages, the earliest is the match. This finds what band dedup misses, so its recall can
    be measured. Pages with the words of an earlier page match its first holder; only the first pages of the
    different word sets are searched. Words are compared by 64-bit hashes.
    """
    words = F.array_sort(F.transform(distinct_words("text"), lambda w: F.xxhash64(w)))
    pages = _pages(spark, folder, words.alias("members"))
    # Two hashes tell word sets apart.
    pages = store(pages.select(*PAGE_KEY, "members", F.struct(F.xxhash64("members"), F.xxhash64(F.lit(1), "members")).alias("words")))
    firsts = store(pages.groupBy("words").agg(F.min(F.struct(*PAGE_KEY)).alias("first")))
    match = [F.col("first.shard").alias("match_shard"), F.col("first.doc_pos").alias("match_doc_pos")]
    repeated = pages.drop("members").join(firsts.hint("merge"), "words").where(F.struct(*PAGE_KEY) != F.col("first"))
    repeated = repeated.select(*PAGE_KEY, *match, F.lit(1.0).alias("jaccard"))

    sets = dense_positions(pages.join(firsts.select("first.*"), PAGE_KEY, "left_semi").drop("words"), PAGE_KEY, "id")
    sets = store(sets)
    nearest = nearest_earlier_sets(sets.select("id", "members"))
    matches = sets.select(F.col("id").alias("match"), F.struct(*PAGE_KEY).alias("first"))
    return repeated.unionAll(nearest.join(sets.hint("merge"), "id").join(matches.hint("merge"), "match").select(*PAGE_KEY, *match, "jaccard"))


def near_dedup_lines(lines: DataFrame, key_cols: list[str] = LINE_KEY, text: str = "line") -> DataFrame:
    """Lines kept by first-wins band dedup in key order (corpus-wide, own document included)."""
    keyed = with_bands(lines.select(*key_cols, F.col(text).alias("text")))
    kept = first_wins_dedup(keyed, key_cols)
    return lines.join(kept, key_cols, "left_semi")


def line_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Body lines that share no band with an earlier kept line anywhere in the corpus."""
    lines = body_lines(read_table(spark, folder, "stage_lines"))
    return near_dedup_lines(lines).select("file_name", "line_no", "line")


def near_dup_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the first page and size of its cluster of band-linked pages."""
    pages = _page_bands(spark, folder)
    comps = band_components(pages, PAGE_KEY)
    return comps.select(
        "shard",
        "doc_pos",
        F.col("cluster.shard").alias("cluster_shard"),
        F.col("cluster.doc_pos").alias("cluster_doc_pos"),
        "cluster_size",
    )


# Banding used to find candidate earlier duplicates for the near-duplicate rate: 32 bands of 8 values
# collide with probability 0.997 at Jaccard 0.8, and once in 100,000 pairs at 0.15.
RATE_BANDS = 32
RATE_ROWS = 8
RATE_THRESHOLD = 0.8
# Members of a bucket that meet in one group of a join.
RATE_BLOCK = 1024
# 64-bit words of signature bits that pages are first compared by. At the threshold 26 of these 256 bits differ on
# average; more than 50 do for one pair in a million.
RATE_WORDS = 4
RATE_MAX_BITS = 50
# Groups of earlier pages that each name their closest one to be compared word by word.
RATE_GROUPS = 16


def _with_similar_partner(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The ``ord`` of the distinct ``pairs(ord, partner)`` whose word sets reach the threshold."""
    partners = words.select(F.col("ord").alias("partner"), F.col("words").alias("pwords"))
    both = pairs.join(words.select("ord", "words").hint("merge"), "ord").join(partners.hint("merge"), "partner")
    inter = F.size(F.array_intersect("words", "pwords"))
    union = F.size("words") + F.size("pwords") - inter
    return both.where(inter >= F.lit(RATE_THRESHOLD) * union).select("ord").distinct()


def _closest_earlier(later: DataFrame, pages: DataFrame, crowded: DataFrame) -> DataFrame:
    """``ord`` and ``partner``: for each page of ``later``, the closest earlier ones that share a bucket with it.

    Of each of ``RATE_GROUPS`` groups of earlier pages, the one with the fewest other signature bits is named, so
    that a member of a large family isn't compared with the whole family. ``crowded`` gives the ``blocks`` of
    large buckets, which are compared in parts.
    """
    def members(rows: DataFrame, block: str, every: str) -> DataFrame:
        placed = rows.select("ord", "n", "bits", F.explode("buckets").alias("bucket")).join(F.broadcast(crowded), "bucket", "left")
        blocks = F.coalesce("blocks", F.lit(1).cast("bigint"))
        own, all_blocks = F.pmod(F.xxhash64("ord"), blocks), F.sequence(F.lit(0).cast("bigint"), blocks - 1)
        return placed.select("bucket", "ord", "n", "bits", own.alias(block), F.explode(all_blocks).alias(every))

    earlier = members(pages, "col", "row").withColumnsRenamed({"ord": "partner", "n": "pn", "bits": "pbits"})
    fits = F.least("n", "pn") >= F.lit(RATE_THRESHOLD) * F.greatest("n", "pn")
    differing = differing_bits("bits", "pbits", RATE_WORDS)
    met = members(later, "row", "col").join(earlier.hint("merge"), ["bucket", "row", "col"])
    met = met.where((F.col("partner") < F.col("ord")) & fits & (differing <= RATE_MAX_BITS))
    group = F.pmod(F.xxhash64("partner"), F.lit(RATE_GROUPS))
    return met.groupBy("ord", group.alias("group")).agg(F.min(F.struct(differing.alias("differing"), "partner")).alias("c")).select("ord", "c.partner")


def approx_near_dup_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive, the share of pages with an earlier page of word-set Jaccard >= 0.8 (estimated).

    Pages with the word set of an earlier page count at once. The first page of each distinct set is
    compared with one of the earliest pages of its band buckets, that which it shares most buckets with. This
    settles most copies. The others are compared with the closest of all earlier pages in their buckets, as told
    by a few bits of their signatures.
    """
    pages = _pages(spark, folder, F.array_sort(word_hashes("text")).alias("words"))
    keyed = pages.select(F.struct(*PAGE_KEY).alias("ord"), "shard", "words")
    keyed = store(keyed.withColumn("set", F.xxhash64("words")))
    firsts = keyed.groupBy("set").agg(F.min("ord").alias("ord")).select("ord")
    words = store(keyed.join(firsts, "ord", "left_semi").select("ord", "words"))

    signed = words.select("ord", F.size("words").alias("n"), minhash_from_hashes("words", RATE_BANDS * RATE_ROWS).alias("sig"))
    buckets = F.transform(band_keys("sig", RATE_BANDS, RATE_ROWS), lambda values, band: F.xxhash64(band, values))
    signed = store(signed.where(F.col("sig").isNotNull()).select("ord", "n", signature_bits("sig", RATE_WORDS).alias("bits"), buckets.alias("buckets")))
    members = signed.select("ord", F.explode("buckets").alias("bucket"))
    shared = store(members.groupBy("bucket").agg(F.min("ord").alias("partner"), F.count(F.lit(1)).alias("size")).where("size > 1"))
    met = members.join(shared, "bucket").where("ord != partner").groupBy("ord", "partner").agg(F.count(F.lit(1)).alias("n"))
    settled = store(_with_similar_partner(met.groupBy("ord").agg(F.max_by("partner", "n").alias("partner")), words))

    crowded = shared.where(F.col("size") > RATE_BLOCK).select("bucket", F.ceil(F.col("size") / RATE_BLOCK).alias("blocks"))
    closest = _closest_earlier(signed.join(settled, "ord", "left_anti"), signed, crowded)
    settled = settled.union(_with_similar_partner(closest, words))

    unique = words.select("ord").join(settled, "ord", "left_anti").withColumn("dup", F.lit(0))
    flagged = keyed.select("ord", "shard").join(unique, "ord", "left")
    return flagged.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_pages"),
        (F.sum(F.coalesce("dup", F.lit(1))) / F.count(F.lit(1))).cast("double").alias("dup_share"),
    )


__all__ = [
    "BANDS",
    "ROWS_PER_BAND",
    "content_key",
    "exact_doc_dedup",
    "minhash_signature",
    "lsh_candidates",
    "doc_near_dedup",
    "line_near_dedup",
    "near_dup_clusters",
    "near_dup_removals",
    "nearest_earlier_duplicate",
    "approx_near_dup_rate",
]
