"""Record- and page-level jobs over crawl archives: validation, selection tests, hosts and audits.

Every job takes a Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import normalize_lower, phrases_found, split_lines
from crawlsift.functions.text import url_match_form as match_form
from crawlsift.functions.urls import parent_domains, url_host
from crawlsift.operators.ordered import running_max, with_share
from crawlsift.operators.pages import (
    has_all_keywords,
    has_any_keyword,
    selection_verdict,
    url_excluded,
    url_included,
)
from crawlsift.session import new_work_dir
from crawlsift.sources.tables import PAGE_LISTS, PageSelection, keyword_entries, keyword_list, read_table
from crawlsift.sources.wet import decode_utf8, decoded_records, distinct_records, hosted_conversions, page_copies, quarantine_reasons, valid_pages


def _wet(spark, folder):
    return read_table(spark, folder, "wet_records")


def _lists(spark, folder):
    return read_table(spark, folder, "keyword_lists")


def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion records with a URL and non-blank decoded text, one row per record."""
    return valid_pages(_wet(spark, folder)).select("record_id", "shard", "doc_pos", "url", "text")


def wet_record_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record decoded as UTF-8 with invalid bytes dropped, and how many were dropped."""
    return decoded_records(_wet(spark, folder))


def delivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Records with redelivered copies removed (one row per record_id, all columns)."""
    return distinct_records(_wet(spark, folder))


def url_match_form(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword-matching form of each record's URL."""
    wet = _wet(spark, folder).where(F.col("target_uri").isNotNull())
    return wet.select("record_id", match_form("target_uri").alias("match_url")).dropDuplicates(["record_id"])


def _url_filter(spark, folder, list_name, include: bool) -> DataFrame:
    keywords = keyword_list(_lists(spark, folder), list_name)
    pages = page_copies(_wet(spark, folder))
    test = url_included("url", keywords) if include else ~url_excluded("url", keywords)
    return pages.where(test).select("record_id", "shard", "doc_pos", "url").dropDuplicates(["record_id"])


def url_include(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose URL (matching form) contains at least one include keyword."""
    return _url_filter(spark, folder, "url_includes", include=True)


def url_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose URL (matching form) contains none of the exclude keywords."""
    return _url_filter(spark, folder, "url_excludes", include=False)


def _text_filter(spark, folder, list_name, mode) -> DataFrame:
    keywords = keyword_list(_lists(spark, folder), list_name)
    pages = page_copies(_wet(spark, folder))
    if mode == "all":
        test = has_all_keywords("text", keywords)
    elif mode == "any":
        test = has_any_keyword("text", keywords)
    else:
        test = ~has_any_keyword("text", keywords)
    return pages.where(test).select("record_id", "shard", "doc_pos", "url").dropDuplicates(["record_id"])


def require_all_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose lower-cased text contains every required keyword."""
    return _text_filter(spark, folder, "required_page_keywords", "all")


def require_any_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose lower-cased text contains at least one required keyword."""
    return _text_filter(spark, folder, "required_page_keywords", "any")


def exclude_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose lower-cased text contains none of the excluded keywords."""
    return _text_filter(spark, folder, "exclude_page_keywords", "none")


def domain_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose host is an allowed domain or a subdomain of one.

    Each host meets the list with itself and all domains above it in one join, however long the list is.
    """
    domains = keyword_entries(_lists(spark, folder), "domain_allowlist").select(F.col("keyword").alias("domain"))
    pages = page_copies(_wet(spark, folder)).select("record_id", "shard", "doc_pos", "url", url_host("url").alias("host"))
    reached = pages.withColumn("domain", F.explode(parent_domains("host")))
    return reached.join(domains, "domain", "left_semi").drop("domain").dropDuplicates(["record_id"])


def host_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate and kept pages per host, and each host's share of all candidates with a host."""
    sel = PageSelection.from_table(_lists(spark, folder))
    pages = page_copies(_wet(spark, folder)).withColumn("host", url_host("url")).where(F.col("host").isNotNull())
    pages = pages.select("record_id", "host", selection_verdict(sel).isNull().alias("kept")).dropDuplicates(["record_id"])
    per_host = pages.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("kept").alias("kept")
    )
    return with_share(per_host, "pages", "share").select("host", "pages", "kept", "share")


def keyword_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per page selection keyword, the pages that hold it and those that it alone decides.

    A page is decided by a keyword if it would be selected without it and isn't, or the other way round.
    Pages are tested once for all keywords; only keyword hits are shuffled.
    """
    lists = {name: keyword_list(_lists(spark, folder), name) for name in PAGE_LISTS}
    texts = {name: "match_url" if name.startswith("url_") else "lowered" for name in PAGE_LISTS}

    pages = page_copies(_wet(spark, folder)).select("record_id", match_form("url").alias("match_url"), F.lower("text").alias("lowered"))
    found = pages.select("record_id", *[phrases_found(texts[name], lists[name]).alias(name) for name in PAGE_LISTS])
    required = F.lit(lists["required_page_keywords"]).cast("array<string>")
    found = found.withColumn("missing", F.array_except(required, "required_page_keywords")).dropDuplicates(["record_id"])
    passes = {
        "url_includes": F.size("url_includes") > 0,
        "url_excludes": F.size("url_excludes") == 0,
        "required_page_keywords": F.size("missing") == 0,
        "exclude_page_keywords": F.size("exclude_page_keywords") == 0,
    }

    def hits(name):
        others = reduce(and_, (test for other, test in passes.items() if other != name))
        entry = lambda word, matched, decisive: F.struct(
            F.lit(name).alias("list_name"), word.alias("keyword"), F.lit(matched).alias("matched"), decisive.alias("decisive")
        )
        if name == "required_page_keywords":
            # Only a missing keyword can decide here: taking a present one off the list changes nothing.
            absent = F.transform("missing", lambda word: entry(word, False, others & (F.size("missing") == 1)))
            return F.concat(F.transform(name, lambda word: entry(word, True, F.lit(False))), absent)
        return F.transform(name, lambda word: entry(word, True, others & (F.size(name) == 1)))

    counts = found.select(F.inline(F.concat(*map(hits, PAGE_LISTS)))).groupBy("list_name", "keyword").agg(
        F.count_if("matched").alias("n_matches"), F.count_if("decisive").alias("n_decisive")
    )
    keywords = spark.createDataFrame([(name, word) for name in PAGE_LISTS for word in lists[name]], "list_name string, keyword string")
    return keywords.join(counts, ["list_name", "keyword"], "left").fillna(0, ["n_matches", "n_decisive"])


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: exact conversion-record count and a HyperLogLog++ estimate of distinct hosts.

    The sketch is mergeable, so estimates for unions of archives keep the same error bound.
    """
    recs = hosted_conversions(_wet(spark, folder))
    return recs.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("host", rsd=0.01).cast("bigint").alias("n_hosts"),
    )


def record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the conversion records that cannot become pages, with every reason they meet, to a
    quarantine table of their own, and return it."""
    path = f"{new_work_dir(spark, 'records')}/quarantine"
    quarantine_reasons(_wet(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records crawled more than an hour before an earlier-positioned record of the same archive."""
    recs = distinct_records(_wet(spark, folder)).select("record_id", "shard", "doc_pos", "warc_date")
    with_prior = running_max(recs, ["shard"], "doc_pos", "warc_date", "prior_max", inclusive=False)
    micros = F.unix_micros("prior_max") - F.unix_micros("warc_date")
    return with_prior.where(micros > F.lit(3600 * 1_000_000)).select(
        "record_id",
        "shard",
        "doc_pos",
        "warc_date",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def manifest_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct archives of the manifest with their record counts (0 for an archive with none).

    Fails if one archive is listed with two different URIs.
    """
    manifest = read_table(spark, folder, "crawl_manifest")
    conflicts = manifest.groupBy("shard").agg(F.count_distinct("uri").alias("n")).where(F.col("n") > 1)
    bad = conflicts.limit(5).collect()
    if bad:
        raise ValueError(f"archives listed with different URIs: {[r.shard for r in bad]}")
    archives = manifest.groupBy("shard").agg(F.min("uri").alias("uri"))
    counts = _wet(spark, folder).groupBy("shard").agg(F.count_distinct("record_id").alias("n_records"))
    return archives.join(counts, "shard", "left").select(
        "shard", "uri", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records")
    )


# Pages on at least this many distinct hosts make a line a boilerplate candidate.
MIN_HOSTS = 20


def boilerplate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized lines found on pages of at least 20 distinct hosts, with host and page counts.

    Lines are aggregated per (line, host) first, so a line repeated on many pages of one host
    shuffles once per host, not once per page. Redelivered copies count once, as pages are told apart
    by their record.
    """
    wet = _wet(spark, folder).where((F.col("record_type") == "conversion") & F.col("target_uri").contains("://"))
    recs = wet.select("record_id", url_host("target_uri").alias("host"), "payload")
    lines = recs.select("record_id", "host", F.explode(split_lines(decode_utf8("payload"))).alias("raw"))
    lines = lines.select("record_id", "host", normalize_lower("raw").alias("line")).where(F.col("line") != "")
    per_host = lines.groupBy("line", "host").agg(F.count_distinct("record_id").alias("pages"))
    out = per_host.groupBy("line").agg(F.count(F.lit(1)).alias("n_hosts"), F.sum("pages").cast("bigint").alias("n_pages"))
    return out.where(F.col("n_hosts") >= MIN_HOSTS)


# ---------------------------------------------------------------- SQL restatements (DuckDB)

DELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM wet_records"

URL_MATCH_FORM_SQL = """SELECT DISTINCT record_id, translate(lower(target_uri), '_-', '  ') AS match_url
FROM wet_records WHERE target_uri IS NOT NULL"""

MANIFEST_EXPAND_SQL = """WITH m AS (SELECT shard, min(uri) AS uri FROM crawl_manifest GROUP BY shard),
c AS (SELECT shard, count(DISTINCT record_id) AS n FROM wet_records GROUP BY shard)
SELECT m.shard, m.uri, coalesce(c.n, 0)::BIGINT AS n_records FROM m LEFT JOIN c USING (shard)"""

LATE_RECORD_REPORT_SQL = """WITH r AS (SELECT DISTINCT record_id, shard, doc_pos, warc_date FROM wet_records),
p AS (SELECT *, max(warc_date) OVER (PARTITION BY shard ORDER BY doc_pos
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT record_id, shard, doc_pos, warc_date,
       floor((epoch_us(prior_max) - epoch_us(warc_date)) / 1000000)::BIGINT AS lag_seconds
FROM p WHERE epoch_us(prior_max) - epoch_us(warc_date) > 3600000000"""
