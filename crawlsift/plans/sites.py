"""Sites that are on topic: learnt from one crawl by its keywords, and taken whole from the next.

A site is a host without a leading ``www.``. Keywords find pages that name the topic; pages of the same
sites that don't are found here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.urls import parent_domains, url_host
from crawlsift.operators.pages import selection_verdict
from crawlsift.session import new_work_dir
from crawlsift.sources.deliveries import checked_deliveries, delivered_records, delivery_status, expected_archives
from crawlsift.sources.tables import PageSelection, read_table
from crawlsift.sources.wet import page_copies

# Share of a site's pages that must pass the keyword rules.
ON_TOPIC_SHARE = 0.2


def site_of(host) -> Column:
    """The host without a leading ``www.``, unless nothing else is left."""
    return F.regexp_replace(host, "^www\\.(?=.)", "")


def on_topic_sites(wet: DataFrame, selection: PageSelection, share: float = ON_TOPIC_SHARE) -> DataFrame:
    """Sites of which at least ``share`` of the pages pass the page selection, with ``pages`` and ``passing``.

    Redelivered copies are dropped from the site and the verdict, so no text is shuffled.
    """
    pages = page_copies(wet).select("record_id", site_of(url_host("url")).alias("site"), selection_verdict(selection).isNull().alias("passes"))
    counts = pages.where(F.col("site") != "").dropDuplicates(["record_id"]).groupBy("site").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("passes").alias("passing")
    )
    return counts.where(F.col("passing") / F.col("pages") >= share)


def longest_sites(hosts: DataFrame, sites: DataFrame) -> DataFrame:
    """For every distinct ``host`` on or below one of the ``sites``, the longest such site.

    Each host meets the list with itself and all domains above it in one join, however long the list is.
    """
    reached = hosts.select("host").distinct().withColumn("site", F.explode(parent_domains("host")))
    fitting = reached.join(sites.select("site"), "site")
    return fitting.groupBy("host").agg(F.max_by("site", F.length("site")).alias("site"))


def site_selection_run(spark: SparkSession, folder: str) -> DataFrame:
    """All pages that the next crawl's archives hold of the sites that were on topic in the landed crawl.

    Writes, under a new work folder: the on-topic ``sites`` with their pages and passing pages, for later
    runs, and the ``pages`` read from the delivered archives. A page that comes twice is taken where it
    comes first.
    """
    out = new_work_dir(spark, "sites")
    selection = PageSelection.from_table(read_table(spark, folder, "keyword_lists"))
    on_topic_sites(read_table(spark, folder, "wet_records"), selection).write.parquet(f"{out}/sites")
    sites = spark.read.parquet(f"{out}/sites")

    files = read_table(spark, folder, "archive_files")
    delivery_status(expected_archives(read_table(spark, folder, "crawl_segments")), checked_deliveries(files)).write.parquet(f"{out}/deliveries")
    pages = page_copies(delivered_records(files, spark.read.parquet(f"{out}/deliveries"))).withColumn("host", url_host("url"))
    pages.where(F.col("host") != "").write.parquet(f"{out}/pages")
    pages = spark.read.parquet(f"{out}/pages")

    # Only the chosen pages' keys meet the texts.
    firsts = pages.groupBy("record_id").agg(F.min(F.struct("shard", "doc_pos", "host")).alias("f")).select("f.*")
    chosen = firsts.join(longest_sites(pages, sites), "host").select("shard", "doc_pos", "site")
    return pages.join(chosen, ["shard", "doc_pos"]).select(F.col("shard").alias("uri"), "doc_pos", "url", "site", "text")
