"""On-topic sites and their pages, against a single-process version."""

from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F
from test_archives import latest_pages

from crawlsift.plans import sites


def site(host):
    return host[4:] if host.startswith("www.") and len(host) > 4 else host


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pages_of_on_topic_sites(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    selected, pages, passing = brute.selection(folder), Counter(), Counter()
    for _, _, url, text, _ in brute.pages(folder):
        if host := brute.host_of(url):
            pages[site(host)] += 1
            passing[site(host)] += selected(url, text)
    chosen = {s for s in pages if 5 * passing[s] >= pages[s]}
    expected = {}
    for uri, place, url, text in latest_pages(folder):
        labels = (brute.host_of(url) or "").split(".")
        fitting = [d for i in range(len(labels)) if (d := ".".join(labels[i:])) in chosen]
        if fitting:
            expected[uri, place] = (url, fitting[0], text)
    found = {(r.uri, r.doc_pos): (r.url, r.site, r.text) for r in sites.site_selection_run(spark, folder).collect()}
    assert found == expected and expected


def test_longest_site_wins(spark):
    hosts = spark.createDataFrame([(h,) for h in ["a.b.test", "b.test", "xb.test", "www.b.test", "test", None, "a.b.test"]], "host string")
    listed = spark.createDataFrame([("b.test",), ("a.b.test",)], "site string")
    found = sites.longest_sites(hosts, listed).collect()
    assert sorted((r.host, r.site) for r in found) == [("a.b.test", "a.b.test"), ("b.test", "b.test"), ("www.b.test", "b.test")]


def test_only_www_is_a_site(spark):
    hosts = spark.createDataFrame([("www.",), ("www.a.test",), ("www",)], "host string")
    assert [r[0] for r in hosts.select(sites.site_of(F.col("host"))).collect()] == ["www.", "a.test", "www"]
