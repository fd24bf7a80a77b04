"""Record and page jobs against a straightforward Python reading of the archive table."""

import hashlib
import random
from collections import Counter, defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from crawlsift.functions.minhash import minhash, signature_bits
from crawlsift.plans import dedup, pages

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_valid_records(spark, folder):
    expected = {(p[4], p[0], p[1], p[2], p[3]) for p in brute.pages(folder)}
    got = {tuple(r) for r in pages.valid_records(spark, folder).collect()}
    assert got == expected


def test_wet_record_decode(spark, folder):
    expected = {}
    for r in brute.distinct_records(folder):
        text = r["payload"].decode("utf-8", "ignore")
        expected[r["record_id"]] = (r["record_type"], r["target_uri"], text, len(r["payload"]) - len(text.encode("utf-8")))
    got = {r.record_id: (r.record_type, r.url, r.text, r.dropped_bytes) for r in pages.wet_record_decode(spark, folder).collect()}
    assert got == expected


def test_page_keyword_filters(spark, folder):
    pg = brute.pages(folder)
    inc = brute.keywords(folder, "url_includes")
    exc = brute.keywords(folder, "url_excludes")
    req = brute.keywords(folder, "required_page_keywords")
    bad = brute.keywords(folder, "exclude_page_keywords")

    def form(u):
        return u.lower().replace("_", " ").replace("-", " ")

    cases = {
        pages.url_include: {p[4] for p in pg if any(k in form(p[2]) for k in inc)},
        pages.url_exclude: {p[4] for p in pg if not any(k in form(p[2]) for k in exc)},
        pages.require_all_keywords: {p[4] for p in pg if all(k in p[3].lower() for k in req)},
        pages.require_any_keyword: {p[4] for p in pg if any(k in p[3].lower() for k in req)},
        pages.exclude_keywords: {p[4] for p in pg if not any(k in p[3].lower() for k in bad)},
    }
    for fn, expected in cases.items():
        assert {r.record_id for r in fn(spark, folder).collect()} == expected, fn.__name__


def test_domain_allowlist(spark, folder):
    domains = brute.keywords(folder, "domain_allowlist")
    expected = set()
    for s, d, u, t, rid in brute.pages(folder):
        h = brute.host_of(u)
        if h is not None and (h in domains or any(h.endswith("." + x) for x in domains)):
            expected.add((rid, h))
    assert {(r.record_id, r.host) for r in pages.domain_allowlist(spark, folder).collect()} == expected


def test_host_page_counts(spark, folder):
    kept = brute.selection(folder)
    per = defaultdict(lambda: [0, 0])
    for s, d, u, t, _ in brute.pages(folder):
        h = brute.host_of(u)
        if h is None:
            continue
        per[h][0] += 1
        per[h][1] += kept(u, t)
    total = sum(v[0] for v in per.values())
    got = {r.host: (r.pages, r.kept, round(r.share, 12)) for r in pages.host_page_counts(spark, folder).collect()}
    assert got == {h: (v[0], v[1], round(v[0] / total, 12)) for h, v in per.items()}


def test_record_quarantine(spark, folder):
    expected = set()
    for r in brute.distinct_records(folder):
        if r["record_type"] != "conversion":
            continue
        p = r["payload"]
        if not r["target_uri"]:
            expected.add((r["record_id"], "no_url"))
        if not p.decode("utf-8", "ignore").strip():
            expected.add((r["record_id"], "blank_text"))
        try:
            p.decode("utf-8")
        except UnicodeDecodeError:
            expected.add((r["record_id"], "bad_bytes"))
        if r["content_length"] != len(p):
            expected.add((r["record_id"], "length_mismatch"))
    assert {(r.record_id, r.reason) for r in pages.record_quarantine(spark, folder).collect()} == expected


def test_content_key_and_exact_dedup(spark, folder):
    groups = defaultdict(list)
    for s, d, u, t, _ in brute.pages(folder):
        groups[t].append((s, d, u))
    expected_keys = {hashlib.md5(t.encode()).hexdigest(): (len(v), min(v)[:2]) for t, v in groups.items()}
    got = {r.key: (r.n_pages, (r.first_shard, r.first_doc_pos)) for r in dedup.content_key(spark, folder).collect()}
    assert got == expected_keys
    expected_first = {min(v) + (t,) for t, v in groups.items()}
    assert {tuple(r) for r in dedup.exact_doc_dedup(spark, folder).collect()} == expected_first


def test_lsh_candidates(spark, folder):
    buckets = defaultdict(list)
    for s, d, u, t, _ in brute.pages(folder):
        for j, b in enumerate(brute.bands(brute.signature(t))):
            buckets[(j, ",".join(map(str, b)))].append((s, d))
    expected = {(j, b, len(v), min(v)) for (j, b), v in buckets.items() if len(v) >= 2}
    got = {(r.band, r.bucket, r.n_pages, (r.first_shard, r.first_doc_pos)) for r in dedup.lsh_candidates(spark, folder).collect()}
    assert got == expected


def test_clusters_equal_components(spark, folder):
    pg = brute.pages(folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for s, d, u, t, _ in pg:
        parent[(s, d)] = (s, d)
    for s, d, u, t, _ in pg:
        for j, b in enumerate(brute.bands(brute.signature(t))):
            if (j, b) in owner:
                a, c = find(owner[(j, b)]), find((s, d))
                parent[max(a, c)] = min(a, c)
            else:
                owner[(j, b)] = (s, d)
    comp = defaultdict(list)
    for k in parent:
        comp[find(k)].append(k)
    expected = {k: (min(v), len(v)) for v in comp.values() for k in v}
    got = {(r.shard, r.doc_pos): ((r.cluster_shard, r.cluster_doc_pos), r.cluster_size) for r in dedup.near_dup_clusters(spark, folder).collect()}
    assert got == expected


def test_near_dup_rate_within_tolerance(spark, folder):
    pg = brute.pages(folder)
    sets = [(s, set(t.split())) for s, d, u, t, _ in pg]
    dup = Counter()
    n = Counter()
    for i, (s, w) in enumerate(sets):
        n[s] += 1
        if any(len(w & x) >= 0.8 * len(w | x) for _, x in sets[:i]):
            dup[s] += 1
    got = {r.shard: (r.n_pages, r.dup_share) for r in dedup.approx_near_dup_rate(spark, folder).collect()}
    assert set(got) == set(n)
    for s in n:
        exact = dup[s] / n[s]
        assert got[s][0] == n[s]
        assert abs(got[s][1] - exact) <= max(0.02, 0.1 * exact)


RECORDS = "record_id long, shard string, doc_pos long, record_type string, target_uri string, payload binary"


def test_near_dup_rate_behind_less_similar_pages(spark, tmp_path):
    page = [f"w{i}" for i in range(100)]
    parts = [("a", random.Random(i).sample(page, 75)) for i in range(60)]  # each has a similarity of 0.75 with the page
    texts = [*parts, ("b", page), ("c", page[::-1]), ("c", page[5:])]
    rows = [(i, shard, i, "conversion", "http://a.test", bytearray(" ".join(words).encode())) for i, (shard, words) in enumerate(texts)]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{tmp_path}/wet_records.parquet")
    got = {r.shard: (r.n_pages, r.dup_share) for r in dedup.approx_near_dup_rate(spark, str(tmp_path)).collect()}
    assert got == {"a": (60, 0), "b": (1, 0), "c": (2, 1)}


def test_near_dup_rate_compares_few_members_of_a_family(spark):
    page = [f"w{i}" for i in range(100)]
    texts = [(i, " ".join(random.Random(i).sample(page, 90))) for i in range(200)]
    signed = spark.createDataFrame(texts, "ord int, text string").select("ord", F.lit(90).alias("n"), minhash("text", 256).alias("sig"))
    signed = signed.select("ord", "n", signature_bits("sig", 4).alias("bits"), F.array(F.lit(7)).cast("array<bigint>").alias("buckets"))
    for blocks in (1, 3):
        crowded = spark.createDataFrame([(7, blocks)], "bucket bigint, blocks bigint")
        named = Counter(r.ord for r in dedup._closest_earlier(signed, signed, crowded).collect())
        assert len(named) > 190 and max(named.values()) <= dedup.RATE_GROUPS


def test_distinct_hosts_within_five_percent(spark, folder):
    hosts = defaultdict(set)
    recs = Counter()
    for r in brute.distinct_records(folder):
        if r["record_type"] == "conversion" and r["target_uri"] and "://" in r["target_uri"]:
            hosts[r["shard"]].add(brute.host_of(r["target_uri"]))
            recs[r["shard"]] += 1
    got = {r.shard: (r.n_records, r.n_hosts) for r in pages.approx_distinct_hosts(spark, folder).collect()}
    assert set(got) == set(hosts)
    for s in hosts:
        assert got[s][0] == recs[s]
        assert abs(got[s][1] - len(hosts[s])) <= 0.05 * len(hosts[s])


def test_very_long_domain_list(spark, tmp_path):
    hosts = ["a.b.test", "b.test", "ab.test", "x.d77.test:80", "TEST", "", "d99999.test"]
    rows = [(i, "s", i, "conversion", f"http://{h}/p", bytearray(b"text")) for i, h in enumerate(hosts)]
    spark.createDataFrame(rows * 2, RECORDS).write.parquet(f"{tmp_path}/wet_records.parquet")
    lists = [("domain_allowlist", d, None) for d in [" B.test", None, "", *(f"d{i}.test" for i in range(100_000))]]
    spark.createDataFrame(lists, "list_name string, keyword string, weight double").write.parquet(f"{tmp_path}/keyword_lists.parquet")
    assert sorted(r.record_id for r in pages.domain_allowlist(spark, str(tmp_path)).collect()) == [0, 1, 3, 6]
