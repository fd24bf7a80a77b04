"""Similar vectors against all pairs, quality on held-out labels, and URL rules one by one."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlsift.llm import embeddings, quality
from crawlsift.llm.queries import RULES
from crawlsift.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls


def brute_links(rows, threshold):
    def usable(v):
        return v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    kept = [i for i, (key, v, label) in enumerate(rows) if key is not None and label is not None and usable(v)]
    links = {i: set() for i in range(len(rows))}
    for i in kept:
        for j in kept:
            (_, v, a), (_, w, b) = rows[i], rows[j]
            if i != j and a == b and len(v) == len(w):
                v, w = np.array(v, "float32").astype(float), np.array(w, "float32").astype(float)
                if v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                    links[i].add(j)
    return links


@pytest.mark.parametrize("window", [1024, 16])
def test_near_vectors(spark, monkeypatch, window):
    monkeypatch.setattr(embeddings, "WINDOW", window)
    monkeypatch.setattr(embeddings, "pass_count", lambda *a: 12)
    rng = np.random.default_rng(1)
    rows = []
    for label in (0, 1):
        center = rng.standard_normal(16)
        rows += [(center + 0.09 * rng.standard_normal(16), label) for _ in range(50)]  # more than a small window
        rows += [(rng.standard_normal(16), label) for _ in range(40)]
        rows += [(rows[-i][0] * (1 + i), label) for i in range(1, 6)] + [(rows[-1][0], label)] * 7
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (None, rows[0][1], 0)]
    table = spark.createDataFrame([(*r, 1, "k") for r in rows], "vec_id long, embedding array<float>, label int, node int, content string")
    got = {r.vec_id: r for r in embeddings.near_vectors(table.repartition(3), 0.98).collect()}
    links = brute_links(rows, 0.98)
    total = sum(map(len, links.values()))
    assert len(got) == len(rows) and all(got[r[0]].n_links <= len(links[i]) for i, r in enumerate(rows))
    assert sum(r.n_links for r in got.values()) >= (1 if window == 1024 else 0.97) * total
    if window == 1024:
        for i, r in enumerate(rows):
            seen, todo = {i}, [i]
            while todo:
                new = links[todo.pop()] - seen
                seen |= new
                todo += new
            assert got[r[0]].component_id == (min(rows[j][0] for j in seen) if r[0] is not None else None)


def links_found(spark, vectors, threshold=0.98):
    """Links found and all links, for vectors of one label."""
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(table, threshold).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= threshold).sum(axis=1) - 1
    assert all(got[i] <= n for i, n in enumerate(want))
    return sum(got.values()), want.sum()


def test_near_vectors_among_similar_ones(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "WINDOW", 32)
    rng = np.random.default_rng(2)
    vectors = 3 * np.ones(64) + rng.standard_normal((2000, 64))  # unrelated ones have a cosine of 0.9
    near = vectors[:1000] + 0.6 * rng.standard_normal((1000, 64))
    found, every = links_found(spark, np.concatenate([vectors, near]))
    assert every > 1000 and found >= 0.998 * every


def test_near_vectors_of_a_group_larger_than_windows(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "WINDOW", 256)
    rng = np.random.default_rng(3)
    group = rng.standard_normal(64) + 0.08 * rng.standard_normal((600, 64))
    found, every = links_found(spark, np.concatenate([group, rng.standard_normal((5400, 64))]))
    assert every == 600 * 599 and found == every


def test_near_vectors_of_nothing(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.98).count() == 0


def test_quality_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rated = quality.rate_quality(docs, labels).where("held_out").join(labels.where("quality IS NOT NULL"), "doc_id").collect()
    right = [r.predicted == r.quality for r in rated]
    assert len(right) > 500 and sum(right) / len(right) > 0.98


def test_quality_is_learnt_from_every_label(spark):
    # Made-up texts: one bad text among 45,000 labelled ones is enough to tell it from the others.
    good, bad = "some words in a row.", "SOME WORDS | 123"
    texts = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 101, bad).otherwise(good).alias("text"))
    labels = texts.select("doc_id", (F.col("doc_id") != 101).cast("int").alias("quality"))
    rated = quality.rate_quality(texts, labels).groupBy("predicted").agg(F.count("*"), F.min("doc_id")).collect()
    assert sorted(map(tuple, rated)) == [(0, 1, 101), (1, 59_999, 0)]


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "f"), (1, "", "f"), (None, "a b c", "f"), (2, "x" * 300_000, "f")], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1)], "doc_id long, quality int")
    rated = quality.rate_quality(docs, labels).collect()
    assert len(rated) == 4 and all(r.predicted == 1 and 0 <= r.score <= 1 for r in rated)
    assert quality.keep_good(docs, labels).schema == docs.schema and quality.keep_good(docs, labels).count() == 4
    assert quality.rate_quality(docs.limit(0), labels.limit(0)).count() == 0


URLS = {
    None: ("", "", None, ALLOW),
    "no scheme": ("", "", None, ALLOW),
    "http://A.Example.NET/en/1?x=/y": ("a.example.net", "/en/1", "example.net/en/", ALLOW),
    "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, ALLOW),
    "x://b.example.com/de/a//b#c": ("b.example.com", "/de/a//b", "example.com/de/", BLOCK),
    "http://É.org/fr/://": ("É.org".replace("ORG", "org"), "/fr/://", "org/fr/", ALLOW),
    "http://net?/": ("net", "", None, ALLOW),
    "http:///de/": ("", "/de/", None, ALLOW),
}


def test_url_rules(spark):
    pages = spark.createDataFrame([(u, "old") for u in URLS], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == URLS
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_longest_rule_wins_against_all_rules(spark):
    rules = [Rule(v, h, p) for v, h, p in [(BLOCK, "a.b", "/"), (ALLOW, "b", "/x/y"), (BLOCK, "b", "/x/"), (ALLOW, "c.a.b", "/x/yz/q")]]
    urls = [f"http://{h}{p}" for h in ("b", "a.b", "c.a.b", "ca.b") for p in ("", "/", "/x", "/x/", "/x/y", "/x/yz", "/x/yz/q1", "/x/yz/")]
    for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, otherwise="none").collect():
        fits = [x for x in rules if f".{r.host}".endswith(f".{x.host}") and r.path.startswith(x.path)]
        best = max(fits, key=lambda x: (len(str(x)), len(x.host)), default=None)
        assert (r.rule, r.verdict) == ((str(best), best.verdict) if best else (None, "none")), r.url


def test_near_vectors_with_repeated_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (3, [0.01, 1.0], 0), (3, [-1.0, 0.0], 0), (3, [-1.0, 0.0], 0)]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (3, 1, 3), (3, 1, 3)]
