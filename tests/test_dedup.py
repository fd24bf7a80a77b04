"""First-wins near dedup, clusters and signatures against single-process models."""

import tracemalloc

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlsift.functions import minhash
from crawlsift.operators import near_dedup
from crawlsift.operators.near_dedup import band_components, first_wins_dedup
from crawlsift.plans import dedup


def _bands_df(spark, rows):
    return spark.createDataFrame(rows, "ord long, bands array<array<int>>")


def test_chain_keeps_first_and_third(spark):
    # Band rows fed in directly: 2 collides with 1, 3 only with the dropped 2, 4 with 3.
    rows = [(1, [[1], [2]]), (2, [[1], [3]]), (3, [[4], [3]]), (4, [[4], [5]])]
    kept = sorted(r.ord for r in first_wins_dedup(_bands_df(spark, rows), ["ord"]).collect())
    assert kept == [1, 3]


def test_identical_band_sets_keep_only_the_first(spark):
    rows = [(5, [[7], [8]]), (2, [[7], [8]]), (9, [[7], [8]]), (3, [[1], [1]])]
    kept = sorted(r.ord for r in first_wins_dedup(_bands_df(spark, rows), ["ord"]).collect())
    assert kept == [2, 3]


def test_long_chain_needs_several_rounds(spark):
    # A chain of twelve rows where each collides with its neighbours.
    rows = [(i, [[i // 2 * 2], [(i + 1) // 2 * 2 + 1]]) for i in range(1, 13)]
    expected = brute_greedy_bands(rows)
    kept = sorted(r.ord for r in first_wins_dedup(_bands_df(spark, rows), ["ord"]).collect())
    assert kept == expected


def brute_greedy_bands(rows):
    index, kept = set(), []
    for o, bands in sorted(rows):
        keys = {(j, tuple(b)) for j, b in enumerate(bands)}
        if keys & index:
            continue
        kept.append(o)
        index |= keys
    return kept


def test_clusters_follow_chains(spark):
    rows = [(1, [[1], [2]]), (2, [[1], [3]]), (3, [[4], [3]]), (4, [[9], [9]])]
    comps = {r.ord: (r.cluster.ord, r.cluster_size) for r in band_components(_bands_df(spark, rows), ["ord"]).collect()}
    assert comps == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_same_word_set_collides_across_case_only_when_equal(spark):
    lines = spark.createDataFrame(
        [("f1", 1, "a b c d e"), ("f2", 1, "e d c b a a"), ("f2", 2, "A B C D E")],
        "file_name string, line_no long, line string",
    )
    kept = sorted((r.file_name, r.line_no) for r in dedup.near_dedup_lines(lines).collect())
    assert kept == [("f1", 1), ("f2", 2)]


def test_doc_near_dedup_equals_greedy_model(spark, sf001):
    pages = brute.pages(sf001)
    expected = set(brute.greedy([((s, d), text) for s, d, _, text, _ in pages]))
    got = {(r.shard, r.doc_pos) for r in dedup.doc_near_dedup(spark, sf001).collect()}
    assert got == expected


def test_line_near_dedup_equals_greedy_model(spark, sf001):
    expected = set(brute.greedy([((f, n), s) for f, n, s in brute.body_lines(sf001)]))
    got = {(r.file_name, r.line_no) for r in dedup.line_near_dedup(spark, sf001).collect()}
    assert got == expected


def test_signatures_equal_python(spark, odd):
    expected = {rid: brute.signature(text) for _, _, _, text, rid in brute.pages(odd)}
    got = {r.record_id: list(r.sig) for r in dedup.minhash_signature(spark, odd).collect()}
    assert got == expected


def test_dedup_is_idempotent(spark, sf001):
    once = dedup.doc_near_dedup(spark, sf001)
    keyed = once.select("shard", "doc_pos", "text")
    again = dedup.near_dedup_pages(keyed.withColumn("url", F.lit("")))
    assert again.count() == once.count()


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_result_does_not_depend_on_partitioning(spark, sf001, partitions):
    lines = spark.read.parquet(f"{sf001}/stage_lines.parquet").repartition(partitions)
    from crawlsift.sources.stage_files import body_lines

    got = {(r.file_name, r.line_no) for r in dedup.near_dedup_lines(body_lines(lines)).collect()}
    expected = set(brute.greedy([((f, n), s) for f, n, s in brute.body_lines(sf001)]))
    assert got == expected


def test_clusters_equal_union_find_on_pages(spark, sf001):
    items = [((p[0], p[1]), p[3]) for p in brute.pages(sf001)]
    want = brute.components(items)
    got = {
        (r.shard, r.doc_pos): ((r.cluster_shard, r.cluster_doc_pos), r.cluster_size)
        for r in dedup.near_dup_clusters(spark, sf001).collect()
    }
    assert got == want


def test_long_chain_forms_one_cluster(spark):
    # Sixty rows, each sharing a band only with its neighbours.
    rows = [(i, [[i // 2 * 2], [(i + 1) // 2 * 2 + 1]]) for i in range(1, 61)]
    comps = band_components(_bands_df(spark, rows), ["ord"]).collect()
    assert {(r.cluster.ord, r.cluster_size) for r in comps} == {(1, 60)}


def test_page_texts_are_not_shuffled_to_drop_copies(spark, sf001):
    for job in (dedup.content_key, dedup.minhash_signature, dedup.lsh_candidates):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        copies = next(line for line in plan.splitlines() if "Aggregate [record_id" in line)
        assert "text#" not in copies and "payload#" not in copies, copies


def test_signatures_of_long_texts_take_little_memory():
    rng = np.random.default_rng(4)
    lengths = np.array([0, 3, 300_000, 0, 1, 2045, 5000, 0])
    hashes = rng.integers(0, 1 << 32, lengths.sum())
    tracemalloc.start()
    found = minhash.signatures_from_hashes(lengths, hashes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    a, b = minhash.permutation_params()
    for signature, own in zip(found, np.split(hashes, np.cumsum(lengths)[:-1])):
        want = [min((int(x) * own + int(y)) % minhash.PRIME, default=minhash.PRIME) for x, y in zip(a, b)]
        assert signature.tolist() == want
    assert peak < 20_000_000


def test_long_chains_and_rounds_keep_the_same_rows(spark, monkeypatch):
    # Each row meets the one before, so every other row stays; rows without bands never do.
    rows = [(i, [[i], [i + 1]] if i % 2 else [[i + 1], [i]]) for i in range(60)]
    rows = [(i, [[min(b[0][0], b[1][0])], [0, i]]) if i % 3 == 0 else (i, b) for i, b in rows] + [(99, None)]
    taken, expected = set(), []
    for i, bands in rows[:-1]:
        own = {(band, *values) for band, values in enumerate(bands)}
        if not own & taken:
            expected.append(i)
            taken |= own
    for few in (near_dedup.FEW_ROWS, 0):
        monkeypatch.setattr(near_dedup, "FEW_ROWS", few)
        assert sorted(r.ord for r in first_wins_dedup(_bands_df(spark, rows), ["ord"]).collect()) == expected


def test_a_long_chain_takes_no_more_jobs_than_a_short_one(spark):
    def jobs(length):
        group = f"chain of {length}"
        spark.sparkContext.setJobGroup(group, group)
        # One band holds pairs (0, 1), (2, 3), ... and the other (1, 2), (3, 4), ...
        rows = [(i, [[i // 2], [(i + 1) // 2]]) for i in range(length)]
        kept = sorted(r.ord for r in first_wins_dedup(_bands_df(spark, rows), ["ord"]).collect())
        assert kept == list(range(0, length, 2))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        assert jobs(40) <= jobs(4) + 2
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_few_rows_are_judged_in_one_job_against_earlier_ones(spark):
    # Every third value of the second band comes again later, so rows meet kept, dropped and no earlier rows.
    rows = [(i, [[i // 2], [i * 7 % 30]]) for i in range(60)]
    expected = brute_greedy_bands(rows)
    before = near_dedup.band_index(_bands_df(spark, [r for r in rows[:30] if r[0] in expected]))
    later = _bands_df(spark, rows[30:]).withColumn("bands", near_dedup.band_hashes(F.col("bands")))
    group = "few rows"
    spark.sparkContext.setJobGroup(group, group)
    try:
        kept = first_wins_dedup(later, ["ord"], taken=before, few=True)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r.ord for r in kept.collect()) == [i for i in expected if i >= 30]
    assert sorted(r.ord for r in first_wins_dedup(later, ["ord"], taken=before).collect()) == [i for i in expected if i >= 30]
