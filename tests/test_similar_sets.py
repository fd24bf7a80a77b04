"""The most similar earlier set and page against a comparison of all pairs."""

import random

import brute
import pytest
from crawlsift.plans import dedup


def best_earlier(sets):
    """{place: (place of the first most similar earlier set, similarity)} from 0.8 on."""
    out = {}
    for i, a in enumerate(sets):
        scored = [(len(a & b) / len(a | b), -j) for j, b in enumerate(sets[:i]) if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))]
        if scored and max(scored)[0] >= 0.8:
            out[i] = (-max(scored)[1], max(scored)[0])
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_pages_equal_a_comparison_of_all_pairs(spark, tables, request):
    folder = request.getfixturevalue(tables)
    pages = sorted((shard, pos, frozenset(text.split())) for shard, pos, _, text, _ in brute.pages(folder))
    want = {pages[i][:2]: (*pages[j][:2], score) for i, (j, score) in best_earlier([p[2] for p in pages]).items()}
    found = dedup.nearest_earlier_duplicate(spark, folder)
    assert found.columns == ["shard", "doc_pos", "match_shard", "match_doc_pos", "jaccard"]
    rows = found.collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want) > 0
