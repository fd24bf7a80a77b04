"""Nearest neighbours against a comparison with all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlsift.llm import neighbours, queries

SCHEMA = "vec_id long, embedding array<float>, rank int"


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)


def brute_nearest(rows, nearest):
    """The nearest rows of every row whose id is divisible by 20, as id -> [(vec_id, score)]."""
    rows = [(i, np.array(v, "float32").astype(float)) for i, v, *_ in rows if i is not None and usable(v)]
    width = max((len(v) for _, v in rows), default=0)
    ids, vectors = np.array([i for i, _ in rows]), neighbours.matrix([v for _, v in rows], width)
    out = {}
    for i, v in rows:
        if i % 20 == 0:
            scores = (vectors * np.pad(v, (0, width - len(v)))).sum(axis=1)
            order = [j for j in np.lexsort([ids, -scores]) if ids[j] != i][:nearest]
            out[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def searched(table, nearest=20):
    out = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, nearest=nearest).orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.standard_normal(8).tolist() for _ in range(60)]
    vectors += [vectors[3]] * 50 + [[5 * x for x in vectors[4]]] * 3 + [None, [], [0.0] * 8, [None, 1.0], [math.nan] * 8, [math.inf] * 8, [1.0, 2.0]]
    rows = [(i, v, 7) for i, v in enumerate(vectors)] + [(None, vectors[0], 7)]
    got, want = searched(spark.createDataFrame(rows, SCHEMA).repartition(3)), brute_nearest(rows, 20)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in want.items()}
    assert all(a[1] == pytest.approx(b[1], abs=1e-12) for q in got for a, b in zip(got[q], want[q]))
    few = searched(spark.createDataFrame(rows[:4] + rows[20:21], SCHEMA))
    assert sorted(few) == [0, 20] and all(len(found) == 4 for found in few.values())
    assert searched(spark.createDataFrame([], SCHEMA)) == {}


@pytest.mark.parametrize("shape", ["even", "groups", "lengths"])
def test_recall(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "LEAF", 64)
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    monkeypatch.setattr(neighbours, "SAMPLE", 1500)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((4000, 32))
    if shape == "groups":
        vectors += 4 * rng.standard_normal((40, 32))[rng.integers(0, 40, 4000)]
    if shape == "lengths":
        vectors *= rng.uniform(0.5, 2, (4000, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got, want = searched(spark.createDataFrame(rows, SCHEMA), 10), brute_nearest(rows, 10)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]
    assert set(got) == set(want) and sum(hits) >= 0.93 * 10 * len(want)


def test_neighbours_of_the_tables(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got, want = {}, brute_nearest(rows, 20)
    for r in queries.nearest_vectors(spark, sf001).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i, _ in found] for q, found in want.items()}
