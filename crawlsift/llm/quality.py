"""Document quality learnt from preferences (Bradley-Terry).

A document with quality label 1 is preferred to one with label 0. The model gives each text a value,
a weighted sum of its features, so that the difference of two values is the log odds that the first
is preferred; it is fitted by logistic loss on feature differences. The value that cuts off as large
a share of the labelled texts as has label 0 becomes score ``THRESHOLD``; a text is good from there on.

Features describe how a text is written: shares of kinds of characters, repeated words and lines, and
lengths. They use nothing but the text.

All labelled texts take part in the fit. Each is compared with texts of the other kind, and the tasks add up
what the comparisons say, so that only sums reach the driver, however many labels there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.operators.ordered import dense_positions
from crawlsift.session import store

THRESHOLD = 0.7
# Few labelled texts are compared with several others each, until there are so many comparisons.
PAIRS = 40_000
RIDGE = 1e-3
ROUNDS = 25
SEED = 3
N_FEATURES = 15


def describe(text: bytes) -> list[float]:
    """Features of one text, most of them shares between 0 and 1."""
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    upper, lower, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    stops = kinds[44] + kinds[46]
    symbols = kinds[33:127].sum() - upper - lower - digits - stops
    words, lines = text.split(), text.split(b"\n")
    count = max(1, len(words))
    return [
        upper / size,
        (upper + lower) / size,
        digits / size,
        symbols / size,
        kinds[ord("|")] / size,
        kinds[ord("!")] / size,
        stops / size,
        kinds[128:].sum() / size,
        10 * kinds[10] / size,
        sum(a == b for a, b in zip(words, words[1:])) / count,
        sum(a == b for a, b in zip(words, words[2:])) / count,
        len(set(words)) / count**0.8,
        len(set(lines)) / len(lines),
        np.log1p(count) / 10,
        size / count / 20,
    ]


def _described(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; null counts as empty."""
    rows = [describe(text.as_py() or b"") for text in texts.cast(pa.binary())]
    return np.array(rows, "float64").reshape(len(rows), -1)


def features(text: Column) -> Column:
    """The features of each text."""
    return F.arrow_udf(lambda texts: pa.array(list(_described(texts)), pa.list_(pa.float64())), "array<double>")(text)


def _curves(rows: np.ndarray) -> np.ndarray:
    """Each feature as it is, magnified near 0, and as its root."""
    return np.hstack([rows, np.minimum(1, 20 * rows), np.sqrt(rows)])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardized features, and the value that gets score ``THRESHOLD``."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def values(self, rows: np.ndarray) -> np.ndarray:
        return (_curves(rows) - self.mean) / self.spread @ self.weights

    def score(self, described: Column) -> Column:
        """Scores between 0 and 1 of texts described by ``features``."""

        def batch(rows: pa.Array) -> pa.Array:
            above = self.values(_matrix(rows)) - self.cut
            return pa.array(1 / (1 + (1 / THRESHOLD - 1) * np.exp(-np.clip(above, -500, 500))))

        return F.arrow_udf(batch, "double")(described)


def _matrix(vectors: pa.Array, width: int = N_FEATURES) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of a column of vectors. Each task sends one row of sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(part(_matrix(batch.column(0), width)) for batch in batches if batch.num_rows)
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array([sums])], ["sums"])

    return np.sum([row.sums for row in vectors.mapInArrow(add, "sums array<double>").collect()], axis=0)


def _comparisons(numbered: DataFrame, n_bad: int, n_good: int) -> DataFrame:
    """The features of a good text followed by those of a bad one, for pairs in which every text occurs."""
    bad = numbered.where(~F.col("good")).select("at", "features")
    good = numbered.where("good").select((F.col("at") - n_bad).alias("at"), "features")
    many, few, n_few = (good, bad, n_bad) if n_good >= n_bad else (bad, good, n_good)
    others = F.explode(F.sequence(F.lit(0), F.lit((PAIRS - 1) // max(n_bad, n_good))))
    many = many.select(F.col("features").alias("these"), "at", others.alias("next"))
    pairs = many.select("these", ((F.col("at") + F.col("next")) % n_few).alias("at")).join(few, "at")
    return pairs.select(F.concat(*(("these", "features") if n_good >= n_bad else ("features", "these"))).alias("both"))


def fit_preferences(known: DataFrame) -> QualityModel:
    """Fit the model to all texts of ``known(of, good, features)``. Without texts of both kinds nothing is
    preferred, and every text counts as good."""
    width = 3 * N_FEATURES
    n_good, n_bad = known.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not n_good or not n_bad:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    # Bad texts come first, each kind in an order that has nothing to do with the texts.
    mixed = known.select("good", F.xxhash64(F.lit(SEED), "of").alias("place"), "of", "features")
    numbered = store(dense_positions(mixed, ["good", "place", "of", "features"], "at"))
    vectors, n = numbered.select("features"), n_good + n_bad
    mean = _total(vectors, N_FEATURES, lambda rows: _curves(rows).sum(0)) / n
    spread = np.sqrt(_total(vectors, N_FEATURES, lambda rows: ((_curves(rows) - mean) ** 2).sum(0)) / n) + 1e-9

    pairs, weights = store(_comparisons(numbered, n_bad, n_good)), np.zeros(width)
    for _ in range(ROUNDS):  # Newton's method on the mean logistic loss

        def part(both: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            gap = (_curves(both[:, :N_FEATURES]) - _curves(both[:, N_FEATURES:])) / spread
            wrong = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
            bend = (gap * (wrong * (1 - wrong))[:, None]).T @ gap
            return np.concatenate([[len(gap)], gap.T @ wrong, bend.ravel()])

        count, *sums = _total(pairs, 2 * N_FEATURES, part)
        slope, bend = np.array(sums[:width]) / count, np.reshape(sums[width:], (width, width)) / count
        step = np.linalg.solve(bend + RIDGE * np.eye(width), slope - RIDGE * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    model = QualityModel(mean, spread, weights, 0.0)
    value = F.arrow_udf(lambda rows: pa.array(model.values(_matrix(rows))), "double")
    ranked = dense_positions(vectors.select(value("features").alias("value")), ["value"], "at")
    # As many texts as have label 0 lie below the cut.
    cut = ranked.where(F.col("at").isin(n_bad - 1, n_bad)).agg(F.avg("value")).first()[0]
    return QualityModel(mean, spread, weights, cut)


def held_out(id_col: Column) -> Column:
    """Whether a row's label is kept for testing: a fixed quarter by the id's CRC-32."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(described: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "quality") -> QualityModel:
    """Fit to all texts of ``described(of, features)`` that have a label and aren't held out.

    Rows with a null id or label are left out.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col(id_col))).select(F.col(id_col).alias("of"), (F.col(label) == 1).alias("good"))
    return fit_preferences(store(described.join(known, "of")))


def _describe_all(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    # Labels are joined to these short rows, so texts aren't shuffled for it.
    return store(docs.select(F.col(id_col).alias("of"), features(F.col(text)).alias("features")))


def rate_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` and ``predicted`` (1 for a good text)."""
    described = _describe_all(docs, id_col, text)
    score = learn_quality(described, labels, id_col).score(F.col("features"))
    scored = described.select(F.col("of").alias(id_col), held_out(F.col("of")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the texts that score below ``THRESHOLD``, all columns unchanged."""
    model = learn_quality(_describe_all(docs, id_col, text), labels, id_col)
    return docs.where(model.score(features(F.col(text))) >= THRESHOLD)
