"""Ready-made linear text models, given as a table of weights for labels and terms.

A text's score for a label is the sum of the label's weights for the distinct words of the text (runs of
ASCII letters, lower-cased) plus its weight for the empty term; a label's probability is its share of
the exponentials of all scores. The two classes here can stand in for the models that the library trains.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.operators.labelled_models import LabelledModel, LanguageVerdicts, ToxicityScores

WORD = re.compile("[a-z]+")
# Lower-casing must touch ASCII letters only: other letters are no part of a word.
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class TermModel(LabelledModel):
    """One model of a weight table (``model, label, term, weight``); its labels are in ascending order."""

    def __init__(self, weights: dict[tuple[str, str], float]):
        self.labels = sorted({label for label, _ in weights})
        self.terms: dict[str, list[float]] = {}
        for (label, term), weight in weights.items():
            self.terms.setdefault(term, [0.0] * len(self.labels))[self.labels.index(label)] = weight

    @classmethod
    def from_table(cls, weights: DataFrame, model: str) -> "TermModel":
        rows = weights.where(F.col("model") == model).select("label", "term", "weight").collect()
        if not rows:
            raise ValueError(f"there are no weights for a model named {model!r}")
        return cls({(r.label, r.term): r.weight for r in rows})

    def of(self, text: str) -> list[float]:
        """The probability of each label."""
        known = [self.terms[w] for w in {"", *WORD.findall(text.translate(LOWER))} if w in self.terms]
        scores = [math.fsum(column) for column in zip(*known)] if known else [0.0] * len(self.labels)
        top = max(scores)
        shares = [math.exp(s - top) for s in scores]
        return [s / sum(shares) for s in shares]

    def probabilities(self, text) -> Column:
        """``array<double>`` in the order of ``labels``; null for a null text."""

        @F.arrow_udf(T.ArrayType(T.DoubleType()))
        def score(texts: pa.Array) -> pa.Array:
            return pa.array([None if t is None else self.of(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

        return score(text)


class TermLanguageModel(LanguageVerdicts, TermModel):
    """A language identifier given by term weights."""


class TermToxicityModel(ToxicityScores, TermModel):
    """A toxicity scorer given by term weights."""
