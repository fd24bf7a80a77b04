"""Spelling variants: words of a corpus that differ by one character, grouped under the common form.

Comparing all words with each other is out of the question, and so is looking up every possible edit of
every word by a shuffle. Instead each word's edits are probed against Bloom filters of the vocabulary, one
for each word length, and only those that a filter lets pass are shuffled and joined with the words
themselves, which removes the false ones. Deletions find the pairs of unequal length and replacements those
of equal length, so insertions need no probes of their own.

The filters are broadcast. Together they never take more than ``MOST_BITS``: a vocabulary too large for the
usual ``BITS`` a word gets fuller filters and so more rows to join, with the same result. Words are hashed
by a polynomial over their code points, which gives the hash of an edit without building the edited word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.tables import land

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# How much more frequent than a variant its form is.
FORM_RATIO = 5

BITS = 16
MOST_BITS = 1 << 30
# A filter consists of blocks of six 64-bit masks; a vocabulary word sets one bit in each mask of its block.
PROBES = 6
# Words of up to so many characters have a filter for each length, longer ones for each doubling.
OWN_FILTER = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
# Edits that one step hashes.
EDITS = 1 << 19


def filter_of(length: int) -> int:
    return length if length <= OWN_FILTER else OWN_FILTER + length.bit_length()


def powers(n: int) -> np.ndarray:
    """``BASE`` to the power of 0 to n - 1, modulo 2^64."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, BASE)]), dtype="uint64")


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(31))


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word and the bits that it sets there, as a row of 64-bit masks."""
    hashes = mixed(hashes)
    block = (hashes >> np.uint64(38)) % np.uint64(blocks) if blocks <= 1 << 26 else hashes % np.uint64(blocks)
    bits = mixed(hashes + BASE)[..., None] >> (np.arange(PROBES, dtype="uint64") * np.uint64(6)) & np.uint64(63)
    return block.astype("int64"), np.uint64(1) << bits


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def by_length(words: pd.Series) -> Iterator[tuple[int, pd.Series]]:
    yield from ((int(length), part) for length, part in words.groupby(words.str.len(), sort=False))


def build_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """Filters of the column ``word``, each a table of blocks."""
    kind = F.when(F.length("word") <= OWN_FILTER, F.length("word")).otherwise(OWN_FILTER + F.length(F.bin(F.length("word"))))
    counts = {r.kind: r.n for r in words.groupBy(kind.alias("kind")).agg(F.count("*").alias("n")).collect()}
    share = min(float(BITS), MOST_BITS / max(1, sum(counts.values())))
    blocks = {kind: 1 + int(n * share) // (64 * PROBES) for kind, n in counts.items()}

    def set_bits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in by_length(frame["word"]):
                codes, kind = code_points(part.to_list()).astype("uint64"), filter_of(length)
                block, bits = places((codes * powers(length)[::-1]).sum(axis=1, dtype="uint64"), blocks[kind])
                yield pd.DataFrame({"kind": kind, "block": block} | {f"b{i}": bits[:, i].view("int64") for i in range(PROBES)})

    masks = [f"b{i}" for i in range(PROBES)]
    rows = words.mapInPandas(set_bits, "kind int, block long, " + ", ".join(f"{m} long" for m in masks))
    rows = rows.groupBy("kind", "block").agg(*(F.bit_or(m).alias(m) for m in masks)).toPandas()
    filters = {kind: np.zeros((n, PROBES), "uint64") for kind, n in blocks.items()}
    for kind, part in rows.groupby("kind"):
        filters[kind][part["block"].to_numpy()] = part[masks].to_numpy("int64").view("uint64")
    return filters


def passing(filters: dict[int, np.ndarray], length: int, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where the hashes of words of this length may belong to a word of the vocabulary."""
    table = filters.get(filter_of(length))
    if table is None:
        return tuple(np.zeros(0, int) for _ in hashes.shape)
    block, bits = places(hashes, len(table))
    return np.nonzero(((table[block] & bits) == bits).all(axis=-1))


def likely_neighbours(codes: np.ndarray, letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words of one length, as code points: row numbers and the code points of edits that pass the
    filters. Of two words that differ by a replacement, only the one with the smaller letter asks."""
    length = codes.shape[1]
    power = powers(length)
    weighted = codes.astype("uint64") * power[::-1]
    whole = weighted.sum(axis=1, dtype="uint64")
    upto = np.cumsum(weighted, axis=1, dtype="uint64")
    step = max(1, EDITS // (len(codes) * len(letters)))
    for first in range(0, length, step):
        at = np.arange(first, min(length, first + step))
        more = (letters - codes[:, at, None].astype("uint64")) * power[length - 1 - at][None, :, None]
        row, place, letter = passing(filters, length, whole[:, None, None] + more)
        new = letters[letter].astype("<u4")
        later = new > codes[row, at[place]]
        edited = codes[row[later]]
        edited[np.arange(len(edited)), at[place[later]]] = new[later]
        yield row[later], edited
    # Deletions: what stands before the gap moves one place to the right. In a run of one letter, one is enough.
    shorter = (upto - weighted) * _inverse(BASE) + (whole[:, None] - upto)
    row, place = passing(filters, length - 1, shorter)
    once = (place == 0) | (codes[row, place] != codes[row, place - 1])
    row, place = row[once], place[once]
    kept = np.arange(length - 1)[None, :]
    yield row, codes[row[:, None], kept + (kept >= place[:, None])]


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words(word, n)`` that differ by one inserted, deleted or replaced character, both
    ways: ``word``, ``near`` and ``near_n``. Words must be distinct."""
    spark = words.sparkSession
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    shared = spark.sparkContext.broadcast((np.array(sorted(ord(r.letter) for r in letters if r.letter), "uint64"), build_filters(words)))

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, filters = shared.value
        for frame in frames:
            for length, part in by_length(frame["word"]):
                for start in range(0, len(part), 1000):
                    own = frame.loc[part.index[start : start + 1000]]
                    for row, edited in likely_neighbours(code_points(own["word"].to_list()), letters, filters):
                        text, width = edited.astype("<u4").tobytes().decode("utf-32-le"), edited.shape[1]
                        near = pd.Series([text[i * width : (i + 1) * width] for i in range(len(row))], dtype=object)
                        yield pd.DataFrame({"word": own["word"].to_numpy(object)[row], "n": own["n"].to_numpy()[row], "near": near})

    likely = words.select("word", "n").mapInPandas(probe, "word string, n long, near string")
    pairs = land(likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near-words")
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters, A to Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(F.filter(runs, lambda w: F.length(w) >= least_length)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for ``forms(word, form)``: the last form that a word leads to. Each round
    doubles how far every word has followed its forms."""
    roots = land(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        stepped = land(roots.join(further, "root", "left"), "roots")
        if stepped.where("beyond IS NOT NULL").isEmpty():
            return roots
        roots = stepped.select("word", F.coalesce("beyond", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text", ratio: int = FORM_RATIO) -> DataFrame:
    """One row per frequent word: ``word``, its ``form`` (the most frequent word that differs by one
    character, the first in code-point order of several, if it is ``ratio`` times as frequent, or else
    null), ``root`` (the last form reached from form to form, or the word itself), ``n`` (occurrences),
    ``n_near`` (words that differ by one character) and ``form_n``.

    Null and empty texts have no words; repeated rows count each. An empty table gives an empty result.
    """
    words = land(count_words(docs, text), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("below"), "near")).alias("best")
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form = F.when(-F.col("best.below") >= F.col("n") * ratio, F.col("best.near"))
    found = words.join(near, "word", "left").withColumn("form", form)
    found = land(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", F.when(form.isNotNull(), -F.col("best.below")).alias("form_n")), "forms")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
