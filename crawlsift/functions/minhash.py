"""MinHash signatures over word sets and LSH band keys.

Hash family: ``h(x)`` is the first 8 hex digits of ``md5(x)`` read as an integer, ``p = 2^31 - 1``,
``a_i = h("a" + str(i)) mod (p - 1) + 1``, ``b_i = h("b" + str(i)) mod p``, and
``sig_i = min over distinct words w of (a_i * h(w) + b_i) mod p``. Every intermediate fits a signed
64-bit integer, so the JVM, NumPy and SQL engines agree exactly.

Word hashes are computed on the JVM (one MD5 per distinct word); the per-permutation minima run in
NumPy inside an Arrow-batched function, one matrix product per batch instead of 128 passes of
interpreted lambdas per row.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.functions.text import distinct_words

PRIME = 2147483647
NUM_PERM = 128
# Banding for a 0.8 similarity threshold with 128 permutations: 9 bands of 13 rows
# (chosen to balance false positives and false negatives around the threshold).
BANDS = 9
ROWS_PER_BAND = 13
# Hash values per NumPy block; bounds the temporary matrices to NUM_PERM * this many int64 values each
# (2 MB), whatever the number and length of the texts.
_BLOCK_VALUES = 1 << 11


def h32(x: str) -> int:
    """First 8 hex digits of the MD5 of ``x`` as an integer."""
    return int(hashlib.md5(x.encode("utf-8")).hexdigest()[:8], 16)


def permutation_params(num_perm: int = NUM_PERM) -> tuple[np.ndarray, np.ndarray]:
    a = np.array([h32(f"a{i}") % (PRIME - 1) + 1 for i in range(num_perm)], dtype=np.int64)
    b = np.array([h32(f"b{i}") % PRIME for i in range(num_perm)], dtype=np.int64)
    return a, b


_A, _B = permutation_params()


def word_hash(word: Column) -> Column:
    """``h(word)`` on the JVM."""
    return F.conv(F.substring(F.md5(word), 1, 8), 16, 10).cast("bigint")


def word_hashes(text) -> Column:
    """Hashes of the distinct words of a text."""
    return F.transform(distinct_words(text), word_hash)


def signatures_from_hashes(lengths: np.ndarray, flat: np.ndarray, a: np.ndarray = _A, b: np.ndarray = _B) -> np.ndarray:
    """Signatures for rows whose hash lists are concatenated in ``flat`` with the given lengths.

    Rows with no hash get ``PRIME`` in every position.
    """
    n = len(lengths)
    out = np.full((n, len(a)), PRIME, dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1])) if n else np.zeros(0, dtype=np.int64)
    filled = np.flatnonzero(lengths)
    # Texts without hashes take no room, so the texts of a block are those whose first hash lies in it or,
    # for the first, before it.
    for lo in range(0, int(lengths.sum()), _BLOCK_VALUES):
        hi = min(lo + _BLOCK_VALUES, int(lengths.sum()))
        first = np.searchsorted(starts[filled], lo, side="right") - 1
        rows = filled[first : np.searchsorted(starts[filled], hi, side="left")]
        values = _remainders(a[:, None] * flat[None, lo:hi] + b[:, None])
        minima = np.minimum.reduceat(values, np.maximum(starts[rows] - lo, 0), axis=1).T
        out[rows] = np.minimum(out[rows], minima)
    return out


def _remainders(values: np.ndarray) -> np.ndarray:
    """``values % PRIME`` in place, for values from 0 to below 2^63. As 2^31 leaves 1, the upper bits can be
    added to the lower ones, which is much faster than dividing."""
    for _ in range(2):
        upper = values >> 31
        values &= PRIME
        values += upper
    values[values >= PRIME] -= PRIME
    return values


@lru_cache
def signature_function(num_perm: int):
    """Arrow-batched MinHash: ``array<bigint>`` of word hashes -> signature of ``num_perm`` values."""
    a, b = permutation_params(num_perm)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def sign(hashes: pa.Array) -> pa.Array:
        if isinstance(hashes, pa.ChunkedArray):
            hashes = hashes.combine_chunks()
        lengths = hashes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sig = signatures_from_hashes(lengths, flat, a, b)
        n = len(lengths)
        offsets = pa.array(np.arange(0, (n + 1) * num_perm, num_perm, dtype=np.int32))
        mask = pa.array(hashes.is_null().to_numpy(zero_copy_only=False) | (lengths == 0))
        return pa.ListArray.from_arrays(offsets, pa.array(sig.reshape(-1)), mask=mask)

    return sign


def minhash_from_hashes(hashes, num_perm: int = NUM_PERM) -> Column:
    """The MinHash signature of an array of word hashes."""
    return signature_function(num_perm)(hashes)


def minhash(text, num_perm: int = NUM_PERM) -> Column:
    """The MinHash signature of a text's set of distinct words (null if it has none)."""
    return minhash_from_hashes(word_hashes(text), num_perm)


def band_keys(sig, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> Column:
    """The signature cut into ``bands`` runs of ``rows`` values, as ``array<array<int>>``.

    Values are below 2^31 - 1, so each fits an int; the exact values are the bucket key, so two
    rows collide only if they agree on the whole band.
    """
    col = F.col(sig) if isinstance(sig, str) else sig
    return F.array(*[F.slice(col, j * rows + 1, rows).cast("array<int>") for j in range(bands)])


def signature_bits(sig, words: int) -> Column:
    """The last bit of each of the first ``64 * words`` values of a signature, as ``array<bigint>``.

    Two sets differ in a share of ``(1 - similarity) / 2`` of these bits on average, so a few bytes tell most
    pairs of different sets apart.
    """
    col = F.col(sig) if isinstance(sig, str) else sig

    def packed(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda bits, v: F.shiftleft(bits, 1).bitwiseOR(v.bitwiseAND(F.lit(1))))

    return F.array(*[packed(F.slice(col, 64 * w + 1, 64)) for w in range(words)])


def differing_bits(left, right, words: int) -> Column:
    """In how many bits two arrays of ``words`` 64-bit integers differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(left)[w].bitwiseXOR(F.col(right)[w])) for w in range(words)])


def bucket_text(band_values: Column) -> Column:
    """A band's values in decimal joined by commas."""
    return F.array_join(band_values.cast("array<string>"), ",")
