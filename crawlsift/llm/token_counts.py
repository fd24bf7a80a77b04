"""Token counts of whole texts and of their prefixes.

The count of every prefix of a text is known from one pass (see ``bpe.PrefixCounter``), so questions
such as "how much of this text fits into the context" need no further encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.bpe import PrefixCounter, longest_within, total_count

LIMIT = 1024


def count_column(definition: Broadcast, text: Column, limit: int) -> Column:
    """(tokens, fitting): the tokens of each text, and the characters of its longest prefix of at most
    ``limit`` tokens."""

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(definition.value)
        for batch in texts:
            tokens, fitting = [], []
            for t in batch.to_pylist():
                prefixes = counter.text_prefixes(t or "")
                tokens.append(total_count(prefixes))
                fitting.append(len(t or "") if tokens[-1] <= limit else longest_within(prefixes, limit))
            yield pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64())], ["tokens", "fitting"])

    return F.arrow_udf(batches, "tokens long, fitting long")(text)


def prefix_column(definition: Broadcast, text: Column) -> Column:
    """The token count of every non-empty prefix of each text, one for each character."""

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(definition.value)
        for batch in texts:
            rows = []
            for t in batch.to_pylist():
                parts = counter.text_prefixes(t or "")
                before = accumulate((p[-1] for p in parts), initial=0)
                rows.append([done + n for done, part in zip(before, parts) for n in part])
            yield pa.array(rows, pa.list_(pa.int32()))

    return F.arrow_udf(batches, "array<int>")(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``fitting_chars``, the length of the longest prefix of at most
    ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE definition (JSON), read once by the caller's process.
    Null counts as empty. The strings of special tokens are special tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    counted = docs.select("*", count_column(definition, F.col(text), limit).alias("__counted"))
    return counted.withColumn("n_tokens", F.col("__counted.tokens")).withColumn("fitting_chars", F.col("__counted.fitting")).drop("__counted")
