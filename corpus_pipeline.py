"""From raw documents to token ids: a corpus pipeline of five stages.

Each stage takes what the one before it kept, written as Parquet and read again, so a failed run
loses at most one stage. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlsift.llm import exact_dedup, mixing, quality, queries, simhash, unigram
from crawlsift.llm.tables import land


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, queries.SIMHASH_WORDS, queries.SIMHASH_BITS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources; a document taken twice comes twice."""
    return mixing.take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as unigram token ids, checked by decoding."""
    encoded = unigram.encode(docs, spark.read.parquet(f"{sf_dir}/vocab_pieces.parquet"))
    return encoded.select("doc_id", "source", "lang", "token_ids", "lossless")


STAGES = [
    ("quality", good_quality),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
