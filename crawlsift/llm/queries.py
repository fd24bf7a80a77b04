"""The training-data jobs applied to the tables of a folder.

Each function takes a session and the folder and returns one row per document, vector or page.
Tokenizer definitions are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm import embeddings, exact_dedup, mixing, neighbours, quality, secret_scan, simhash, token_counts, token_files, unigram
from crawlsift.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls
from crawlsift.session import new_work_dir

SIMHASH_WORDS = 4
SIMHASH_BITS = 4
SAME_DIRECTION = 0.98
END_ID = 2
RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def byte_bpe() -> str:
    """The byte-level BPE definition used for token counts and token files."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with the same text."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label that point the same way."""
    found = embeddings.near_vectors(_table(spark, folder, "embeddings"), SAME_DIRECTION)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents and their groups of near copies."""
    found = simhash.near_copies(_table(spark, folder, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def unigram_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token ids of every document, and whether decoding gives its text back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = unigram.encode(docs, _table(spark, folder, "vocab_pieces"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "lossless", "token_ids")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of documents, and how much of each fits into the limit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, byte_bpe())
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > token_counts.LIMIT).alias("over_limit"), "fitting_chars")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of documents, learnt from the labelled ones that aren't held out."""
    return quality.rate_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in documents: counts and a digest of the clear ones, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("clear", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.spans_text(F.col("clear")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.concat("clear", "linked")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and describe what the files hold."""
    path = f"{new_work_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(_table(spark, folder, "documents"), path, byte_bpe(), END_ID)
    return token_files.read_token_files(spark, path, with_ids=False)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and the verdict for every page's URL."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
