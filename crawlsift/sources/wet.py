"""Crawl archive records: delivery dedup, UTF-8 decoding and the valid-page view.

Records arrive as rows of ``wet_records`` (one per archive record, payload as bytes). The landing
system may deliver a record more than once; copies share ``record_id`` and are identical.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.functions.text import strip_ws
from crawlsift.functions.urls import url_host


@F.arrow_udf(T.StringType())
def _decode_repaired(payloads: pa.Array) -> pa.Array:
    return pa.array((p if p is None else p.decode("utf-8", "ignore") for p in payloads.to_pylist()), pa.string())


def decode_utf8(payload) -> Column:
    """Decode UTF-8 bytes, dropping every byte that is not part of a well-formed sequence.

    Valid payloads are cast directly; only invalid ones go through Python.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.when(F.is_valid_utf8(p), p.cast("string")).otherwise(_decode_repaired(F.when(~F.is_valid_utf8(p), p)))


def distinct_records(wet: DataFrame) -> DataFrame:
    """One row per ``record_id`` (redelivered copies are identical, so any copy serves)."""
    return wet.dropDuplicates(["record_id"])


def decoded_records(wet: DataFrame) -> DataFrame:
    """Every distinct record with its payload decoded and the number of bytes dropped."""
    text = decode_utf8("payload")
    return distinct_records(wet).select(
        "record_id",
        "shard",
        "doc_pos",
        "record_type",
        F.col("target_uri").alias("url"),
        "warc_date",
        text.alias("text"),
        (F.octet_length("payload") - F.octet_length(text)).cast("bigint").alias("dropped_bytes"),
    )


def is_conversion_with_url() -> Column:
    return (
        (F.col("record_type") == "conversion")
        & F.col("target_uri").isNotNull()
        & (F.col("target_uri") != "")
    )


def page_copies(wet: DataFrame) -> DataFrame:
    """Pages: conversion records with a URL and non-blank text, redelivered copies included.

    ``text`` is the decoded payload stripped of surrounding whitespace. Jobs that test pages do so
    here and drop copies afterwards, from the few columns that they return.
    """
    return (
        wet.where(is_conversion_with_url())
        .select("record_id", "shard", "doc_pos", F.col("target_uri").alias("url"), strip_ws(decode_utf8("payload")).alias("text"))
        .where(F.col("text") != "")
    )


def valid_pages(wet: DataFrame) -> DataFrame:
    """Pages with their text, one row per record."""
    return page_copies(wet).dropDuplicates(["record_id"])


def hosted_conversions(wet: DataFrame) -> DataFrame:
    """Distinct conversion records whose URL has a ``://`` (and hence a host), without payloads."""
    return (
        wet.where((F.col("record_type") == "conversion") & F.col("target_uri").contains("://"))
        .select("record_id", "shard", "doc_pos", "warc_date", "target_uri")
        .dropDuplicates(["record_id"])
        .withColumn("host", url_host("target_uri"))
    )


QUARANTINE_REASONS = ("no_url", "blank_text", "bad_bytes", "length_mismatch")


def quarantine_reasons(wet: DataFrame) -> DataFrame:
    """Conversion records that cannot become pages, one row per record and reason."""
    text = strip_ws(decode_utf8("payload"))
    reasons = F.array(
        F.when(F.col("target_uri").isNull() | (F.col("target_uri") == ""), F.lit("no_url")),
        F.when(text == "", F.lit("blank_text")),
        F.when(~F.is_valid_utf8("payload"), F.lit("bad_bytes")),
        F.when(F.col("content_length") != F.octet_length("payload"), F.lit("length_mismatch")),
    )
    return (
        wet.where(F.col("record_type") == "conversion")
        .select("record_id", "shard", "doc_pos", F.explode(F.array_compact(reasons)).alias("reason"))
        .dropDuplicates(["record_id", "reason"])
    )
