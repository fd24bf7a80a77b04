"""Archive deliveries, ready-made models and the corpus build from archive files, against single-process models."""

import gzip
import io
import json
import math
import re
import string
import zlib

import brute
import pytest
from pyspark.sql import functions as F
from crawlsift.plans import archives
from crawlsift.sources.deliveries import checked_deliveries, delivery_status, expected_archives


def record(payload: bytes, length: int | None = None, header: str = "Content-Length") -> bytes:
    size = len(payload) if length is None else length
    return gzip.compress(f"WARC/1.0\r\nWARC-Type: conversion\r\n{header}: {size}\r\n\r\n".encode() + payload + b"\r\n\r\n")


def test_state_of_deliveries(spark):
    # Made-up archives, some of them damaged on purpose.
    good = record(b"one") + record(b"WARC/1.0\r\n", header="content-LENGTH")
    flipped = bytearray(good)
    flipped[-6] ^= 1
    contents = {
        "a-00000": [good, good + record(b"three")],
        "a-00001": [good, good[:-3]],
        "a-00002": [bytes(flipped)],
        "a-00003": [None, b""],
        "a-00004": [record(b"too long", 10)],
        "a-00005": [record(b"too short", 5)],
        "b-00000": [b"no gzip"],
    }
    deliveries = [(i, uri, i, c) for i, (uri, c) in enumerate((u, c) for u, cs in contents.items() for c in cs)]
    files = spark.createDataFrame(deliveries, "delivery_id bigint, uri string, received_at int, content binary")
    segments = spark.createDataFrame([("a-{index}", 7), ("a-{index}", 2), ("c-{index}", 0)], "url_template string, n_archives bigint")
    found = delivery_status(expected_archives(segments), checked_deliveries(files)).collect()
    assert {r.uri: (r.status, r.deliveries, r.n_records) for r in found} == {
        "a-00000": ("ok", 2, 3), "a-00001": ("ok", 2, 2), "a-00002": ("damaged", 1, None), "a-00003": ("damaged", 2, None),
        "a-00004": ("damaged", 1, None), "a-00005": ("damaged", 1, None), "a-00006": ("missing", 0, None), "b-00000": ("unexpected", 1, None),
    }


def label_shares(folder, model):
    weights = {(r["label"], r["term"]): r["weight"] for r in brute.rows(folder, "model_weights") if r["model"] == model}
    labels = sorted({label for label, _ in weights})

    def shares(line):
        words = {"", *(w.lower() for w in re.findall("[A-Za-z]+", line))}
        powers = {x: math.exp(sum(weights.get((x, w), 0) for w in words)) for x in labels}
        return {x: p / sum(powers.values()) for x, p in powers.items()}

    return shares


def latest_pages(folder):
    """Pages of the announced archives that can be read, by URI and position."""
    expected = {
        s["url_template"].replace("{index}", f"{i:05d}") for s in brute.rows(folder, "crawl_segments") for i in range(s["n_archives"])
    }
    latest = {}
    for row in sorted(brute.rows(folder, "archive_files"), key=lambda r: (r["received_at"], r["delivery_id"])):
        try:
            data = gzip.decompress(row["content"] or b"")
        except (OSError, EOFError, zlib.error):
            continue
        if data and row["uri"] in expected:
            latest[row["uri"]] = data
    for uri, data in sorted(latest.items()):
        stream, place = io.BytesIO(data), 0
        while stream.readline():
            head = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(":")
                head[name.lower()] = value.strip()
            text = stream.read(int(head["content-length"])).decode("utf-8", "ignore").strip()
            stream.read(4)
            if head["warc-type"] == "conversion" and head.get("warc-target-uri") and text:
                yield uri, place, head["warc-target-uri"], text
            place += 1


def first_only(texts, n, r):
    """Keys of the texts that share no band with an earlier one that stays."""
    taken, kept = set(), []
    for key, text in sorted(texts):
        own = set(enumerate(brute.bands(brute.signature(text), n, r)))
        if not own & taken:
            taken |= own
            kept.append(key)
    return kept


def written(folder):
    """Modification times of the files of a build's stages."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_stopped_build_goes_on_and_a_setting_redoes_only_later_stages(spark, sf001, tmp_path, monkeypatch):
    whole = archives.archive_corpus_build(spark, sf001, archives.STRICTER_SETTINGS, out_dir=str(tmp_path / "whole"))

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(archives, "first_documents", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            archives.archive_corpus_build(spark, sf001, out_dir=str(tmp_path / "stopped"))
    before = written(tmp_path / "stopped")
    with monkeypatch.context() as patched:
        # Neither build may read archives or judge languages again.
        patched.setattr(archives, "classified_records", stop)
        patched.setattr(archives, "filter_lines", stop)
        first = archives.archive_corpus_build(spark, sf001, out_dir=str(tmp_path / "first"), earlier=[str(tmp_path / "stopped")])
        assert not (tmp_path / "first" / "line_dedup").exists() and (tmp_path / "first" / "doc_dedup").exists()
        again = archives.archive_corpus_build(
            spark, sf001, archives.STRICTER_SETTINGS, out_dir=str(tmp_path / "again"), earlier=[str(tmp_path / "none"), str(tmp_path / "first")]
        )
    assert not (tmp_path / "again" / "toxicity").exists() and (tmp_path / "again" / "line_dedup").exists()
    assert written(tmp_path / "stopped") == before
    assert sorted(again.collect()) == sorted(whole.collect()) != sorted(first.collect())
    counts = [sorted(spark.read.parquet(str(tmp_path / run / "counts")).collect()) for run in ("again", "whole")]
    assert counts[0] == counts[1]


def test_rebuilt_documents_know_their_old_ids(spark, sf001):
    old = {(r.uri, r.doc_pos): r.id for r in archives.archive_corpus_build(spark, sf001).collect()}
    found = archives.corpus_rebuild_run(spark, sf001).collect()
    assert sorted(r.id for r in found) == list(range(len(found))) and found
    assert all(r.old_id == old.get((r.uri, r.doc_pos)) for r in found)


def test_archives_in_one_part_of_a_table_are_read_by_many_tasks(spark):
    rows = [(i, f"a{i}", bytearray(b"made up for this test, not an archive")) for i in range(40)]
    files = spark.createDataFrame(rows, "delivery_id long, uri string, content binary").withColumn("received_at", F.lit("2024-01-01").cast("timestamp")).coalesce(1)
    checked = checked_deliveries(files)
    assert checked.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    assert checked.where("n_records IS NULL").count() == 40
