"""The WET archive reader and the ingest run over archive files, on small archives built here.

All page text, URLs and record ids below are made up for the tests.
"""

import datetime as dt
import gzip
import os
import tempfile

import pytest
from crawlsift.sources.wet_archive import read_archives


def record(rtype, payload: bytes, uri=None, date="2026-05-04T10:00:00Z", rid=None, eol=b"\r\n", extra=()):
    head = [b"WARC/1.0", b"WARC-Type: " + rtype.encode()]
    if uri is not None:
        head.append(b"WARC-Target-URI: " + uri.encode() if uri else b"WARC-Target-URI:")
    if date is not None:
        head.append(b"WARC-Date: " + date.encode())
    if rid is not None:
        head.append(b"WARC-Record-ID: <urn:uuid:" + rid.encode() + b">")
    head.extend(extra)
    head.append(b"Content-Length: " + str(len(payload)).encode())
    return eol.join(head) + eol + eol + payload + eol + eol


@pytest.fixture(scope="module")
def archives():
    folder = tempfile.mkdtemp(prefix="wet-test-")
    a = [
        record("warcinfo", b"software: test\r\n", rid="a0"),
        record("conversion", b"Hello world page\nWARC/1.0\nsecond line", uri="http://one.test/a", rid="a1"),
        # Invalid UTF-8 byte inside the payload.
        record("conversion", b"caf\xc3\xa9 and \xff bad", uri="http://one.test/b", date="2026-05-04T10:00:01.250000Z", rid="a2"),
        # No target URI header, and an empty one.
        record("conversion", b"no url here", rid="a3"),
        record("conversion", b"empty url", uri="", rid="a4"),
        # A folded header line and LF-only framing.
        record("metadata", b"x: 1", uri="http://one.test/a", rid="a5", eol=b"\n", extra=(b"WARC-Note: first", b"  continued")),
    ]
    with open(os.path.join(folder, "a.warc.wet.gz"), "wb") as f:
        for r in a:
            f.write(gzip.compress(r))  # one gzip member per record
    b = [
        record("warcinfo", b"", rid="b0"),
        record("conversion", b"   \n\t ", uri="http://two.test/blank", rid="b1"),
        record("conversion", b"kept text about spark", uri="http://two.test/news_item", date=None),
    ]
    with open(os.path.join(folder, "b.warc.wet.gz"), "wb") as f:
        f.write(gzip.compress(b"".join(b)))  # a single gzip stream
    open(os.path.join(folder, "empty.warc.wet.gz"), "wb").close()
    with open(os.path.join(folder, "truncated.warc.wet.gz"), "wb") as f:
        f.write(gzip.compress(record("conversion", b"0123456789", uri="http://x.test/")[:-20]))
    return folder


def manifest(spark, folder, names, uris=None):
    rows = [(n, (uris or {}).get(n, os.path.join(folder, n))) for n in names]
    return spark.createDataFrame(rows, "shard string, uri string")


def test_reads_every_record_in_order(spark, archives):
    m = manifest(spark, archives, ["a.warc.wet.gz", "b.warc.wet.gz", "empty.warc.wet.gz", "a.warc.wet.gz"])
    rows = read_archives(m).orderBy("shard", "doc_pos").collect()
    got = [(r.shard, r.doc_pos, r.record_type, r.target_uri, r.content_length) for r in rows]
    assert got == [
        ("a.warc.wet.gz", 0, "warcinfo", None, 16),
        ("a.warc.wet.gz", 1, "conversion", "http://one.test/a", 37),
        ("a.warc.wet.gz", 2, "conversion", "http://one.test/b", 15),
        ("a.warc.wet.gz", 3, "conversion", None, 11),
        ("a.warc.wet.gz", 4, "conversion", "", 9),
        ("a.warc.wet.gz", 5, "metadata", "http://one.test/a", 4),
        ("b.warc.wet.gz", 0, "warcinfo", None, 0),
        ("b.warc.wet.gz", 1, "conversion", "http://two.test/blank", 6),
        ("b.warc.wet.gz", 2, "conversion", "http://two.test/news_item", 21),
    ]
    assert bytes(rows[1].payload) == b"Hello world page\nWARC/1.0\nsecond line"
    assert bytes(rows[2].payload) == b"caf\xc3\xa9 and \xff bad"
    assert rows[2].warc_date == dt.datetime(2026, 5, 4, 10, 0, 1, 250000)
    assert rows[8].warc_date is None
    assert rows[1].warc_record_id == "<urn:uuid:a1>"
    # Ids hash the WARC record id; a record without one is keyed by archive and position.
    assert len({r.record_id for r in rows}) == len(rows)


def test_unreadable_archives_fail_the_read(spark, archives):
    for name, uri in [("missing.warc.wet.gz", None), ("truncated.warc.wet.gz", None)]:
        m = manifest(spark, archives, [name], {name: uri} if uri else None)
        with pytest.raises(Exception, match="cannot read archive"):
            read_archives(m).count()


def test_archive_listed_with_two_uris_fails(spark, archives):
    m = spark.createDataFrame(
        [("a.warc.wet.gz", os.path.join(archives, "a.warc.wet.gz")), ("a.warc.wet.gz", os.path.join(archives, "b.warc.wet.gz"))],
        "shard string, uri string",
    )
    with pytest.raises(Exception, match="different URIs"):
        read_archives(m).count()
