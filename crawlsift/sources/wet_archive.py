"""Reading gzipped WET archives (extracted page text in WARC framing) listed in a manifest.

An archive is a gzip stream, usually one gzip member per record. Each record is a version line
(``WARC/1.0``), header lines up to a blank line, exactly ``Content-Length`` bytes of payload and a
trailing pair of line breaks. Records are framed by their length only, so a payload line that reads
``WARC/1.0`` is just text.

The read is distributed over the manifest: the distinct archives are range-partitioned into one
partition per archive (up to a bound) and each task streams its archives, decompressing on the fly
and emitting Arrow batches of bounded size. Neither the driver nor any task holds a whole archive,
and an archive that cannot be opened or parsed fails its task (and, after Spark's retries, the job).
"""

from __future__ import annotations

import gzip
import io
import os
import urllib.request
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows and payload bytes per emitted Arrow batch; bounds the memory a task holds at once.
BATCH_ROWS = 1024
BATCH_BYTES = 32 << 20
# Upper bound on read tasks; with more archives, each task reads several in turn.
MAX_READ_TASKS = 100_000
# Seconds to wait on a stalled HTTP fetch.
HTTP_TIMEOUT = 300

RAW_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("doc_pos", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("warc_record_id", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("warc_date", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]
)
_ARROW_SCHEMA = pa.schema(
    [
        ("shard", pa.string()),
        ("doc_pos", pa.int64()),
        ("record_type", pa.string()),
        ("warc_record_id", pa.string()),
        ("target_uri", pa.string()),
        ("warc_date", pa.string()),
        ("content_length", pa.int64()),
        ("payload", pa.binary()),
    ]
)


class ArchiveError(RuntimeError):
    """An archive that cannot be fetched or is not well-formed WARC."""


def open_archive(uri: str):
    """A binary stream of the raw (still compressed) archive at ``uri``.

    ``http(s)://`` is fetched with the standard library (a bad status raises); other URIs go
    through Arrow's file systems (local paths, ``file://``, ``s3://``, ``gs://``, ``hdfs://``).
    """
    if uri.startswith(("http://", "https://")):
        return urllib.request.urlopen(uri, timeout=HTTP_TIMEOUT)
    from pyarrow import fs as pafs

    if "://" in uri:
        filesystem, path = pafs.FileSystem.from_uri(uri)
    else:
        filesystem, path = pafs.LocalFileSystem(), os.path.abspath(uri)
    return filesystem.open_input_stream(path, compression=None)


def _headers(stream) -> dict[str, str]:
    """Header lines up to the blank line, names lower-cased; folded lines join the previous one."""
    headers: dict[str, str] = {}
    last = None
    while True:
        line = stream.readline()
        if not line:
            raise ArchiveError("archive ends inside a record header")
        line = line.rstrip(b"\r\n")
        if not line:
            return headers
        if line[:1] in (b" ", b"\t") and last is not None:
            headers[last] += " " + line.strip().decode("utf-8", "replace")
            continue
        name, sep, value = line.partition(b":")
        if not sep:
            raise ArchiveError(f"malformed header line {line[:80]!r}")
        last = name.strip().decode("utf-8", "replace").lower()
        headers[last] = value.strip().decode("utf-8", "replace")


def iter_records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, headers, payload) of each record of a decompressed WARC stream, from position 0."""
    pos = 0
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"record {pos} does not start with a WARC version line: {line[:80]!r}")
        headers = _headers(stream)
        try:
            length = int(headers["content-length"])
        except (KeyError, ValueError) as exc:
            raise ArchiveError(f"record {pos} has no valid Content-Length") from exc
        payload = stream.read(length)
        if len(payload) != length:
            raise ArchiveError(f"record {pos} is truncated: {len(payload)} of {length} bytes")
        end = (b"\r\n" if line.endswith(b"\r\n") else b"\n") * 2
        if stream.read(len(end)) != end:
            raise ArchiveError(f"record {pos} does not end after the {length} bytes of its Content-Length")
        yield pos, headers, payload
        pos += 1


def read_archive(shard: str, uri: str, batch_rows: int = BATCH_ROWS, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Stream the archive at ``uri`` as Arrow batches of ``RAW_SCHEMA`` rows."""
    try:
        with open_archive(uri) as raw:
            yield from parse_archive(shard, raw, batch_rows, batch_bytes)
    except (OSError, ArchiveError) as exc:
        raise ArchiveError(f"cannot read archive {shard} at {uri}: {exc}") from exc


def parse_archive(shard: str, raw, batch_rows: int = BATCH_ROWS, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Records of a gzipped archive as Arrow batches of ``RAW_SCHEMA`` rows; raises ``ArchiveError`` if it is
    cut off or damaged."""
    cols: dict[str, list] = {f.name: [] for f in _ARROW_SCHEMA}
    size = 0

    def flush():
        batch = pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
        for values in cols.values():
            values.clear()
        return batch

    try:
        with gzip.GzipFile(fileobj=raw) as unzipped:
            stream = io.BufferedReader(unzipped, buffer_size=1 << 20)
            for pos, headers, payload in iter_records(stream):
                cols["shard"].append(shard)
                cols["doc_pos"].append(pos)
                cols["record_type"].append(headers.get("warc-type"))
                cols["warc_record_id"].append(headers.get("warc-record-id"))
                cols["target_uri"].append(headers.get("warc-target-uri"))
                cols["warc_date"].append(headers.get("warc-date"))
                cols["content_length"].append(len(payload))
                cols["payload"].append(payload)
                size += len(payload)
                if len(cols["doc_pos"]) >= batch_rows or size >= batch_bytes:
                    yield flush()
                    size = 0
    except (OSError, EOFError, zlib.error) as exc:
        raise ArchiveError(f"not complete gzip data: {exc}") from exc
    if cols["doc_pos"]:
        yield flush()


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["n_uris"] != 1:
                raise ArchiveError(f"archive {row['shard']} is listed with {row['n_uris']} different URIs")
            yield from read_archive(row["shard"], row["uri"])


def listed_archives(manifest: DataFrame) -> DataFrame:
    """One row per distinct shard with its URI and the number of distinct URIs it is listed with."""
    return manifest.groupBy("shard").agg(F.min("uri").alias("uri"), F.count_distinct("uri").alias("n_uris"))


def read_archives(manifest: DataFrame, max_tasks: int = MAX_READ_TASKS) -> DataFrame:
    """Records of every archive listed in ``manifest`` (columns ``shard`` and ``uri``).

    An archive listed twice is read once; one listed with two different URIs fails the read.
    Returns ``shard, doc_pos, record_id, record_type, target_uri, warc_date, content_length,
    payload, warc_record_id``: ``doc_pos`` is the record's position in its archive from 0 and
    ``record_id`` a 64-bit hash of the WARC record id (of shard and position if it has none).
    """
    archives = listed_archives(manifest)
    n = max(1, min(archives.count(), max_tasks))
    # An explicit partition count keeps adaptive execution from merging the (tiny) manifest rows
    # back into one task; range partitioning puts about one archive in each partition.
    spread = archives.repartitionByRange(n, "shard").sortWithinPartitions("shard")
    raw = spread.mapInArrow(_read_partition, RAW_SCHEMA)
    record_id = F.coalesce(
        F.when(F.col("warc_record_id").isNotNull(), F.xxhash64("warc_record_id")),
        F.xxhash64("shard", "doc_pos"),
    )
    return raw.select(
        "shard",
        "doc_pos",
        record_id.alias("record_id"),
        "record_type",
        "target_uri",
        F.expr("try_cast(warc_date AS TIMESTAMP)").alias("warc_date"),
        "content_length",
        "payload",
        "warc_record_id",
    )
