"""Token ids of a corpus in compressed, checksummed files.

A file is a Parquet table with one row for each frame of about a million ids: the documents in it, their
numbers of ids, and the ids coded by ``idcoder``. Spark's own writer commits the files, so a task
that is lost or runs twice leaves nothing behind. Frames are in ascending order of document id over
all files, and a document is never split between frames.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlsift.llm.bpe import independent_parts, require_byte_level
from crawlsift.llm.idcoder import decode_ids, encode_ids

# What a worker holds at once: the ids of a frame, the texts being encoded, and words met before.
FRAME_IDS = 1_000_000
TEXTS_AT_ONCE = 200
WORDS_AT_ONCE = 10_000
KNOWN_PARTS = 100_000
FRAMES = "part int, frame int, doc_ids array<long>, sizes array<long>, payload binary"


class TextEncoder:
    """The library's ids of whole texts as 32-bit integers; words that recur are encoded once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _parts(self, text: str) -> list[str]:
        # Special tokens change what may be cut, so a text with one is encoded as a whole.
        return [text] if any(s in text for s in self.specials) else independent_parts(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self._parts(t) for t in texts]
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            words = new[at : at + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            self.known.update(zip(words, (np.array(e.ids, "<u4").tobytes() for e in found)))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in cut]


@cache
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a worker, which would otherwise leave its memory in pieces."""
    return TextEncoder(definition)


def _frame(place: int, docs: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    part = TaskContext.get().partitionId()
    columns = [[part], [place], [docs], [[len(i) for i in ids]], [encode_ids(np.concatenate(ids))]]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    names = ["part", "frame", "doc_ids", "sizes", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text: str = "text") -> None:
    """Encode every text with the BPE definition at ``tokenizer``, append ``end_id`` and write the ids
    to ``folder``, which must not exist yet.

    Null counts as empty, so such a document has its end id alone. Rows without an id come first;
    rows with equal ids stand next to each other, by text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        text_of_file = file.read()
    require_byte_level(json.loads(text_of_file))
    definition: Broadcast = docs.sparkSession.sparkContext.broadcast(text_of_file)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place, held, docs, ids = text_encoder(definition.value), 0, 0, [], []
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                keys, texts = (c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)
                for key, found in zip(keys, encoder.encode([t or "" for t in texts])):
                    docs.append(key)
                    ids.append(np.frombuffer(found + end, "<u4"))
                    held += len(ids[-1])
                    if held >= FRAME_IDS:
                        yield _frame(place, docs, ids)
                        place, held, docs, ids = place + 1, 0, [], []
        if docs:
            yield _frame(place, docs, ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(frames, FRAMES).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, unless left out,
    ``token_ids``. A damaged block fails the read."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                before, docs, sizes, payload = (c[row].as_py() for c in batch.columns)
                ids = decode_ids([payload])[0]
                ends = np.cumsum(sizes)
                starts = ends - sizes
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                columns = [pa.array(docs, pa.int64()), pa.array(starts + before), pa.array(sizes, pa.int64()), pa.array(crcs, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids.astype("int32"))))
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = ["doc_id", "start", "n_tokens", "ids_crc32", "token_ids"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", token_ids array<int>" if with_ids else "")
    frames = spark.read.schema(FRAMES).parquet(folder)
    # One short row for each frame of about a million ids.
    sizes = frames.select("part", "frame", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("ids"))
    earlier = Window.orderBy("part", "frame").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "frame", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    placed = frames.join(before, ["part", "frame"]).select("before", "doc_ids", "sizes", "payload")
    return placed.mapInArrow(documents, schema)
