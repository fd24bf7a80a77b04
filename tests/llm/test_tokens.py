"""Token counts, token files and unigram encoding against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crawlsift.llm import token_counts, token_files, unigram
from crawlsift.llm.bpe import PrefixCounter, longest_within
from crawlsift.llm.idcoder import BLOCK, MOST_ID, decode_ids, encode_ids
from crawlsift.llm.queries import byte_bpe

ALPHABET = ["a", "b", " ", "  ", "\n", "\t", "'re", "'s", "'", "é", "ß", "1", "23", "!", "<|endoftext|>", "<|end", "the", " of", "日本", "😀"]
ALPHABET += ["\u00a0", "=", "-", "\x1c", "\x85", "_", "²", "▁", "."]


def random_texts(seed, n, most=9):
    rng = random.Random(seed)
    return ["".join(rng.choices(ALPHABET, k=rng.randint(0, most))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(byte_bpe())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    return [None, "", " ", "<|endoftext|>", "=" * 30_000, "word " * 30_000, *random_texts(3, 200, 40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3 % 101, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(4)


def test_every_prefix_has_the_count_of_the_library(library):
    with open(byte_bpe(), encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    for text in random_texts(1, 1500):
        counts, before = [], 0
        parts = list(counter.text_prefixes(text))
        for part in parts:
            counts += [before + n for n in part]
            before += part[-1]
        assert counts == [len(library(text[:i])) for i in range(1, len(text) + 1)], repr(text)
        fits = [i for i, n in enumerate(counts, 1) if n <= 3]
        assert longest_within(parts, 3) == max(fits, default=0) or counts[longest_within(parts, 3) - 1] <= 3


def test_count_tokens(docs, library):
    for r in token_counts.count_tokens(docs, byte_bpe(), limit=50).collect():
        assert r.n_tokens == len(library(r.text))
        assert len(library((r.text or "")[: r.fitting_chars])) <= 50
        assert (r.fitting_chars == len(r.text or "")) == (r.n_tokens <= 50)


@pytest.mark.parametrize("ids", [[], [7], [MOST_ID], [0] * (BLOCK + 1), "random", "skewed"])
def test_ids_come_back(ids):
    rng = np.random.default_rng(0)
    made = {"random": rng.integers(0, MOST_ID + 1, 3 * BLOCK + 5), "skewed": rng.zipf(1.4, 4 * BLOCK) % 50_000}
    ids = np.array(made[ids] if isinstance(ids, str) else ids, "int64")
    payload = encode_ids(ids)
    for found in decode_ids([payload, b"", payload])[::2]:
        assert (found == ids).all()


def test_damaged_ids_are_noticed():
    payload = bytearray(encode_ids(np.arange(5000)))
    payload[40] ^= 1
    with pytest.raises(ValueError):
        decode_ids([bytes(payload)])
    with pytest.raises(ValueError):
        decode_ids([encode_ids(np.arange(5000))[:-3]])


def test_token_files(spark, docs, library, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 5000)
    token_files.write_token_files(docs, str(tmp_path / "ids"), byte_bpe(), 2)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start = 0
    for r, d in zip(found, sorted(docs.collect(), key=lambda d: (d.doc_id, d.text is not None, (d.text or "").encode()))):
        ids = [*library(d.text), 2]
        assert (r.doc_id, r.start, r.n_tokens, r.token_ids) == (d.doc_id, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(found) == docs.count()


def test_empty_token_files(spark, docs, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "ids"), byte_bpe(), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def field(number, value):
    """One field of a protocol buffer: a float, a number or bytes."""
    varint = lambda n: bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])
    if isinstance(value, float):
        return varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(pieces):
    """The library's own model file for the same pieces: unigram, byte fallback, no normalization."""
    kind = lambda i, p: 2 if i == 0 else 3 if i < 3 else 6 if len(p) == 6 and p.startswith("<0x") else 1
    out = b"".join(field(1, field(1, p.encode()) + field(2, float(s)) + field(3, kind(i, p))) for i, p, s in pieces)
    out += field(2, field(3, 1) + field(35, 1))
    return out + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))


@pytest.fixture(scope="module")
def pieces(spark, sf001):
    return spark.read.parquet(f"{sf001}/vocab_pieces.parquet").orderBy("token_id")


def test_unigram_equals_sentencepiece(pieces):
    rows = [tuple(r) for r in pieces.select("token_id", "piece", "score").collect()]
    rng = random.Random(2)
    # Scores without ties, so that there is one best path.
    rows = [(i, p, s if i < 259 else s - rng.random()) for i, p, s in rows]
    library, model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(rows)), unigram.UnigramModel(rows)
    words = [p.replace("▁", " ") for i, p, _ in rows if i > 258]
    for text in [t.replace("▁", "") for t in random_texts(4, 500)] + ["".join(rng.choices(words, k=12)) for _ in range(500)]:
        assert model.encode(text) == library.encode(text), repr(text)


def test_unigram_round_trip(spark, docs, pieces):
    encoded = unigram.encode(docs, pieces)
    rows = encoded.select("text", "token_ids", "lossless").collect()
    model = spark.sparkContext.broadcast(unigram.UnigramModel.from_table(pieces))
    back = encoded.select("text", unigram.decode_column(model, encoded.token_ids).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back)
    assert all(r.lossless for r in rows) and all(r.token_ids == [] for r in rows if not r.text)


def test_words_searched_side_by_side_equal_single_searches(pieces):
    model = unigram.UnigramModel.from_table(pieces)
    words = ["", " ", " a", " word", "word", " é漢😀x", " \x00\x01", " ÿþ", " " + "xyz" * 40, *(f" t{i}he{i * 7919}" for i in range(300))]
    found = [np.frombuffer(ids, "int32").tolist() for ids in model.best_paths(words)]
    assert found == [list(model.best_path(word)) for word in words]
    texts = ["", " ", "a ▁ b  c", "long" * 100 + " word word", " ".join(words)]
    encoder = unigram.TextEncoder(model)
    for _ in range(2):
        assert [np.frombuffer(ids, "int32").tolist() for ids in encoder.encode(texts)] == [model.encode(t) for t in texts]


def test_unigram_with_markers_inside_pieces():
    rows = [(i, f"<0x{i:02X}>", 0.0) for i in range(256)] + [(256, "a▁b", -1.0), (257, "a", -2.0), (258, "▁", -2.0), (259, "▁▁", -2.5)]
    model = unigram.UnigramModel(rows, specials=())
    assert model.encode("a b") == [258, 256]
    assert all(model.decode(model.encode(t)) == t for t in random_texts(6, 300))


def test_tokenizer_folder_is_given():
    assert os.path.isfile(byte_bpe())
