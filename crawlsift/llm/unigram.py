"""SentencePiece unigram encoding and decoding with a given table of scored pieces.

A text gets a leading space and each space becomes the marker U+2581. The best path over the pieces,
found by a Viterbi search on a double-array trie of their UTF-8 bytes, has the largest sum of log
scores; of equal sums the path whose last piece is longer wins. A character that no piece covers is
spelled in byte pieces. Decoding joins the pieces, turns markers into spaces and drops the leading
one, so every text comes back exactly. A marker character that the text itself holds is spelled in
bytes, which keeps it apart from a space.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# An uncovered character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Words whose ids a task keeps.
KNOWN_WORDS = 130_000
# Characters of texts that are encoded together, and number and length of words searched side by side.
TOGETHER = 1 << 19
WORDS_AT_ONCE = 4000
LONG_WORD = 50


class DoubleArrayTrie:
    """Maps byte strings to values in two integer arrays: the child of ``node`` by byte ``b`` is
    ``base[node] + b + 1`` if ``parent`` has ``node`` there."""

    def __init__(self, entries: dict[bytes, int]):
        tree: dict = {}
        for key, value in entries.items():
            at = tree
            for b in key:
                at = at.setdefault(b, {})
            at[None] = value
        # Slots below 257 stay empty but for the root, so that every free slot suits every byte.
        self.base, self.parent, self.value = [0] * 257, [0] + [-1] * 256, [-1] * 257
        waiting, free = deque([(0, tree)]), 257
        while waiting:
            node, children = waiting.popleft()
            self.value[node] = children.pop(None, -1)
            if not children:
                continue
            while free < len(self.parent) and self.parent[free] >= 0:
                free += 1
            base = free - min(children) - 1
            while any(base + b + 1 < len(self.parent) and self.parent[base + b + 1] >= 0 for b in children):
                base += 1
            grown = base + 258 - len(self.parent)
            for array, empty in ((self.base, 0), (self.parent, -1), (self.value, -1)):
                array.extend([empty] * max(0, grown))
            self.base[node] = base
            for b, child in children.items():
                self.parent[base + b + 1] = node
                waiting.append((base + b + 1, child))
        self.base += [0] * 257
        self.parent += [-1] * 257


class UnigramModel:
    """Pieces with ids and log scores. Byte pieces are named ``<0x00>`` to ``<0xFF>``; ``specials``
    are never produced."""

    def __init__(self, pieces: list[tuple[int, str, float]], specials: tuple[int, ...] = (0, 1, 2)):
        self.scores: dict[int, float] = {}
        self.byte_ids: dict[int, int] = {}
        spelled: dict[int, bytes] = {}
        entries: dict[bytes, int] = {}
        for token, piece, score in pieces:
            if token in specials:
                spelled[token] = b""
            elif len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
                self.byte_ids[int(piece[3:5], 16)] = token
                spelled[token] = bytes([int(piece[3:5], 16)])
            elif piece:
                entries[piece.encode()] = token
                self.scores[token] = score
                spelled[token] = piece.replace(MARK, " ").encode()
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary lacks byte pieces, so some texts can't be encoded")
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Without a marker inside a piece, no piece reaches over a space, and words stand alone.
        self.by_word = not any(MARK.encode() in piece[1:] for piece in entries)
        self.trie = DoubleArrayTrie(entries)
        self.longest = max(map(len, entries), default=1)
        # The same as arrays, to search many words at once and to spell many ids at once.
        self.nodes = [np.array(a, "int64") for a in (self.trie.base, self.trie.parent, self.trie.value)]
        by_id = [spelled.get(token, b"") for token in range(max(spelled) + 1)]
        self.letters = np.frombuffer(b"".join(by_id), "uint8")
        self.widths = np.array([len(b) for b in by_id])
        self.places = np.cumsum(self.widths) - self.widths
        self.score_of = np.array([self.scores.get(token, 0.0) for token in range(len(by_id))])
        self.id_of_byte = np.array([self.byte_ids[b] for b in range(256)])

    @classmethod
    def from_table(cls, pieces: DataFrame) -> "UnigramModel":
        """From a table of (token_id, piece, score); a vocabulary is fixed in size, whatever the corpus."""
        return cls([tuple(r) for r in pieces.select("token_id", "piece", "score").collect()])

    def best_path(self, text: str) -> tuple[int, ...]:
        """Ids of the best-scoring pieces of ``text``, whose spaces count as markers."""
        data = text.replace(" ", MARK).encode()
        base, parent, value, scores = self.trie.base, self.trie.parent, self.trie.value, self.scores
        size = len(data)
        best, came, last = [None] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        best[0] = 0.0
        start = 0
        while start < size:
            score, lead = best[start], data[start]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            node, end, covered = 0, start, False
            while end < size:
                child = base[node] + data[end] + 1
                if parent[child] != node:
                    break
                node, end = child, end + 1
                token = value[node]
                if token >= 0:
                    covered |= end == start + width
                    total = score + scores[token]
                    if best[end] is None or total > best[end]:
                        best[end], came[end], last[end] = total, start, token
            end = start + width
            if not covered and (best[end] is None or score + self.unknown > best[end]):
                best[end], came[end], last[end] = score + self.unknown, start, -1
            start = end
        path: list[tuple[int, ...]] = []
        at = size
        while at:
            path.append((last[at],) if last[at] >= 0 else tuple(self.byte_ids[b] for b in data[came[at] : at]))
            at = came[at]
        return tuple(chain.from_iterable(reversed(path)))

    def best_paths(self, words: list[str]) -> list[bytes]:
        """``best_path`` of each word, as the bytes of 32-bit integers, searched side by side.

        The words stand one after another with a byte between them that no piece holds. All pieces
        that match anywhere are found first; then all words move on by one byte at a time.
        """
        spelled = [word.replace(" ", MARK).encode() for word in words]
        text = np.frombuffer(b"\xff" + b"\xff".join(spelled) + b"\xff", "uint8")
        sizes = np.array([len(b) for b in spelled], "int64")
        starts = np.cumsum(sizes + 1) - sizes
        # For every place and length, the score and id of the piece that ends before the place.
        score = np.full((self.longest + 4, len(text)), -np.inf)
        token = np.full((self.longest + 4, len(text)), -1, "int32")
        base, parent, value = self.nodes
        lead = np.flatnonzero((text < 0x80) | ((text >= 0xC0) & (text < 0xFF)))
        width = 1 + (text[lead] >= 0xC0).astype("int64") + (text[lead] >= 0xE0) + (text[lead] >= 0xF0)
        score[width, lead + width] = self.unknown
        at, node = lead, np.zeros(len(lead), "int64")
        for length in range(1, self.longest + 1):
            child = base[node] + text[at + length - 1] + 1
            there = parent[child] == node
            at, node = at[there], child[there]
            found = value[node]
            ends = at[found >= 0] + length
            found = found[found >= 0]
            score[length, ends], token[length, ends] = self.score_of[found], found
        best, came = np.full(len(text), -np.inf), np.zeros(len(text), "int64")
        best[starts] = 0.0
        order = np.argsort(-sizes, kind="stable")
        from_longest = np.arange(len(score) - 1, 0, -1)[:, None]
        for step in range(1, int(sizes.max(initial=0)) + 1):
            ends = starts[order[: np.searchsorted(-sizes[order], -step, side="right")]] + step
            lengths = from_longest[-step:]
            totals = best[ends - lengths] + score[lengths, ends]
            pick = totals.argmax(axis=0)
            best[ends], came[ends] = totals[pick, np.arange(len(ends))], lengths[pick, 0]
        ids = np.full(len(text) + 1, -1, "int32")
        ends, first = starts + sizes, starts
        while len(ends):
            on_way = ends > first
            ends, first = ends[on_way], first[on_way]
            length = came[ends]
            ids[ends] = token[length, ends]
            unknown = ids[ends] < 0
            for back in range(4):
                letters = ends[unknown & (length > back)] - back
                ids[letters] = self.id_of_byte[text[letters - 1]]
            ends = ends - length
        chosen = np.concatenate([[0], np.cumsum(ids >= 0)])
        kept = ids[ids >= 0]
        return [kept[a:b].tobytes() for a, b in zip(chosen[starts].tolist(), chosen[starts + sizes + 1].tolist())]

    def split(self, text: str) -> list[str]:
        """Parts that can be encoded one by one: words with the space before them."""
        if not text:
            return []
        first, *rest = f" {text}".split(MARK)
        parts = self._words(first)
        for words in rest:
            parts += [MARK, *self._words(words)]
        return parts

    def _words(self, text: str) -> list[str]:
        if not self.by_word:
            return [text] if text else []
        first, *rest = text.split(" ")
        return ([first] if first else []) + [f" {word}" for word in rest]

    def encode_part(self, part: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[b] for b in part.encode()) if part == MARK else self.best_path(part)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.encode_part, self.split(text))))

    def spell(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, with spaces for markers."""
        widths = self.widths[ids]
        ends = np.cumsum(widths)
        return self.letters[np.repeat(self.places[ids] - ends + widths, widths) + np.arange(widths.sum())].tobytes()

    def decode(self, ids: list[int] | np.ndarray) -> str:
        return self.spell(np.asarray(ids, "int64"))[1:].decode("utf-8", "replace")


class TextEncoder:
    """Encodes whole texts; words that recur are searched once.

    Ids are kept as the bytes of 32-bit integers, so that long texts never become lists of numbers.
    """

    def __init__(self, model: UnigramModel):
        self.model = model
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.model.split(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = set().union(*cut).difference(self.known)
        # Long words, and a marker that a text itself holds, are encoded one by one and not kept.
        alone = {part: self._ids(part) for part in new if len(part) > LONG_WORD or part == MARK}
        words = sorted(new.difference(alone), key=len)
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            self.known.update(zip(some, self.model.best_paths(some)))
        if not alone:
            return [b"".join(map(self.known.__getitem__, parts)) for parts in cut]
        return [b"".join(alone[part] if part in alone else self.known[part] for part in parts) for parts in cut]

    def _ids(self, part: str) -> bytes:
        return np.array(self.model.encode_part(part), "int32").tobytes()


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of bounded length, null as empty."""
    group, held = [], 0
    for value in texts:
        group.append(value.as_py() or "")
        held += len(group[-1])
        if held >= TOGETHER:
            yield group
            group, held = [], 0
    yield group


def encode_column(model: Broadcast, text: Column) -> Column:
    """(token_ids, lossless): the ids of each text, and whether they decode to it. Null counts as empty
    and gives no ids."""

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        unigram = model.value
        encoder = TextEncoder(unigram)
        for batch in texts:
            ids, same = [], []
            for group in _groups(batch):
                for text, found in zip(group, encoder.encode(group)):
                    ids.append(found)
                    same.append(unigram.spell(np.frombuffer(found, "int32"))[1:] == text.encode())
            ends = pa.array(np.cumsum([0, *(len(i) // 4 for i in ids)]), pa.int32())
            tokens = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "int32")))
            yield pa.StructArray.from_arrays([tokens, pa.array(same, pa.bool_())], ["token_ids", "lossless"])

    return F.arrow_udf(batches, "token_ids array<int>, lossless boolean")(text)


def decode_column(model: Broadcast, ids: Column) -> Column:
    """The text that was encoded; null gives null."""

    def batches(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            yield pa.array((model.value.decode(row.values.to_numpy()) if row.is_valid else None for row in batch), pa.string())

    return F.arrow_udf(batches, "string")(ids)


def encode(docs: DataFrame, pieces: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``lossless``, which tells whether decoding gives the text back.
    Columns of these names are replaced."""
    model = docs.sparkSession.sparkContext.broadcast(UnigramModel.from_table(pieces))
    encoded = docs.withColumn("token_ids", encode_column(model, F.col(text)))
    return encoded.withColumns({"lossless": F.col("token_ids.lossless"), "token_ids": F.col("token_ids.token_ids")})
