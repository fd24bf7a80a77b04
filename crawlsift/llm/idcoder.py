"""Context-mixing range coder for token ids.

Ids are cut into blocks that start with a fresh model, so each block can be read alone. All blocks
of an array are coded side by side, one id of each at a time, with the blocks as the elements of
NumPy arrays.

For every id the model first predicts who is right: the id that last followed the same two ids
(order 2), the one that last followed the same id (order 1), or neither. Both tables know how often
their guess has held; the counts kept for these two confidences are mixed into one distribution. If
neither guess holds, the id is coded by its class, whose frequency adapts (order 0), and its place
in the class.

A block is stored as its number of ids, its number of words, the CRC-32 of its ids and the words.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
SLOTS = 1 << 10
CONFIDENCE = 8
STEP = 12
MOST_ID = (1 << 20) - 1
HEADER = np.dtype([("ids", "<u4"), ("words", "<u4"), ("crc", "<u4")])
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


# Class k > 0 holds the ids of k binary digits.
FIRST = np.array([0, *(1 << e for e in range(20))], "uint64")
WIDTH = np.diff(FIRST, append=np.uint64(MOST_ID + 1))


class _Model:
    """Predictions for the next id of each of ``n`` blocks."""

    def __init__(self, n: int):
        self.row = np.arange(n)
        self.before = np.zeros((2, n), "int64")
        self.guess = np.zeros((2, n * SLOTS), "int32")
        self.trust = np.zeros((2, n * SLOTS), "int8")
        self.outcomes = np.ones((2, n * CONFIDENCE, 3), "int64")
        self.classes = np.ones((n, len(FIRST)), "int64")

    def look(self, n: int) -> np.ndarray:
        """Counts of the three outcomes for the first ``n`` blocks."""
        one, two = self.before[0, :n], self.before[1, :n]
        base = self.row[:n] * SLOTS
        self.slots = (base + ((one * 40503 + two * 30011) >> 4) % SLOTS, base + (one * 40503 >> 4) % SLOTS)
        self.guesses = [self.guess[k][s] for k, s in enumerate(self.slots)]
        self.trusts = [self.trust[k][s] for k, s in enumerate(self.slots)]
        self.contexts = [self.row[:n] * CONFIDENCE + t for t in self.trusts]
        return self.outcomes[0][self.contexts[0]] + self.outcomes[1][self.contexts[1]]

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        for k in range(2):
            self.outcomes[k][self.contexts[k], outcome] += STEP
            right = self.guesses[k] == ids
            self.guess[k][self.slots[k]] = ids
            self.trust[k][self.slots[k]] = np.where(right, np.minimum(self.trusts[k] + 1, CONFIDENCE - 1), 0)
        n = len(ids)
        self.before[1, :n] = self.before[0, :n]
        self.before[0, :n] = ids


class _Range:
    """Interval arithmetic on 64 bits for many blocks; whole 32-bit words leave at the top."""

    def __init__(self, n: int):
        self.low = np.zeros(n, "uint64")
        self.size = np.full(n, 0xFFFFFFFFFFFFFFFF, "uint64")

    def narrow(self, at, unit: np.ndarray, start: np.ndarray, width: np.ndarray):
        """Keep ``width`` of the units from ``start``. Returns the blocks that are due to shift out a
        word, and these words."""
        low = self.low[at] + unit * start
        size = unit * width
        due = np.flatnonzero(size <= LOW)
        if len(due):
            part, left = low[due], size[due]
            # Where the interval spans a change of the upper word, give up the part beyond it.
            spans = (part ^ (part + left - np.uint64(1))) > LOW
            left = np.where(spans, LOW + np.uint64(1) - (part & LOW), left)
            words = part >> HALF
            low[due], size[due] = part << HALF, left << HALF
        else:
            words = due
        self.low[at], self.size[at] = low, size
        return (due if isinstance(at, slice) else at[due]), words


def encode_ids(ids: np.ndarray) -> bytes:
    """All blocks of ``ids``, one after another."""
    if len(ids) and int(ids.max()) > MOST_ID:
        raise ValueError(f"ids above {MOST_ID} can't be coded")
    blocks = -(-len(ids) // BLOCK)
    grid = np.zeros((blocks, BLOCK), "int32")
    grid.reshape(-1)[: len(ids)] = ids
    lengths = np.full(blocks, BLOCK)
    if blocks:
        lengths[-1] = len(ids) - (blocks - 1) * BLOCK
    columns = np.ascontiguousarray(grid.T)
    model, coder = _Model(blocks), _Range(blocks)
    words, filled = np.zeros((blocks, 3 * BLOCK + 2), "<u4"), np.zeros(blocks, "int64")

    def put(at, counts_total, start, width):
        due, out = coder.narrow(at, coder.size[at] // counts_total, start, width)
        if len(due):
            words[due, filled[due]] = out
            filled[due] += 1

    for step in range(BLOCK if blocks else 0):
        n = blocks if step < lengths[-1] else blocks - 1
        if not n:
            break
        now = columns[step, :n].astype("int64")
        counts = model.look(n)
        outcome = np.where(model.guesses[0] == now, 0, np.where(model.guesses[1] == now, 1, 2))
        upto = np.cumsum(counts, axis=1)
        width = counts[model.row[:n], outcome]
        put(slice(0, n), upto[:, 2].astype("uint64"), (upto[model.row[:n], outcome] - width).astype("uint64"), width.astype("uint64"))
        at = np.flatnonzero(outcome == 2)
        if len(at):
            new = now[at]
            kind = np.searchsorted(FIRST, new.astype("uint64"), side="right") - 1
            freq = model.classes[at]
            upto = np.cumsum(freq, axis=1)
            rows, own = np.arange(len(at)), model.classes[at, kind]
            put(at, upto[:, -1].astype("uint64"), (upto[rows, kind] - own).astype("uint64"), own.astype("uint64"))
            put(at, WIDTH[kind], new.astype("uint64") - FIRST[kind], np.ones(len(at), "uint64"))
            model.classes[at, kind] += STEP
        model.learn(now, outcome)
    rows = np.arange(blocks)
    for shift in (HALF, np.uint64(0)):
        words[rows, filled] = (coder.low >> shift) & LOW
        filled += 1
    out = []
    for block in range(blocks):
        own = ids[block * BLOCK : (block + 1) * BLOCK].astype("<u4")
        out += [np.array((len(own), filled[block], zlib.crc32(own)), HEADER).tobytes(), words[block, : filled[block]].tobytes()]
    return b"".join(out)


def decode_ids(payloads: list[bytes]) -> list[np.ndarray]:
    """The ids of each payload that ``encode_ids`` made; raises ValueError if a block is damaged."""
    heads, bodies, owner = [], [], []
    for i, payload in enumerate(payloads):
        at = 0
        while at < len(payload):
            if len(payload) < at + HEADER.itemsize:
                raise ValueError("a block of token ids is cut off")
            head = np.frombuffer(payload, HEADER, 1, at)[0]
            at += HEADER.itemsize
            body = payload[at : at + 4 * int(head["words"])]
            if len(body) < 4 * int(head["words"]) or head["ids"] > BLOCK or head["words"] < 2:
                raise ValueError("a block of token ids is cut off")
            heads.append(head)
            bodies.append(np.frombuffer(body, "<u4"))
            owner.append(i)
            at += 4 * int(head["words"])
    blocks = len(heads)
    order = np.argsort([-int(h["ids"]) for h in heads], kind="stable")
    lengths = np.array([int(heads[i]["ids"]) for i in order], "int64")
    words = np.zeros((blocks, max((len(b) for b in bodies), default=0) + 8), "uint64")
    for row, i in enumerate(order):
        words[row, : len(bodies[i])] = bodies[i]
    columns = np.zeros((BLOCK, blocks), "int32")
    model, coder = _Model(blocks), _Range(blocks)
    read = np.full(blocks, 2)
    code = (words[:, 0] << HALF) | words[:, 1] if blocks else np.zeros(0, "uint64")

    def value(at, total):
        unit = coder.size[at] // total
        return unit, np.minimum((code[at] - coder.low[at]) // unit, total - np.uint64(1))

    def take(at, unit, start, width):
        due, _ = coder.narrow(at, unit, start, width)
        if len(due):
            code[due] = (code[due] << HALF) | words[due, np.minimum(read[due], words.shape[1] - 1)]
            read[due] += 1

    for step in range(int(lengths[0]) if blocks else 0):
        n = int(np.searchsorted(-lengths, -step, side="left"))
        counts = model.look(n)
        upto = np.cumsum(counts, axis=1)
        unit, found = value(slice(0, n), upto[:, 2].astype("uint64"))
        found = found.astype("int64")
        outcome = (found >= upto[:, 0]).astype("int64") + (found >= upto[:, 1])
        width = counts[model.row[:n], outcome]
        take(slice(0, n), unit, (upto[model.row[:n], outcome] - width).astype("uint64"), width.astype("uint64"))
        now = np.where(outcome == 0, model.guesses[0], model.guesses[1]).astype("int64")
        at = np.flatnonzero(outcome == 2)
        if len(at):
            freq = model.classes[at]
            upto = np.cumsum(freq, axis=1)
            unit, found = value(at, upto[:, -1].astype("uint64"))
            kind = (upto <= found.astype("int64")[:, None]).sum(axis=1)
            own = model.classes[at, kind]
            take(at, unit, (upto[np.arange(len(at)), kind] - own).astype("uint64"), own.astype("uint64"))
            unit, place = value(at, WIDTH[kind])
            take(at, unit, place, np.ones(len(at), "uint64"))
            now[at] = (FIRST[kind] + place).astype("int64")
            model.classes[at, kind] += STEP
        columns[step, :n] = now
        model.learn(now, outcome)
    parts: list[list[np.ndarray]] = [[] for _ in payloads]
    place = np.argsort(order)
    for i in range(blocks):
        own = columns[: int(heads[i]["ids"]), place[i]].astype("<u4")
        if zlib.crc32(own.tobytes()) != heads[i]["crc"]:
            raise ValueError("a block of token ids fails its checksum")
        parts[owner[i]].append(own)
    return [np.concatenate(p) if p else np.zeros(0, "<u4") for p in parts]
