"""Byte-level BPE: parts of a text that can be encoded alone, and token counts of all prefixes."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import itemgetter

import regex

from crawlsift.llm.memo import Memo

# How byte-level BPE files of this family cut a text before merging.
PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CONTRACTIONS = ("'re", "'ve", "'ll")
RUN = re.compile(r" \s|\s ")
CUT = re.compile(r"(?<=\S) (?=\S)")
GAPS_AND_WORDS = regex.compile(r"(\s*)(\S*)")

# The last tokens of so many prefixes of up to so many bytes are kept.
MOST_ENDS = 500_000
SHARED = 10


def independent_parts(text: str) -> list[str]:
    """Cuts ``text`` before every single space between two words.

    The pre-tokenizer cuts there whatever follows, so each part has the same tokens alone as in the
    text, and so has every prefix of a part.
    """
    words = CUT.split(text) if RUN.search(text) or text[:1] == " " or text[-1:] == " " else text.split(" ")
    return [words[0], *(f" {w}" for w in words[1:])] if text else []


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable ones for themselves, the others
    from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def require_byte_level(spec: dict) -> None:
    """Raise ValueError unless the definition cuts texts as ``PRETOKENS`` does and changes nothing before."""
    cuts = spec.get("pre_tokenizer") or {}
    plain = cuts.get("type") == "ByteLevel" and not cuts.get("add_prefix_space") and cuts.get("use_regex", True)
    if spec.get("normalizer") or not plain or spec["model"].get("type") != "BPE":
        raise ValueError("only byte-level BPE definitions without a normalizer or a prefix space are supported")


class PrefixCounter:
    """Token counts of every prefix of a text, by dynamic programming over the last token.

    A token sequence is what BPE gives for its bytes exactly if BPE keeps each two neighbours apart.
    So the encoding of a prefix is that of a shorter prefix and one more token, namely the only one
    that ends there and stands beside the shorter prefix's last token.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        require_byte_level(spec)
        letters = _byte_letters()
        spelled = lambda s: bytes(letters[c] for c in s)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.tokens = {spelled(t) for t in spec["model"]["vocab"] if t not in self.specials}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(spelled(a), spelled(b)): i for i, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.tokens))
        self.special = re.compile(f"({'|'.join(map(re.escape, self.specials))})") if self.specials else None
        self.apart = Memo(self._apart)
        self.ends: dict[bytes, bytes] = {}
        self.words = Memo(self.word_prefixes)
        self.known = Memo(self.part_prefixes)

    def merged(self, word: bytes) -> list[bytes]:
        """Plain BPE: merge the pair of lowest rank, leftmost first, until none is left."""
        parts = [word[i : i + 1] for i in range(len(word))]
        ranks, never = self.ranks, len(self.ranks)
        while True:
            best = never
            for i, pair in enumerate(zip(parts, parts[1:])):
                rank = ranks.get(pair, never)
                if rank < best:
                    best, at = rank, i
            if best == never:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _apart(self, pair: tuple[bytes, bytes]) -> bool:
        left, right = pair
        return pair not in self.ranks and self.merged(left + right) == ([left, right] if left else [right])

    def byte_prefixes(self, word: bytes) -> list[int]:
        """Token counts of ``word[:0]``, ``word[:1]``, ... for a word that is merged as a whole."""
        tokens, apart, longest, ends = self.tokens, self.apart, self.longest, self.ends
        last, counts = [b""], [0]
        if len(ends) > MOST_ENDS:
            ends.clear()
        # Words share their beginnings, so the first prefixes are mostly known from earlier words.
        known = True
        for end in range(1, len(word) + 1):
            token = ends.get(word[:end]) if known else None
            if token is None:
                known = False
                for start in range(end - longest if end > longest else 0, end):
                    token = word[start:end]
                    if token in tokens and apart[last[start], token]:
                        break
                if end <= SHARED:
                    ends[word[:end]] = token
            last.append(token)
            counts.append(counts[-len(token)] + 1)
        return counts

    def word_prefixes(self, word: str) -> list[int]:
        """Token counts of the non-empty prefixes of a word that the pre-tokenizer leaves whole."""
        data = word.encode()
        counts = self.byte_prefixes(data)
        if word in CONTRACTIONS:  # which it cuts after the apostrophe if they are incomplete
            counts[2] = 2
        return counts[1:] if len(data) == len(word) else [counts[i] for i in accumulate(len(c.encode()) for c in word)]

    def part_prefixes(self, part: str) -> list[int]:
        """Token counts of every non-empty prefix of ``part``, each as a text of its own."""
        out: list[int] = []
        total, counted = 0, self.words
        if part[:1] == " " and part.split() == [part[1:]]:  # the usual case: no other white space
            for word in PRETOKENS.findall(part):
                counts = counted[word]
                out += [total + c for c in counts] if total else counts
                total += counts[-1]
            return out
        for gap, words in GAPS_AND_WORDS.findall(part):
            lead = ""
            if gap:
                # A text that ends within white space has all of it as one word. If words follow, the
                # last character goes to them if it is a space, or else stands alone.
                counts = counted[gap]
                out += [total + c for c in counts]
                lead = " " if words and gap[-1] == " " else ""
                total += (counts[-2] if len(gap) > 1 else 0) + (0 if lead else counted[gap[-1]][-1])
            for word in PRETOKENS.findall(lead + words):
                counts = counted[word]
                out += [total + c for c in counts[len(lead) :]]
                total, lead = total + counts[-1], ""
        return out

    def text_prefixes(self, text: str) -> list[list[int]]:
        """For each part of ``text`` the token counts of its prefixes, without the parts before it.

        The string of a special token is one token; a prefix that cuts it has ordinary text there.
        """
        if not self.special or not self.special.search(text):
            return list(map(self.known.__getitem__, independent_parts(text)))
        return list(self._with_specials(self.special.split(text)))

    def _with_specials(self, texts: list[str]) -> Iterator[list[int]]:
        for words, special in zip(texts[::2], [*texts[1::2], ""]):
            *parts, last = independent_parts(words + special) or [""]
            yield from map(self.known.__getitem__, parts)
            if special:
                before = last[: -len(special)]
                yield [*self.known[last][:-1], (self.known[before][-1] if before else 0) + 1]
            elif last:
                yield self.known[last]


def total_count(prefixes: Iterable[list[int]]) -> int:
    return sum(map(itemgetter(-1), prefixes))


def longest_within(prefixes: Iterable[list[int]], limit: int) -> int:
    """Characters of the longest prefix of at most ``limit`` tokens."""
    chars = used = 0
    for part in prefixes:
        if used + part[-1] > limit:
            return chars + max((i for i, n in enumerate(part, 1) if used + n <= limit), default=0)
        chars, used = chars + len(part), used + part[-1]
    return chars
