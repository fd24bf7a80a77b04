"""Allow and block rules for URLs, found in one trie by longest match.

The trie's path for a rule is the host's labels from the top-level domain down, then the segments of
the path. The rules are a list that the caller gives, so the trie is as small as that list and every
task gets a copy. One walk along a URL's host and path passes all rules that fit it; the last one is
the longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains, under a path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    next: dict[str, _Node] = field(default_factory=dict)
    # Rules that end here, by the beginning that the next segment must have.
    rules: dict[str, Rule] = field(default_factory=dict)


def _segments(path: str) -> list[str]:
    """The path's segments, each with the slash that ends it; the last one has none and may be empty."""
    parts = path.split("/")
    return [f"{p}/" for p in parts[:-1]] + parts[-1:]


class RuleTrie:
    """Rules by reversed host and path. Of two rules for the same host and path, block wins."""

    def __init__(self, rules: list[Rule]):
        self.root = _Node()
        for rule in sorted(rules, key=lambda r: r.verdict == BLOCK):
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.next.setdefault(label, _Node())
            *whole, begun = _segments(rule.path)
            node = node.next.setdefault("/", _Node())
            for segment in whole:
                node = node.next.setdefault(segment, _Node())
            node.rules[begun] = rule

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of two as long, the one with the longer host."""
        hosts, node = [], self.root
        for label in reversed(host.split(".")):
            node = node.next.get(label)
            if node is None:
                break
            if "/" in node.next:
                hosts.append(node.next["/"])
        fits: list[Rule] = []
        segments = _segments(path)
        for node in hosts:
            for segment in segments:
                fits += [rule for begun, rule in node.rules.items() if segment.startswith(begun)]
                node = node.next.get(segment)
                if node is None:
                    break
        return max(fits, key=lambda r: (len(str(r)), len(r.host)), default=None)


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(found(1), upper, upper.lower()), found(2)


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Columns of these names are replaced. A URL that no rule fits gets the verdict ``otherwise``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [trie.value.find(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r and str(r) for r in found], "verdict": [r.verdict if r else otherwise for r in found]})

    host, path = url_parts(url)
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", F.pandas_udf(judge, "rule string, verdict string")("host", "path"))
    return judged.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
