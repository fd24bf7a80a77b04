"""Straightforward single-process versions of the jobs, used as test oracles on small inputs."""

from __future__ import annotations

import hashlib
import re
import unicodedata

import pyarrow.parquet as pq

P = 2147483647
URL_RE = re.compile(r"(?:https?://|www\.)\S+", re.IGNORECASE)
TAG_RE = re.compile(r"<[^>]+>")
NON_ASCII_RE = re.compile(r"[^\x20-\x7E]+")


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def h32(x: str) -> int:
    return int(hashlib.md5(x.encode("utf-8")).hexdigest()[:8], 16)


A = [h32(f"a{i}") % (P - 1) + 1 for i in range(128)]
B = [h32(f"b{i}") % P for i in range(128)]


def signature(text: str) -> list[int]:
    hs = [h32(w) for w in set(text.split())]
    return [min((a * h + b) % P for h in hs) for a, b in zip(A, B)]


def bands(sig, n=9, r=13):
    return [tuple(sig[j * r:(j + 1) * r]) for j in range(n)]


def greedy(items):
    """items: list of (key, text) in order; returns kept keys."""
    index = set()
    kept = []
    for key, text in items:
        bs = [(j, b) for j, b in enumerate(bands(signature(text)))]
        if any(x in index for x in bs):
            continue
        kept.append(key)
        index.update(bs)
    return kept


def pages(folder):
    seen = set()
    out = []
    for r in rows(folder, "wet_records"):
        if r["record_id"] in seen:
            continue
        seen.add(r["record_id"])
        if r["record_type"] != "conversion" or not r["target_uri"]:
            continue
        text = r["payload"].decode("utf-8", "ignore").strip()
        if not text:
            continue
        out.append((r["shard"], r["doc_pos"], r["target_uri"], text, r["record_id"]))
    return sorted(out)


def body_lines(folder):
    out = []
    for r in rows(folder, "stage_lines"):
        s = r["line"].strip()
        if not s or s == "[DOC_START]" or s.startswith("URL:"):
            continue
        out.append((r["file_name"], r["line_no"], s))
    return sorted(out)


# Line separators, curly quotes and dashes with their plain forms.
PLAIN = str.maketrans("\u2028\u2029\u201c\u201d\u2018\u2019\u2013\u2014", "  \"\"''--")


def clean_unicode(text):
    return unicodedata.normalize("NFKC", text.translate(PLAIN))


def normalize_line(text):
    text = clean_unicode(text)
    text = URL_RE.sub("", text)
    text = NON_ASCII_RE.sub("", text)
    return " ".join(text.split())


def keywords(folder, list_name):
    out = set()
    for r in rows(folder, "keyword_lists"):
        if r["list_name"] == list_name and r["keyword"] is not None:
            k = r["keyword"].strip().lower()
            if k:
                out.add(k)
    return sorted(out)


def documents(folder, sep=" "):
    """Documents of stage files: {(file, doc_line): (url, [body lines])} including empty ones."""
    by_file = {}
    for r in rows(folder, "stage_lines"):
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    docs = {}
    for f, lines in by_file.items():
        cur = (f, 1)
        pre = True
        for no, line in sorted(lines):
            s = line.strip()
            if s == "[DOC_START]":
                cur = (f, no)
                pre = False
                docs[cur] = [None, []]
                continue
            if cur not in docs:
                docs[cur] = [None, []]
            if s.startswith("URL:"):
                if docs[cur][0] is None:
                    docs[cur][0] = s[4:].strip()
            elif s:
                docs[cur][1].append((no, s))
        if pre and (f, 1) in docs and not docs[(f, 1)][1]:
            pass
    return {k: v for k, v in docs.items() if v[1] or _is_marker_doc(k, by_file)}


def _is_marker_doc(key, by_file):
    f, no = key
    return any(n == no and line.strip() == "[DOC_START]" for n, line in by_file[f])


def host_of(url):
    if url is None or "://" not in url:
        return None
    rest = url.split("://", 1)[1]
    for i, ch in enumerate(rest):
        if ch in "/?#:":
            return rest[:i].lower()
    return rest.lower()


def distinct_records(folder):
    seen, out = set(), []
    for r in rows(folder, "wet_records"):
        if r["record_id"] not in seen:
            seen.add(r["record_id"])
            out.append(r)
    return out


def selection(folder):
    inc = keywords(folder, "url_includes")
    exc = keywords(folder, "url_excludes")
    req = keywords(folder, "required_page_keywords")
    bad = keywords(folder, "exclude_page_keywords")

    def kept(url, text):
        form = url.lower().replace("_", " ").replace("-", " ")
        low = text.lower()
        return (any(k in form for k in inc) and not any(k in form for k in exc)
                and all(k in low for k in req) and not any(k in low for k in bad))

    return kept


def components(items):
    """items: list of (key, text); returns {key: (first key of its component, component size)}
    for components linked by shared bands (union-find)."""
    parent = {k: k for k, _ in items}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    owner = {}
    for key, text in items:
        if not text.split():
            continue
        for b in enumerate(bands(signature(text))):
            if b in owner:
                ra, rb = find(owner[b]), find(key)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
            else:
                owner[b] = key
    roots = {k: find(k) for k in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    firsts = {}
    for k, r in roots.items():
        firsts[r] = min(firsts.get(r, k), k)
    return {k: (firsts[r], sizes[r]) for k, r in roots.items()}
