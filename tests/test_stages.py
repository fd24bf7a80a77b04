"""Corpus stages against single-process models of their rules, on sf0.01 and the odd tables."""

import json
import os

import brute
import pytest
from pyspark.sql import functions as F

from crawlsift.plans import stages

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_normalize_stage(spark, folder):
    want = []
    for f, no, s in brute.body_lines(folder):
        n = brute.normalize_line(s)
        if n:
            want.append((f, no, n))
    got = sorted(map(tuple, stages.normalize_stage(spark, folder).collect()))
    assert got == sorted(want)


def test_doc_dedup_stage(spark, folder):
    docs = sorted(brute.documents(folder).items())
    items = [(key, " ".join(s for _, s in body)) for key, (_, body) in docs if body]
    kept = set(brute.greedy(items))
    want = sorted((f, d, url, " ".join(s for _, s in body)) for (f, d), (url, body) in docs if (f, d) in kept)
    got = sorted(map(tuple, stages.doc_dedup_stage(spark, folder).collect()))
    assert got == want


def test_token_jsonl_write_round_trip(spark, folder):
    df = stages.token_jsonl_write(spark, folder)
    written = df.collect()
    # Reading the part files in name order gives ascending ids.
    in_file_order = []
    for path in sorted(df.inputFiles()):
        with open(path.removeprefix("file:")) as fh:
            in_file_order += [json.loads(line)["id"] for line in fh]
    assert in_file_order == list(range(len(in_file_order)))
    ids = [json.loads(r.line)["id"] for r in written]
    assert sorted(ids) == list(range(len(ids)))
    numbered = {r.id: list(r.tokens) for r in stages.tokenize_stage(spark, folder).collect()}
    assert {json.loads(r.line)["id"]: json.loads(r.line)["tokens"] for r in written} == numbered
    assert all(list(json.loads(r.line)) == ["id", "tokens"] for r in written)


def test_corpus_counts(spark, folder):
    docs = sorted(brute.documents(folder).items())
    items = [(key, " ".join(s for _, s in body)) for key, (_, body) in docs if body]
    unique = len(brute.greedy(items))
    body = brute.body_lines(folder)
    kept = sum(1 for _, _, s in body if brute.normalize_line(s))
    want = (len(items), unique, len(items) - unique, len(body), kept, len(body) - kept, len(items))
    r = stages.corpus_counts(spark, folder).collect()
    assert len(r) == 1
    got = tuple(r[0][c] for c in ["documents", "unique_docs", "duplicate_docs", "norm_lines_in", "norm_lines_kept",
                                  "norm_lines_removed", "tokenized_docs"])
    assert got == want


def _normalize_lower(text):
    text = brute.clean_unicode(text)
    text = brute.URL_RE.sub("", text)
    text = brute.TAG_RE.sub("", text)
    text = brute.NON_ASCII_RE.sub("", text)
    return " ".join(text.split()).lower()


def test_boilerplate_candidates(spark, folder):
    import re

    from crawlsift.plans import pages

    hosts, page_sets = {}, {}
    for r in brute.distinct_records(folder):
        host = brute.host_of(r["target_uri"]) if r["record_type"] == "conversion" else None
        if host is None:
            continue
        text = r["payload"].decode("utf-8", "ignore")
        for raw in re.split(r"\r\n|\r|\n", text):
            line = _normalize_lower(raw)
            if line:
                hosts.setdefault(line, set()).add(host)
                page_sets.setdefault(line, set()).add(r["record_id"])
    want = sorted((line, len(h), len(page_sets[line])) for line, h in hosts.items() if len(h) >= 20)
    got = sorted(map(tuple, pages.boilerplate_candidates(spark, folder).select("line", "n_hosts", "n_pages").collect()))
    assert got == want


def _framing_issues(folder):
    by_file = {}
    for r in brute.rows(folder, "stage_lines"):
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    out = set()
    for f, rows in by_file.items():
        rows.sort()
        marks = [no for no, line in rows if line.strip() == "[DOC_START]"]
        first = marks[0] if marks else None
        nonblank = [(no, line.strip()) for no, line in rows if line.strip()]
        after_marker_first = set()
        for i, (no, s) in enumerate(nonblank):
            if s != "[DOC_START]":
                continue
            nxt = nonblank[i + 1] if i + 1 < len(nonblank) else None
            if nxt is None or nxt[1] == "[DOC_START]":
                out.add((f, no, "empty_document"))
            elif nxt[1].startswith("URL:"):
                after_marker_first.add(nxt[0])
                nxt2 = nonblank[i + 2] if i + 2 < len(nonblank) else None
                if nxt2 is None or nxt2[1] == "[DOC_START]":
                    out.add((f, no, "empty_document"))
            if nxt is None or not nxt[1].startswith("URL:"):
                out.add((f, no, "missing_url"))
        for no, line in rows:
            s = line.strip()
            if s and (first is None or no < first):
                out.add((f, no, "text_before_marker"))
            if line != "[DOC_START]" and s == "[DOC_START]":
                out.add((f, no, "marker_padded"))
            if "\r" in line:
                out.add((f, no, "carriage_return"))
            if s.startswith("URL:"):
                if not s.startswith("URL: "):
                    out.add((f, no, "url_no_space"))
                if no not in after_marker_first:
                    out.add((f, no, "url_in_body"))
    return out


def _work_dir(df, table):
    return df.inputFiles()[0].rsplit(f"/{table}/", 1)[0]


def _read_file(spark, out, name):
    from crawlsift.sources.sinks import read_text_files

    return [r.line for r in read_text_files(spark, f"{out}/files").where(F.col("file_name") == name).orderBy("line_no").collect()]


def test_line_dedup_stage_writes_counts_and_framed_files(spark, folder):
    kept = stages.line_dedup_stage(spark, folder)
    out = _work_dir(kept, "lines")
    counts = spark.read.parquet(f"{out}/counts").select("file_name", "total", "few_words", "punctuation", "boilerplate", "duplicate", "kept")
    want = stages.line_stage_counts(spark, folder)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.select(*counts.columns).collect()))
    # Each written file holds the input file's non-body lines and its kept body lines, in order.
    kept_keys = {(r.file_name, r.line_no) for r in kept.collect()}
    by_file = {}
    for r in brute.rows(folder, "stage_lines"):
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    name, rows = sorted(by_file.items())[0]
    expect = []
    for no, line in sorted(rows):
        s = line.strip()
        is_body = bool(s) and s != "[DOC_START]" and not s.startswith("URL:")
        if not is_body or (name, no) in kept_keys:
            expect.append(line)
    assert _read_file(spark, out, name.removesuffix(".txt") + "_deduped.txt") == expect


def test_doc_dedup_stage_writes_the_corpus_file(spark, folder):
    kept = stages.doc_dedup_stage(spark, folder)
    out = _work_dir(kept, "documents")
    docs = brute.documents(folder)
    keys = sorted((r.file_name, r.doc_line) for r in kept.collect())
    expect = []
    for key in keys:
        url, body = docs[key]
        expect += ["[DOC_START]", f"URL: {url or ''}", *[s for _, s in body], ""]
    assert _read_file(spark, out, stages.CORPUS_FILE) == expect
    c = spark.read.parquet(f"{out}/counts").first()
    n_docs = sum(1 for _, (_, body) in docs.items() if body)
    assert (c.documents, c.unique_docs, c.duplicate_docs) == (n_docs, len(keys), n_docs - len(keys))


def test_normalize_and_tokenize_stages_write_outputs(spark, folder):
    norm = stages.normalize_stage(spark, folder)
    out = _work_dir(norm, "lines")
    c = spark.read.parquet(f"{out}/counts").first()
    body = brute.body_lines(folder)
    assert (c.lines_in, c.kept, c.removed) == (len(body), norm.count(), len(body) - norm.count())
    corpus = _read_file(spark, out, stages.NORMALIZED_FILE)
    assert sum(1 for line in corpus if line.strip() == "[DOC_START]") == sum(
        1 for r in brute.rows(folder, "stage_lines") if r["line"].strip() == "[DOC_START]"
    )
    toks = stages.tokenize_stage(spark, folder)
    tout = _work_dir(toks, "records")
    assert spark.read.parquet(f"{tout}/counts").first().documents_tokenized == toks.count()
    assert spark.read.json(f"{tout}/tokenized").count() == toks.count()


def test_line_filter_and_toxicity_stages_write_counts_and_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for job, reasons in [
        (stages.line_filter_stage, stages.LINE_FILTER_REASONS),
        (stages.toxicity_stage, stages.TOXICITY_REASONS),
    ]:
        kept = job(spark, folder)
        out = _work_dir(kept, "lines")
        counts = spark.read.parquet(f"{out}/counts").collect()
        assert all(r.total == r.kept + sum(r[x] for x in reasons) for r in counts)
        assert sum(r.kept for r in counts) == kept.count()
        files = os.listdir(f"{out.removeprefix('file:')}/files")
        assert {r.shard.removesuffix(".warc.wet.gz") for r in kept.select("shard").distinct().collect()} <= {
            f.removeprefix("file_name=").rsplit("_", 1)[0] for f in files
        }


def test_token_length_stats_aggregate_the_token_records(spark, folder):
    toks = stages.tokenize_stage(spark, folder).collect()
    docs = {r.id: len(r.tokens) for r in toks}
    files = {}
    numbered = stages.numbered_documents(spark.read.parquet(f"{folder}/stage_lines.parquet")).collect()
    for r in numbered:
        files.setdefault(r.file_name, []).append(docs[r.id])
    want = {f: (len(v), sum(v), min(v), max(v), sum(v) / len(v)) for f, v in files.items()}
    got = {r.file_name: (r.n_docs, r.n_tokens, r.min_tokens, r.max_tokens, r.mean_tokens)
           for r in stages.token_length_stats(spark, folder).collect()}
    assert got.keys() == want.keys()
    for f, w in want.items():
        assert got[f][:4] == w[:4] and abs(got[f][4] - w[4]) < 1e-9


def test_stage_metrics_rerun_replaces_its_rows(spark, data_dir, tmp_path):
    from crawlsift.plans.runs import METRICS_SCHEMA
    from crawlsift.sources.sinks import write_metrics

    out = str(tmp_path / "metrics")
    cols = "run_id string, stage string, shard string, unit string, total bigint, kept bigint, removed bigint"
    first = [("r1", "ingest", "a", "record", 5, 3, 2), ("r1", "normalize", None, "line", 9, 8, 1)]
    write_metrics(spark.createDataFrame(first, cols), out)
    write_metrics(spark.createDataFrame([("r1", "ingest", "a", "record", 6, 4, 2)], cols), out)
    got = sorted(map(tuple, spark.read.schema(METRICS_SCHEMA).parquet(out).select(*[c.split()[0] for c in cols.split(", ")]).collect()),
                 key=str)
    assert got == sorted([("r1", "ingest", "a", "record", 6, 4, 2), ("r1", "normalize", None, "line", 9, 8, 1)], key=str)


def test_lines_that_only_start_like_a_marker_stay_framing_and_files_stay_apart(spark, tmp_path):
    rows = [(f"{d}/a_{d}.txt", i, line) for d in ("filtered", "detoxified")
            for i, line in enumerate(["[DOC_START]", "[DOC_START] torn marker of this test file", f"{d} keeps one line of its own here"], 1)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/stage_lines.parquet")
    lists = spark.createDataFrame([("boilerplate_phrases", "cookie", None)], "list_name string, keyword string, weight double")
    lists.write.parquet(f"{tmp_path}/keyword_lists.parquet")
    kept = stages.line_dedup_stage(spark, str(tmp_path))
    assert sorted((r.file_name, r.line_no) for r in kept.collect()) == [("detoxified/a_detoxified.txt", 3), ("filtered/a_filtered.txt", 3)]
    out = _work_dir(kept, "lines")
    for d in ("filtered", "detoxified"):
        assert _read_file(spark, out, f"{d}/a_{d}_deduped.txt") == [line for name, _, line in rows if name.startswith(d)]
    assert {r.line_no for r in stages.normalize_stage(spark, str(tmp_path)).collect()} == {3}


def test_pages_are_normalized_once(spark):
    pages = spark.createDataFrame([("a", 0, "u", "one two\n\ntwo ﬁne words"), ("a", 1, "u", "")], "shard string, doc_pos int, url string, text string")
    lines = stages.page_lines(pages, ["end"], ["advert"])
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(0, "one two"), (2, "two fine words")]
