"""What became of each crawled page, against the raw archives and the corpus itself."""

import re

import brute
import pytest
from test_archives import latest_pages

from crawlsift.plans import archives, page_trace

LINE_COUNTS = ("page_lines", "filtered_lines", "safe_lines", "unique_lines")


def failed_list(folder):
    """The first keyword list whose rule a page breaks."""
    names = ("url_includes", "url_excludes", "required_page_keywords", "exclude_page_keywords")
    words = {name: brute.keywords(folder, name) for name in names}

    def failed(url, text):
        form, lowered = url.lower().replace("_", " ").replace("-", " "), text.lower()
        tests = (
            any(w in form for w in words["url_includes"]), not any(w in form for w in words["url_excludes"]),
            all(w in lowered for w in words["required_page_keywords"]), not any(w in lowered for w in words["exclude_page_keywords"]),
        )
        return next((name for name, passed in zip(names, tests) if not passed), None)

    return failed


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_page_has_its_outcome(spark, data_dir, which, tmp_path):
    folder = f"{data_dir}/{which}"
    trace = {(r.uri, r.doc_pos): r for r in page_trace.corpus_page_trace(spark, folder).collect()}
    pages, failed = {(uri, place): (url, text) for uri, place, url, text in latest_pages(folder)}, failed_list(folder)
    assert {key for key, r in trace.items() if r.outcome not in ("no_url", "no_text")} == set(pages)
    for key, (url, text) in pages.items():
        row, rule = trace[key], failed(url, text)
        assert row.url == url
        if rule or row.outcome == "repeated":
            assert row.outcome == (rule or "repeated") and all(row[c] is None for c in LINE_COUNTS)
            continue
        counts = [row[c] for c in LINE_COUNTS]
        assert counts == sorted(counts, reverse=True)
        assert counts[0] == sum(bool(line.strip()) for line in re.split("\r\n|\r|\n", brute.clean_unicode(text)))
        stages = dict(zip(("line_filter", "toxicity", "line_dedup"), counts[1:]))
        assert row.outcome == next((s for s, left in stages.items() if not left), row.outcome)
        assert 0 not in counts or row.outcome in stages
    documents = archives.archive_corpus_build(spark, folder).collect()
    assert {(r.uri, r.doc_pos, r.id) for r in documents} == {(*key, r.id) for key, r in trace.items() if r.outcome == "corpus"}
    assert all(r.id is None for r in trace.values() if r.outcome != "corpus")
