"""Filtering of whole text files: hand-made files with known results, and the files and counts written."""

from crawlsift.operators.term_models import TermLanguageModel
from crawlsift.plans import file_filter

# A made-up model that takes lines with the word "good" for English.
MODEL = TermLanguageModel({("en", "good"): 5.0, ("en", ""): 0.0, ("xx", ""): 1.0})


def test_heading_ends_the_file(spark):
    # Made-up files; the first has a page line that looks like a marker, before and after its heading.
    first = ["[DOC_START]", "URL: http://a.test/", "Good <b>words</b> here", "bad words here", " ", "ＵRL: good", "[DOC_START]",
             "good", "good ad here", " See Also ", "good words later", "[DOC_START]", "URL: http://b.test/", "good words"]
    second = ["[DOC_START]", "URL: see also", "url: good words"]
    rows = [(name, i, line) for name, lines in (("f1", first), ("f2", second)) for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(5)
    found = file_filter.filter_files(lines, ["see also"], ["ad here"], MODEL)
    kept = [(r.file_name, r.line_no, r.line) for r in found.where("kept").orderBy("file_name", "line_no").collect()]
    assert kept == [
        ("f1", 1, "[DOC_START]"), ("f1", 2, "URL: http://a.test/"), ("f1", 3, "Good words here"), ("f1", 6, "URL: good"), ("f1", 7, "[DOC_START]"),
        ("f2", 1, "[DOC_START]"), ("f2", 2, "URL: see also"), ("f2", 3, "url: good words"),
    ]
    assert found.count() == len(rows) - 1


def test_one_filtered_file_per_extracted_file(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(file_filter, "new_work_dir", lambda spark, name: str(tmp_path / name))
    kept = file_filter.original_filter_run(spark, sf001).collect()
    out = tmp_path / "file-filter"
    extracted = {r[0] for r in spark.read.parquet(f"{out}/extracted").select("file_name").collect()}
    written = {p.name.removeprefix("file_name=") for p in (out / "files").glob("file_name=*")}
    assert written == {name.replace("_extracted.txt", "_filtered.txt") for name in extracted} == {r.file_name for r in kept}
    assert spark.read.text(f"{out}/files").count() == len(kept)
    counts = spark.read.parquet(f"{out}/counts").collect()
    assert sum(r.kept for r in counts) == sum(r.line != "[DOC_START]" and not r.line.startswith("URL: ") for r in kept) > 0
