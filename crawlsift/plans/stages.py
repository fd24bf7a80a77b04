"""The curation stages after ingest, and the reports and counts built on them.

Page stages (line filter, toxicity) start from the pages selected by ingest; corpus stages (line
dedup, document dedup, normalization, tokenization) start from framed stage files, one row per
line. Each stage is a DataFrame function; the ``*_stage`` jobs take a session and an input folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.minhash import BANDS, ROWS_PER_BAND
from crawlsift.functions.text import (
    NEWLINE_PATTERN,
    clean_unicode,
    contains_any,
    normalize_line,
    scrub_line,
    strip_ws,
)
from crawlsift.operators.labelled_models import LanguageVerdicts, ToxicityScores
from crawlsift.operators.language import LanguageModel, is_english
from crawlsift.operators.lines import MAX_PUNCT_PER_WORD, MIN_CHARS, MIN_WORDS, cut_sections_in_array, low_value_reason
from crawlsift.operators.near_dedup import first_wins_dedup
from crawlsift.operators.ordered import dense_positions
from crawlsift.operators.tokenizer import Vocabulary, tokens
from crawlsift.operators.toxicity import ToxicityModel, keep_line
from crawlsift.plans.dedup import LINE_KEY, with_bands
from crawlsift.plans.ingest import _inputs, selected_pages
from crawlsift.plans.models import train_language_model, train_rejecting_model, train_toxicity_model
from crawlsift.session import new_work_dir
from crawlsift.sources.sinks import (
    framed_lines,
    read_token_jsonl,
    write_framed_files,
    write_text_files,
    write_token_jsonl,
)
from crawlsift.sources.stage_files import MARKER, body_lines, classify_lines, documents, text_lines
from crawlsift.sources.tables import keyword_list, read_table

DOC_KEY = ["file_name", "doc_line"]

# Drop reasons counted per archive or file by each stage.
LINE_FILTER_REASONS = ("section_cutoff", "boilerplate", "too_short", "not_english")
TOXICITY_REASONS = ("toxic", "unscored")
LINE_DEDUP_REASONS = ("few_words", "punctuation", "boilerplate", "duplicate")


@dataclass(frozen=True)
class CurationSettings:
    """Thresholds of the line and document stages.

    ``line_bands`` and ``doc_bands`` give the number of MinHash bands and of values in each; their
    product is the number of permutations. More and shorter bands make less similar texts collide.
    """

    min_words: int = MIN_WORDS
    max_punct: float = MAX_PUNCT_PER_WORD
    line_bands: tuple[int, int] = (BANDS, ROWS_PER_BAND)
    doc_bands: tuple[int, int] = (BANDS, ROWS_PER_BAND)


USUAL = CurationSettings()


def _land(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet and read it back, so later steps reuse it instead of recomputing."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def reason_counts(tagged: DataFrame, key_col: str, reasons: tuple[str, ...]) -> DataFrame:
    """Per ``key_col``: rows, rows kept (no ``drop_reason``) and rows dropped for each reason."""
    r = F.col("drop_reason")
    return tagged.groupBy(key_col).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(r.isNull()).alias("kept"),
        *[F.count_if(r == x).alias(x) for x in reasons],
    )


def page_stage_documents(lines: DataFrame, pages: DataFrame, suffix: str) -> DataFrame:
    """Kept lines as documents of one file per archive; a page without any keeps its marker and URL."""
    bodies = lines.groupBy("shard", "doc_pos").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("b"))
    name = F.concat(F.regexp_replace("shard", "\\.warc\\.wet\\.gz$", ""), F.lit(suffix))
    return pages.select("shard", "doc_pos", "url").join(bodies, ["shard", "doc_pos"], "left").select(
        name.alias("file_name"), "doc_pos", "url",
        F.coalesce(F.transform("b", lambda x: x["line"]), F.array().cast("array<string>")).alias("body"),
    )


# ---------------------------------------------------------------- line filter and toxicity


def page_lines(pages: DataFrame, cutoff_phrases: list[str], boilerplate: list[str]) -> DataFrame:
    """Split pages into cleaned candidate lines with a drop reason.

    Per page: plain typography and NFKC (once per page, which equals doing it per line since no
    line break is created or removed), split at line breaks (``line_no`` is the 0-based index),
    strip, drop blank lines, scrub, then tag the lines from the first cutoff heading on, boilerplate
    and short lines. The cutoff works on the page's array of lines, so no shuffle is needed.
    """
    phrases = [p.lower() for p in cutoff_phrases]
    stripped = F.transform(F.split(clean_unicode("text"), NEWLINE_PATTERN, -1), strip_ws)
    cut = pages.select("shard", "doc_pos", "url", stripped.alias("__all"))
    cut = cut.withColumn("__end", F.size(cut_sections_in_array(F.col("__all"), phrases)))
    # An inner explode would make Spark test for empty arrays first, and normalize every page twice for it.
    lines = cut.select("shard", "doc_pos", "url", "__end", F.posexplode_outer("__all").alias("line_no", "raw")).where(F.col("raw") != "")
    cleaned = scrub_line("raw")
    reason = (
        F.when(F.col("line_no") >= F.col("__end"), F.lit("section_cutoff"))
        .when(contains_any(F.lower(cleaned), boilerplate), F.lit("boilerplate"))
        .when(F.char_length(cleaned) < MIN_CHARS, F.lit("too_short"))
    )
    return lines.select("shard", "doc_pos", "url", F.col("line_no").cast("int"), cleaned.alias("line"), reason.alias("drop_reason"))


def filter_lines(pages: DataFrame, cutoff_phrases: list[str], boilerplate: list[str], language: LanguageModel | LanguageVerdicts) -> DataFrame:
    """Cleaned lines with drop reasons; the language model reads only those that pass the cheap gates."""
    lines = page_lines(pages, cutoff_phrases, boilerplate)
    lines = lines.withColumn("judged", F.when(F.col("drop_reason").isNull(), F.col("line")).otherwise(""))
    scored = language.transform(lines, "judged", scrubbed=True).drop("judged")
    reason = F.coalesce(F.col("drop_reason"), F.when(~is_english(), F.lit("not_english")))
    return scored.withColumn("drop_reason", reason)


def _line_filter_inputs(spark, folder):
    wet, manifest, sel = _inputs(spark, folder)
    lists = read_table(spark, folder, "keyword_lists")
    pages = selected_pages(wet, manifest, sel)
    return pages, keyword_list(lists, "section_cutoff_phrases"), keyword_list(lists, "boilerplate_phrases")


def line_filter_stage(
    spark: SparkSession, folder: str, reject_unknown: bool = False, language: LanguageModel | LanguageVerdicts | None = None
) -> DataFrame:
    """English cleaned lines of the selected pages.

    ``language`` is a ready-made model to use instead of training one. With ``reject_unknown``, lines in none
    of the languages that the trained model knows are dropped too, instead of passing for the most similar one.

    Writes, under a new work folder: the tagged lines, per-archive counts of lines kept and dropped
    by reason (``counts``), and one framed file per archive holding its pages' kept lines
    (``files``, named ``<archive>_filtered.txt``).
    """
    out = new_work_dir(spark, "line-filter")
    language = language or (train_rejecting_model(spark, folder) if reject_unknown else train_language_model(spark, folder))
    pages, cutoff, boilerplate = _line_filter_inputs(spark, folder)
    pages = _land(pages, f"{out}/pages")
    tagged = _land(
        filter_lines(pages, cutoff, boilerplate, language).select(
            "shard", "doc_pos", "url", "line_no", "line", "drop_reason"
        ),
        f"{out}/lines",
    )
    reason_counts(tagged, "shard", LINE_FILTER_REASONS).write.parquet(f"{out}/counts")
    kept = tagged.where(F.col("drop_reason").isNull()).select("shard", "doc_pos", "url", "line_no", "line")
    write_framed_files(page_stage_documents(kept, pages, "_filtered.txt"), out)
    return kept


def detoxify(lines: DataFrame, model: ToxicityModel | ToxicityScores) -> DataFrame:
    """Lines with a toxicity score and ``drop_reason`` 'toxic' (score >= 0.5) or 'unscored'."""
    scored = model.transform(lines, "line")
    reason = F.when(F.col("score").isNull(), F.lit("unscored")).when(~keep_line(), F.lit("toxic"))
    return scored.withColumn("drop_reason", reason)


def toxicity_stage(
    spark: SparkSession, folder: str, language: LanguageModel | LanguageVerdicts | None = None, toxicity: ToxicityModel | ToxicityScores | None = None
) -> DataFrame:
    """Lines of the line filter stage that score below 0.5 for toxicity; other lines of the same
    page are never affected. Models that aren't given are trained.

    Writes, under a new work folder: the scored lines, per-archive counts of lines kept and dropped
    (``counts``), and one framed file per archive (``files``, named ``<archive>_detoxified.txt``).
    """
    out = new_work_dir(spark, "toxicity")
    pages, cutoff, boilerplate = _line_filter_inputs(spark, folder)
    pages = _land(pages, f"{out}/pages")
    english = filter_lines(pages, cutoff, boilerplate, language or train_language_model(spark, folder)).where(F.col("drop_reason").isNull())
    scored = detoxify(english.select("shard", "doc_pos", "url", "line_no", "line"), toxicity or train_toxicity_model(spark, folder))
    tagged = _land(scored.select("shard", "doc_pos", "url", "line_no", "line", "score", "drop_reason"), f"{out}/lines")
    reason_counts(tagged, "shard", TOXICITY_REASONS).write.parquet(f"{out}/counts")
    kept = tagged.where(F.col("drop_reason").isNull()).select("shard", "doc_pos", "url", "line_no", "line")
    write_framed_files(page_stage_documents(kept, pages, "_detoxified.txt"), out)
    return kept


# ---------------------------------------------------------------- line dedup


def line_dedup(stage_lines: DataFrame, boilerplate: list[str], settings: CurationSettings = USUAL) -> DataFrame:
    """Every body line of the stage files, tagged as by ``tag_lines`` in (file_name, line_no) order."""
    return tag_lines(text_lines(stage_lines), LINE_KEY, boilerplate, settings)


def tag_lines(lines: DataFrame, key: list[str], boilerplate: list[str], settings: CurationSettings = USUAL) -> DataFrame:
    """Add ``drop_reason`` to every ``line``: few_words, punctuation, boilerplate, duplicate or null.

    Low-value lines never enter the band index; the others go through corpus-wide first-wins dedup
    in the order of ``key``.
    """
    lines = lines.withColumn("drop_reason", low_value_reason("line", boilerplate, settings.min_words, settings.max_punct))
    candidates = lines.where(F.col("drop_reason").isNull())
    keyed = with_bands(candidates.select(*key, F.col("line").alias("text")), banding=settings.line_bands)
    kept = first_wins_dedup(keyed, key).withColumn("__kept", F.lit(True))
    out = lines.join(kept, key, "left")
    reason = F.coalesce(F.col("drop_reason"), F.when(F.col("__kept").isNull(), F.lit("duplicate")))
    return out.withColumn("drop_reason", reason).drop("__kept")


def _boilerplate(spark, folder):
    return keyword_list(read_table(spark, folder, "keyword_lists"), "boilerplate_phrases")


def deduped_name(file_col: str = "file_name"):
    """The file's own name with ``_deduped`` before its ending, so that different files stay apart."""
    return F.regexp_replace(file_col, "^(.*?)(\\.txt)?$", "$1_deduped$2")


def file_counts(tagged: DataFrame, stage_lines: DataFrame) -> DataFrame:
    """Per stage file, body lines kept and dropped by reason; zeros for a file without body lines."""
    counts = reason_counts(tagged, "file_name", LINE_DEDUP_REASONS)
    return stage_lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)


def surviving_lines(stage_lines: DataFrame, kept: DataFrame) -> DataFrame:
    """Stage files without the body lines that aren't in ``kept``; framing and blank lines stay."""
    keys = kept.select("file_name", "line_no", F.lit(True).alias("__k"))
    framing = (F.col("kind") != "body") | F.col("s").startswith(MARKER)
    return classify_lines(stage_lines).join(keys, ["file_name", "line_no"], "left").where(framing | F.col("__k").isNotNull())


def line_dedup_stage(spark: SparkSession, folder: str, settings: CurationSettings = USUAL) -> DataFrame:
    """Body lines that are not low-value and share no band with an earlier kept line.

    Writes, under a new work folder: the tagged body lines, per-file counts by reason (``counts``)
    and each stage file again with only its kept body lines, markers, URL and blank lines carried
    over (``files``, with ``_deduped`` in the name).
    """
    stage = read_table(spark, folder, "stage_lines")
    out = new_work_dir(spark, "line-dedup")
    tagged = _land(line_dedup(stage, _boilerplate(spark, folder), settings).select("file_name", "line_no", "line", "drop_reason"), f"{out}/lines")
    file_counts(tagged, stage).write.parquet(f"{out}/counts")
    kept = tagged.where(F.col("drop_reason").isNull()).select("file_name", "line_no", "line")
    carried = surviving_lines(stage, kept)
    write_text_files(carried.select(deduped_name().alias("file_name"), "line_no", "line"), f"{out}/files")
    return kept


def line_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage file: body lines, lines dropped by each reason, and lines kept by the line dedup.

    A file without body lines has a row of zeros.
    """
    stage = read_table(spark, folder, "stage_lines")
    return file_counts(line_dedup(stage, _boilerplate(spark, folder)), stage)


# ---------------------------------------------------------------- document dedup


def corpus_documents(stage_lines: DataFrame) -> DataFrame:
    """Documents with at least one body line, body joined with one space."""
    docs = documents(stage_lines, sep=" ")
    return docs.where(F.col("n_lines") > 0).select("file_name", "doc_line", "url", "text")


def doc_dedup(stage_lines: DataFrame) -> DataFrame:
    """Documents kept by first-wins band dedup in (file_name, doc_line) order."""
    return first_documents(corpus_documents(stage_lines)).select(*DOC_KEY, "url", "text")


def first_documents(docs: DataFrame, settings: CurationSettings = USUAL, key: list[str] = DOC_KEY) -> DataFrame:
    """Documents (``key`` and ``text``) without those that share a band with an earlier kept one."""
    keyed = with_bands(docs.select(*key, "text"), banding=settings.doc_bands)
    return docs.join(first_wins_dedup(keyed, key), key, "left_semi")


def corpus_file_lines(docs: DataFrame) -> DataFrame:
    """The corpus file: documents in corpus order, framed; ``text`` holds their lines."""
    ordered = dense_positions(docs.select(*DOC_KEY, "url", "text"), DOC_KEY, "pos")
    body = F.split("text", "\n").alias("body")
    return framed_lines(ordered.select(F.lit(CORPUS_FILE).alias("file_name"), "pos", "url", body), order_col="pos")


CORPUS_FILE = "global_deduplicated.txt"
NORMALIZED_FILE = "normalized.txt"


def doc_dedup_stage(spark: SparkSession, folder: str, settings: CurationSettings = USUAL) -> DataFrame:
    """The first document of each group of near-duplicate documents, in corpus order.

    Writes, under a new work folder: the kept documents, the corpus file of kept documents in
    corpus order with their body lines (``global_deduplicated.txt`` in ``files``) and
    one row of counts: documents, unique and duplicate (``counts``).
    """
    stage = read_table(spark, folder, "stage_lines")
    out = new_work_dir(spark, "doc-dedup")
    docs = _land(documents(stage, sep="\n").where(F.col("n_lines") > 0), f"{out}/all_documents")
    joined = docs.withColumn("text", F.replace("text", F.lit("\n"), F.lit(" ")))
    kept = _land(first_documents(joined, settings).select(*DOC_KEY, "url", "text"), f"{out}/documents")
    n_docs, n_kept = docs.count(), kept.count()
    spark.createDataFrame([(n_docs, n_kept, n_docs - n_kept)], "documents bigint, unique_docs bigint, duplicate_docs bigint").write.parquet(
        f"{out}/counts"
    )
    write_text_files(corpus_file_lines(docs.join(kept.select(*DOC_KEY), DOC_KEY, "left_semi")), f"{out}/files")
    return kept


# ---------------------------------------------------------------- normalization


def normalize_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized body lines of the stage files.

    Writes, under a new work folder: the normalized body lines, the normalized corpus file in
    (file_name, line_no) order with markers, URL and blank lines carried over
    (``normalized.txt`` in ``files``) and one row of counts of body lines in,
    kept and removed (``counts``).
    """
    stage = read_table(spark, folder, "stage_lines")
    out = new_work_dir(spark, "normalize")
    classified = classify_lines(stage)
    is_body = (F.col("kind") == "body") & ~F.col("s").startswith(MARKER)
    lines = _land(
        classified.select(
            "file_name", "line_no", is_body.alias("body"), F.when(is_body, normalize_line("s")).otherwise(F.col("line")).alias("line")
        ),
        f"{out}/lines",
    )
    lines.where("body").agg(
        F.count(F.lit(1)).alias("lines_in"), F.count_if(F.col("line") != "").alias("kept"), F.count_if(F.col("line") == "").alias("removed")
    ).write.parquet(f"{out}/counts")
    carried = lines.where(~F.col("body") | (F.col("line") != ""))
    ordered = dense_positions(carried.select("file_name", "line_no", "line"), ["file_name", "line_no"], "pos")
    write_text_files(ordered.withColumn("file_name", F.lit(NORMALIZED_FILE)), f"{out}/files", order_col="pos")
    return lines.where(F.col("body") & (F.col("line") != "")).select("file_name", "line_no", "line")


# ---------------------------------------------------------------- tokenization


def numbered_documents(stage_lines: DataFrame) -> DataFrame:
    """Non-empty documents with gap-free ids in (file_name, doc_line) order."""
    docs = corpus_documents(stage_lines).select(*DOC_KEY, "text")
    return dense_positions(docs, DOC_KEY, "id")


def tokenized_documents(stage_lines: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``id``, ``file_name``, ``doc_line`` and subword ``tokens`` of every non-empty document."""
    return numbered_documents(stage_lines).select("id", *DOC_KEY, tokens(vocab, "text").alias("tokens"))


def _vocab(spark, folder):
    return Vocabulary.from_table(read_table(spark, folder, "vocab_pieces"))


def tokenize_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Token records (id, tokens) of the stage-file documents.

    Writes, under a new work folder: the token records, the JSON lines in id order
    (``tokenized``) and the count of documents tokenized (``counts``).
    """
    out = new_work_dir(spark, "tokenize")
    toks = _land(tokenized_documents(read_table(spark, folder, "stage_lines"), _vocab(spark, folder)), f"{out}/records")
    write_token_jsonl(toks.select("id", "tokens"), f"{out}/tokenized")
    spark.createDataFrame([(toks.count(),)], "documents_tokenized bigint").write.parquet(f"{out}/counts")
    return toks.select("id", "tokens")


def token_jsonl_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token records as JSON lines in id order and return the lines read back."""
    toks = tokenized_documents(read_table(spark, folder, "stage_lines"), _vocab(spark, folder))
    out_dir = new_work_dir(spark, "tokens")
    write_token_jsonl(toks.select("id", "tokens"), out_dir)
    return read_token_jsonl(spark, out_dir)


def token_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage file: documents, tokens, and per-document minimum, maximum and mean token count."""
    toks = tokenized_documents(read_table(spark, folder, "stage_lines"), _vocab(spark, folder))
    sized = toks.select("file_name", F.size("tokens").cast("bigint").alias("n"))
    agg = sized.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n").alias("n_tokens"),
        F.min("n").alias("min_tokens"),
        F.max("n").alias("max_tokens"),
    )
    return agg.withColumn("mean_tokens", (F.col("n_tokens") / F.col("n_docs")).cast("double"))


# ---------------------------------------------------------------- corpus totals


def corpus_totals(stage_lines: DataFrame) -> DataFrame:
    """One row: documents, unique and duplicate documents, normalized lines in/kept/removed and
    documents tokenized (every non-empty document gets an id)."""
    docs = corpus_documents(stage_lines)
    n_docs = docs.agg(F.count(F.lit(1)).alias("documents"))
    unique = doc_dedup(stage_lines).agg(F.count(F.lit(1)).alias("unique_docs"))
    lines = body_lines(stage_lines).select(normalize_line("line").alias("n"))
    norm = lines.agg(F.count(F.lit(1)).alias("norm_lines_in"), F.count_if(F.col("n") != "").alias("norm_lines_kept"))
    row = _one_row_join([n_docs, unique, norm])
    return row.select(
        F.col("documents").cast("bigint"),
        F.col("unique_docs").cast("bigint"),
        (F.col("documents") - F.col("unique_docs")).cast("bigint").alias("duplicate_docs"),
        F.col("norm_lines_in").cast("bigint"),
        F.col("norm_lines_kept").cast("bigint"),
        (F.col("norm_lines_in") - F.col("norm_lines_kept")).cast("bigint").alias("norm_lines_removed"),
        F.col("documents").cast("bigint").alias("tokenized_docs"),
    )


def _one_row_join(frames: list[DataFrame]) -> DataFrame:
    """Join single-row aggregates side by side on a constant key (each side is exactly one row)."""
    out = frames[0].withColumn("__k", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("__k", F.lit(1))), "__k")
    return out.drop("__k")


def corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus totals over the stage files."""
    return corpus_totals(read_table(spark, folder, "stage_lines"))
