"""From delivered archive files to a tokenized corpus, with the user's own thresholds and models.

Lines keep the key of their page (archive URI and position) through all stages and are never read back from
framed text, so a page line that looks like a marker is text like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import normalize_line
from crawlsift.operators.labelled_models import LanguageVerdicts, ToxicityScores
from crawlsift.operators.language import LanguageModel
from crawlsift.operators.ordered import dense_positions
from crawlsift.operators.term_models import TermLanguageModel, TermModel, TermToxicityModel
from crawlsift.operators.tokenizer import Vocabulary, tokens
from crawlsift.operators.toxicity import ToxicityModel
from crawlsift.plans.ingest import classified_records
from crawlsift.plans.stages import USUAL, CurationSettings, detoxify, filter_lines, first_documents, tag_lines
from crawlsift.session import new_work_dir
from crawlsift.sources.deliveries import checked_deliveries, delivered_records, delivery_status, expected_archives, write_manifest
from crawlsift.sources.sinks import list_folder, write_token_jsonl
from crawlsift.sources.tables import PageSelection, keyword_list, read_table, table_files

PAGE = ["shard", "doc_pos"]
LINE = [*PAGE, "line_no"]
FINISHED = "stage string, inputs string, path string, rows_in bigint, kept bigint"


def archive_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which announced archives are missing, damaged or complete, and which came unannounced.

    Also writes the manifest of the announced archives as JSON, under a new work folder.
    """
    expected = expected_archives(read_table(spark, folder, "crawl_segments"))
    write_manifest(expected, f"{new_work_dir(spark, 'deliveries')}/manifest")
    return delivery_status(expected, checked_deliveries(read_table(spark, folder, "archive_files"))).drop("delivery_id")


def identity(value) -> str:
    """A text that changes whenever a setting, list, table or model that a stage reads does.

    Tables are known by their files' names, sizes and times, ready-made models and vocabularies by their
    entries, and trained models by the training that made them.
    """
    if isinstance(value, DataFrame):
        return repr(table_files(value))
    if isinstance(value, TermModel):
        return repr((type(value).__name__, value.labels, sorted(value.terms.items())))
    if isinstance(value, Vocabulary):
        return repr((sorted(value.pieces.items()), sorted(value.byte_ids.items())))
    if isinstance(value, (LanguageModel, ToxicityModel)):
        return repr((value.model.uid, getattr(value, "floor", None), getattr(value, "lexicon", None)))
    return repr(value)


class _Run:
    """The folder of one run: every stage's rows, and what came in, stayed and went.

    A stage is finished once its rows and counts are written; then ``finished`` tells where its rows are and
    by which ``inputs`` they were made. A run takes over the finished stages of ``earlier`` runs that were
    made by the same inputs, and reads their rows where they are.
    """

    def __init__(self, spark: SparkSession, folder: str, earlier: Iterable[str] = ()):
        self.spark, self.folder = spark, folder
        self.inputs: dict[str, str] = {}
        logs = [f"{run}/finished" for run in earlier if list_folder(spark, f"{run}/finished/stage=*/_SUCCESS")]
        # A few short rows for each run.
        found = [row for log in logs for row in spark.read.schema(FINISHED).parquet(log).collect()]
        self.earlier = {(row.stage, row.inputs): row for row in found}

    def land(self, stage: str, rows: Callable[[], DataFrame], *reads, judged: bool = False) -> DataFrame:
        """The rows of a stage, taken over from an earlier run or made by ``rows`` and written.

        ``reads`` is all that the rows depend on: names of earlier stages, settings, tables and models.
        """
        made_by = "\n".join(self.inputs[r] if isinstance(r, str) and r in self.inputs else identity(r) for r in reads)
        self.inputs[stage] = hashlib.sha256(f"{stage}\n{made_by}".encode()).hexdigest()
        known = self.earlier.get((stage, self.inputs[stage]))
        path = known.path if known else f"{self.folder}/{stage}"
        if not known:
            rows().write.parquet(path)
        landed = self.spark.read.parquet(path)
        if known:
            counts = (known.rows_in, known.kept)
        else:
            kept = F.col("drop_reason").isNull() if judged else F.lit(True)
            counts = tuple(landed.agg(F.count(F.lit(1)), F.count_if(kept)).first())
        if judged or stage == "tokens":
            name = "tokenize" if stage == "tokens" else stage
            self._row((*counts, counts[0] - counts[1]), "rows_in bigint, kept bigint, dropped bigint", f"counts/stage={name}")
        self._row((self.inputs[stage], path, *counts), "inputs string, path string, rows_in bigint, kept bigint", f"finished/stage={stage}")
        return landed

    def _row(self, values: tuple, schema: str, place: str) -> None:
        self.spark.createDataFrame([values], schema).coalesce(1).write.parquet(f"{self.folder}/{place}")

    def judge(self, stage: str, tagged: Callable[[], DataFrame], *reads) -> DataFrame:
        """Land rows with a ``drop_reason``, count them and return those without one."""
        landed = self.land(stage, tagged, *reads, judged=True)
        return landed.where(F.col("drop_reason").isNull()).drop("drop_reason")


def build_from_archives(
    segments: DataFrame,
    files: DataFrame,
    keyword_lists: DataFrame,
    vocabulary: Vocabulary,
    language: LanguageModel | LanguageVerdicts,
    toxicity: ToxicityModel | ToxicityScores,
    out_dir: str,
    settings: CurationSettings = USUAL,
    strict: bool = False,
    earlier: Iterable[str] = (),
) -> DataFrame:
    """Build the tokenized corpus of the archives that arrived complete, and return its token records.

    ``out_dir`` must be new. It receives ``deliveries`` (the state of every archive), ``unread`` (those
    missing or damaged), the rows of each stage, their ``counts`` and the JSON lines in ``tokenized``. With
    ``strict``, a missing or damaged archive fails the run before its first stage.

    ``earlier`` names the folders of earlier builds, stopped ones included. Their finished stages are used
    again where input, settings, keyword lists and models are the same, so a stopped build goes on where it
    stopped, and a changed setting costs only the stages that it reaches. These folders stay as they are and
    must be kept as long as the new build is.
    """
    run = _Run(files.sparkSession, out_dir, earlier)
    status = run.land("deliveries", lambda: delivery_status(expected_archives(segments), checked_deliveries(files)), segments, files)
    unread = run.land("unread", lambda: status.where(F.col("status").isin("missing", "damaged")), "deliveries")
    if strict and not unread.isEmpty():
        raise ValueError(f"{unread.count()} archives are missing or damaged; they are listed in {out_dir}/unread")
    boilerplate, cutoff = keyword_list(keyword_lists, "boilerplate_phrases"), keyword_list(keyword_lists, "section_cutoff_phrases")
    selection = PageSelection.from_table(keyword_lists)

    kept = F.col("outcome") == "kept"

    def records():
        archives = status.where(F.col("status") == "ok").select(F.col("uri").alias("shard"))
        found = classified_records(delivered_records(files, status), archives, selection)
        return found.select("record_id", *PAGE, *[F.when(kept, F.col(c)).alias(c) for c in ("url", "text")], "outcome")

    judged = run.land("records", records, "deliveries", vars(selection))

    def first_records():
        # A record that comes twice counts where it comes first.
        first = judged.groupBy("record_id").agg(F.min(F.struct(*PAGE)).alias("f")).select("f.*", F.lit(True).alias("first"))
        reason = F.when(F.col("first").isNull(), "repeated").when(~kept, F.col("outcome"))
        return judged.join(first, PAGE, "left").select(*PAGE, "url", "text", reason.alias("drop_reason"))

    pages = run.judge("pages", first_records, "records")
    tagged = [*LINE, "line", "drop_reason"]
    english = run.judge("line_filter", lambda: filter_lines(pages, cutoff, boilerplate, language).select(*tagged), "pages", cutoff, boilerplate, language)
    clean = run.judge("toxicity", lambda: detoxify(english, toxicity).select(*tagged), "line_filter", toxicity)
    line_settings = (settings.min_words, settings.max_punct, settings.line_bands)
    unique = run.judge("line_dedup", lambda: tag_lines(clean, LINE, boilerplate, settings).select(*tagged), "toxicity", boilerplate, line_settings)

    docs = run.land("documents", lambda: joined_lines(unique), "line_dedup")

    def distinct_documents():
        distinct = first_documents(docs, settings, PAGE).select(*PAGE, F.lit(True).alias("first"))
        return docs.join(distinct, PAGE, "left").select(*PAGE, F.when(F.col("first").isNull(), "duplicate").alias("drop_reason"))

    documents = run.judge("doc_dedup", distinct_documents, "documents", settings.doc_bands)

    def normalized_lines():
        plain = unique.join(documents, PAGE, "left_semi").select(*LINE, normalize_line("line").alias("line"))
        return plain.withColumn("drop_reason", F.when(F.col("line") == "", "empty"))

    normalized = run.judge("normalize", normalized_lines, "line_dedup", "doc_dedup")

    def token_records():
        numbered = dense_positions(joined_lines(normalized), PAGE, "id")
        return numbered.select("id", F.col("shard").alias("uri"), "doc_pos", tokens(vocabulary, "text").alias("tokens"))

    out = run.land("tokens", token_records, "normalize", vocabulary)
    write_token_jsonl(out, f"{out_dir}/tokenized")
    return out


def joined_lines(lines: DataFrame) -> DataFrame:
    """The lines of each page in order, joined with one space as ``text``."""
    bodies = lines.groupBy(*PAGE).agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("b"))
    return bodies.select(*PAGE, F.array_join(F.transform("b", lambda x: x["line"]), " ").alias("text"))


# More, shorter lines stay than by default, and lines meet from a lower similarity on.
ARCHIVE_SETTINGS = CurationSettings(min_words=4, max_punct=0.4, line_bands=(14, 9))


def archive_corpus_build(
    spark: SparkSession, folder: str, settings: CurationSettings = ARCHIVE_SETTINGS, strict: bool = False, out_dir: str | None = None, earlier: Iterable[str] = ()
) -> DataFrame:
    """The corpus of a folder's delivered archives, judged by its ready-made models ``lang-large`` and ``tox-large``.

    See ``build_from_archives`` for ``earlier``; ``out_dir`` is a new work folder unless given.
    """
    weights = read_table(spark, folder, "model_weights")
    return build_from_archives(
        read_table(spark, folder, "crawl_segments"),
        read_table(spark, folder, "archive_files"),
        read_table(spark, folder, "keyword_lists"),
        Vocabulary.from_table(read_table(spark, folder, "vocab_pieces")),
        TermLanguageModel.from_table(weights, "lang-large"),
        TermToxicityModel.from_table(weights, "tox-large"),
        out_dir or new_work_dir(spark, "archive-build"),
        settings,
        strict,
        earlier,
    )


# Lines need two words more than in the first build.
STRICTER_SETTINGS = replace(ARCHIVE_SETTINGS, min_words=6)


def corpus_rebuild_run(spark: SparkSession, folder: str, settings: CurationSettings = STRICTER_SETTINGS) -> DataFrame:
    """Build the corpus, then build it again with other settings, redoing only the stages that these reach.

    The first corpus stays. Each document of the new one comes with its id in the first (``old_id``).
    """
    first_dir = new_work_dir(spark, "archive-build")
    first = archive_corpus_build(spark, folder, out_dir=first_dir)
    rebuilt = archive_corpus_build(spark, folder, settings, earlier=[first_dir])
    return rebuilt.join(first.select(F.col("id").alias("old_id"), "uri", "doc_pos"), ["uri", "doc_pos"], "left").select(
        "id", "uri", "doc_pos", "tokens", "old_id"
    )
