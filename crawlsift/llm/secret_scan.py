"""Secrets in texts: clear findings, and weak ones that other parts of a credential confirm.

Clear findings are key assignments, access keys and long hexadecimal strings. A client name, a random
looking string or an address alone means little, so these are reported only where the other parts of
a credential stand within ``SCOPE`` characters, from the end of one to the start of the next: a name
needs a secret, a secret a name, and an address both.

Parts meet in an interval join. The text of a document is cut into cells of ``SCOPE`` characters, and
each cell gives the smallest start and the largest end of the parts of each role that touch it to itself
and its two neighbours. A part that has a fitting one in reach finds it by these, so no pairs are made
and a document with very many parts spreads over its cells. Places of matches are running sums over one
text's matches. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.tables import land

SCOPE = 200


@dataclass(frozen=True)
class Pattern:
    """What to look for. A match counts if ``group`` has at least ``least`` characters and, where given,
    the match also fits ``also``. Matches that don't count still use up their text."""

    kind: str
    role: str
    regex: str
    least: int
    group: int = 0
    also: str | None = None


CLEAR = (
    Pattern("assign", "secret", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Pattern("access", "name", r"AKIA[A-Z0-9]+", 16),
    # A run of hexadecimal digits can only match as a whole, so short ones need not be collected.
    Pattern("hex", "secret", r"[0-9a-f]{32,}+", 32),
)
WEAK = (
    Pattern("client", "name", r"""(?i:client_?id|user_?name|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]+""", 8),
    Pattern("random", "secret", r"[A-Za-z0-9+/_=-]{24,}+", 24, also=r"(?s)^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
    Pattern("endpoint", "address", r"""https?://[^\s"'<>]+""", 12),
)


def find_matches(text: Column, pattern: Pattern) -> Column:
    """Matches as an array of (rank, place, gap, length, counts): the pattern's rank, which match it is,
    the characters since the match before, its own characters, and whether it counts."""
    regex = F.lit(pattern.regex)
    rank = [p.kind for p in CLEAR + WEAK].index(pattern.kind)
    matches, between = F.regexp_extract_all(text, regex, F.lit(0)), F.split(text, pattern.regex)
    counted = F.regexp_extract_all(text, regex, F.lit(pattern.group))
    # Zipped, since a lambda would compute any other array again for each match. The gap after the last match has none.
    rows = F.filter(F.arrays_zip(matches.alias("match"), between.alias("gap"), counted.alias("counted")), lambda r: r["match"].isNotNull())

    def described(r: Column, i: Column) -> Column:
        counts = F.length(r["counted"]) >= pattern.least
        return F.struct(
            F.lit(rank).alias("rank"), i.alias("place"), F.length(r["gap"]).alias("gap"), F.length(r["match"]).alias("length"),
            (counts & r["match"].rlike(pattern.also) if pattern.also else counts).alias("counts"),
        )

    return F.when(text.rlike(pattern.regex), F.transform(rows, described)).otherwise(F.array().cast(MATCHES))


def place_spans(matches: DataFrame) -> DataFrame:
    """``matches(id, text_key, match)`` that count, as ``span``: start, rank, kind, role and end in code
    points, the end exclusive. A match ends after all gaps and matches of its pattern so far."""
    so_far = Window.partitionBy("id", "text_key", "match.rank").orderBy("match.place").rowsBetween(Window.unboundedPreceding, 0)
    ended = matches.withColumn("end", F.sum(F.col("match.gap") + F.col("match.length")).over(so_far).cast("int")).where("match.counts")
    named = lambda of: F.element_at(F.array(*(F.lit(getattr(p, of)) for p in CLEAR + WEAK)), F.col("match.rank") + 1).alias(of)
    start = (F.col("end") - F.col("match.length")).alias("start")
    return ended.select("id", "text_key", F.struct(start, F.col("match.rank").alias("rank"), named("kind"), named("role"), "end").alias("span"))


MATCHES = "array<struct<rank:int,place:int,gap:int,length:int,counts:boolean>>"
SPANS = "array<struct<start:int,rank:int,kind:string,role:string,end:int>>"


def spans_text(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def confirmed(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak rows of ``parts(id, text_key, span)`` whose complementary parts are in reach."""
    same = ["text_key", "cell"]
    placed = parts.select("id", "text_key", "span", F.explode(F.sequence(F.floor(F.col("span.start") / scope), F.floor(F.col("span.end") / scope))).alias("cell"))
    ends = placed.groupBy("id", *same, F.col("span.role").alias("role")).agg(F.min("span.start").alias("first"), F.max("span.end").alias("last"))
    reach = ends.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    p, r = placed.where(F.col("span.kind").isin([w.kind for w in WEAK])).alias("p"), reach.alias("r")
    meets = F.col("p.id").eqNullSafe(F.col("r.id")) & (F.col("p.text_key") == F.col("r.text_key")) & (F.col("p.cell") == F.col("r.cell"))
    meets &= (F.col("r.first") <= F.col("p.span.end") + scope) & (F.col("r.last") >= F.col("p.span.start") - scope)
    near = p.join(r, meets).groupBy("p.id", "p.text_key", "p.span")
    has = lambda role: F.max(F.col("r.role") == role)
    near = near.agg(has("name").alias("name"), has("secret").alias("secret"))
    return near.where("CASE span.role WHEN 'name' THEN secret WHEN 'secret' THEN name ELSE name AND secret END").select("id", "text_key", "span")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document: id, ``clear`` and ``linked``, the arrays of its clear findings and of the
    weak ones that other parts confirm.

    Null counts as empty. Rows that repeat an id are scanned each on its own; an empty table gives an
    empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    matches = F.concat(*(find_matches(content, p) for p in CLEAR + WEAK)).alias("matches")
    found = land(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), matches), "secrets")
    own = found.where("size(matches) > 0").dropDuplicates(["id", "text_key"]).select("id", "text_key", F.explode("matches").alias("match"))
    parts = land(place_spans(own), "secret-spans")
    clear = F.col("span.rank") < len(CLEAR)
    shown = parts.where(clear).union(confirmed(parts, scope)).groupBy(F.col("id").alias("of"), F.col("text_key").alias("of_text"))
    shown = land(shown.agg(F.collect_list(F.when(clear, F.col("span"))).alias("clear"), F.collect_list(F.when(~clear, F.col("span"))).alias("linked")), "linked-secrets")
    joined = found.join(shown, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text")), "left")
    none = F.array().cast(SPANS)
    return joined.select(F.col("id").alias(id_col), F.coalesce("clear", none).alias("clear"), F.coalesce("linked", none).alias("linked"))
