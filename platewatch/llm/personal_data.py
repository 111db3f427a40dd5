"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers are matched by format.  They and
long hexadecimal keys are the seeds of a bootstrapped search.  The two words before
a seed are a lexical pattern, in which dates, numbers and the like that could be
identifiers themselves are all alike; a pattern is scored by the share of seeds among the
identifiers that follow it, an identifier by the patterns that precede it, and so on
in turns over the graph of patterns and identifiers.  Patterns that end with a high
score and enough different identifiers mark everything that follows them.

The whole search consists of column expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.llm.matches import MATCH_MARK, bind, find_all, overlaps_any, pieces
from platewatch.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "identifier"

# Each format starts where no earlier start could match and never gives back what it took,
# so long runs of its characters are read once.
LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for a format to be looked for at all.
GATES = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}

IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
SEED_KEY = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}\z"
CONTEXT = r"(\S+\s+\S+)\s*[\"'(\[<]*\z"
# What differs from line to line within a context.
VARIABLE = "|".join([*FORMATS.values(), IDENTIFIER])
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def _passes_luhn(digits: Column) -> Column:
    def weighed(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when((F.length(digits) - place) % 2 == 1, twice).otherwise(digit)

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), weighed)
    return F.aggregate(places, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}\z")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, gate: str) -> Column:
    found = F.filter(find_all(text, F.lit(pattern), context=True), lambda m: _is_valid(kind, m["value"]))
    named = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"], m["value"], m["before"]))
    return F.when(text.rlike(gate), named.cast(SPANS)).otherwise(F.array().cast(SPANS))


def format_spans(text: Column) -> Column:
    """Spans of the four formats in the order of ``KINDS``, then by start."""
    return F.concat(*(_spans(text, kind, FORMATS[kind], GATES[kind]) for kind in KINDS))


def score_patterns(pairs: DataFrame, turns: int = 3, doubt: float = 1.0) -> DataFrame:
    """(pattern, score, identifiers) from distinct (pattern, value, seed) pairs.

    A pattern's score is the mean score of its identifiers, with ``doubt`` unknown ones
    of score 0 added; an identifier that is no seed takes its best pattern's score.
    """
    values = pairs.select("pattern", "value", F.col("seed").cast("double").alias("score"))
    for turn in range(turns):
        patterns = (values.groupBy("pattern").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("identifiers"))
                    .select("pattern", (F.col("total") / (F.col("identifiers") + doubt)).alias("score"), "identifiers")
                    .checkpoint())
        if turn + 1 < turns:
            learned = (pairs.where(~F.col("seed")).join(patterns, "pattern")
                       .groupBy("value").agg(F.max("score").alias("learned")))
            values = (pairs.join(learned, "value", "left")
                      .select("pattern", "value", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("learned", F.lit(0.0)))
                              .alias("score")))
    return patterns


def find_personal_data(docs: DataFrame, min_score: float = 0.6, min_identifiers: int = 5, turns: int = 3,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, spans): personal data of every whole text, one row per input row.

    ``spans`` holds (kind, start, end) with code-point offsets, ``end`` exclusive, kinds
    in the order of ``KINDS`` with discovered identifiers last, then by start.  A pattern
    counts from ``min_score`` and ``min_identifiers`` different identifiers.  A NULL or
    empty text has no spans; ``text_key`` is the text's hash, by which ``redact`` finds it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    others = F.when(text.rlike("[0-9]"), _spans(text, DISCOVERED, IDENTIFIER, "[0-9]")).otherwise(F.array().cast(SPANS))
    rows = (docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"),
                        format_spans(text).alias("fixed"), others.alias("others"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())

    # Spans of one kind don't overlap each other.
    by_kind = F.filter(F.transform(F.array(*map(F.lit, KINDS)), lambda kind: F.filter("fixed", lambda f: f["kind"] == kind)),
                       lambda spans: F.size(spans) > 0)
    free = bind(by_kind, lambda kinds: F.filter("others", lambda o: ~F.exists(kinds, lambda spans: overlaps_any(spans, o))))
    met = (rows.select("row", F.explode(F.concat("fixed", free)).alias("span"))
           .withColumn("pattern", F.lower(F.regexp_extract(
                F.regexp_replace("span.before", VARIABLE, f" {MATCH_MARK} "), CONTEXT, 1))).where(F.col("pattern") != ""))
    seed = (F.col("span.kind") != DISCOVERED) | F.col("span.value").rlike(SEED_KEY)
    pairs = met.groupBy("pattern", F.col("span.value").alias("value")).agg(F.max(seed).alias("seed"))
    trusted = (score_patterns(pairs, turns)
               .where((F.col("score") >= min_score) & (F.col("identifiers") >= min_identifiers)).select("pattern"))
    found = (met.where(F.col("span.kind") == DISCOVERED).join(trusted, "pattern")
             .groupBy("row").agg(F.collect_list("span").alias("added")))

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    added = F.array_sort(places(F.coalesce("added", F.array().cast(SPANS))))
    return (rows.join(found, "row", "left")
            .select(F.col("id").alias(id_col), "text_key", F.concat(places(F.col("fixed")), added).alias("spans")))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of ``found`` replaced by its kind in brackets; all columns are kept.

    A span that ends within an earlier one adds nothing.  A NULL text stays NULL.
    """
    key = ["marked_id", "marked_key"]
    spans = (found.where(F.size("spans") > 0).groupBy(F.col(id_col).alias("marked_id"), F.col("text_key").alias("marked_key"))
             .agg(F.first("spans").alias("spans")).select(*key, F.explode("spans").alias("span")))
    earlier = (Window.partitionBy(*key).orderBy("span.start", "span.end", "span.kind").rowsBetween(Window.unboundedPreceding, -1))
    marks = (spans.withColumn("after", F.coalesce(F.max("span.end").over(earlier), F.lit(0))).where(F.col("span.end") > F.col("after"))
             .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("after", "span.start", "span.end", "span.kind"))).alias("marked_spans")))
    text = F.col(f"`{text_col}`")
    clean = pieces(text, lambda piece: F.concat(
        F.array_join(F.transform("marked_spans", lambda s: F.concat(
            piece(s["after"], s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))), ""),
        piece(F.element_at("marked_spans", -1)["end"], F.length(text))))
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("marked_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("marked_key"))
    return (docs.join(marks, same, "left")
            .withColumn(text_col, F.when(F.col("marked_spans").isNull(), text).otherwise(clean))
            .drop("marked_id", "marked_key", "marked_spans"))
