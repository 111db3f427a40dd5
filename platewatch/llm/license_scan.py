"""Detection of licence statements by ordered signature rules.

A single scan finds the texts that hold any word of a licence statement; only these
are normalised.  A rule is tried where its keyword occurs.  Where detections
overlap, one that lies within another of the same or an earlier rule is dropped.
Everything is a column expression: one pass over the texts without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.license_rules import Rule, build_rules
from platewatch.llm.matches import bind, find_all

# What lies between words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every rule and every phrase holds one of these, in any case, or ``cc`` before ``by``, or starts with a short name.
GATE_WORDS = ("licen", "domain", "reserved", "proprietary", "spdx", "gpl", "cc0", "wtfpl", "x11", "attribution", "apache", "bsd",
              "creative", "permission", "redistribution", "endorse", "mozilla", "boost", "warranty", "unencumbered")
SHORT_NAMES = r"(?i)(?<![a-z0-9])(?:mpl|epl|cddl|eupl|ofl)(?![a-uw-z])"

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def normalised(text: Column) -> Column:
    """Lower-case words with single blanks between and around them."""
    words = F.translate(F.regexp_replace(text, BETWEEN, " "), string.ascii_uppercase, string.ascii_lowercase)
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def may_hold_license(text: Column) -> Column:
    """Whether a text holds any word that a phrase or a rule needs."""
    words = [F.contains(F.lower(text), F.lit(word)) for word in GATE_WORDS]
    by = F.contains(F.lower(text), F.lit("cc")) & text.rlike(rf"(?i)cc{BETWEEN}by")
    return reduce(Column.__or__, words, by) | text.rlike(SHORT_NAMES)


def word_count(text: Column) -> Column:
    """Words of a text: the parts between separators, without an empty first or last one."""
    parts = F.split(text, BETWEEN, -1)
    return bind(parts, lambda p: F.size(p) - (F.element_at(p, 1) == "").cast("int")
                - ((F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("int")).cast("long")


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def _word_at(text: Column, offset: Column) -> Column:
    """Number of words before an offset of a normalised text."""
    before = F.substring(text, F.lit(1), offset)
    return (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit(""))) - 1).cast("long")


def _rule_array(rules: Sequence[Rule]) -> Column:
    return F.array(*(F.struct(F.lit(place).alias("place"), F.lit(rule.label).alias("label"),
                              F.lit(f" {rule.keyword}").alias("keyword"), F.lit(_whole_words(rule.pattern)).alias("pattern"),
                              F.lit(rule.confidence).alias("confidence")) for place, rule in enumerate(rules)))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, rules: Sequence[Rule] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and detections of every whole text, one row per input row.

    Columns: id, n_words, phrase_starts (word index of each place where a phrase's
    words stand together, ascending), phrase_labels (distinct, sorted), detections
    (place, label, start, end, confidence; offsets in the normalised text) and score,
    the highest confidence or 0.  A NULL or empty text has no words and no detections.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    known = F.create_map(*(F.lit(part) for pair in phrases.items() for part in pair))
    rule_array = _rule_array(build_rules() if rules is None else rules)

    def detect(rule: Column) -> Column:
        return F.transform(find_all(F.col("words"), rule["pattern"]), lambda m: F.struct(
            rule["place"].alias("place"), rule["label"].alias("label"), m["start"].alias("start"), m["end"].alias("end"),
            rule["confidence"].alias("confidence")))

    def covered(d: Column) -> Column:
        """Whether an earlier rule's detection, or a longer one of the same rule, spans this one."""
        return F.exists("found", lambda o: (o["start"] <= d["start"]) & (o["end"] >= d["end"]) & (
            (o["place"] < d["place"]) | (o["end"] - o["start"] > d["end"] - d["start"])))

    return (docs.select(F.col(f"`{id_col}`").alias(id_col), word_count(text).alias("n_words"),
                        F.when(may_hold_license(text), normalised(text)).otherwise(F.lit("")).alias("words"))
            .withColumn("phrases", find_all(F.col("words"), F.lit(_whole_words("|".join(phrases)))))
            .withColumn("found", F.flatten(F.transform(
                F.filter(rule_array, lambda rule: F.contains(F.col("words"), rule["keyword"])), detect)))
            .select(id_col, "n_words",
                    F.transform("phrases", lambda m: _word_at(F.col("words"), m["start"])).alias("phrase_starts"),
                    F.array_sort(F.array_distinct(F.transform("phrases", lambda m: known[m["value"]]))).alias("phrase_labels"),
                    F.filter("found", lambda d: ~covered(d)).alias("detections"))
            .withColumn("score", F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0))))
