"""Places of regular-expression matches as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words before a match that are kept as its context, and what stands for an earlier match among them.
CONTEXT_WORDS = 3
MATCH_MARK = "#"

# Lengths that are summed up together, so that offsets cost far less than a sum from the start for each match.
RUN = 256

# Code points of the chunks from which pieces of a text are cut.
CHUNK = 1024


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _last_words(gap: Column) -> Column:
    """The last ``CONTEXT_WORDS`` words of a text, of any length."""
    return bind(F.filter(F.split(gap, r"\s+", -1), lambda word: word != ""),
                lambda words: F.slice(words, F.greatest(F.size(words) - CONTEXT_WORDS + 1, F.lit(1)), F.lit(CONTEXT_WORDS)))


def _words_before(words: Column, i: Column) -> Column:
    """The words before match ``i``, given the last words of each gap.

    Each earlier match counts as one word, so no more than ``CONTEXT_WORDS`` gaps are looked at.
    """
    none = F.array().cast("array<string>")
    parts = [F.when(i >= back, F.concat(F.get(words, i - back), F.array(F.lit(MATCH_MARK)))).otherwise(none)
             for back in range(CONTEXT_WORDS, 0, -1)]
    return bind(F.concat(*parts, F.get(words, i)), lambda all_words: F.array_join(F.slice(
        all_words, F.greatest(F.size(all_words) - CONTEXT_WORDS + 1, F.lit(1)), F.lit(CONTEXT_WORDS)), " "))


def find_all(text: Column, pattern: Column, context: bool = False) -> Column:
    """Array of (start, end, value, before) of all matches, leftmost and not overlapping.

    Offsets count code points and ``end`` is exclusive.  With ``context``, ``before`` holds
    the last ``CONTEXT_WORDS`` words before the match with single blanks between them, each
    earlier match as ``MATCH_MARK``; else it is empty.  The text is split at the matches,
    and the lengths of gaps and matches are summed up.
    """
    def places(pairs: Column, lengths: Column, runs: Column, words: Column | None = None) -> Column:
        def place(pair: Column, i: Column) -> Column:
            run = F.floor(i / RUN).cast("int")
            start = (_total(F.slice(runs, F.lit(1), run)) + _total(F.slice(lengths, run * RUN + 1, i - run * RUN))
                     + F.length(pair["gap"]))
            return bind(start, lambda at: F.struct(
                at.alias("start"), (at + F.length(pair["value"])).alias("end"), pair["value"].alias("value"),
                (F.lit("") if words is None else _words_before(words, i)).alias("before")))

        return F.transform(pairs, place)

    def with_lengths(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["value"]))
        return bind(lengths, lambda lengths: bind(
            F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / RUN).cast("int")),
                        lambda run: _total(F.slice(lengths, run * RUN + 1, F.lit(RUN)))),
            lambda runs: bind(F.transform(pairs, lambda pair: _last_words(pair["gap"])),
                              lambda words: places(pairs, lengths, runs, words)) if context else places(pairs, lengths, runs)))

    # The gap after the last match has no value and is left out.
    return bind(F.regexp_extract_all(text, pattern, F.lit(0)), lambda values: F.when(F.size(values) > 0, bind(
        F.slice(F.arrays_zip(F.split(text, pattern, F.lit(-1)).alias("gap"), values.alias("value")), F.lit(1), F.size(values)),
        with_lengths)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")))


def overlaps_any(spans: Column, span: Column) -> Column:
    """Whether ``span`` overlaps any of ``spans``, which are in order and don't overlap each other.

    The last one that starts before the span ends is found in steps of halving width.
    """
    steps = F.filter(F.array(*(F.lit(2 ** power) for power in range(29, -1, -1))), lambda step: step <= F.size(spans))
    before = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(spans, at + step - 1)["start"] < span["end"], at + step).otherwise(at))
    return F.coalesce(F.get(spans, before - 1)["end"] > span["start"], F.lit(False))


def pieces(text: Column, use: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """``use(piece)``, where ``piece(start, end)`` cuts from the text without counting from its beginning."""
    def cutter(chunks: Column) -> Callable[[Column, Column], Column]:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            held = F.slice(chunks, first + 1, F.floor(F.greatest(end, start) / CHUNK).cast("int") - first + 1)
            return F.substring(F.array_join(held, ""), start - first * CHUNK + 1, F.greatest(end - start, F.lit(0)))
        return piece

    return bind(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)), lambda chunks: use(cutter(chunks)))
