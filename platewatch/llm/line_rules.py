"""Line-first cleaning of documents.

Every line is judged by rules on punctuation, navigation and boilerplate.  A short
line may be a heading, a reply or an item of a menu, so it is judged by its
neighbours: a menu is a run of short lines without closing punctuation.  Failing
lines are removed, and a document that loses too much of its text with them is
rejected.  Counts over the whole text (short texts, text that repeats itself)
reject a document before that.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
WINDOW = 8
# A menu on several lines has at least so many, of at most so many words each.
MENU_LINES = 3
MENU_WORDS = 3
# A line that ends so, quotes and brackets aside, is a sentence.
CLOSING = tuple(mark.encode() for mark in ".!?:;…。！？؟।")

# Words that make up menus, and phrases of notices and page furniture.
NAVIGATION_WORDS = frozenset(
    b"home menu login logout register search about contact next previous prev back top sitemap faq help "
    b"share tweet print email subscribe archive categories tags comments reply".split())
BOILERPLATE = re.compile(
    rb"all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies|"
    rb"this (site|website) uses cookies|click here|read more|sign up (now|for)|log ?in to|javascript is disabled|"
    rb"enable javascript|powered by|lorem ipsum|add to cart|share (this|on)|follow us|back to top|skip to content")

SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, lost_share double, kept boolean, text string")


def _count(data: bytes, members: bytes) -> int:
    return len(data) - len(data.translate(None, members))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found at least twice, its first place included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
    order = np.argsort(mixed, kind="stable")
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    if not len(same):
        return 0
    a, b = order[same], order[same + 1]
    equal = np.ones(len(same), bool)
    for k in range(window):
        equal &= ids[a + k] == ids[b + k]
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.r_[a[equal], b[equal]])
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def mostly_capitals(line: bytes) -> bool:
    """Whether a line has more than twice as many capitals as other letters, of any script."""
    if line.isascii():
        return _count(line, UPPER) > 2 * _count(line, LOWER)
    letters = list(filter(str.isalpha, line.decode()))
    return 3 * sum(map(str.isupper, letters)) > 2 * len(letters)


def mostly_boilerplate(lowered: bytes) -> bool:
    """Whether phrases of notices and page furniture make up more than half of a line."""
    return 2 * sum(len(phrase[0]) for phrase in BOILERPLATE.finditer(lowered)) > len(lowered.strip())


def is_closed(line: bytes) -> bool:
    """Whether a line ends as a sentence does."""
    return line.rstrip(SPACE + b"\"')]*").endswith(CLOSING)


def navigation_words(line: bytes) -> int:
    return sum(word.strip(b".,:;!?") in NAVIGATION_WORDS for word in line.lower().split())


def menu_lines(lines: list[bytes]) -> set[int]:
    """Places of lines in runs of short lines without closing punctuation that are mostly navigation words."""
    found: set[int] = set()
    start = 0
    for at in range(len(lines) + 1):
        if at < len(lines) and len(lines[at]) <= 60 and len(lines[at].split()) <= MENU_WORDS and not is_closed(lines[at]):
            continue
        run = lines[start:at]
        if len(run) >= MENU_LINES and 2 * sum(map(navigation_words, run)) > sum(len(line.split()) for line in run):
            found.update(range(start, at))
        start = at + 1
    return found


def line_fails(line: bytes) -> bool:
    """Whether a line with words reads as furniture or noise instead of prose, whatever its neighbours."""
    words = line.split()
    # Symbols in a word or before it are part of prose ($5, 12%, R&D, a heading's #); between words they separate items.
    between = sum(not word.strip(SYMBOLS) for word in words[1:])
    if between * 4 > len(words) and (between > 1 or len(words) > 3):
        return True
    if _count(line, SYMBOLS) > len(words) > 2:
        return True  # noise: more than one symbol a word
    if len(words) >= 5 and mostly_capitals(line):
        return True
    if len(words) >= 5 and 2 * sum(map(bytes.__eq__, words, words[1:])) > len(words):
        return True  # stuttered words
    lowered = line.lower()
    if 2 <= len(words) <= 12 and not is_closed(line) and 2 * navigation_words(line) > len(words) and (
            len(words) > 2 or all(word[:1].isupper() for word in words)):
        return True
    return len(words) <= 40 and mostly_boilerplate(lowered)


def judge(text: str, min_words: int, max_repeat_percent: int, max_lost: float) -> tuple:
    data = text.encode()
    words = data.split()
    all_lines = data.split(b"\n")
    lines = [line for line in all_lines if line and not line.isspace()]
    repeats = repeated_words(words)
    failed = len(words) < min_words or 100 * repeats > max_repeat_percent * len(words)
    verdicts = {line: line_fails(line) for line in set(lines)}
    menus = menu_lines(lines)
    fails = [verdicts[line] or at in menus for at, line in enumerate(lines)]
    lost = sum(len(line) for line, failed_ in zip(lines, fails) if failed_)
    share = lost / max(1, sum(map(len, lines)))
    clean = text
    if lost:
        verdict = iter(fails)
        clean = b"\n".join(line for line in all_lines if not line or line.isspace() or not next(verdict)).decode()
    return (len(words), len(text) - _count(data, SPACE), _count(data, SYMBOLS), len(lines) - len(verdicts), repeats,
            failed, share, not failed and share <= max_lost, clean)


def line_verdict(text_col: str = "text", min_words: int = 20, max_repeat_percent: int = 30,
                 max_lost: float = 0.5) -> Column:
    """Struct column of counts, the verdict on each whole text, and the text without its failing lines.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated windows; ``lost_share`` is the
    part of the text in failing lines; ``kept`` is false if either rejects the
    document.  ``text`` keeps all other lines, blank ones too, whatever the verdict.
    A NULL, empty or blank text has no words and fails; NULL gives an empty ``text``.
    Rows are judged one by one, so repeated rows get the same verdict and no other
    column matters.
    """
    @F.arrow_udf(f"struct<{SCHEMA.replace(' bigint', ':bigint').replace(' boolean', ':boolean').replace(' double', ':double').replace(' string', ':string')}>")
    def verdict(texts: pa.Array) -> pa.Array:
        found = [judge(text.as_py() or "", min_words, max_repeat_percent, max_lost) for text in texts]
        kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "string": pa.string()}
        fields = [part.split() for part in SCHEMA.split(", ")]
        return pa.StructArray.from_arrays(
            [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*found, strict=True), fields, strict=True)],
            [name for name, _ in fields])

    # Marked so that a filter on one field and a use of another share one call.
    return verdict.asNondeterministic()(F.col(f"`{text_col}`"))
