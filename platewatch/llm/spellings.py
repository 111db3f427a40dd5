"""Spelling variants: words one typing error apart, and the common form that each belongs to.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Near words are found by composing finite-state machines: the minimised acceptor of the
vocabulary, a transducer that makes exactly one edit, and the acceptor again.  A state of
the composition is a pair of acceptor states, and where both are the same state, all words
behind it are near at once.

The vocabulary is dealt by the state in which the composition starts.  An edit lies at some
place of a word, so the words have equal letters before a window around that place and after
it.  Words with equal letters outside a window form a partition and are composed by
themselves, from the state behind the shared beginning.  Windows are halved until their
partitions are small, so no task gets the whole vocabulary, however alike its words are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.batches import map_texts
from platewatch.session import ensure_checkpoint_dir

MAX_PARTITION = 20_000


def words_of(docs: DataFrame, min_length: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word): every run of at least ``min_length`` Latin letters (with those up to U+00FF), only A-Z lower-cased."""
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def rows(texts: list[str]) -> list[pa.Array]:
        # Latin-1 has one byte for each of these letters, and bytes lower-case only A-Z.
        return [pa.array(["\n".join(run.findall(text)).encode("latin-1").lower().decode("latin-1").split("\n") for text in texts],
                         pa.list_(pa.string()))]

    return (map_texts(docs, id_col, text_col, "words array<string>", rows)
            .select(id_col, F.explode("words").alias("word")).where(F.col("word") != ""))


class Acceptor:
    """The minimised acceptor of ascending distinct words.

    ``edges[state]`` maps a letter to (next state, words that come before its own); a word's
    number is the sum of these on its way.  ``size[state]`` counts the words behind a state.
    """

    def __init__(self, words: list[str]):
        self.edges: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []
        known: dict[tuple, int] = {}
        path: list[tuple[bool, list]] = [(False, [])]  # open states: is a word, its (letter, state) so far

        def close(depth: int, word: str) -> None:
            while len(path) > depth + 1:
                state = self._state(known, *path.pop())
                path[-1][1].append((word[len(path) - 1], state))

        before = ""
        for word in words:
            shared = 0
            while shared < min(len(word), len(before)) and word[shared] == before[shared]:
                shared += 1
            close(shared, before)
            path.extend((False, []) for _ in word[shared:])
            path[-1] = (True, path[-1][1])
            before = word
        close(0, before)
        self.start = self._state(known, *path.pop())

    def _state(self, known: dict[tuple, int], final: bool, targets: list) -> int:
        key = (final, *targets)
        if key not in known:
            known[key] = len(self.edges)
            count, edges = int(final), {}
            for letter, target in targets:
                edges[letter] = (target, count)
                count += self.size[target]
            self.edges.append(edges)
            self.final.append(final)
            self.size.append(count)
        return known[key]


def one_edit_apart(words: list[str], at_end: bool = True) -> Iterator[tuple[int, int, int]]:
    """Near words as (a, b, n): words a to a + n - 1 with words b to b + n - 1, each pair once.

    ``words`` are ascending and distinct.  Without ``at_end`` a letter added behind a whole word is no edit.
    """
    acceptor = Acceptor(words)
    edges, final, size = acceptor.edges, acceptor.final, acceptor.size
    unedited = [(acceptor.start, 0)]
    edited: list[tuple[int, int, int, int]] = []
    while unedited:
        state, number = unedited.pop()
        ways = [(letter, target, number + before) for letter, (target, before) in edges[state].items()]
        for at, (letter, target, a) in enumerate(ways):
            unedited.append((target, a))
            edited.extend((target, a, other, b) for _, other, b in ways[at + 1:])  # replaced
            # Inserted: of equal letters in a row the last counts as the new one, so that a pair has one edit.
            if at_end and final[target] and final[state]:
                yield a, number, 1
            edited.extend((edges[target][x][0], a + edges[target][x][1], other, b)
                          for x, other, b in ways if x != letter and x in edges[target])
        while edited:
            p, a, q, b = edited.pop()
            if p == q:
                yield a, b, size[p]
                continue
            if final[p] and final[q]:
                yield a, b, 1
            small, large = (p, q) if len(edges[p]) <= len(edges[q]) else (q, p)
            edited.extend((edges[p][x][0], a + edges[p][x][1], edges[q][x][0], b + edges[q][x][1])
                          for x in edges[small] if x in edges[large])


def _halves(rows: DataFrame) -> DataFrame:
    """Every row for both halves of its window ``low`` to ``high``, with the letters outside as its key."""
    middle = F.expr("(low + high) div 2").cast("int")
    window = F.explode(F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high"))))
    after = F.greatest(F.col("length") - F.col("high"), F.lit(0))
    return (rows.select("word", "n", "length", window.alias("window")).select("word", "n", "length", "window.*")
            .withColumn("start", F.substring("word", F.lit(1), F.col("low")))
            .withColumn("ending", F.when(after > 0, F.substring("word", F.length("word") - after + 1, after)).otherwise("")))


KEY = ("length", "low", "high", "start", "ending")


def near_words(vocabulary: DataFrame, max_partition: int = MAX_PARTITION) -> DataFrame:
    """(word, n_near, best): for each word of (word, n) with near words their number and, of the one with the largest n, (n, word)."""
    def compose(rows: pd.DataFrame) -> pd.DataFrame | None:
        length, low, high = (int(rows[c].iloc[0]) for c in ("length", "low", "high"))
        after = max(length - high, 0)
        words = [word[low:len(word) - after] for word in rows["word"]]
        # Without their endings words may sort otherwise.
        by_rest = np.array(sorted(range(len(words)), key=words.__getitem__))
        found = list(one_edit_apart([words[i] for i in by_rest], at_end=high > length))
        if not found:
            return None
        a, b, n = (np.array(x) for x in zip(*found))
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        a, b = by_rest[np.repeat(a, n) + step], by_rest[np.repeat(b, n) + step]
        # Two words longer than the partition's length meet again where that length is theirs.
        long_ = rows["word"].str.len().to_numpy() > length
        keep = ~(long_[a] & long_[b])
        a, b = np.r_[a[keep], b[keep]], np.r_[b[keep], a[keep]]
        count = rows["n"].to_numpy()
        order = np.lexsort((np.arange(len(rows)), -count))
        place = np.empty(len(rows), np.int64)
        place[order] = np.arange(len(rows))
        best = np.full(len(rows), len(rows))
        np.minimum.at(best, a, place[b])
        near = np.bincount(a, minlength=len(rows))
        has = np.flatnonzero(near)
        best = order[best[has]]
        return pd.DataFrame({"word": rows["word"].to_numpy()[has], "n_near": near[has],
                             "near": rows["word"].to_numpy()[best], "near_n": count[best]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:  # a partition may go on in the next frame
            rows = pd.concat([*held, frame], ignore_index=True)
            number = (rows[list(KEY)] != rows[list(KEY)].shift()).any(axis=1).cumsum().to_numpy()
            held = [rows[number == number[-1]]]
            yield from results(rows[number < number[-1]], number[number < number[-1]])
        if held:
            yield from results(held[0], np.zeros(len(held[0])))

    def results(rows: pd.DataFrame, number: np.ndarray) -> Iterator[pd.DataFrame]:
        starts = np.flatnonzero(np.r_[True, number[1:] != number[:-1]]) if len(number) else []
        ends = [*starts[1:], len(number)]
        found = [compose(rows.iloc[a:b].reset_index(drop=True)) for a, b in zip(starts, ends) if b > a + 1]
        found = [frame for frame in found if frame is not None]
        if found:
            yield pd.concat(found)

    # Near words have the same length or differ by one: a word meets those of its length, longer ones and shorter ones.
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    open_ = vocabulary.select("word", "n", lengths).withColumns({"low": F.lit(0), "high": F.col("length") + 1})
    done = None
    while open_ is not None:
        dealt = _halves(open_)
        large = (dealt.where(F.col("high") - F.col("low") > 1).groupBy(*KEY).agg(F.count(F.lit(1)).alias("size"))
                 .where(F.col("size") > max_partition).drop("size").checkpoint())
        open_ = None
        if not large.isEmpty():
            open_ = dealt.join(large, list(KEY), "left_semi").drop("start", "ending")
            dealt = dealt.join(large, list(KEY), "left_anti")
        done = dealt if done is None else done.unionByName(dealt)
    columns = [*KEY, "word", "n"]
    found = (done.select(*columns).repartition(*KEY).sortWithinPartitions(*KEY, "word")
             .mapInPandas(run, "word string, n_near bigint, near string, near_n bigint"))
    # Of near words with equal counts the least comes first.
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.minus_n")).alias("n"), F.col("best.near").alias("word")).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the way from each word of (word, form) over the forms, whose steps double each round."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(ahead, "root", "left").checkpoint()
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
                      max_partition: int = MAX_PARTITION) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``min_length`` letters found ``min_count`` times.

    ``words`` has a column word with one row for each occurrence.  A word's form is its near
    word with the largest count (the least of several) if that is ``ratio`` times its own or
    more, else NULL; ``root`` follows the forms to the last, and is the word itself if it has
    none.  NULL words are left out, words of any length are compared whole, other columns are
    not read, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(words.sparkSession)
    vocabulary = (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= min_count).checkpoint())
    is_form = F.col("best.n") >= ratio * F.col("n")
    near = (vocabulary.join(near_words(vocabulary, max_partition), "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
                    F.when(is_form, F.col("best.n")).alias("form_n")).checkpoint())
    return (near.join(_roots(near.where(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
