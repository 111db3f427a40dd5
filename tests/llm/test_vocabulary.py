"""Spelling variants and the word use of sources, against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from platewatch.llm import source_divergence, spellings


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_composition_finds_every_near_pair_once():
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(0, 6))) for _ in range(400)})
    found = [tuple(sorted((a + i, b + i))) for a, b, n in spellings.one_edit_apart(words) for i in range(n)]
    assert Counter(found) == Counter((i, j) for (i, a), (j, b) in itertools.combinations(enumerate(words), 2) if _near(a, b))


@pytest.mark.parametrize("max_partition", [20_000, 10])
def test_spelling_variants_against_all_pairs(spark, max_partition):
    draw = random.Random(7)
    stems = ["".join(draw.choices("aaabcé", k=draw.randint(7, 11))) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaab"]
    count = Counter()
    for stem in stems:
        count[stem] += draw.choice([2, 30, 400])
        for _ in range(8):
            at = draw.randrange(len(stem))
            count[stem[:at] + draw.choice(["", "b", "éc"]) + stem[at + 1:]] += draw.choice([1, 2, 3, 20])
    rows = [(word, "x") for word, n in count.items() for _ in range(n)] + [(None, "x"), ("short", "x"), ("short", "y")]
    got = {r["word"]: tuple(r)[1:] for r in spellings.spelling_variants(
        spark.createDataFrame(rows, "word string, n string"), max_partition=max_partition).collect()}

    kept = {word: n for word, n in count.items() if len(word) >= 7 and n >= 2}
    near = {a: [b for b in kept if _near(a, b)] for a in kept}
    form = {}
    for word, n in kept.items():
        best = min(near[word], key=lambda b: (-kept[b], b), default=None)
        form[word] = best if best is not None and kept[best] >= 10 * n else None

    def root(word):
        while form[word] is not None:
            word = form[word]
        return word

    assert got == {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert any(r[0] is not None and r[0] != r[1] for r in got.values())


def test_words_are_whole_runs(spark):
    docs = spark.createDataFrame([(1, "Straße ÀBCDEFG-abcdefgh1Ijklmnop short"), (2, None), (3, ""), (4, "x" * 100_000)], "doc_id long, text string")
    got = [tuple(r) for r in spellings.words_of(docs).collect()]
    assert got == [(1, "Àbcdefg"), (1, "abcdefgh"), (1, "ijklmnop"), (4, "x" * 100_000)]


def test_no_words_no_rows(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def _divergence(rows, min_docs, top):
    count, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        count[lang, source].update(found)
        held[lang].update(set(found))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        others = [g for g in groups if g[0] == lang]

        def shares(members):
            n = {t: sum(count[m][t] for m in members) for t in kept}
            return {t: 1 + 10 ** 9 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}

        p, q = shares([(lang, source)]), shares(others)
        pairs = [(sum(abs(p[t] - x[t]) for t in kept), o[1]) for o in others if o[1] != source for x in [shares([o])]]
        above = [(p[t] - q[t], t) for t in kept if count[lang, source][t] and p[t] > q[t]]
        for part, found, limit in (("pair", pairs, None), ("term", above, top)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            result |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found[:limit], 1)}
    return result


@pytest.mark.parametrize("min_docs", [3, 1000])
def test_divergence_against_every_term_of_every_pair(spark, min_docs):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abXYZé中", k=3)) for _ in range(60)]
    rows = [("en", f"s{draw.randrange(6)}", " ".join(draw.choices(vocabulary, range(1, 61), k=draw.randint(0, 40)))) for _ in range(80)]
    rows += [("de", f"s{i % 3}", "ein Wort, ein-Satz 1ein " * i) for i in range(9)]
    rows += [("en", "bare", "1 2 3"), ("en", "s1", None), ("xx", "lone", "word"), (None, "s1", "word"), (None, None, "word word"), rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")
    got = [tuple(r) for r in source_divergence.source_divergence(docs, min_docs=min_docs, top_terms=7).collect()]
    assert len(got) == len(set(got)) and set(got) == _divergence(rows, min_docs, 7)


def test_no_documents_no_divergence(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
