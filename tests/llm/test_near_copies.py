"""Near copies by word shingles, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from platewatch.llm import minhash


def _components(docs, k, percent):
    sets = []
    for _, text in docs:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} - {()})
    root = list(range(len(docs)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    members = {}
    for i in range(len(docs)):
        members.setdefault(find(i), []).append(docs[i][0])
    return {(docs[i][0], len(sets[i]), min((x for x in members[find(i)] if x is not None), default=None)) for i in range(len(docs))}


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(12):  # families around one text, some of them chains of ever further changes
        words = draw.choices(vocabulary, k=draw.choice([4, 12, 60, 400]))
        for _ in range(14):
            if draw.random() < .5:
                words = list(words)
            for _ in range(draw.randint(0, max(1, len(words) // 9))):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            rows.append(" ".join(words))
    passage = " ".join(draw.choices(vocabulary, k=50))  # unrelated texts that share a long passage
    rows += [passage + " " + " ".join(draw.choices(vocabulary, k=draw.randint(5, 40))) for _ in range(60)]
    rows += ["", None, " \n\t", "one", "One", "one two", "ONE\ttwo", "one two three", "Ünï cödé", rows[0], rows[0].upper()]
    draw.shuffle(rows)
    return [*enumerate(rows), (3, rows[3]), (None, rows[5]), (None, "a text of its own")]


@pytest.mark.parametrize(("block", "k"), [(1_000_000, 2), (300, 2), (1_000_000, 5)])
def test_near_copies_against_all_pairs(spark, docs, monkeypatch, block, k):
    monkeypatch.setattr(minhash, "BLOCK", block)
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in docs], "doc_id long, text string, id string, node int")
    got = [tuple(r) for r in minhash.near_copies(table, shingle_words=k).collect()]
    assert len(got) == len(docs)
    assert set(got) == _components(docs, k, 80)


def test_registers_estimate_similarity():
    draw = np.random.default_rng(2)
    pool = draw.integers(0, 2 ** 64, 12_000, np.uint64)
    for share, (a, b) in {1 / 3: (pool[:8_000], pool[4_000:]), 0.0: (pool[:6_000], pool[6_000:]), 1.0: (pool, pool[::-1])}.items():
        equal = (minhash.registers(a) == minhash.registers(b)).sum()
        assert abs(minhash.similarity(equal, len(a), len(b)) - share) < 0.15


def test_no_documents_no_copies(spark):
    assert minhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
