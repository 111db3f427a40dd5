"""Operators on texts against plain-Python readings, with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from re import _constants as sre
from re import _parser as sre_parse

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from platewatch.llm import byte_pieces, common_lines, license_rules, license_scan, line_rules, packing, personal_data
from platewatch.llm.license_rules import Rule
from platewatch.llm.matches import overlaps_any

PIECES = ["the ", "The", " quick", "  ", "\n", "\n\n", "\t", "\x00", "\x1c", "é", "é", "你好", "1", "42", "'s", "'S", "…",
          "😀", "ß", "\r\n", "a" * 60, "MIT License", "cc-by ", "<|endoftext|>"]
# Made-up personal data, to be found by its format.
PERSONAL = ["a", "_", ".", "@", "-", " ", "+", "(", ")", "255", "256", "x@y.com", "1.2.3.4", "4111 1111 1111 1111",
            "5555-5555-5555-4444", "+1 (212) 555-0199", "é", "😀", "00"]


def _texts(pieces, n, seed=7):
    draw = random.Random(seed)
    return ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 25))) for _ in range(n)]


@pytest.fixture()
def frame(spark):
    """Rows with a NULL id, repeated rows and columns named like results."""
    def make(texts):
        rows = [*enumerate([None, "", *texts]), (None, "the end"), (3, texts[1]), (3, texts[1])]
        frame = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, n_lines int, spans string")
        return frame, [text or "" for _, text in rows]
    return make


def test_byte_pieces_equal_tiktoken_and_round_trip(frame):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs, texts = frame(_texts(PIECES, 400))
    tokens = byte_pieces.read_ranks(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_pieces.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    found = byte_pieces.decode_ids(byte_pieces.encode_texts(docs, ranks), ranks).collect()
    expected = Counter((tuple(plain.encode_ordinary(text)), text.encode()) for text in texts)
    assert Counter((tuple(r.token_ids), bytes(r.decoded)) for r in found) == expected
    found = byte_pieces.encode_texts(docs, ranks, decoded=True).collect()
    assert Counter((tuple(r.token_ids), bytes(r.decoded)) for r in found) == expected


def test_remembered_chunks_stay_within_their_memory(monkeypatch):
    monkeypatch.setattr(byte_pieces, "REMEMBERED_BYTES", 100_000)
    monkeypatch.setattr(byte_pieces, "CHARS_AT_ONCE", 3_000)
    tokens = byte_pieces.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    codec = byte_pieces.ByteCodec(tokens, byte_pieces.serialise_model(tokens))
    draw = random.Random(1)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=7)) for _ in range(1_000)) for _ in range(20)]
    for _ in range(2):  # remembered and new chunks give the same ids
        assert [codec.decode(ids).decode() for ids in codec.encode(texts)] == texts
    held = sum(byte_pieces.CHUNK_BYTES + len(chunk) + len(ids) for chunk, ids in codec._known.items())
    assert 90_000 < held <= 100_000


def test_packing_cuts_each_document_into_powers_of_two(frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, texts = frame([*_texts(PIECES, 200), "word " * 5000])
    pieces = packing.pack_documents(docs.where("doc_id is not null and doc_id != 3"), path, 1024).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts[:-3]):
        if doc_id == 3:
            continue
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        for p in own:
            assert p.length.bit_count() == 1 and p.length <= 1024 and p.offset == 0 and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(p.token_ids)


def test_binary_lengths():
    assert packing.binary_lengths(9000, 4096) == [4096, 4096, 512, 256, 32, 8]
    assert packing.binary_lengths(1, 4096) == [1]


def test_common_lines_are_dropped_everywhere(frame):
    lines = ["Common line", " common LINE\t", "rare é", "", "  ", "other", "É only"]
    draw = random.Random(3)
    docs, texts = frame(["\n".join(draw.choices(lines, k=draw.randint(1, 6))) for _ in range(30)])

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))

    counts = Counter(k for text in texts for k in {key(line) for line in text.split("\n")})
    expected = Counter()
    for text in texts:
        kept = [line for line in text.split("\n") if not key(line) or counts[key(line)] < 12]
        expected["\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept)] += 1
    found = common_lines.drop_common_lines(docs, min_docs=12)
    assert Counter((r.text, r.n_lines, r.n_dropped) for r in found.collect()) == expected
    assert found.columns == ["doc_id", "text", "n_lines", "spans", "n_dropped"]


def test_repeated_words_equal_a_count_of_windows():
    for text in _texts(["a ", "b ", "c "], 300):
        words = text.encode().split()
        windows = [tuple(words[i:i + 4]) for i in range(len(words) - 3)]
        places = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(4)}
        assert line_rules.repeated_words(words, 4) == len(places)


def test_line_rules_keep_prose_and_reject_furniture(spark):
    prose = "Every inspector wrote down what the kitchen looked like, and the owner signed it in the end.\n"
    other = "A second visit took place some weeks later because the first one had found several faults.\n"
    texts = {"prose": prose + other, "menu": " | ".join("Home About Contact Login Search Help abcdefghijklmnopqrst".split()) + " | x" * 20,
             "shouted": (prose + other).upper(), "short": "Too short.", "repeated": prose * 8, "none": None, "blank": " \n\t"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r.doc_id: r.v for r in docs.select("doc_id", line_rules.line_verdict().alias("v")).collect()}
    assert [name for name, verdict in found.items() if verdict.kept] == ["prose"]
    assert found["repeated"].base_failed and found["repeated"].n_dup_lines == 7
    assert found["none"].n_words == 0 and not found["shouted"].base_failed


def test_failing_lines_are_removed_from_the_text(spark):
    prose = "Every inspector wrote down what the kitchen looked like, and the owner signed it in the end."
    other = "A second visit took place some weeks later."
    docs = spark.createDataFrame([(1, f"Home About Contact Login\n{prose}\n\nAll rights reserved\n{other}é", 0), (2, "Home Login", 0)],
                                 "doc_id long, text string, n_chars long")
    assert [v.text for v, in docs.select(line_rules.line_verdict()).collect()] == [f"{prose}\n\n{other}é", ""]
    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert [tuple(row) for row in kept.collect()] == [(1, f"{prose}\n\n{other}é", len(prose + other) + 3)]
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_lines_of_any_script_and_with_common_phrases_are_prose():
    fails = {line: line_rules.line_fails(line.encode()) for line in (
        "Вчера страны НАТО и NATO провели встречу", "Η σύνοδος του NATO έγινε χθες", "قال حلف NATO في بيان له",
        "今天 北约 NATO 举行 了 会议", "The boat was powered by diesel, and its crew liked to read more than to fish.",
        "ВЧЕРА СТРАНЫ ПРОВЕЛИ ОДНУ ВСТРЕЧУ", "YESTERDAY THE NATO STATES MET AGAIN", "Powered by Acme", "Click here to read more")}
    assert list(fails.values()) == [False] * 5 + [True] * 4, fails


def test_short_prose_stays_and_menus_go():
    stays = ["It cost $5.", "Sales rose 12%.", "# Introduction", "R&D budget", "Help!", "Back home.", "About", "AT&T Inc", "a < b", "5 * 3",
             "He said: \"Help!\"", "## See also", "C# and F#", "(Back home.)", "Profit was $5, up 3%, on sales of $70 & costs of $65."]
    goes = ["Home | About | Contact", "Home > News > Local", "Home About Contact Login", "* * * * *", "a | b | c | d", "#$%& ||<> *&^ #"]
    fails = {line: line_rules.line_fails(line.encode()) for line in stays + goes}
    assert fails == dict.fromkeys(stays, False) | dict.fromkeys(goes, True)

    prose = "Every inspector wrote down what the kitchen looked like, and the owner signed it in the end."
    text = "\n".join(["About", prose, "Home", "", "About us", "Search", "Contact", prose, "Help!", "Back home.", "Home", "Next", prose])
    kept = line_rules.judge(text, 20, 100, 0.5)[-1].split("\n")
    assert kept == ["About", prose, "", prose, "Help!", "Back home.", "Home", "Next", prose]


FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(
            sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_by_format_and_redaction(frame):
    docs, texts = frame([*_texts(PERSONAL, 1500), "1." * 3000, "a" * 100_000, "1 " * 20_000])
    found = personal_data.find_personal_data(docs, min_score=2.0)  # no pattern can reach this score
    expected = Counter(tuple((kind, m.start(), m.end()) for kind, pattern in FORMATS.items()
                             for m in re.finditer(pattern, text) if _is_valid(kind, m[0])) for text in texts)
    assert Counter(tuple(map(tuple, r.spans)) for r in found.collect()) == expected
    clean = personal_data.redact(docs, found)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where("text like '%x@y.com%'").count() == 0


def test_identifiers_are_discovered_by_context(spark):
    # Made-up keys and permit numbers.
    rows = [f'use token = "{i:040x}" here' for i in range(0xabc000, 0xabc010)]
    rows += ['now token = "permit-77-1234"', "the year 20261231 and so on", 'TOKEN = "zz99yy88xx"', None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [rows[r.doc_id][s.start:s.end] for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[16] == ["permit-77-1234"] and found[17] == [] and found[18] == ["zz99yy88xx"] and found[19] == found[20] == []


def test_identifiers_are_discovered_after_dates_and_in_lists(spark):
    # Made-up keys and badge numbers.
    keys = [f"{i:040x}" for i in range(0xabc000, 0xabc030)]
    rows = [f"2024-01-{day:02} badge {keys[day]}" for day in range(1, 15)]
    rows += [f"held by {', '.join(keys[i:i + 4])}" for i in range(16, 48, 4)]
    rows += ["2024-02-15 badge AB123456", "held by AB123457, CD123458, EF123459", f"2024-02-15 {'long' * 30} 20240216"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [rows[r.doc_id][s.start:s.end] for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in range(22, 25)] == [["AB123456"], ["AB123457", "CD123458", "EF123459"], []]


def test_personal_data_of_long_texts(spark):
    # Made-up addresses and codes, so many that work growing with their square would not end.
    def text(n):
        return " ".join(f"mail user{i}@example.org badge é AB{i:06}" for i in range(n))

    docs = spark.createDataFrame([(1, text(20_000)), (2, text(3)), (3, None)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, min_score=0.0).checkpoint()
    spans = {r.doc_id: [r.spans[0], len(r.spans)] for r in found.where("doc_id = 1").collect()}
    assert spans[1][1] == 40_000
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, found).collect()}
    assert clean == {1: " ".join(["mail [EMAIL] badge é [IDENTIFIER]"] * 20_000), 2: " ".join(["mail [EMAIL] badge é [IDENTIFIER]"] * 3), 3: None}


def test_spans_that_meet(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(300):
        edges = sorted(draw.sample(range(40), 2 * draw.randint(0, 8)))
        at = draw.randint(0, 38)
        rows.append((list(zip(edges[::2], edges[1::2])), (at, draw.randint(at + 1, 40))))
    frame = spark.createDataFrame(rows, "spans array<struct<start:int,end:int>>, span struct<start:int,end:int>")
    for r in frame.withColumn("meets", overlaps_any(F.col("spans"), F.col("span"))).collect():
        assert r.meets == any(s.start < r.span.end and r.span.start < s.end for s in r.spans)


def test_license_phrases_and_words(frame):
    docs, texts = frame(_texts(["MIT", " License", "-", "cc by", "\n", "apache ", "license ", "é", "gnu general public ", "x"], 500))
    phrases = {tuple(p.split()): label for p, label in license_scan.PHRASES.items()}
    expected = Counter()
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hits = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]
        expected[len(words), tuple(i for i, _ in hits), tuple(sorted({label for _, label in hits}))] += 1
    found = license_scan.scan_licenses(docs).collect()
    assert Counter((r.n_words, tuple(r.phrase_starts), tuple(r.phrase_labels)) for r in found) == expected


def _matched(parts):
    """Texts that a parsed pattern matches: each alternative, with and without each optional part."""
    texts = [""]
    for kind, value in parts:
        if kind is sre.LITERAL:
            own = [chr(value)]
        elif kind is sre.IN:
            own = [chr(value[0][1] if value[0][0] is sre.LITERAL else value[0][1][0]) if value[0][0] is not sre.NEGATE else "x"]
        elif kind is sre.NOT_LITERAL:
            own = ["x"]
        elif kind is sre.BRANCH:
            own = [text for branch in value[1] for text in _matched(branch)]
        elif kind is sre.SUBPATTERN:
            own = _matched(value[-1])
        elif kind is sre.ASSERT_NOT:
            own = [""]
        else:
            low, high, inner = value
            own = [*([""] if low == 0 else []), *_matched(inner)]
        texts = [a + b for a in texts for b in own]
    return texts


def test_every_text_of_a_license_rule_passes_its_gates(spark):
    grants = len(license_rules.NAMES)
    rules = license_rules.build_rules()[grants:]  # grants hold the names, which come last
    assert [rule.keyword for rule in license_rules.build_rules()[:grants]] == [rule.keyword for rule in rules[-grants:]]
    texts = [(rule.keyword, text) for rule in rules for text in _matched(sre_parse.parse(rule.pattern))]
    assert [pair for pair in texts if f" {pair[0]}" not in f" {pair[1]}"] == []
    found = spark.createDataFrame(texts, "keyword string, text string")
    assert found.where(~license_scan.may_hold_license(F.col("text"))).collect() == []


def test_licenses_in_other_spellings(spark):
    texts = {"FreeBSD License": "bsd-2-clause", "Creative Commons Attribution-Noncommercial-Share Alike 3.0": "cc-by-nc-sa",
             "Creative Commons Attribution-NonCommercial-No Derivs 3.0": "cc-by-nc-nd",
             "Neither the name of the University of California, Berkeley nor the names of its contributors may be used to "
             "endorse or promote products": "bsd-3-clause",
             "Neither the name of " + "a long name " * 5000 + "may be used to endorse or promote products": "bsd-3-clause"}
    docs = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    assert {r.doc_id: [d.label for d in r.detections] for r in license_scan.scan_licenses(docs).collect()} == {
        text: [label] for text, label in texts.items()}


def test_licenses_as_notices_name_them(spark):
    texts = {"Licensed under the GPL": "gpl", "GNU GPL version 2 or later": "gpl-2.0", "BSD 3-Clause License": "bsd-3-clause",
             "BSD-3-Clause": "bsd-3-clause", "MPL 2.0": "mpl-2.0", "Creative Commons Zero": "cc0-1.0", "Licensed under MIT": "mit",
             "https://opensource.org/licenses/MIT": "mit", "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
             "LGPL version 2.1": "lgpl-2.1", "This program is free software under the GPLv3.": "gpl-3.0", "AGPL-3.0": "agpl-3.0",
             "released under the GNU General Public Licence v2": "gpl-2.0", "see the Apache License, Version 2.0": "apache-2.0",
             "Eclipse Public License - v 2.0": "epl-2.0", "available under CDDL 1.0": "cddl-1.0", "a simple example of an mpl": None,
             "Er kam mit dem Rad.": None, "SPDX-License-Identifier: ISC": "isc", "Creative Commons BY-SA 4.0": "cc-by-sa"}
    docs = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    found = {r.doc_id: sorted({d.label for d in r.detections}) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {text: [label] if label else [] for text, label in texts.items()}


def test_earlier_rules_suppress_what_they_contain(spark):
    rules = [Rule("long", "license", "apache license version 2 0", 1.0), Rule("short", "license", "apache license", 0.5)]
    docs = spark.createDataFrame([(1, "Apache License, Version 2.0; an apache license"), (2, "nothing")], "doc_id long, text string")
    found = {r.doc_id: ([d.label for d in r.detections], r.score) for r in license_scan.scan_licenses(docs, rules=rules).collect()}
    assert found == {1: (["long", "short"], 1.0), 2: ([], 0.0)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    for result in (byte_pieces.encode_texts(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken")),
                   packing.pack_documents(docs, os.path.join(folder, "word_bpe_49k.json")),
                   common_lines.drop_common_lines(docs), personal_data.find_personal_data(docs),
                   license_scan.scan_licenses(docs), docs.where(line_rules.line_verdict()["kept"] | F.lit(True))):
        assert result.count() == 0
