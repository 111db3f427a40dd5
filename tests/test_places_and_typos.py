"""Nearest restaurants, similar names, grades in force and survival, against brute force and by hand."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from platewatch.operators.nearest import EARTH_RADIUS_M, nearest_in_group
from platewatch.operators.typos import one_or_two_edits_apart
from platewatch.plans import names, trends
from tests.fixtures import inspection_type, make_inspections, ts


def _distance(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    part = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(part)))


def test_nearest_anywhere_on_the_sphere(spark):
    draw = random.Random(4)
    town = [(40.7 + draw.gauss(0, .02), -74 + draw.gauss(0, .02)) for _ in range(150)]
    far = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    odd = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (0.001, -179.999), (89.999, 120.0)]
    at = town + far + odd + town[:20]
    rows = [(f"r{i:03}", draw.choice("xy"), *p) for i, p in enumerate(at)] + [("only", "z", 1.0, 1.0)]
    places, targets = rows[::2] + [rows[-1]], [r for r in rows[1::2] if r[1] != "z"]
    schema = "id string, group string, lat double, lon double"
    got = {r["id"]: (r["nearest"], r["distance_m"]) for r in
           nearest_in_group(spark.createDataFrame(places, schema), spark.createDataFrame(targets, schema)).collect()}
    assert set(got) == {p[0] for p in places if p[1] != "z"}
    for id_, group, *position in places:
        if group == "z":
            continue
        distance, nearest = min((_distance(position, t[2:]), t[0]) for t in targets if t[1] == group)
        assert got[id_][1] == pytest.approx(distance, rel=1e-9, abs=1e-6)
        assert got[id_][0] == nearest or distance > 0
    assert nearest_in_group(spark.createDataFrame(places, schema), spark.createDataFrame([], schema)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_every_pair_of_typing_errors(spark):
    draw = random.Random(9)
    texts = {"".join(draw.choices("aabé𝔸", k=draw.randint(0, 7))) for _ in range(250)} | {"x" * 60, "x" * 61, "x" * 30 + "y" + "x" * 31}
    got = [tuple(r) for r in one_or_two_edits_apart(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    want = {(a, b, _edits(a, b)) for a, b in itertools.combinations(sorted(texts, key=lambda t: t.encode()), 2)}
    assert len(got) == len(set(got)) and set(got) == {pair for pair in want if pair[2] <= 2}


def test_keys_of_typing_errors_are_not_broadcast(spark):
    texts = spark.createDataFrame([("harbour cafe",), ("harbor cafe",)], "text string").checkpoint()
    pairs = one_or_two_edits_apart(texts)
    assert [tuple(r) for r in pairs.collect()] == [("harbor cafe", "harbour cafe", 1)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_similar_names_fold_case_and_blanks(spark):
    rows = [("1", "Joe's  Diner"), ("2", "JOE'S DINER "), ("3", "joes diner"), ("4", "Joe's Dinner"), ("4", "joe's dinner"),
            ("5", "Jo"), ("6", "Jx"), (None, "joe's dines"), ("7", None), ("8", "café de paris"), ("9", "cafe de paris")]
    got = {tuple(r) for r in names.similar_names(spark.createDataFrame(rows, "camis string, dba string")).collect()}
    assert got == {("joe's diner", "joe's dinner", 1, 2, 1), ("joe's diner", "joes diner", 1, 2, 1),
                   ("joe's dinner", "joes diner", 2, 1, 1), ("cafe de paris", "café de paris", 1, 1, 1)}


def _visits(spark, rows):
    return make_inspections(spark, [
        {"camis": camis, "inspection_date": ts(day), "inspection_type": inspection_type("CR"), "score": 10, "grade": grade,
         "violation_code": code, "critical_flag": flag, "cuisine_description": cuisine} for camis, day, grade, code, flag, cuisine in rows])


def test_violations_count_under_the_grade_held_before(spark):
    df = _visits(spark, [
        ("1", "2022-01-01 09:00:00", "A", "04L", "Critical", "Thai"),  # no grade yet on this day
        ("1", "2022-01-11 00:00:00", "B", "04L", "Critical", "Thai"),  # found under the A
        ("1", "2022-01-11 23:00:00", None, "04L", None, "Thai"),
        ("1", "2022-01-31 00:00:00", None, "04L", "Critical", "Thai"),  # under the B
        ("2", "2022-03-01 00:00:00", "A", None, None, "Thai"),
        ("2", "2022-03-05 00:00:00", None, "04L", "critical", "Thai"),
        ("2", "1900-01-01 00:00:00", None, "04L", "Critical", "Thai")])
    got = {tuple(r) for r in trends.violations_under_grade(df).collect()}
    assert got == {(None, "04L", 1, 1, 1, None), ("A", "04L", 3, 1, 2, (10 + 10 + 4) / 3), ("B", "04L", 1, 1, 1, 20.0)}


def test_survival_counts_those_at_risk(spark):
    rows = [("1", "2022-01-01", "A"), ("1", "2022-01-11", "B"),  # lost after 10 days
            ("2", "2022-01-01", "A"), ("2", "2022-01-06", "A"),  # seen for 5 days, never lost
            ("3", "2022-01-01", "B"), ("3", "2022-02-01", "A"), ("3", "2022-02-21", "C"), ("3", "2022-03-01", "A"),  # lost after 20
            ("4", "2022-01-01", "A"), ("4", "2022-01-11", "C"), ("5", "2022-01-01", "C"), ("6", "2022-01-01", "A")]
    got = [tuple(r) for r in trends.a_grade_survival(_visits(spark, [(c, d, g, None, None, None) for c, d, g in rows])).orderBy("days").collect()]
    assert got == [(None, 10, 3, 2, pytest.approx(1 / 3)), (None, 20, 1, 1, 0.0)]
