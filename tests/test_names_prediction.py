"""Name normalisation, cuisine markers and grade prediction on hand-built and held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from platewatch.plans import names, prediction
from platewatch.session import read_table
from tests.fixtures import make_inspections


def test_name_variants_share_a_key(spark):
    # Made-up trading names.
    df = spark.createDataFrame([("Joe's Pizza, Inc.",), ("JOE'S  PIZZA",), ("joe’s pizza ",), ("The Inc",),
                                ("Café Olé",), (None,), ("PIZZA PIZZA",)], "dba string")
    keys = [r["k"] for r in df.select(names.normalised_name("dba").alias("k")).collect()]
    assert keys[0] == keys[1] == "joes pizza"
    assert keys[2] == "joes pizza"
    more = spark.createDataFrame([("JOES PIZZA",), ("A.B.C. DELI",), ("ABC Deli",), ("\u0926\u093f\u0932",), ("\u0926\u093e\u0932",)], "dba string")
    joes, dotted, plain, heart, lentils = [r["k"] for r in more.select(names.normalised_name("dba").alias("k")).collect()]
    assert joes == keys[0] and dotted == plain == "abc deli" and heart != lentils
    assert keys[3] == "the inc"
    assert keys[4] == "café olé"
    assert keys[5] is None
    assert keys[6] == "pizza pizza"


def test_chain_counts(spark):
    rows = [{"camis": str(i), "dba": name} for i, name in
            enumerate(["BLUE PLATE", "Blue Plate", "BLUE  PLATE", "BLUE PLATE", "RED CUP", None])]
    got = {r["dba"]: (r["chain_key"], r["name_locations"], r["chain_variants"], r["chain_locations"])
           for r in names.chain_name_normalization(make_inspections(spark, rows)).collect()}
    assert got == {"BLUE PLATE": ("blue plate", 2, 3, 4), "Blue Plate": ("blue plate", 1, 3, 4),
                   "BLUE  PLATE": ("blue plate", 1, 3, 4), "RED CUP": ("red cup", 1, 1, 1)}


def _restaurants(spark, rows):
    return make_inspections(spark, [{"camis": str(i), "dba": dba, "cuisine_description": cuisine,
                                     "inspection_date": dt.datetime(2023, 1, 1)} for i, (dba, cuisine) in enumerate(rows)])


def test_misfiled_cuisines(spark):
    # Made-up restaurants; the short words are names of places in their own scripts.
    rows = [("MARIO PIZZA", "Pizza"), ("LUIGI PIZZA", "Italian"), ("\u5317\u4eac ONE", "Chinese"), ("\u5317\u4eac TWO", "Chinese"),
            ("\u5317\u4eac THREE", "Chinese"), ("\u5317\u4eac FOUR", "Chinese"), ("\u5317\u4eac FIVE", "Bakery")]
    got = names.cuisine_reclassification(_restaurants(spark, rows)).collect()
    assert sorted((r["camis"], r["suggested_cuisine"], r["word"]) for r in got) == [
        ("0", "Italian", None), ("6", "Chinese", "\u5317\u4eac")]


def test_one_chain_marks_no_cuisine(spark):
    rows = [("S\u00c3O BAGEL", "Bakery")] * 20 + [("S\u00c3O PAULO", "Brazilian")]
    assert names.cuisine_reclassification(_restaurants(spark, rows)).count() == 0


def test_correction_moves_counts(spark):
    ranks = "cuisine_description string, violation_code string, count long, rank int"
    before = spark.createDataFrame([("Pizza", "04L", 2, 1), ("Italian", "04L", 1, 1), (None, None, 1, 1)], ranks)
    after = spark.createDataFrame([("Italian", "04L", 3, 1), (None, None, 1, 1)], ranks)
    got = {tuple(r) for r in names.cuisine_correction(before, after).collect()}
    assert got == {("Italian", "04L", 3, 1, 1, 1), (None, None, 1, 1, 1, 1)}


def test_prediction_from_few_transitions(spark):
    rows = [{"camis": str(i), "grade": g, "score": 10, "inspection_date": dt.datetime(2020, 1 + m, 1)}
            for i in range(5) for m, g in enumerate("AB")]
    got = prediction.grade_prediction(make_inspections(spark, rows)).collect()
    assert {r["predicted_grade"] for r in got} == {"B"}


def test_prediction_beats_repeating_the_last_grade(spark, sf_mid):
    ins = read_table(spark, sf_mid, "inspections")
    scores = prediction.holdout_accuracy(ins, dt.date(2024, 1, 1))
    assert scores["tests"] > 100
    assert scores["model"] >= scores["repeat_last"]
    assert scores["model"] >= scores["majority"] - 0.01


def test_prediction_learns_a_clear_pattern(spark):
    # Made-up histories where a C is always followed by an A and an A by a B.
    rows = []
    for camis in range(30):
        for step, grade in enumerate("CABCAB"):
            rows.append({"camis": str(camis), "grade": grade, "score": {"A": 10, "B": 20, "C": 40}[grade],
                         "inspection_date": dt.datetime(2020, 1, 1) + dt.timedelta(days=40 * step)})
    ins = make_inspections(spark, rows)
    out = prediction.grade_prediction(ins, min_support=5)
    assert {r["predicted_grade"] for r in out.collect()} == {"C"}
    assert out.where(F.col("last_grade") == "B").count() == 30
