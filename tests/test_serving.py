"""Ranking ties, share rounding, seasons, colours, coordinates and panel answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from platewatch.functions import marker_color, season_of_month, share_label, tooltip
from platewatch.operators import rank_by_count
from platewatch.plans import analyses, serving
from tests.fixtures import latest_case_table, make_inspections


def test_tie_at_the_cut_and_share_denominator(spark):
    counts = [9, 7, 5, 4, 3, 3, 1]
    top = rank_by_count(spark.createDataFrame(
        [(f"0{i}A", "Queens", n) for i, n in enumerate(counts)], "violation_code string, boro string, count bigint"),
        ["boro"], k=5)
    assert sorted(r["rank"] for r in top.collect()) == [1, 2, 3, 4, 5, 5]
    shares = serving.boro_violation_shares(top, "Queens")
    labels = sorted((r["count"], r["share_label"]) for r in shares.collect())
    assert labels == [(3, "9.7%"), (3, "9.7%"), (4, "12.9%"), (5, "16.1%"), (7, "22.6%"), (9, "29.0%")]
    assert abs(sum(r["share_pct"] for r in shares.collect()) - 100.0) < 1e-9
    assert serving.boro_violation_shares(top, "").count() == 0
    assert serving.boro_violation_shares(top, None).count() == 0


def test_half_way_rounding(spark):
    got = spark.range(1).select(share_label(F.lit(1), F.lit(16)).alias("s")).first()["s"]
    assert got == "6.3%"


def test_seasons_and_colours(spark):
    months = spark.createDataFrame([(m,) for m in [12, 2, 3, 5, 6, 8, 9, 11, 0, 13, None]], "m int")
    seasons = [r["s"] for r in months.select(season_of_month("m").alias("s")).collect()]
    assert seasons == ["Winter"] * 2 + ["Spring"] * 2 + ["Summer"] * 2 + ["Autumn"] * 2 + [None] * 3
    grades = spark.createDataFrame([(g,) for g in ["A", "B", "C", "P", "Z", None]], "g string")
    assert [r["c"] for r in grades.select(marker_color("g").alias("c")).collect()] == \
        ["green", "orange", "red", "gray", "gray", "gray"]


def test_season_trend_order(spark):
    per_season = spark.createDataFrame(
        [("04L", s, 1) for s in ["Winter", "Summer", "Autumn", "Spring"]], "violation_code string, season string, count bigint")
    assert [r["season"] for r in serving.violation_season_trend(per_season, "04L").collect()] == \
        ["Autumn", "Spring", "Summer", "Winter"]


def test_map_coordinates_and_tooltip(spark):
    # Made-up restaurants for the test.
    rows = [
        {"camis": "1", "dba": "ALPHA", "boro": "Queens", "cuisine_description": "Pizza", "latitude": None,
         "longitude": "-73.9"},
        {"camis": "2", "dba": "ALPHA", "boro": "Queens", "cuisine_description": "Pizza", "latitude": "40.7",
         "longitude": None},
        {"camis": "3", "dba": "ALPHA", "boro": "Queens", "cuisine_description": "Pizza", "latitude": "0",
         "longitude": "0", "grade": "A"},
        {"camis": "4", "dba": "ALPHA", "boro": "Queens", "cuisine_description": "Pizza", "latitude": "N/A",
         "longitude": "-73.9"},
    ]
    latest = make_inspections(spark, rows).withColumn("inspection_date", F.to_date("inspection_date"))
    markers = serving.map_markers(latest, "Queens", "Pizza").collect()
    assert [(m["camis"], m["latitude"], m["longitude"], m["marker_color"], m["tooltip"]) for m in markers] == [
        ("3", 0.0, 0.0, "green", "ALPHA<br>Phone: None<br>Grade: A")]
    assert serving.map_markers(latest, "Queens", "").count() == 0


def test_dictionary_takes_least_text(spark):
    latest = spark.createDataFrame([("04L", "b"), ("04L", "a"), ("10F", None), (None, "x")],
                                   "violation_code string, violation_description string")
    got = {r["violation_code"]: r["violation_description"] for r in serving.violation_dictionary(latest).collect()}
    assert got == {"04L": "a", "10F": None}


def test_batch_answers_match_panels(spark):
    latest = analyses.latest_grade(latest_case_table(spark))
    ranks = analyses.cuisine_violation_ranks(latest)
    per_year, per_season = analyses.violations_per_year(latest), analyses.violations_per_season(latest)
    top, chains = analyses.top_violations_per_boro(latest), analyses.chain_violations(latest)
    requests = spark.createDataFrame([
        (1, "ranking", None, "All", None, None), (2, "ranking", None, "Pizza", None, None),
        (3, "year_trend", None, None, "04L", None), (4, "season_trend", None, None, "04L", None),
        (5, "shares", "Queens", None, None, None), (6, "chain", None, None, None, "ALPHA"),
        (7, "dictionary", None, None, "04L", None), (8, "dictionary", None, None, None, None),
        (9, "map", "Queens", "", None, None), (10, "other", "Queens", None, None, None),
        (11, "ranking", None, " pizza", None, None), (12, "chain", None, None, None, "ALPHA"),
    ], "request_id bigint, panel string, boro string, cuisine_description string, violation_code string, dba string")
    answers = serving.panel_row_counts(latest, ranks, per_year, per_season, top, chains)
    got = {r["request_id"]: r["shown"] for r in serving.batch_panel_requests(requests, answers).collect()}
    expected = {
        1: serving.cuisine_top_violations(ranks, "All").count(),
        2: serving.cuisine_top_violations(ranks, "Pizza").count(),
        3: serving.violation_year_trend(per_year, "04L").count(),
        4: serving.violation_season_trend(per_season, "04L").count(),
        5: serving.boro_violation_shares(top, "Queens").count(),
        6: serving.chain_profile(chains, "ALPHA").count(),
        7: serving.violation_dictionary(latest, "04L").count(),
        8: 0, 9: 0, 10: 0, 11: 0,
        12: serving.chain_profile(chains, "ALPHA").count(),
    }
    assert got == expected
    assert expected[2] == 4 and expected[6] == 1


def test_tooltip_all_missing(spark):
    df = spark.createDataFrame([(None, None, None)], "dba string, phone string, grade string")
    assert df.select(tooltip().alias("t")).first()["t"] == "None<br>Phone: None<br>Grade: None"


def test_invariants(spark, sf_small):
    from platewatch.session import read_table
    latest = analyses.latest_grade(read_table(spark, sf_small, "inspections"))
    n = latest.count()
    for table in (analyses.cuisine_violation_ranks(latest), analyses.violations_per_year(latest),
                  analyses.violations_per_season(latest)):
        assert table.agg(F.sum("count")).first()[0] == n
    chains = analyses.chain_violations(latest)
    assert chains.where((F.col("DistinctCount") < 2) | (F.col("DistinctCount") > F.col("TotalLocations"))).count() == 0


def test_ordered_pages_cover_every_row_once(spark):
    rows = spark.createDataFrame([(f"{i % 4}", i) for i in range(10)], "camis string, n int")
    pages = [serving.ordered_page(rows, ["camis", "n"], offset, 4).collect() for offset in (0, 4, 8)]
    assert [len(p) for p in pages] == [4, 4, 2]
    assert sorted(r["n"] for p in pages for r in p) == list(range(10))
