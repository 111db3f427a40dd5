"""Latest-grade semantics on hand-derived cases, and the summaries built on them."""

from __future__ import annotations

from collections import Counter

from platewatch.plans import analyses
from tests.fixtures import LATEST_CASES, latest_case_table


def _rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_kept_rows(spark):
    latest = analyses.latest_grade(latest_case_table(spark))
    kept = sorted(int(r["building"]) for r in latest.collect())
    assert kept == [c[0] for c in LATEST_CASES if c[-1]]
    assert latest.columns[-2:] == ["inspection_year", "inspection_month"]
    assert dict(latest.dtypes)["inspection_date"] == "date"


def test_summaries(spark):
    latest = analyses.latest_grade(latest_case_table(spark))
    assert _rows(analyses.cuisine_violation_ranks(latest), *analyses.cuisine_violation_ranks(latest).columns) == Counter([
        ("Pizza", "04L", 2, 1), ("Pizza", "08A", 1, 2), ("Pizza", "10F", 1, 2), ("Pizza", None, 1, 2),
        ("Thai", "04L", 2, 1), ("Thai", "10F", 2, 1)])
    assert _rows(analyses.violations_per_year(latest), "violation_code", "inspection_year", "count") == Counter([
        ("04L", 2023, 4), ("08A", 2023, 1), ("10F", 2023, 3), (None, 2022, 1)])
    assert _rows(analyses.violations_per_season(latest), "violation_code", "season", "count") == Counter([
        ("04L", "Autumn", 2), ("04L", "Spring", 1), ("04L", "Winter", 1), ("08A", "Winter", 1),
        ("10F", "Spring", 1), ("10F", "Winter", 2), (None, "Summer", 1)])
    assert _rows(analyses.top_violations_per_boro(latest), "violation_code", "boro", "count", "rank") == Counter([
        ("10F", "Bronx", 2, 1), ("04L", "Bronx", 1, 2), ("08A", "Bronx", 1, 2),
        ("04L", "Queens", 3, 1), ("10F", "Queens", 1, 2), (None, "Queens", 1, 2)])
    assert _rows(analyses.chain_violations(latest), "dba", "violation_code", "DistinctCount", "TotalLocations") == \
        Counter([("ALPHA", "04L", 2, 3)])


def test_latest_graded_date(spark):
    got = {r["camis"]: (str(r["latest_date"]), r["rows_on_day"])
           for r in analyses.latest_graded_date(latest_case_table(spark)).collect()}
    assert got == {"1": ("2023-03-05", 2), "2": ("2023-12-01", 2), "3": ("2022-07-04", 1),
                   "4": ("2023-09-09", 2), "5": ("2023-02-02", 1), "6": ("2023-02-03", 1)}


def test_idempotent_and_partition_independent(spark):
    table = latest_case_table(spark)
    once = analyses.latest_grade(table)
    twice = analyses.latest_grade(once.withColumn("inspection_date", once["inspection_date"].cast("timestamp_ntz"))
                                  .drop("inspection_year", "inspection_month"))
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    spread = analyses.latest_grade(table.repartition(7, "dba"))
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, spread.collect()))


def test_one_scan_pair_and_no_python(spark):
    plan = analyses.latest_grade(latest_case_table(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Window" not in plan


def test_sql_form_matches_dataframe_form(spark, sf_small):
    from platewatch.session import read_table
    ins = read_table(spark, sf_small, "inspections")
    via_sql = analyses.latest_grade_sql(ins, view="inspections_under_test")
    assert via_sql.columns == analyses.latest_grade(ins).columns
    assert Counter(map(tuple, via_sql.collect())) == Counter(map(tuple, analyses.latest_grade(ins).collect()))
