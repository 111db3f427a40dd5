"""Property tests against brute force, and plan properties of the analyses."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from platewatch.operators import count_and_rank
from platewatch.plans import analyses, current, history, quality, rankings
from platewatch.session import read_table

GROUPS = st.sampled_from(["Queens", "Bronx", None, "0"])
CODES = st.sampled_from(["04L", "10F", "02B", None, "08A"])


def brute_rank(rows, k):
    counts = Counter(rows)
    out = set()
    for (group, code), n in counts.items():
        larger = {c for (g, c), m in counts.items() if g == group and m > n}
        rank = 1 + len(larger)
        if k is None or rank <= k:
            out.add((group, code, n, rank))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(GROUPS, CODES), min_size=0, max_size=40), k=st.sampled_from([None, 1, 2, 5]))
def test_count_and_rank_matches_brute_force(spark, rows, k):
    df = spark.createDataFrame(rows, "boro string, violation_code string")
    got = {tuple(r) for r in count_and_rank(df, ["boro"], ["violation_code"], k=k).collect()}
    assert got == brute_rank(rows, k)


def test_no_python_and_pruned_scans(spark, sf_small):
    ins = read_table(spark, sf_small, "inspections")
    latest = analyses.latest_grade(ins)
    plans = [
        analyses.cuisine_violation_ranks(latest), analyses.violations_per_season(latest),
        analyses.top_violations_per_boro(latest), analyses.chain_violations(latest),
        current.restaurant_grade_card(latest), rankings.cuisine_violation_lift(latest),
        history.restaurant_inspection_timeline(ins), history.code_cooccurrence(ins),
        quality.inspection_quality_report(ins),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "BatchEvalPython" not in text
    scan = analyses.violations_per_year(latest)._jdf.queryExecution().executedPlan().toString()
    assert "violation_description" not in scan and "location_point1" not in scan


def test_map_filter_reaches_the_scan(spark, sf_small):
    from platewatch.plans import serving
    latest = analyses.latest_grade(read_table(spark, sf_small, "inspections"))
    df = serving.map_markers(latest, "Queens", "Pizza")
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(boro,Queens)" in text and "EqualTo(cuisine_description,Pizza)" in text
    # The borough and cuisine filters stay off the side that picks the latest day.
    grade_scan = [line for line in text.splitlines() if "PushedFilters" in line and "In(grade" in line]
    assert grade_scan and all("EqualTo(boro" not in line for line in grade_scan)


def test_snapshot_read_prunes_partitions(spark, scratch_dir):
    import datetime as dt
    from pyspark.sql import functions as F
    from platewatch.sources.tables import TableStore
    store = TableStore(spark, scratch_dir)
    for day in ("2023-01-05", "2023-01-06"):
        store.write("t", spark.range(3).withColumn("d", F.lit(day)), day)
    df = store.read("t", dt.date(2023, 1, 5))
    files = df.inputFiles()
    assert files and all("snapshot_date=2023-01-05" in file for file in files)
    assert df.count() == 3


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_share_label_rounds_half_up(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from platewatch.functions import share_label
    rows = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r["s"] for r in df.select(share_label(F.col("n"), F.col("d")).alias("s")).collect()]
    want = [f"{(Decimal(100 * n) / Decimal(d)).quantize(Decimal('0.1'), rounding=ROUND_HALF_UP)}%" for n, d in rows]
    assert got == want
