"""Approximate queries within their stated error, and linked locations against a brute force."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from platewatch.functions import is_real_inspection, month_start
from platewatch.plans import analyses, approx, links
from platewatch.session import read_table
from tests.fixtures import make_inspections


def test_chain_locations_estimate(spark, sf_mid):
    latest = analyses.latest_grade(read_table(spark, sf_mid, "inspections"))
    exact = {r["dba"]: r["locations"] for r in analyses.chain_location_totals(latest).collect()}
    est = {r["dba"]: r["locations_estimate"] for r in approx.approx_chain_locations(latest).collect()}
    assert set(est) == set(exact)
    for dba, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(est[dba] - n) <= allowed, (dba, n, est[dba])


def test_names_with_few_locations_take_small_sketches(spark):
    rows = spark.createDataFrame([("one", "1"), ("two", ""), ("two", "2"), ("two", "2"), ("none", None), (None, "3")], "dba string, camis string")
    counted = approx.approx_chain_locations(rows)
    assert {r.dba: r.locations_estimate for r in counted.collect()} == {"one": 1, "two": 2, "none": 0}
    # Sketches of this kind start small, others take their full size for every name.
    assert "hll_sketch_agg" in counted._jdf.queryExecution().optimizedPlan().toString()


def test_restaurants_per_month_estimate(spark, sf_mid):
    ins = read_table(spark, sf_mid, "inspections")
    rows = ins.where(is_real_inspection("inspection_date") & F.col("camis").isNotNull())
    exact = {r["m"]: r["n"] for r in rows.groupBy(month_start("inspection_date").alias("m"))
             .agg(F.count_distinct("camis").alias("n")).collect()}
    est = {r["month"]: r["restaurants_estimate"] for r in approx.approx_restaurants_per_month(ins).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= (1 if n < 50 else 0.02 * n)


def test_score_quantiles_within_rank_error(spark, sf_mid):
    latest = analyses.latest_grade(read_table(spark, sf_mid, "inspections"))
    scores = latest.where(F.col("score").isNotNull()).select("boro", "score").toPandas()
    for r in approx.approx_score_quantiles(latest).collect():
        s = scores[scores["boro"].isna()] if r["boro"] is None else scores[scores["boro"] == r["boro"]]
        n = len(s)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert (s["score"] < v).sum() <= (q + 0.01) * n
            assert (s["score"] <= v).sum() >= (q - 0.01) * n


def test_top_codes_bounds(spark, sf_mid):
    ins = read_table(spark, sf_mid, "inspections")
    rows = ins.where(is_real_inspection("inspection_date")).select("boro", "violation_code").toPandas()
    rows = rows.fillna({"boro": "<null>", "violation_code": "<null>"})
    got = {(r["boro"] or "<null>", r["violation_code"] or "<null>"): r["count_estimate"]
           for r in approx.approx_top_codes(ins).collect()}
    for boro, group in rows.groupby("boro"):
        n = len(group)
        counts = group["violation_code"].value_counts()
        for code, c in counts.items():
            if c >= 0.02 * n:
                assert (boro, code) in got
            if (boro, code) in got:
                assert c >= 0.01 * n and abs(got[(boro, code)] - c) <= 0.005 * n


def _brute_force_groups(frame: pd.DataFrame) -> dict[str, tuple[str, int]]:
    keys = {}
    for row in frame.itertuples(index=False):
        if row.camis is None:
            continue
        mine = []
        if isinstance(row.phone, str) and len(row.phone) == 10 and row.phone.isdigit():
            mine.append(("p", row.phone))
        if all(isinstance(v, str) for v in (row.building, row.street, row.zipcode)):
            mine.append(("a", row.building, row.street, row.zipcode))
        for k in mine:
            keys.setdefault(k, set()).add(row.camis)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for members in keys.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list[str]] = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_linked_locations_small_case(spark):
    # Made-up phones and addresses: 1-2 share a phone, 2-3 an address, 4-5 a phone; 6 has a bad phone.
    rows = [
        {"camis": "1", "phone": "2125550001"}, {"camis": "2", "phone": "2125550001", "building": "9",
                                                "street": "MAIN ST", "zipcode": "10001"},
        {"camis": "3", "building": "9", "street": "MAIN ST", "zipcode": "10001"},
        {"camis": "4", "phone": "7185550002"}, {"camis": "5", "phone": "7185550002"},
        {"camis": "6", "phone": "__________"}, {"camis": "7", "phone": "__________"},
        {"camis": None, "phone": "7185550002"}, {"camis": "8", "building": "9", "street": "MAIN ST"},
    ]
    df = make_inspections(spark, rows)
    got = {r["camis"]: (r["group_id"], r["group_size"]) for r in links.linked_locations(df).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 2), "5": ("4", 2)}


def test_linked_locations_matches_brute_force(spark, sf_small):
    ins = read_table(spark, sf_small, "inspections")
    expected = _brute_force_groups(ins.select("camis", "phone", "building", "street", "zipcode").toPandas()
                                   .astype(object).where(lambda f: f.notna(), None))
    got = {r["camis"]: (r["group_id"], r["group_size"]) for r in links.linked_locations(ins).collect()}
    assert got == expected
