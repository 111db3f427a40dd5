"""Closures at the same time, sets of codes and clusters of restaurants, against brute force and by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from platewatch import jobs
from platewatch.operators.clusters import density_clusters
from platewatch.operators.nearest import EARTH_RADIUS_M
from platewatch.operators.overlaps import count_others_at_once
from platewatch.plans import closures, history
from tests.fixtures import make_inspections, ts


def test_others_at_once_equal_brute_force(spark):
    draw = random.Random(3)
    rows = []
    for owner, group in itertools.product(range(25), "xy"):
        days = sorted(draw.sample(range(60), 2 * draw.randint(0, 5)))
        dates = [dt.date(1969, 12, 10) + dt.timedelta(days=d) for d in days]
        spans = [list(pair) for pair in zip(dates[::2], dates[1::2])]
        if spans and draw.random() < .3:
            spans[-1][1] = None
        if len(spans) > 1 and draw.random() < .5:
            spans[0][1] = spans[1][0]  # re-opened and closed again on one day
        rows += [(group, str(owner), *span) for span in spans]
    last = dt.date.max
    want = {(*a, len({b[1] for b in rows if b[0] == a[0] and b[1] != a[1] and b[2] < (a[3] or last) and a[2] < (b[3] or last)})) for a in rows}
    frame = spark.createDataFrame(rows, "nta string, camis string, closed date, opened date")
    got = [tuple(r) for r in count_others_at_once(frame, "nta", "camis", "closed", "opened").collect()]
    assert len(got) == len(rows) and set(got) == want
    assert count_others_at_once(frame.limit(0), "nta", "camis", "closed", "opened").collect() == []


def test_closures_end_at_the_next_reopening(spark):
    rows = [("1", "2022-01-01", "Establishment Closed by DOHMH.", "BK1"), ("1", "2022-01-01", None, "BK0"),
            ("1", "2022-01-03", "Establishment re-closed by DOHMH", "BK1"),  # still closed
            ("1", "2022-01-05", "Establishment re-opened by DOHMH", "BK1"),
            ("1", "2022-01-05", "Establishment re-closed by DOHMH", "BK0"),  # the next closure
            ("2", "2022-01-04", "Establishment Closed", "BK0"), ("2", "2022-01-05", "RE-OPENED", "BK0"),
            ("3", "2022-01-05", "closed", None), ("4", "2022-01-05", None, "BK0"), ("5", "1900-01-01", "closed", "BK0")]
    df = make_inspections(spark, [{"camis": c, "inspection_date": ts(f"{d} 00:00:00"), "action": a, "nta": n} for c, d, a, n in rows])
    day = [dt.date(2022, 1, d) for d in range(1, 6)]
    assert {tuple(r) for r in closures.overlapping_closures(df).collect()} == {
        ("1", day[0], day[4], "BK0", 1), ("1", day[4], None, "BK0", 0), ("2", day[3], day[4], "BK0", 1)}


def test_sets_of_codes(spark):
    days = {"1": ["a", "b", "c", "d", "a", None], "2": ["c", "b", "a"], "3": ["a", "b"], "4": [None], "5": ["d", "c", "a"]}
    df = make_inspections(spark, [{"camis": c, "inspection_date": ts("2022-01-01 00:00:00"), "violation_code": code} for c, codes in days.items() for code in codes])
    assert {(*r.codes, r.inspections, r.share) for r in history.violation_sets(df, 0.5).collect()} == {("a", "b", "c", 2, .5), ("a", "c", "d", 2, .5)}
    assert len(history.violation_sets(df, 0.25).collect()) == 5
    assert history.violation_sets(df.limit(0)).collect() == []


def test_sets_of_codes_are_searched_in_all_partitions(spark, monkeypatch):
    df = make_inspections(spark, [{"camis": str(i), "inspection_date": ts("2022-01-01 00:00:00"), "violation_code": code} for i in range(100) for code in "abc"])
    searched, fit = [], history.FPGrowth.fit
    monkeypatch.setattr(history.FPGrowth, "fit", lambda self, days: searched.append(days) or fit(self, days))
    assert [r.inspections for r in history.violation_sets(df).collect()] == [100]
    sizes = [n for n in searched[0].rdd.glom().map(len).collect() if n]
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(sizes) < 25


def test_sets_of_codes_equal_brute_force(spark, sf_small):
    days = defaultdict(set)
    for r in spark.read.parquet(f"{sf_small}/inspections.parquet").select("camis", "inspection_date", "violation_code").collect():
        if r.camis is not None and r.inspection_date and r.violation_code is not None and r.inspection_date.date() != dt.date(1900, 1, 1):
            days[r.camis, r.inspection_date.date()].add(r.violation_code)
    held = Counter(s for codes in days.values() for size in range(3, len(codes) + 1) for s in itertools.combinations(sorted(codes), size))
    want = {codes: n for codes, n in held.items() if 1000 * n >= 2 * len(days)}
    got = {tuple(r.codes): r.inspections for r in jobs.violation_sets(spark, sf_small, 0.002).collect()}
    assert got == want and want


def _metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    part = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(part)))


@pytest.mark.parametrize("radius, least", [(250, 5), (600, 9), (120, 1)])
def test_clusters_equal_brute_force(spark, radius, least):
    draw = random.Random(radius)
    at = [(40.7 + draw.gauss(0, .012), -74 + draw.gauss(0, .012)) for _ in range(260)]
    at += at[:30] + [(40.9, -74.0)] * 6 + [(0.0, 179.9995), (0.0, -179.9995), (0.0, 180.0)] * 2
    places = {f"r{i:03}": p for i, p in enumerate(draw.sample(at, len(at)))}
    near = {i: [j for j, q in places.items() if _metres(p, q) <= radius] for i, p in places.items()}
    cores = {i for i, found in near.items() if len(found) >= least}
    cluster = {}
    for first in sorted(cores):
        reached = [first] if first not in cluster else []
        while reached:
            node = reached.pop()
            if node not in cluster:
                cluster[node] = first
                reached += [j for j in near[node] if j in cores]
    for i in places.keys() - cores:
        if own := [(_metres(places[i], places[j]), j) for j in near[i] if j in cores]:
            cluster[i] = cluster[min(own)[1]]
    sizes = Counter(cluster.values())
    frame = spark.createDataFrame([(i, *p) for i, p in places.items()], "id string, lat double, lon double")
    got = [tuple(r) for r in density_clusters(frame, radius, least).collect()]
    assert len(got) == len(cluster) and set(got) == {(i, c, i in cores, sizes[c]) for i, c in cluster.items()}
    assert density_clusters(frame.limit(0), radius, least).collect() == []
