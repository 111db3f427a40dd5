"""CSV page files round-trip exactly, including quotes, commas, line breaks and NULLs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from platewatch.sources.csv_pages import read_csv_pages, read_dated_page_folders, write_csv_pages
from tests.fixtures import make_inspections


def _rows(spark):
    # Made-up records with awkward text.
    return make_inspections(spark, [
        {"camis": "1", "dba": 'JOE\'S "BEST", INC', "zipcode": "00501", "score": 12,
         "violation_description": "line one\nline two, \"quoted\" °", "inspection_date": dt.datetime(2023, 3, 5)},
        {"camis": "2", "dba": "  padded  ", "grade": "A", "inspection_date": dt.datetime(2023, 3, 5, 9, 30, 1)},
        {"camis": "3"},
    ])


def test_round_trip_by_date(spark, scratch_dir):
    root = os.path.join(scratch_dir, "pages")
    day1 = _rows(spark).withColumn("scrape_date", F.lit(dt.date(2023, 1, 5)))
    day2 = _rows(spark).limit(1).withColumn("scrape_date", F.lit(dt.date(2023, 1, 6)))
    write_csv_pages(day1.unionByName(day2), root, page_size=2)
    back = read_csv_pages(spark, root, "2023-01-05").drop("scrape_date")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, _rows(spark).collect()))
    # Re-writing one date replaces only that date.
    write_csv_pages(day2.withColumn("dba", F.lit("NEW")), root, page_size=2)
    assert read_csv_pages(spark, root, "2023-01-05").count() == 3
    assert [r["dba"] for r in read_csv_pages(spark, root, "2023-01-06").collect()] == ["NEW"]


def test_year_month_day_folders(spark, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    write_csv_pages(_rows(spark).withColumn("scrape_date", F.lit(dt.date(2023, 1, 5))), staged, page_size=50)
    source = os.path.join(staged, "scrape_date=2023-01-05")
    target = os.path.join(scratch_dir, "active", "2023", "1", "5")
    os.makedirs(target)
    for name in os.listdir(source):
        if name.endswith(".csv"):
            os.link(os.path.join(source, name), os.path.join(target, f"data_{name}"))
    back = read_dated_page_folders(spark, os.path.join(scratch_dir, "active"))
    assert {r["scrape_date"] for r in back.collect()} == {dt.date(2023, 1, 5)}
    assert Counter(map(tuple, back.drop("scrape_date").collect())) == Counter(map(tuple, _rows(spark).collect()))
