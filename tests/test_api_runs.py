"""Reads of the paged API: repeated requests, whole reads only, versions and the scheduled job."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from platewatch.plans.search import restaurant_search, search_key
from platewatch.plans.versions import restaurant_versions
from platewatch.sources import api_runs, recorded_api
from platewatch.sources.csv_pages import convert_page_archive
from platewatch.sources.pages import HEADER
from platewatch.sources.tables import TableStore
from tests.test_ingest import source_row


def _page(*rows) -> str:
    # Made-up rows in the form of an API page.
    return "\n".join(",".join('"' + str(f).replace('"', '""') + '"' for f in row) for row in [HEADER, *rows]) + "\n"


def _options(root: str, day: dt.date) -> dict[str, str]:
    return {"endpoint": f"{root}/served_on={day}", "fetcher": "platewatch.sources.recorded_api:fetch",
            "page_size": "2", "attempts": "3", "retry_seconds": "0"}


@pytest.fixture()
def served(spark, scratch_dir):
    """Three days: one with failures that pass, one short of a row, one whole."""
    rows = [source_row(i, camis=f"4{i:07d}") for i in range(3)]
    first, second, third = (dt.date(2026, 1, d) for d in (1, 2, 3))
    answers = [(first, "count", 0, 1, 503, "busy"), (first, "count", 0, 2, 200, '[{"count": 3}]'),
               (first, "rows", 0, 1, 200, "no page"), (first, "rows", 0, 2, 200, None), (first, "rows", 0, 3, 200, _page(*rows[:2])),
               (first, "rows", 2, 1, 200, _page(rows[2])),
               (second, "count", 0, 1, 200, '[{"count": "4"}]'), (second, "rows", 0, 1, 200, _page(*rows[:2])),
               (second, "rows", 2, 1, 200, _page(rows[2])),
               (third, "count", 0, 1, 200, '[{"count": "2"}]'), (third, "rows", 0, 1, 200, _page(*rows[:2]))]
    table = spark.createDataFrame([(i, *a) for i, a in enumerate(answers)],
                                  "answer_id long, served_on date, resource string, page_offset long, attempt int, status int, body string")
    root = os.path.join(scratch_dir, "answers")
    recorded_api.store_answers(table, root)
    return {day: _options(root, day) for day in (first, second, third)}


def test_only_whole_days_are_stored(spark, scratch_dir, served):
    store = TableStore(spark, os.path.join(scratch_dir, "store"), partition_column="served_on")
    whole = api_runs.read_api_days(store, "rows", served)
    assert [d.day for d in whole] == [1, 3]
    assert {r["served_on"].day: r["count"] for r in store.read_all("rows").groupBy("served_on").count().collect()} == {1: 3, 3: 2}


def test_scheduled_runs_keep_tables_when_a_read_fails(spark, scratch_dir, served):
    got = [tuple(r)[1:5] for r in api_runs.scheduled_runs(spark, os.path.join(scratch_dir, "runs"), served).orderBy("scrape_date").collect()]
    assert got == [(True, 3, 3, 3), (False, 4, 0, 3), (True, 2, 2, 2)]


def test_versions_end_on_changes_and_absence(spark):
    # Days 1 to 6; x changes its name and back, y is missing on day 3, day 6 has no rows at all.
    rows = [(dt.date(2026, 1, d), "x", name) for d, name in enumerate(["a", "a", "b", "a", "a"], 1)]
    rows += [(dt.date(2026, 1, d), "y", None) for d in (1, 2, 4, 5)] + [(dt.date(2026, 1, 1), None, "z")]
    columns = "".join(f", {c} string" for c in ("boro", "building", "street", "zipcode", "phone", "cuisine_description"))
    df = spark.createDataFrame([(*r, *[None] * 6) for r in rows], "served_on date, camis string, dba string" + columns)
    got = sorted((r["camis"], r["version"], r["dba"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                 for r in restaurant_versions(df, [dt.date(2026, 1, d) for d in range(1, 7)]).collect())
    assert got == [("x", 1, "a", 1, 3), ("x", 2, "b", 3, 4), ("x", 3, "a", 4, 6), ("y", 1, None, 1, 3), ("y", 2, None, 4, 6)]


def test_archive_reads_every_page_file_and_skips_others(spark, scratch_dir):
    root = os.path.join(scratch_dir, "files")
    pages = {"2026/1/5/data_0.csv": _page(source_row(1, dba='JOE "THE\nCOOK"')), "2026/1/5/data_1.csv": "a,b\n1,2\n",
             "2026/11/12/data_50.csv": _page(source_row(2), source_row(2)), "2026/11/12/notes.txt": "x"}
    for name, text in pages.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", newline="") as out:
            out.write(text)
    store = TableStore(spark, os.path.join(scratch_dir, "tables"), partition_column="scrape_date")
    for _ in range(2):
        got = sorted((r["scrape_date"].isoformat(), r["page_offset"], r["dba"]) for r in convert_page_archive(spark, root, store).collect())
        assert got == [("2026-01-05", 0, 'JOE "THE\nCOOK"'), ("2026-11-12", 50, "DINER 2"), ("2026-11-12", 50, "DINER 2")]


@pytest.mark.parametrize("name,phrase,found", [
    ("JOE'S PIZZA", "joes", True), ("Café Uno", " CAFÉ ", True), ("A.B.C. DELI", "abc  deli", True), ("100% FISH", "%", False),
    ("FISH", "_", False), ("दाल", "दिल", False), ("が", "か", False), ("SALT—PEPPER", "salt, pepper", True), (None, "a", False), ("X", None, False)])
def test_search_compares_normalised_names(spark, name, phrase, found):
    cards = spark.createDataFrame([(name,)], "dba string")
    assert (restaurant_search(cards, phrase).count() == 1) == found


def test_search_key_keeps_marks_of_other_scripts():
    assert search_key("  Señor’s -- Taco ") == "senors taco" and search_key("ά") != search_key("α")
