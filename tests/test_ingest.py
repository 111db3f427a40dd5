"""Scraper runs on hand-built responses: page edges, quoting, failures and re-runs.

All response bodies here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from platewatch.schema import SOURCE_COLUMNS

COUNT_SCHEMA = ("response_id bigint, extract_id bigint, scrape_date date, received_at timestamp_ntz, "
                "status int, body string")
PAGE_SCHEMA = ("response_id bigint, extract_id bigint, scrape_date date, page_offset bigint, page_limit int, "
               "received_at timestamp_ntz, status int, body string")


def source_row(i: int, **over) -> list[str]:
    row = {c: "" for c in SOURCE_COLUMNS}
    row.update(camis=f"4000{i // 3:04d}", dba=f"DINER {i}", boro="Queens", zipcode="00501",
               inspection_date="2023-03-05T00:00:00.000", score=str(i), grade="A",
               inspection_type="Cycle Inspection / Re-inspection", violation_code="04L",
               violation_description=f"Rule {i}")
    row.update(over)
    return [row[c] for c in SOURCE_COLUMNS]


def page_body(rows: list[list[str]]) -> str:
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
    writer.writerow(SOURCE_COLUMNS)
    writer.writerows(rows)
    return out.getvalue().replace('""', '') if not rows else out.getvalue()


def run_tables(spark, runs):
    """runs: list of (extract_id, date, count_status, n, page_size, rows, page_overrides)."""
    counts, pages = [], []
    rid = 0
    for extract_id, date, count_status, n, size, rows, overrides in runs:
        day = dt.date.fromisoformat(date)
        clock = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(minutes=extract_id)
        rid += 1
        body = f'[{{"count":"{n}"}}]' if count_status == 200 else '{"error":true}'
        counts.append((rid, extract_id, day, clock, count_status, body))
        for page_no, offset in enumerate(range(0, n, size)):
            status, text = overrides.get(page_no, (200, page_body(rows[offset:offset + size])))
            rid += 1
            pages.append((rid, extract_id, day, offset, size, clock + dt.timedelta(seconds=rid), status, text))
    return spark.createDataFrame(counts, COUNT_SCHEMA), spark.createDataFrame(pages, PAGE_SCHEMA)


def test_memory_to_parse_a_page_does_not_grow_with_its_rows():
    import tracemalloc

    import pandas as pd

    from platewatch.sources import pages

    def peak(rows: int) -> int:
        text = io.StringIO()
        csv.writer(text).writerows([SOURCE_COLUMNS, *(source_row(i) for i in range(rows))])
        batch = pd.DataFrame({"response_id": [1], "body": [text.getvalue()]})
        text.close()
        tracemalloc.start()
        try:
            assert next(pages._summaries(iter([batch])))["data_rows"].sum() == rows
            assert sum(len(frame) for frame in pages._rows(iter([batch]))) == rows
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(60_000) < 1.5 * peak(20_000)
