"""The paged API data source reads every row once and fails on a failed or short page."""

from __future__ import annotations

import json
import os
import tracemalloc

import pytest

from platewatch.sources import paged_api
from platewatch.sources.pages import page_batches, split_records
from tests.test_ingest import page_body, source_row


def _api(scratch_dir, n, **extra):
    path = os.path.join(scratch_dir, "api.json")
    with open(path, "w") as handle:
        json.dump({"rows": [source_row(i, camis=f"4{i:07d}") for i in range(n)], **extra}, handle)
    return path


def _read(spark, endpoint, page_size=4):
    paged_api.register(spark)
    return (spark.read.format("inspection_pages").option("endpoint", endpoint)
            .option("page_size", str(page_size)).option("retry_seconds", "0").option("fetcher", "tests.fake_inspection_api:fetch").load())


@pytest.mark.parametrize("n,pages", [(0, 0), (8, 2), (10, 3)])
def test_reads_every_row_once(spark, scratch_dir, n, pages):
    df = _read(spark, _api(scratch_dir, n))
    assert df.rdd.getNumPartitions() == max(pages, 1) or n == 0
    got = sorted(r["dba"] for r in df.collect())
    assert got == sorted(f"DINER {i}" for i in range(n))
    if n:
        row = df.where("dba = 'DINER 1'").first()
        assert row["zipcode"] == "00501" and row["score"] == 1 and row["inspection_date"].year == 2023


@pytest.mark.parametrize("extra", [{"fail_offsets": [4]}, {"short_offsets": [0]}])
def test_failed_or_short_page_fails_the_read(spark, scratch_dir, extra):
    with pytest.raises(Exception):
        _read(spark, _api(scratch_dir, 10, **extra)).collect()


def test_failed_count_fails_before_any_page(spark, scratch_dir):
    with pytest.raises(Exception):
        _read(spark, _api(scratch_dir, 10, count_status=500)).collect()


def test_concurrency_cap_groups_pages(spark, scratch_dir):
    paged_api.register(spark)
    df = (spark.read.format("inspection_pages").option("endpoint", _api(scratch_dir, 10))
          .option("page_size", "2").option("max_concurrent_pages", "2")
          .option("fetcher", "tests.fake_inspection_api:fetch").load())
    assert df.rdd.getNumPartitions() == 2
    assert sorted(r["dba"] for r in df.collect()) == sorted(f"DINER {i}" for i in range(10))


def test_memory_to_read_a_page_does_not_grow_with_its_rows(monkeypatch):
    def peak(rows: int) -> int:
        body = page_body([source_row(i) for i in range(rows)])
        monkeypatch.setattr(paged_api, "_load_fetcher", lambda name: lambda url, params, headers: (200, body))
        reader = paged_api.InspectionPagesReader({"endpoint": "api", "row_count": str(rows), "page_size": str(rows), "typed": "false"})
        tracemalloc.start()
        try:
            assert sum(batch.num_rows for batch in reader.read(reader.partitions()[0])) == rows
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(180_000) < 1.5 * peak(60_000)


# Made-up lines: quotes within and around fields, line breaks of every kind, blank lines, a quote that never ends, a field too many.
@pytest.mark.parametrize("lines", ["", "\n\r\n{}\r{}", '{}\n"a ""b"",\r\nc"{}\n', 'a"b{}\n', '"a"b{}\n', '"a{}', "{},\n", " \n", "\ufeffé{}"])
def test_batches_hold_what_the_csv_module_reads(lines):
    body = page_body([source_row(1)]) + lines.replace("{}", "," * 26)
    expected, page = split_records(body), page_batches(body)
    assert (page is None) == (expected is None)
    if page is not None:
        found = [[text or "" for text in row] for batch in page[1] for row in zip(*(c.to_pylist() for c in batch.columns))]
        assert found == expected and page[0] == len(expected)
