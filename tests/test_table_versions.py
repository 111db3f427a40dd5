"""Stored tables: switching versions, stops between steps, and inputs stored as folders."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from platewatch import jobs
from platewatch.plans import refresh
from platewatch.session import read_table
from platewatch.sources.pages import split_records
from platewatch.sources.tables import TableStore
from platewatch.schema import SOURCE_COLUMNS
from tests.test_ingest import page_body, source_row


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_an_earlier_result_stays_readable(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(3), "2026-01-01")
    first = store.read("t")
    store.write("t", spark.range(5), "2026-01-01")
    assert first.count() == 3 and store.read("t").count() == 5


def test_a_wrong_count_leaves_the_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(3), "2026-01-01")
    with pytest.raises(ValueError):
        store.write("t", spark.range(4), "2026-01-01", expected_rows=5)
    assert store.read("t").count() == 3


def test_a_manifest_cut_short_is_passed_over(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(3), "2026-01-01")
    with open(os.path.join(scratch_dir, "t", "_manifests", f"{1:012d}.json"), "w") as cut:
        cut.write("{")
    assert store.read("t").count() == 3
    store.write("t", spark.range(4), "2026-01-01")
    assert store.read("t").count() == 4


@pytest.mark.parametrize("stop_after", range(len(refresh.REFRESH_TABLES)))
def test_refresh_stopped_after_any_table(spark, sf_small, scratch_dir, monkeypatch, stop_after):
    table = read_table(spark, sf_small, "inspections")
    old, clean, stopped = table.limit(100), TableStore(spark, scratch_dir + "/c"), TableStore(spark, scratch_dir + "/s")
    refresh.refresh(spark, clean, "2026-01-01", table)
    refresh.refresh(spark, stopped, "2026-01-01", old, load_id="old")
    write, begun = TableStore.write, []

    def limited(self, *args):
        begun.append(args[0])
        if begun.index(args[0]) > stop_after:
            raise RuntimeError("stopped")
        return write(self, *args)

    monkeypatch.setattr(TableStore, "write", limited)
    if stop_after + 1 < len(refresh.REFRESH_TABLES):
        with pytest.raises(RuntimeError):
            refresh.refresh(spark, stopped, "2026-01-01", table, load_id="new")
    monkeypatch.setattr(TableStore, "write", write)
    refresh.refresh(spark, stopped, "2026-01-01", table, load_id="new")
    for name in refresh.REFRESH_TABLES:
        assert _rows(stopped.read(name)) == _rows(clean.read(name)), name


def test_a_very_long_field_is_read():
    body = page_body([source_row(1, violation_description="x" * 200_000)])
    assert len(split_records(body)[0][SOURCE_COLUMNS.index("violation_description")]) == 200_000


@pytest.mark.parametrize("job", ["streaming_latest_grade", "streaming_top_violations_per_boro",
                                 "streaming_violation_counts", "streaming_page_landing"])
def test_streams_read_tables_stored_as_folders(spark, sf_small, scratch_dir, job):
    for name in ("inspections", "count_responses", "page_responses"):
        read_table(spark, sf_small, name).repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert _rows(getattr(jobs, job)(spark, scratch_dir)) == _rows(getattr(jobs, job)(spark, sf_small))
