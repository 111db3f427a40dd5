"""Lists kept from streams: overdue re-inspections and missing pages, with late rows, replays and restarts."""

from __future__ import annotations

import datetime as dt
import random

from platewatch.plans import history
from platewatch.schema import INSPECTION_SCHEMA
from platewatch.streaming.inspections import read_inspection_stream
from platewatch.streaming.reinspections import ReinspectionStream
from tests.fixtures import inspection_type, make_inspections, ts


def _rows(seed):
    draw = random.Random(seed)
    rows = []
    for camis in map(str, range(12)):
        for _ in range(draw.randint(1, 9)):
            day = dt.datetime(2022, 1, 1) + dt.timedelta(days=draw.randrange(500))
            rows.append({"camis": camis, "inspection_date": day, "inspection_type": inspection_type(draw.choice(["CI", "CR", "PI", "XX"])),
                         "score": draw.choice([None, 5, 20, 30])})
    return rows + rows[:5]


def _expected(spark, rows):
    df = make_inspections(spark, rows)
    present = max(r["inspection_date"] for r in rows).date()
    return {(r["camis"], r["initial_day"], r["initial_score"], due, (present - due).days)
            for r in history.reinspection_outcomes(df).collect() if r["reinspection_day"] is None
            for due in [r["initial_day"] + dt.timedelta(days=90)] if due < present}


def test_overdue_list_follows_rows_in_any_order(spark, scratch_dir):
    rows = _rows(2)
    random.Random(1).shuffle(rows)
    state = ReinspectionStream(spark, f"{scratch_dir}/state", merged_batches=2)
    for part in range(5):  # the stream is stopped and started again between files
        make_inspections(spark, rows[part::5]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        state.run(read_inspection_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/checkpoint")
        seen = [row for p in range(part + 1) for row in rows[p::5]]
        assert {tuple(r) for r in state.overdue().collect()} == _expected(spark, seen)
    # A batch that is replayed after a stop replaces its own rows.
    state.apply_batch(make_inspections(spark, rows[4::5]), 4)
    assert {tuple(r) for r in state.overdue().collect()} == _expected(spark, rows)


def test_late_reinspection_takes_its_row_off_the_list(spark, scratch_dir):
    state = ReinspectionStream(spark, scratch_dir)
    failed = {"camis": "1", "inspection_date": ts("2022-01-01"), "inspection_type": inspection_type("CI"), "score": 20}
    other = {"camis": "2", "inspection_date": ts("2022-04-02"), "inspection_type": inspection_type("XX")}
    state.apply_batch(make_inspections(spark, [failed]), 0)
    assert state.overdue().count() == 0
    state.apply_batch(make_inspections(spark, [other]), 1)  # the present day moves on elsewhere
    assert [tuple(r) for r in state.overdue().collect()] == [("1", dt.date(2022, 1, 1), 20, dt.date(2022, 4, 1), 1)]
    state.apply_batch(spark.createDataFrame([], INSPECTION_SCHEMA), 2)
    assert state.overdue().count() == 1
    state.apply_batch(make_inspections(spark, [failed | {"inspection_date": ts("2022-02-01"), "inspection_type": inspection_type("CR")}]), 3)
    assert state.overdue().count() == 0
