"""Streaming jobs reach the batch results when rows arrive shuffled over several batches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from platewatch.plans import analyses
from platewatch.session import read_table
from platewatch.streaming import inspections as streams


def _split_into_files(spark, table, folder, parts, seed):
    shuffled = table.withColumn("part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _stage(folder, i):
    return os.path.join(folder, f"part{i}")


def test_latest_grade_stream_matches_batch_and_restarts(spark, sf_small, scratch_dir):
    table = read_table(spark, sf_small, "inspections")
    source = os.path.join(scratch_dir, "split")
    _split_into_files(spark, table, source, 4, seed=7)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    state = streams.LatestGradeStream(spark, os.path.join(scratch_dir, "state"), buckets=4)
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def feed(i):
        # Files appear in the watched folder one part at a time.
        for name in os.listdir(_stage(source, i)):
            if name.endswith(".parquet"):
                os.link(os.path.join(_stage(source, i), name), os.path.join(incoming, f"p{i}-{name}"))

    for i in range(3):
        feed(i)
    state.run(streams.read_inspection_stream(spark, incoming, max_files_per_trigger=1), checkpoint)
    partial = spark.read.parquet(incoming)
    assert Counter(map(tuple, state.latest_grade().collect())) == \
        Counter(map(tuple, analyses.latest_grade(partial).collect()))
    feed(3)
    # A new run on the same checkpoint only reads the new file.
    state.run(streams.read_inspection_stream(spark, incoming, max_files_per_trigger=1), checkpoint)
    batch_latest = analyses.latest_grade(table)
    assert Counter(map(tuple, state.latest_grade().collect())) == Counter(map(tuple, batch_latest.collect()))
    assert Counter(map(tuple, state.top_violations_per_boro().collect())) == \
        Counter(map(tuple, analyses.top_violations_per_boro(batch_latest).collect()))


def test_replayed_batch_does_not_double_rows(spark, sf_small, scratch_dir):
    table = read_table(spark, sf_small, "inspections")
    state = streams.LatestGradeStream(spark, os.path.join(scratch_dir, "state"), buckets=4)
    state.apply_batch(table, 0)
    state.apply_batch(table, 0)
    assert Counter(map(tuple, state.latest_grade().collect())) == \
        Counter(map(tuple, analyses.latest_grade(table).collect()))


def test_violation_counts_stream(spark, sf_small, scratch_dir):
    table = read_table(spark, sf_small, "inspections")
    source = os.path.join(scratch_dir, "split")
    _split_into_files(spark, table, source, 3, seed=3)
    got = streams.streaming_violation_counts(
        streams.read_inspection_stream(spark, source + "/*", max_files_per_trigger=1),
        os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint"))
    from platewatch.functions import is_real_inspection, month_start
    want = (table.where(is_real_inspection("inspection_date"))
            .groupBy("boro", "violation_code", month_start("inspection_date").alias("month")).count())
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_later_graded_day_replaces_kept_rows(spark, scratch_dir):
    from tests.fixtures import make_inspections, ts
    state = streams.LatestGradeStream(spark, os.path.join(scratch_dir, "state"), buckets=2)
    re_insp = "Cycle Inspection / Re-inspection"

    def rows(*specs):
        # Made-up rows: (camis, day, grade, code).
        return make_inspections(spark, [{"camis": c, "inspection_date": ts(d), "inspection_type": re_insp,
                                          "grade": g, "violation_code": v, "score": 10} for c, d, g, v in specs])

    def kept():
        return sorted((r["camis"], str(r["inspection_date"]), r["violation_code"]) for r in state.latest_grade().collect())

    state.apply_batch(rows(("1", "2023-01-01 00:00:00", "A", "04L")), 0)
    assert kept() == [("1", "2023-01-01", "04L")]
    # An ungraded row of a later day waits; the graded day stays.
    state.apply_batch(rows(("1", "2023-05-01 09:00:00", None, "10F")), 1)
    assert kept() == [("1", "2023-01-01", "04L")]
    # The later day gets its grade: it replaces the kept rows, the waiting row included.
    state.apply_batch(rows(("1", "2023-05-01 15:00:00", "B", "02B")), 2)
    assert kept() == [("1", "2023-05-01", "02B"), ("1", "2023-05-01", "10F")]
    # A late row of an older day changes nothing.
    state.apply_batch(rows(("1", "2022-01-01 00:00:00", "C", "08A")), 3)
    assert kept() == [("1", "2023-05-01", "02B"), ("1", "2023-05-01", "10F")]
    top = {(r["violation_code"], r["boro"]): r["count"] for r in state.top_violations_per_boro().collect()}
    assert top == {("02B", None): 1, ("10F", None): 1}


def test_busy_restaurant_is_spread_over_tasks(spark, scratch_dir):
    from platewatch.schema import INSPECTION_SCHEMA
    # Made-up rows: one restaurant without a grade, so that none of its 400 days may be dropped.
    made = {"camis": "'1'", "inspection_date": "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(cast(id % 400 as int))",
            "inspection_type": "'Cycle Inspection / Re-inspection'"}
    rows = spark.range(8000).selectExpr(*(f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}"
                                          for f in INSPECTION_SCHEMA.fields)).localCheckpoint()
    state = streams.LatestGradeStream(spark, os.path.join(scratch_dir, "state"), buckets=2)
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        state.apply_batch(rows, 0)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    kept = state.store.read_all(state.CANDIDATES)
    per_file = [r["count"] for r in kept.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 8000
    # Each task writes a file of its own.
    assert max(per_file) < 4000
