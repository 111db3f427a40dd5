"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os

from platewatch.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "daily_run" in names and "latest_grade" in names and "read_table" not in names


def test_runs_a_job_and_writes(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["top_violations_per_boro", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["violation_code", "boro", "count", "rank"]


def test_refuses_to_replace_an_existing_folder(spark, sf_small, scratch_dir):
    import pytest
    with pytest.raises(Exception):
        main(["violations_per_year", sf_small, "--output", scratch_dir])
    assert os.listdir(scratch_dir) == []
