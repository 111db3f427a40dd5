"""Every query with an SQL statement of its result matches DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from platewatch import jobs
from platewatch.plans.oracle import oracle_queries
from tests.compare import assert_same_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(name, spark, sf_mid, duck_mid):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, sf_mid), duck_mid, ORACLES[name])


@pytest.fixture(scope="module")
def odd_dir(data_root):
    import os
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    from tests.compare import duckdb_with_tables
    return duckdb_with_tables(odd_dir)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, odd_dir), duck_odd, ORACLES[name])
