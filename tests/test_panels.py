"""Panels read from refreshed tables equal panels computed from the raw rows."""

from __future__ import annotations

from collections import Counter

from platewatch.plans import analyses, refresh, serving
from platewatch.plans.panels import Panels
from platewatch.session import read_table
from platewatch.sources.tables import TableStore


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_panels_from_stored_tables(spark, sf_small, scratch_dir):
    ins = read_table(spark, sf_small, "inspections")
    store = TableStore(spark, scratch_dir)
    refresh.refresh(spark, store, "2026-01-07", ins).collect()
    panels = Panels(store)
    latest = analyses.latest_grade(ins)
    ranks = analyses.cuisine_violation_ranks(latest)
    assert _rows(panels.map_markers("Queens", "Pizza")) == _rows(serving.map_markers(latest, "Queens", "Pizza"))
    assert _rows(panels.cuisine_top_violations()) == _rows(serving.cuisine_top_violations(ranks))
    assert [tuple(r) for r in panels.violation_year_trend("15L").collect()] == \
        [tuple(r) for r in serving.violation_year_trend(analyses.violations_per_year(latest), "15L").collect()]
    assert _rows(panels.boro_violation_shares("Queens")) == \
        _rows(serving.boro_violation_shares(analyses.top_violations_per_boro(latest), "Queens"))
    assert _rows(panels.violation_dictionary()) == _rows(serving.violation_dictionary(latest))
    requests = read_table(spark, sf_small, "panel_requests")
    direct = serving.batch_panel_requests(requests, serving.panel_row_counts(
        latest, ranks, analyses.violations_per_year(latest), analyses.violations_per_season(latest),
        analyses.top_violations_per_boro(latest), analyses.chain_violations(latest)))
    assert _rows(panels.answer_requests(requests)) == _rows(direct)
    text = spark._jvm.PythonSQLUtils.explainString(
        panels.map_markers("Queens", "Pizza")._jdf.queryExecution(), "formatted")
    assert "EqualTo(boro,Queens)" in text
    # Only the folder of the date asked for is read.
    assert all("snapshot_date=2026-01-07" in file for file in panels.map_markers("Queens", "Pizza").inputFiles())
