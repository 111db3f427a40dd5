"""Dashboard panels served from the tables the daily refresh stored.

The refresh writes ``latest_grade`` and the five summaries once a day; a
dashboard then answers each panel by reading one stored table for the
active date (partition pruning) with the panel's filter pushed into the
Parquet scan, instead of recomputing anything from the raw inspections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from platewatch.plans import serving
from platewatch.plans.refresh import LATEST_TABLE
from platewatch.sources.tables import TableStore


class Panels:
    """Panel queries over one date of a refreshed table store (the newest by default)."""

    def __init__(self, store: TableStore, snapshot_date: str | dt.date | None = None):
        self.store = store
        self.day = snapshot_date if snapshot_date is not None else store.latest_date(LATEST_TABLE)

    def _table(self, name: str) -> DataFrame:
        return self.store.read(name, self.day)

    def map_markers(self, boro: serving.Param, cuisine: serving.Param) -> DataFrame:
        return serving.map_markers(self._table(LATEST_TABLE), boro, cuisine)

    def cuisine_top_violations(self, cuisine: serving.Param = serving.ALL_CUISINES, k: int = 5) -> DataFrame:
        return serving.cuisine_top_violations(self._table("cuisine_violation_ranks"), cuisine, k)

    def violation_year_trend(self, code: serving.Param) -> DataFrame:
        return serving.violation_year_trend(self._table("violations_per_year"), code)

    def violation_season_trend(self, code: serving.Param) -> DataFrame:
        return serving.violation_season_trend(self._table("violations_per_season"), code)

    def boro_violation_shares(self, boro: serving.Param) -> DataFrame:
        return serving.boro_violation_shares(self._table("top_violations_per_boro"), boro)

    def chain_profile(self, dba: serving.Param) -> DataFrame:
        return serving.chain_profile(self._table("chain_violations"), dba)

    def violation_dictionary(self, code: serving.Param = None) -> DataFrame:
        return serving.violation_dictionary(self._table(LATEST_TABLE), code)

    def filter_options(self) -> DataFrame:
        return serving.filter_options(
            self._table(LATEST_TABLE), self._table("cuisine_violation_ranks"), self._table("violations_per_year"),
            self._table("top_violations_per_boro"), self._table("chain_violations"))

    def answer_requests(self, requests: DataFrame) -> DataFrame:
        """Rows shown for each logged request, from the stored tables."""
        answers = serving.panel_row_counts(
            self._table(LATEST_TABLE), self._table("cuisine_violation_ranks"), self._table("violations_per_year"),
            self._table("violations_per_season"), self._table("top_violations_per_boro"),
            self._table("chain_violations"))
        return serving.batch_panel_requests(requests, answers)
