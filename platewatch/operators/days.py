"""Inspection days: one row per restaurant and calendar day.

Many history queries reason about a restaurant's sequence of inspection
days.  Collapsing violation rows to (camis, day) first is a partial-aggregated
group-by, and it bounds every later per-restaurant window: a restaurant has at
most one row per calendar day, so even a permit holding a large share of all
rows contributes at most a few thousand day rows to one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions import inspection_day, is_real_inspection


def real_inspection_rows(inspections: DataFrame) -> DataFrame:
    """Rows with a camis and a real (non-null, non-placeholder) inspection date, plus ``day``."""
    return (
        inspections
        .where(F.col("camis").isNotNull() & is_real_inspection("inspection_date"))
        .withColumn("day", inspection_day("inspection_date"))
    )


def inspection_days(inspections: DataFrame, *aggs: Column) -> DataFrame:
    """Distinct (camis, day) of real inspections, with optional per-day aggregates."""
    rows = real_inspection_rows(inspections)
    grouped = rows.groupBy("camis", "day")
    return grouped.agg(*aggs) if aggs else grouped.agg(F.count(F.lit(1)).alias("day_rows"))
