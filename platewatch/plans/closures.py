"""Closures as spans of time, from the day a restaurant is closed to the day it re-opens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.operators import inspection_days
from platewatch.operators.overlaps import count_others_at_once


def closures(inspections: DataFrame) -> DataFrame:
    """(camis, closed_on, reopened_on, nta): one row per closure; without a re-opening it lasts for good.

    All closure days before the same re-opening belong to one closure.  The neighbourhood
    is the least of those recorded on the day of closing.
    """
    action = F.lower(F.col("action"))
    days = inspection_days(inspections, F.max(action.contains("closed")).alias("closes"),
                           F.max(action.contains("re-opened")).alias("opens"), F.min("nta").alias("nta"))
    later = Window.partitionBy("camis").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    return (days.where(F.col("closes") | F.col("opens"))
            .withColumn("reopened_on", F.min(F.when(F.col("opens"), F.col("day"))).over(later)).where(F.col("closes"))
            .groupBy("camis", "reopened_on").agg(F.min(F.struct("day", "nta")).alias("first"))
            .select("camis", F.col("first.day").alias("closed_on"), "reopened_on", F.col("first.nta").alias("nta")))


def overlapping_closures(inspections: DataFrame) -> DataFrame:
    """Each closure with the number of other restaurants of its neighbourhood that were closed at the same time.

    Closures without a neighbourhood are left out.
    """
    placed = closures(inspections).where(F.col("nta").isNotNull())
    return count_others_at_once(placed, "nta", "camis", "closed_on", "reopened_on")
