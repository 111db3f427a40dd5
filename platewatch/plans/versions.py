"""Versions of each restaurant's master data over daily snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = ("dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description")


def restaurant_versions(rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Longest series of successive snapshots that hold a restaurant with the same profile.

    ``rows`` are the snapshots' rows with ``served_on``, ``days`` all snapshots, those without rows included.  Each snapshot is reduced to one profile
    per restaurant (the least value of each column) before the window, which then sees at most
    one row per snapshot.  ``valid_to`` is the first snapshot without the version, NULL while it holds.
    """
    # One row per snapshot, so the broadcast stays small.
    days = sorted(days)
    snapshots = rows.sparkSession.createDataFrame(
        [(day, number, following) for number, (day, following) in enumerate(zip(days, [*days[1:], None]))],
        "served_on date, number int, next_day date")
    profiles = (rows.where(F.col("camis").isNotNull()).groupBy("served_on", "camis")
                .agg(*(F.min(c).alias(c) for c in PROFILE))
                .join(F.broadcast(snapshots), "served_on"))
    by_restaurant = Window.partitionBy("camis").orderBy("served_on")
    same = F.lag("number").over(by_restaurant) == F.col("number") - 1
    for c in PROFILE:
        same = same & F.lag(c).over(by_restaurant).eqNullSafe(F.col(c))
    numbered = (profiles.withColumn("is_new", F.when(same, 0).otherwise(1))
                .withColumn("version", F.sum("is_new").over(by_restaurant).cast("int")))
    return (numbered.groupBy("camis", "version", *PROFILE)
            .agg(F.min("served_on").alias("valid_from"), F.max_by("next_day", "served_on").alias("valid_to")))
