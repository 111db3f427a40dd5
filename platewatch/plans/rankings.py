"""Violation-code rankings and relative frequencies at latest graded inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions import season_of_month
from platewatch.operators import count_and_rank


def cuisine_season_ranks(latest: DataFrame) -> DataFrame:
    """Codes ranked within each (cuisine, season); all ranks kept."""
    return count_and_rank(latest.withColumn("season", season_of_month("inspection_month")),
                          ["cuisine_description", "season"], ["violation_code"])


def boro_cuisine_top_violations(latest: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` codes of every (borough, cuisine) pair, ties at the cut kept."""
    return count_and_rank(latest, ["boro", "cuisine_description"], ["violation_code"], k=k)


def zipcode_top_violations(latest: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` codes of every zip code (compared as text), ties at the cut kept."""
    return count_and_rank(latest, ["zipcode"], ["violation_code"], k=k)


def cuisine_violation_lift(latest: DataFrame) -> DataFrame:
    """How much more often a code occurs in a cuisine than across all cuisines.

    ``lift = (n(c, v) / n(c)) / (n(v) / N)``.  The cuisine and code marginals
    are group-bys joined back on their key; the grand total ``N`` is a scalar
    subquery, so no step funnels rows into a single task.
    """
    rows = latest.where(F.col("cuisine_description").isNotNull() & F.col("violation_code").isNotNull())
    pairs = rows.groupBy("cuisine_description", "violation_code").agg(F.count(F.lit(1)).alias("count"))
    per_cuisine = pairs.groupBy("cuisine_description").agg(F.sum("count").alias("n_c"))
    per_code = pairs.groupBy("violation_code").agg(F.sum("count").alias("n_v"))
    total = pairs.agg(F.sum("count")).scalar()
    return (pairs.join(per_cuisine, on="cuisine_description").join(per_code, on="violation_code")
            .select("cuisine_description", "violation_code", "count",
                    ((F.col("count") / F.col("n_c")) / (F.col("n_v") / total)).alias("lift")))
