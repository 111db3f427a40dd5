"""Current-state views of restaurants and chains from the latest graded day.

All inputs are ``latest_grade`` rows (or cards derived from them), so each
restaurant contributes only its current inspection.  A chain is an exact,
non-null trading name held by at least two distinct restaurants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions import is_issued_grade, parse_decimal
from platewatch.plans.analyses import chain_location_totals


def restaurant_grade_card(latest: DataFrame) -> DataFrame:
    """One card per restaurant: day, name, borough, grade, score and violation counts.

    A partial-aggregated group-by on ``camis``; a busy restaurant is combined
    on every task before the shuffle.
    """
    return latest.groupBy("camis").agg(
        F.min("inspection_date").alias("latest_date"),
        F.min("dba").alias("dba"),
        F.min("boro").alias("boro"),
        F.min(F.when(is_issued_grade("grade"), F.col("grade"))).alias("grade"),
        F.max("score").alias("score"),
        F.count("violation_code").alias("violations"),
        F.count(F.when(F.col("critical_flag") == "Critical", F.lit(1))).alias("critical"),
    )


def chain_names(latest: DataFrame, min_locations: int = 2) -> DataFrame:
    """Trading names held by at least ``min_locations`` restaurants (one row per name)."""
    return (chain_location_totals(latest)
            .where(F.col("locations") >= F.lit(min_locations))
            .select("dba"))


def chain_vs_independent(latest: DataFrame, min_locations: int = 2) -> DataFrame:
    """Violation rows per restaurant at chain locations versus independent ones."""
    chains = chain_names(latest, min_locations).withColumn("is_chain", F.lit(True))
    kinds = (latest.join(chains, on="dba", how="left")
             .withColumn("kind", F.when(F.col("is_chain"), F.lit("chain")).otherwise(F.lit("independent"))))
    return (kinds.groupBy("kind")
            .agg(F.count_distinct("camis").alias("restaurants"), F.count(F.lit(1)).alias("rows"))
            .withColumn("rows_per_restaurant", F.col("rows") / F.col("restaurants"))
            .select("kind", "restaurants", "rows", "rows_per_restaurant"))


def chain_boro_spread(latest: DataFrame, min_locations: int = 2) -> DataFrame:
    """Locations of each chain per borough (NULL borough a group)."""
    chains = chain_names(latest, min_locations)
    return (latest.join(chains, on="dba", how="left_semi")
            .groupBy("dba", "boro")
            .agg(F.count_distinct("camis").alias("locations")))


def chain_grade_consistency(cards: DataFrame, min_locations: int = 2) -> DataFrame:
    """Per chain: its cards, its A cards and the sorted distinct grades held.

    The grade list holds at most the five issued grades, so collecting it per
    name is bounded whatever the chain's size.
    """
    return (cards.where(F.col("dba").isNotNull())
            .groupBy("dba")
            .agg(F.count(F.lit(1)).alias("locations"),
                 F.count(F.when(F.col("grade") == "A", F.lit(1))).alias("a_locations"),
                 F.array_sort(F.collect_set("grade")).alias("grades"))
            .where(F.col("locations") >= F.lit(min_locations)))


def grade_distribution_by_boro(cards: DataFrame) -> DataFrame:
    """Cards per (borough, grade) and their share of the borough's cards.

    The borough total is a window over the aggregate, at most one row per
    issued grade in each partition.
    """
    counted = cards.groupBy("boro", "grade").agg(F.count(F.lit(1)).alias("restaurants"))
    boro_cards = F.sum("restaurants").over(Window.partitionBy("boro"))
    return counted.select("boro", "grade", "restaurants", (F.col("restaurants") / boro_cards).alias("share"))


def critical_share_by_cuisine(latest: DataFrame) -> DataFrame:
    """Rows, critical rows and their share per cuisine (NULL cuisine a group)."""
    return (latest.groupBy("cuisine_description")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("critical_flag") == "Critical", F.lit(1))).alias("critical"))
            .withColumn("critical_share", F.col("critical") / F.col("rows")))


def geo_grid_density(latest: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Restaurants, rows and mean score per map cell of ``cell_degrees`` degrees.

    Rows need both coordinates as decimal numbers, not both zero.
    """
    scale = 1.0 / cell_degrees
    placed = (latest.withColumn("lat", parse_decimal("latitude"))
              .withColumn("lon", parse_decimal("longitude"))
              .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .where(~((F.col("lat") == 0) & (F.col("lon") == 0))))
    return (placed
            .groupBy(F.floor(F.col("lat") * F.lit(scale)).cast("int").alias("lat_cell"),
                     F.floor(F.col("lon") * F.lit(scale)).cast("int").alias("lon_cell"))
            .agg(F.count_distinct("camis").alias("restaurants"),
                 F.count(F.lit(1)).alias("rows"),
                 F.avg("score").alias("avg_score")))
