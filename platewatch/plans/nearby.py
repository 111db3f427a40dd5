"""Questions about where restaurants lie in relation to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions import parse_decimal
from platewatch.operators.clusters import density_clusters
from platewatch.operators.nearest import nearest_in_group
from platewatch.plans.current import restaurant_grade_card


def restaurant_positions(latest: DataFrame) -> DataFrame:
    """(camis, lat, lon): each restaurant's position in degrees, the least of several.

    A position needs both coordinates as decimal numbers on the globe, not both zero.
    """
    lat, lon = parse_decimal("latitude"), parse_decimal("longitude")
    placed = (latest.select("camis", lat.alias("lat"), lon.alias("lon"))
              .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ((F.col("lat") != 0) | (F.col("lon") != 0))))
    return placed.groupBy("camis").agg(F.min(F.struct("lat", "lon")).alias("at")).select("camis", "at.*")


def nearest_a_grade(latest: DataFrame) -> DataFrame:
    """For each restaurant without an A, the nearest one of its cuisine that has one.

    ``latest`` are the latest-grade rows.  Restaurants without a cuisine or position are
    left out; the last two columns are NULL if no restaurant of the cuisine has an A.
    """
    cuisines = (latest.where(F.col("cuisine_description").isNotNull())
                .groupBy("camis").agg(F.min("cuisine_description").alias("group")))
    placed = (restaurant_grade_card(latest).select("camis", "grade").join(cuisines, "camis").join(restaurant_positions(latest), "camis")
              .withColumnRenamed("camis", "id"))
    has_a = F.col("grade").eqNullSafe("A")
    asking = placed.where(~has_a)
    found = nearest_in_group(asking, placed.where(has_a))
    return (asking.join(found, "id", "left")
            .select(F.col("id").alias("camis"), F.col("group").alias("cuisine_description"), "grade",
                    F.col("nearest").alias("nearest_camis"), "distance_m"))


def poor_score_clusters(latest: DataFrame, min_score: int = 28, radius_m: float = 250, min_restaurants: int = 5) -> DataFrame:
    """Clusters of restaurants with a score of ``min_score`` or more that lie close to each other.

    A restaurant with ``min_restaurants`` such within ``radius_m``, itself included, is a core;
    restaurants near no core are in no cluster.  ``latest`` are the latest-grade rows.
    """
    poor = restaurant_grade_card(latest).where(F.col("score") >= min_score).select("camis")
    placed = restaurant_positions(latest).join(poor, "camis").withColumnRenamed("camis", "id")
    return density_clusters(placed, radius_m, min_restaurants).withColumnRenamed("id", "camis")
