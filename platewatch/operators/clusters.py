"""Density clustering of places on a sphere.

Places are points in space and meet in cubes as wide as the radius, so that only
equi-joins on cubes are needed.  All places at one position are one point with a weight.
Points in one small cube, whose diagonal is the radius, are near each other anyway: links
are kept between small cubes, not between points, so a crowded spot adds few of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.components import edge_components
from platewatch.operators.nearest import EARTH_RADIUS_M, cubes, great_circle_m
from platewatch.session import ensure_checkpoint_dir


def _near_pairs(points: DataFrame, others: DataFrame, radius_m: float, width: float) -> DataFrame:
    """Each of ``points`` with each of ``others`` at most ``radius_m`` away, whose columns start with ``to_``."""
    at = [c.alias(axis) for axis, c in zip("xyz", cubes(width))]
    held = others.select(*at, *(F.col(c).alias(f"to_{c}") for c in others.columns))
    asked = points.select("*", *at)
    around = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    for axis in "xyz":
        asked = asked.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    distance = great_circle_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    return asked.join(held, list("xyz")).withColumn("distance_m", distance).where(F.col("distance_m") <= radius_m)


def density_clusters(places: DataFrame, radius_m: float, min_places: int) -> DataFrame:
    """(id, cluster_id, is_core, cluster_size) of every place in a cluster.

    ``places`` has the columns id, lat and lon, none of them NULL, and each id once.  A place
    with at least ``min_places`` within ``radius_m``, itself included, is a core.  Cores near
    each other share a cluster, named by its least core id.  Other places join the cluster
    of their closest core, at equal distance of the one with the least id; places near no
    core are left out.
    """
    ensure_checkpoint_dir(places.sparkSession)
    chord = 2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    wide, small = chord * (1 + 1e-6) + 1e-12, chord / math.sqrt(3) * (1 - 1e-6) + 1e-12
    cube: Column = F.concat_ws(":", *cubes(small))
    points = places.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least")).checkpoint()
    cores = (_near_pairs(points.select("lat", "lon"), points.select("lat", "lon", "n"), radius_m, wide)
             .groupBy("lat", "lon").agg(F.sum("to_n").alias("near")).where(F.col("near") >= min_places)
             .join(points, ["lat", "lon"]).select("lat", "lon", "least", cube.alias("cube")).checkpoint())
    links = (_near_pairs(cores.select("lat", "lon", "cube"), cores.select("lat", "lon", "cube"), radius_m, wide)
             .where(F.col("cube") < F.col("to_cube")).select("cube", "to_cube").distinct())
    moved = edge_components(links, "cube", "to_cube").select(F.col("node").alias("cube"), "component")
    named = cores.join(moved, "cube", "left").withColumn("component", F.coalesce("component", "cube"))
    names = named.groupBy("component").agg(F.min("least").alias("cluster_id"))
    core_points = named.join(names, "component").select("lat", "lon", "least", "cluster_id").checkpoint()
    edge = points.join(core_points, ["lat", "lon"], "left_anti").select("lat", "lon")
    joined = (_near_pairs(edge, core_points, radius_m, wide)
              .groupBy("lat", "lon").agg(F.min(F.struct("distance_m", "to_least", "to_cluster_id")).alias("best"))
              .select("lat", "lon", F.col("best.to_cluster_id").alias("cluster_id"), F.lit(False).alias("is_core")))
    members = places.join(core_points.select("lat", "lon", "cluster_id", F.lit(True).alias("is_core")).union(joined), ["lat", "lon"])
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("id", "cluster_id", "is_core", "cluster_size")
