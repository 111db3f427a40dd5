"""The nearest of many places on a sphere, found by cells that widen ring by ring.

Places are points in space at the surface of a unit sphere, so that nothing special
happens at the poles or the date line.  Space is cut into cubes.  All targets within one
cube's width of a place lie in its own cube or the 26 around it; if the best of these is
that close, it is the nearest of all.  Places without such a target go on to cubes four
times as wide, until one cube holds the sphere.  Only equi-joins on cubes are needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.session import ensure_checkpoint_dir

EARTH_RADIUS_M = 6_371_000.0
# Width of the first cubes as a part of the earth's radius: about 390 m.
FIRST_WIDTH = 2.0 ** -14


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance in metres along the earth's surface, taken as a sphere, between positions in degrees."""
    half_lat, half_lon = (F.radians(b - a) / 2 for a, b in ((lat_a, lat_b), (lon_a, lon_b)))
    part = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def cubes(width: float) -> list[Column]:
    """The cube of space, ``width`` earth radii wide, that holds the position (lat, lon)."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(c / width) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_in_group(places: DataFrame, targets: DataFrame, first_width: float = FIRST_WIDTH) -> DataFrame:
    """(id, nearest, distance_m): for each of ``places`` the nearest of ``targets`` in its group.

    Both have the columns id, group, lat and lon, none of them NULL.  At equal distance the
    least id is taken.  Places whose group has no target are not returned.  Places at the
    same position are searched for once, and of targets at one position only the least id is.
    """
    ensure_checkpoint_dir(places.sparkSession)
    at = ["group", "lat", "lon"]
    targets = targets.groupBy(*at).agg(F.min("id").alias("target")).checkpoint()
    waiting = places.select(*at).distinct().join(targets.select("group").distinct(), "group", "left_semi").checkpoint()
    found, width = [], first_width
    around = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    while not waiting.isEmpty():
        x, y, z = cubes(width)
        held = targets.select("group", x.alias("x"), y.alias("y"), z.alias("z"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "target")
        asked = waiting.select(*at, x.alias("x"), y.alias("y"), z.alias("z"))
        for axis in "xyz":
            asked = asked.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        distance = great_circle_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        best = (asked.join(held, ["group", "x", "y", "z"])
                .groupBy(*at).agg(F.min(F.struct(distance.alias("distance_m"), "target")).alias("best")))
        if width < 2:
            # What is closer than the width of a cube can't lie beyond its neighbours; the last digits are left to rounding.
            best = best.where(F.col("best.distance_m") <= 2 * EARTH_RADIUS_M * math.asin(width / 2) * (1 - 1e-9))
        found.append(best.checkpoint())
        waiting = waiting.join(found[-1], at, "left_anti").checkpoint()
        width *= 4
    if not found:
        return places.select("id", F.col("id").alias("nearest"), F.lit(0.0).alias("distance_m")).limit(0)
    settled = found[0]
    for more in found[1:]:
        settled = settled.union(more)
    return places.join(settled, at).select("id", F.col("best.target").alias("nearest"), F.col("best.distance_m").alias("distance_m"))
