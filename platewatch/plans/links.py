"""Restaurants linked through a shared phone number or street address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.components import connected_components

PHONE_PATTERN = r"^[0-9]{10}\z"


def _field(c: str) -> Column:
    # Length-prefixed so that no two different addresses give the same key.
    return F.concat(F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c))


def location_keys(inspections: DataFrame) -> DataFrame:
    """(camis, key) for every 10-digit phone and every complete address a restaurant shows."""
    rows = inspections.where(F.col("camis").isNotNull())
    phones = (rows.where(F.col("phone").rlike(PHONE_PATTERN))
              .select("camis", F.concat(F.lit("phone|"), F.col("phone")).alias("key")))
    address_ok = F.col("building").isNotNull() & F.col("street").isNotNull() & F.col("zipcode").isNotNull()
    addresses = (rows.where(address_ok)
                 .select("camis", F.concat(F.lit("address|"), _field("building"), _field("street"),
                                           _field("zipcode")).alias("key")))
    return phones.unionByName(addresses).distinct()


def shared_keys(keys: DataFrame) -> DataFrame:
    """(camis, key) pairs whose key is held by two or more restaurants.

    A key of a single restaurant links nothing, so dropping it first leaves
    the propagation rounds only the restaurants that can end up in a group.
    """
    holders = keys.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= 2)
    return keys.join(holders.select("key"), on="key", how="left_semi")


def linked_locations(inspections: DataFrame) -> DataFrame:
    """Restaurants in groups of two or more, with the group's least camis and its size."""
    groups = connected_components(shared_keys(location_keys(inspections)), node="camis", key="key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes.where(F.col("group_size") >= 2), on="component", how="inner")
            .select("camis", F.col("component").alias("group_id"), "group_size"))
