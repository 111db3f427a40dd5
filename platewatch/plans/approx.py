"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog sketches, which merge map-side, so memory per
group is bounded whatever the group's size.  Quantiles use ``percentile_approx`` (a mergeable quantile summary).
Frequent codes are counted exactly: the (borough, code) aggregate is bounded
by the code vocabulary, so exact counting is cheaper than any sketch and
meets every error bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions import is_real_inspection, month_start

# Relative standard deviations of the distinct-count sketches: a few times
# tighter than the promised error, so the bound holds with a wide margin.
CHAIN_LOCATIONS_RSD = 0.01
RESTAURANTS_PER_MONTH_RSD = 0.005
# Rank accuracy of the quantile summary: error about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10000


def approx_chain_locations(latest: DataFrame, rsd: float = CHAIN_LOCATIONS_RSD) -> DataFrame:
    """Estimated distinct locations per non-null trading name.

    Most names have few locations.  These sketches list their first values and only then take
    their full size, where those of ``approx_count_distinct`` take it for every name.
    """
    lg_k = math.ceil(2 * math.log2(1.04 / rsd))
    # Sketches skip empty texts, but not their hashes.
    location = F.when(F.col("camis").isNotNull(), F.xxhash64("camis"))
    return (latest.where(F.col("dba").isNotNull())
            .groupBy("dba")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(location, lg_k)).cast("double").alias("locations_estimate")))


def approx_score_quantiles(latest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of score per borough."""
    scored = latest.where(F.col("score").isNotNull())
    return (scored.groupBy("boro")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"))
            .select("boro", "rows", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def approx_top_codes(inspections: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Codes (NULL a code) holding at least ``min_share`` of a borough's rows over the history.

    Counts are exact; the borough total is a window sum over the aggregate,
    whose partitions hold one row per code of a borough.
    """
    rows = inspections.where(is_real_inspection("inspection_date"))
    counted = rows.groupBy("boro", "violation_code").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = F.sum("count_estimate").over(Window.partitionBy("boro"))
    return (counted.withColumn("n", total)
            .where(F.col("count_estimate") >= F.lit(min_share) * F.col("n"))
            .select("boro", "violation_code", "count_estimate"))


def approx_restaurants_per_month(inspections: DataFrame, rsd: float = RESTAURANTS_PER_MONTH_RSD) -> DataFrame:
    """Estimated distinct restaurants inspected per calendar month."""
    rows = inspections.where(is_real_inspection("inspection_date") & F.col("camis").isNotNull())
    return (rows.groupBy(month_start("inspection_date").alias("month"))
            .agg(F.approx_count_distinct("camis", rsd).cast("double").alias("restaurants_estimate")))
