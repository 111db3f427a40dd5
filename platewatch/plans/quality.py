"""Data-quality checks on the raw inspection table.

All checks are single-pass aggregates.  Whole-row duplicates are found in
two steps so that full rows are never shuffled: a 64-bit hash of each row is
counted first (eight bytes per row cross the network), and only rows whose
hash occurs twice or more are then grouped exactly on all 27 columns (NULL
equal to NULL).  Hash collisions can only add candidates, which the exact
second step sorts out, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions import coordinate_status, is_decimal_text, is_placeholder_day
from platewatch.operators.prefilter import rows_likely_in
from platewatch.schema import BOROUGHS, KNOWN_GRADES, LETTER_GRADES, SOURCE_COLUMNS

# The quality rules in report order.
QUALITY_RULES: tuple[str, ...] = (
    "camis_null", "inspection_date_null", "placeholder_date", "boro_null", "boro_unknown",
    "coordinates_missing", "coordinates_unparseable", "coordinates_zero", "grade_unknown",
    "graded_without_score", "repeated_row",
)


def _rule_conditions():
    lat, lon = F.col("latitude"), F.col("longitude")
    both_present = lat.isNotNull() & lon.isNotNull()
    both_numbers = is_decimal_text(lat) & is_decimal_text(lon)
    return {
        "camis_null": F.col("camis").isNull(),
        "inspection_date_null": F.col("inspection_date").isNull(),
        "placeholder_date": is_placeholder_day("inspection_date"),
        "boro_null": F.col("boro").isNull(),
        "boro_unknown": F.col("boro").isNotNull() & ~F.col("boro").isin(*BOROUGHS),
        "coordinates_missing": lat.isNull() | lon.isNull(),
        "coordinates_unparseable": both_present & ~both_numbers,
        "coordinates_zero": both_present & both_numbers & (lat.cast("double") == 0) & (lon.cast("double") == 0),
        "grade_unknown": F.col("grade").isNotNull() & ~F.col("grade").isin(*KNOWN_GRADES),
        "graded_without_score": F.col("grade").isin(*LETTER_GRADES) & F.col("score").isNull(),
    }


def _row_hash() -> Column:
    # Type-tagged fields so that NULL and empty text, or shifted values, hash apart.
    return F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in SOURCE_COLUMNS])


def repeated_copies(inspections: DataFrame) -> DataFrame:
    """Whole rows occurring at least twice, with their number of copies (exact)."""
    hashed = inspections.withColumn("row_hash", _row_hash())
    repeated_hashes = (hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n"))
                       .where(F.col("n") >= 2).select("row_hash"))
    # Hashes are distinct, so an inner join repeats no row; Spark would move a semi-join before the bitmap.
    candidates = rows_likely_in(hashed, repeated_hashes, ["row_hash"]).join(repeated_hashes, on="row_hash")
    return (candidates.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_row_report(inspections: DataFrame) -> DataFrame:
    """Whole rows that occur more than once, with their number of copies."""
    return repeated_copies(inspections)


def inspection_quality_report(inspections: DataFrame) -> DataFrame:
    """Rows breaking each rule, one row per rule, zero included.

    The per-rule counts are one global aggregate (partial per task, then a
    single tiny merge), unpivoted into rows; ``repeated_row`` counts every
    copy after the first of a whole row.
    """
    conditions = _rule_conditions()
    counts = inspections.agg(*[
        F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in conditions.items()])
    repeated = repeated_copies(inspections).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("rows")) for name in conditions
    ])).alias("r")).select("r.rule", "r.rows")
    return stacked.unionByName(repeated.select(F.lit("repeated_row").alias("rule"),
                                               F.col("repeated_row").alias("rows")))


def coordinate_quality(inspections: DataFrame) -> DataFrame:
    """Rows per (borough, coordinate status): valid, missing, unparseable or zero."""
    return (inspections.groupBy("boro", coordinate_status("latitude", "longitude").alias("status"))
            .agg(F.count(F.lit(1)).alias("rows")))


def violation_description_variants(inspections: DataFrame) -> DataFrame:
    """Codes carrying more than one distinct description text, with the sorted texts.

    Texts are reduced to distinct (code, text) pairs before they are collected,
    so each list holds only a code's variants, never its rows.
    """
    pairs = (inspections
             .where(F.col("violation_code").isNotNull() & F.col("violation_description").isNotNull())
             .select("violation_code", "violation_description").distinct())
    return (pairs.groupBy("violation_code")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.array_sort(F.collect_list("violation_description")).alias("descriptions"))
            .where(F.col("variants") > 1))


# Lag buckets in days from inspection to record, as (label, lowest day, highest day).
LAG_BUCKETS: tuple[tuple[str, int | None, int | None], ...] = (
    ("negative", None, -1), ("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90),
    ("91-365", 91, 365), ("over 365", 366, None),
)


def late_records(inspections: DataFrame) -> DataFrame:
    """Rows per (inspection year, recording lag bucket)."""
    rows = inspections.where(
        F.col("record_date").isNotNull() & F.col("inspection_date").isNotNull()
        & ~is_placeholder_day("inspection_date"))
    lag = F.datediff(F.to_date("record_date"), F.to_date("inspection_date"))
    bucket = None
    for label, low, high in LAG_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lag >= low)
        if high is not None:
            cond = cond & (lag <= high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return (rows.groupBy(F.year("inspection_date").cast("int").alias("inspection_year"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))
