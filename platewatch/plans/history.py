"""Queries over the whole inspection history, not just the latest day.

Rows with a NULL date or the 1900-01-01 placeholder (never-inspected
restaurants) are left out.  Per-restaurant sequences work on inspection days
(one row per camis and calendar day, see ``operators.days``): the day
aggregate combines map-side, and it bounds every window partition by the
number of calendar days in the history, however many rows one permit holds.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions import is_real_inspection, month_start, season_of_month
from platewatch.operators import count_and_rank, inspection_days, real_inspection_rows
from platewatch.schema import (
    INITIAL_INSPECTION_TYPES,
    ISSUED_GRADES,
    KNOWN_GRADES,
    LETTER_GRADES,
    MAX_INITIAL_SCORE,
    RE_INSPECTION_TYPES,
)
from platewatch.session import ensure_checkpoint_dir


def _real(inspections: DataFrame) -> DataFrame:
    return inspections.where(is_real_inspection("inspection_date"))


def violations_per_year_history(inspections: DataFrame) -> DataFrame:
    """Rows per (code, year) over every real inspection; years are comparable."""
    return (_real(inspections)
            .groupBy("violation_code", F.year("inspection_date").cast("int").alias("inspection_year"))
            .agg(F.count(F.lit(1)).alias("count")))


def violations_per_season_history(inspections: DataFrame) -> DataFrame:
    """Rows per (code, season) over every real inspection, all years pooled."""
    return (_real(inspections)
            .groupBy("violation_code", season_of_month(F.month("inspection_date")).alias("season"))
            .agg(F.count(F.lit(1)).alias("count")))


def code_rank_by_year(inspections: DataFrame) -> DataFrame:
    """Codes ranked within each year, with the same code's rank the year before.

    The previous rank comes from a lag over the code's years; the window per
    code holds one row per year.  A code absent the calendar year before gets
    NULL, even if it appeared earlier.
    """
    yearly = count_and_rank(_real(inspections).withColumn(
        "inspection_year", F.year("inspection_date").cast("int")), ["inspection_year"], ["violation_code"])
    by_code = Window.partitionBy("violation_code").orderBy("inspection_year")
    prev_year = F.lag("inspection_year").over(by_code)
    prev_rank = F.lag("rank").over(by_code)
    return yearly.select(
        "inspection_year", "violation_code", "count", "rank",
        F.when(prev_year == F.col("inspection_year") - 1, prev_rank).cast("int").alias("prev_rank"))


def monthly_inspection_volume(inspections: DataFrame) -> DataFrame:
    """Inspections (distinct camis and day) and violation rows per (borough, month)."""
    rows = real_inspection_rows(inspections)
    return (rows.groupBy("boro", month_start("inspection_date").alias("month"))
            .agg(F.count_distinct("camis", "day").alias("inspections"),
                 F.count("violation_code").alias("violations")))


def inspection_type_mix(inspections: DataFrame) -> DataFrame:
    """Distinct (camis, inspection_date) per (year, inspection type), types as recorded."""
    rows = _real(inspections).where(F.col("camis").isNotNull())
    return (rows.groupBy(F.year("inspection_date").cast("int").alias("inspection_year"), "inspection_type")
            .agg(F.count_distinct("camis", "inspection_date").alias("inspections")))


def grade_mix_by_year(inspections: DataFrame) -> DataFrame:
    """Graded inspections (distinct camis, day, grade) per (year, grade)."""
    graded = (real_inspection_rows(inspections)
              .where(F.col("grade").isin(*KNOWN_GRADES))
              .select("camis", "day", "grade").distinct())
    return (graded.groupBy(F.year("day").cast("int").alias("inspection_year"), "grade")
            .agg(F.count(F.lit(1)).alias("inspections")))


def score_stats_by_boro_year(inspections: DataFrame) -> DataFrame:
    """Score statistics per (borough, year) over distinct scored inspections."""
    scored = (_real(inspections)
              .where(F.col("camis").isNotNull() & F.col("score").isNotNull())
              .select("camis", "boro", "inspection_date", "inspection_type", "score").distinct())
    return (scored.groupBy("boro", F.year("inspection_date").cast("int").alias("inspection_year"))
            .agg(F.count(F.lit(1)).alias("inspections"),
                 F.avg("score").alias("avg_score"),
                 F.min("score").alias("min_score"),
                 F.max("score").alias("max_score")))


def new_restaurants_per_month(inspections: DataFrame) -> DataFrame:
    """Restaurants whose first real inspection day falls in each month."""
    first = inspection_days(inspections).groupBy("camis").agg(F.min("day").alias("first_day"))
    return (first.groupBy(month_start("first_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_restaurants")))


def closure_events(inspections: DataFrame) -> DataFrame:
    """Closure days and restaurants closed per (borough, year).

    A closure day has a row whose action mentions ``closed`` in any case;
    the borough is taken from the closure rows themselves.
    """
    closures = (real_inspection_rows(inspections)
                .where(F.lower(F.col("action")).contains("closed"))
                .select("boro", "camis", "day").distinct())
    return (closures.groupBy("boro", F.year("day").cast("int").alias("inspection_year"))
            .agg(F.count(F.lit(1)).alias("closures"), F.count_distinct("camis").alias("restaurants")))


def restaurant_inspection_timeline(inspections: DataFrame) -> DataFrame:
    """Each restaurant's inspection days in order with the gap since the previous day."""
    days = inspection_days(inspections,
                           F.count("violation_code").alias("violations"),
                           F.max("score").alias("max_score"))
    by_camis = Window.partitionBy("camis").orderBy("day")
    prev_day = F.lag("day").over(by_camis)
    return days.select(
        "camis", "day",
        F.row_number().over(by_camis).cast("int").alias("seq"),
        prev_day.alias("prev_day"),
        F.datediff(F.col("day"), prev_day).cast("int").alias("gap_days"),
        "violations",
        F.col("max_score").cast("int").alias("max_score"),
    )


def grade_transitions(inspections: DataFrame) -> DataFrame:
    """Counts of (grade, next grade) over consecutive letter-graded days of a restaurant."""
    graded = (real_inspection_rows(inspections)
              .where(F.col("grade").isin(*LETTER_GRADES))
              .groupBy("camis", "day").agg(F.min("grade").alias("grade")))
    by_camis = Window.partitionBy("camis").orderBy("day")
    pairs = graded.select(F.lag("grade").over(by_camis).alias("from_grade"), F.col("grade").alias("to_grade"))
    return (pairs.where(F.col("from_grade").isNotNull())
            .groupBy("from_grade", "to_grade").agg(F.count(F.lit(1)).alias("transitions")))


def reinspection_outcomes(inspections: DataFrame, max_initial_score: int = MAX_INITIAL_SCORE) -> DataFrame:
    """For each failed initial inspection day, the outcome of the next re-inspection day.

    Per (camis, day) the failed-initial score and the re-inspection outcome
    are aggregated first; a forward-looking window over the restaurant's days
    then finds the earliest later re-inspection day.
    """
    itype = F.col("inspection_type")
    failed_initial = itype.isin(*INITIAL_INSPECTION_TYPES) & (F.col("score") > F.lit(max_initial_score))
    reinspection = itype.isin(*RE_INSPECTION_TYPES)
    days = inspection_days(
        inspections,
        F.max(F.when(failed_initial, F.col("score"))).alias("initial_score"),
        F.max(F.when(failed_initial, F.lit(1))).alias("is_initial"),
        F.max(F.when(reinspection, F.lit(1))).alias("is_reinspection"),
        F.max(F.when(reinspection, F.col("score"))).alias("re_score"),
        F.min(F.when(reinspection & F.col("grade").isin(*ISSUED_GRADES), F.col("grade"))).alias("re_grade"),
    )
    later = Window.partitionBy("camis").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    outcome = F.min(F.when(F.col("is_reinspection") == 1,
                           F.struct(F.col("day").alias("d"), F.col("re_score").alias("s"),
                                    F.col("re_grade").alias("g")))).over(later)
    return (days.withColumn("next_re", outcome)
            .where(F.col("is_initial") == 1)
            .select("camis", F.col("day").alias("initial_day"),
                    F.col("initial_score").cast("int").alias("initial_score"),
                    F.col("next_re.d").alias("reinspection_day"),
                    F.col("next_re.s").cast("int").alias("reinspection_score"),
                    F.col("next_re.g").alias("reinspection_grade")))


def repeat_violations(inspections: DataFrame) -> DataFrame:
    """(camis, code) cited on two consecutive inspection days, with the number of such pairs.

    Days are numbered per restaurant over all its inspection days, then each
    code's days are matched with the day before by an equi-join on
    (camis, code, day number): no pairs beyond consecutive ones are formed.
    """
    days = inspection_days(inspections).select(
        "camis", "day", F.row_number().over(Window.partitionBy("camis").orderBy("day")).alias("seq"))
    cited = (real_inspection_rows(inspections).where(F.col("violation_code").isNotNull())
             .select("camis", "day", "violation_code").distinct()
             .join(days, on=["camis", "day"], how="inner")
             .select("camis", "violation_code", "seq"))
    before = cited.select("camis", "violation_code", (F.col("seq") + 1).alias("seq"))
    return (cited.join(before, on=["camis", "violation_code", "seq"], how="left_semi")
            .groupBy("camis", "violation_code").agg(F.count(F.lit(1)).alias("repeats")))


def inspection_gap_stats(inspections: DataFrame) -> DataFrame:
    """Number, mean and longest gap between consecutive inspection days, per borough.

    A restaurant's borough is its least non-null borough over all its rows.
    """
    days = inspection_days(inspections)
    gaps = days.select(
        "camis",
        F.datediff(F.col("day"), F.lag("day").over(Window.partitionBy("camis").orderBy("day"))).alias("gap"),
    ).where(F.col("gap").isNotNull())
    boros = (inspections.where(F.col("camis").isNotNull())
             .groupBy("camis").agg(F.min("boro").alias("boro")))
    return (gaps.join(boros, on="camis", how="inner")
            .groupBy("boro")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.avg("gap").alias("avg_gap_days"),
                 F.max("gap").cast("int").alias("max_gap_days")))


def code_cooccurrence(inspections: DataFrame) -> DataFrame:
    """Inspection days citing both codes of each unordered pair of distinct codes.

    Codes are first reduced to the distinct set per inspection day, so the
    self-join on (camis, day) pairs at most the code vocabulary within one
    day - a bound set by the code list, not by the number of rows.
    """
    cited = (real_inspection_rows(inspections).where(F.col("violation_code").isNotNull())
             .select("camis", "day", "violation_code").distinct())
    a = cited.select("camis", "day", F.col("violation_code").alias("code_a"))
    b = cited.select("camis", "day", F.col("violation_code").alias("code_b"))
    return (a.join(b, on=["camis", "day"], how="inner")
            .where(F.col("code_a") < F.col("code_b"))
            .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("inspections")))


def violation_sets(inspections: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Sets of three or more codes cited together on at least ``min_share`` of the days that cite any.

    FP-growth extends only sets that are frequent themselves.  Each day is reduced to its
    distinct codes first, so the code list bounds a day, however many rows it has.
    """
    spark = inspections.sparkSession
    ensure_checkpoint_dir(spark)
    # Sets take several times the space of the rows that they are collected from, so they are dealt to all partitions anew.
    days = (inspection_days(inspections, F.collect_set("violation_code").alias("items")).where(F.size("items") > 0).select("items")
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint())
    n = days.count()
    # The search takes a rounded share; sets at the edge are settled exactly afterwards.
    found = FPGrowth(minSupport=min_share * (1 - 1e-9)).fit(days).freqItemsets
    least = math.ceil(Decimal(str(min_share)) * n)
    return (found.where((F.size("items") >= 3) & (F.col("freq") >= least))
            .select(F.array_sort("items").alias("codes"), F.col("freq").alias("inspections"), (F.col("freq") / F.lit(n)).alias("share")))
