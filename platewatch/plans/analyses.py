"""Latest graded inspections and the violation summaries derived from them.

``latest_grade`` keeps, for every restaurant, each gradable violation row of
its most recent graded inspection day.  The five summaries (cuisine ranking,
per-year and per-season counts, top codes per borough and chain violations)
read that table, not the whole history, so every restaurant contributes only
its current inspection.  Trends therefore under-count earlier years by design:
a restaurant's older inspections are not part of ``latest_grade``.

Scale notes
-----------
* ``latest_grade`` is a group-by plus a semi-join, never a window over
  ``camis``: one permit may hold a large share of all rows, and a window would
  send all of them to one task.  The group-by combines map-side, and the
  semi-join is keyed on (camis, day), which spreads a busy restaurant's rows
  over its many days.  The latest-day table has one small row per restaurant;
  adaptive execution broadcasts it when its measured size is under the
  broadcast threshold and keeps the sort-merge join (with skew splitting)
  otherwise.  A bitmap of the latest days drops most older rows before that join
  shuffles them.
* Every count is a hash aggregate with partial aggregation; rankings window
  over the aggregate, one row per (group, code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions import inspection_day, is_gradable, is_issued_grade, season_of_month
from platewatch.operators import count_and_rank
from platewatch.operators.prefilter import rows_likely_in
from platewatch.schema import MAX_INITIAL_SCORE, SOURCE_COLUMNS


def gradable_rows(inspections: DataFrame, max_initial_score: int = MAX_INITIAL_SCORE) -> DataFrame:
    """Rows that can carry a grade, keyed by restaurant and calendar day.

    Rows with a NULL ``camis`` or ``inspection_date`` are ignored, and the
    time of day is dropped, so two inspections on one day merge.
    """
    return (
        inspections
        .where(F.col("camis").isNotNull() & F.col("inspection_date").isNotNull())
        .where(is_gradable(max_initial_score))
        .withColumn("inspection_date", inspection_day("inspection_date"))
    )


def latest_graded_days(inspections: DataFrame, max_initial_score: int = MAX_INITIAL_SCORE) -> DataFrame:
    """(camis, latest_date): the last day on which a restaurant got a grade card.

    Only gradable rows with an issued grade (A, B, C, P or Z) choose the day;
    a later ungradable or ungraded inspection does not displace it.
    """
    return (
        gradable_rows(inspections, max_initial_score)
        .where(is_issued_grade("grade"))
        .groupBy("camis")
        .agg(F.max("inspection_date").alias("latest_date"))
    )


def latest_grade(inspections: DataFrame, max_initial_score: int = MAX_INITIAL_SCORE) -> DataFrame:
    """Every gradable row of each restaurant's most recent graded inspection day.

    The output keeps one row per input row, repeats included, and does not
    re-test the grade: a same-day gradable row with no grade survives.
    Columns are the 27 source columns, ``inspection_date`` as a DATE, then
    ``inspection_year`` and ``inspection_month``.
    """
    rows = gradable_rows(inspections, max_initial_score)
    days = latest_graded_days(inspections, max_initial_score).withColumnRenamed("latest_date", "inspection_date")
    key = ["camis", "inspection_date"]
    # Each restaurant has one latest day, so an inner join repeats no row; Spark would move a semi-join before the bitmap.
    kept = rows_likely_in(rows, days, key).join(days, on=key)
    return kept.select(
        *SOURCE_COLUMNS,
        F.year("inspection_date").cast("int").alias("inspection_year"),
        F.month("inspection_date").cast("int").alias("inspection_month"),
    )


def latest_graded_date(inspections: DataFrame, max_initial_score: int = MAX_INITIAL_SCORE) -> DataFrame:
    """Each restaurant's latest graded day and the number of gradable rows on it.

    Two partial aggregations and no join: rows are first counted per
    (camis, day) with a flag for an issued grade, then the latest flagged day
    is picked per restaurant together with its count.
    """
    per_day = (
        gradable_rows(inspections, max_initial_score)
        .groupBy("camis", "inspection_date")
        .agg(
            F.count(F.lit(1)).alias("rows_on_day"),
            F.max(is_issued_grade("grade").cast("int")).alias("issued"),
        )
        .where(F.col("issued") == 1)
    )
    return (
        per_day.groupBy("camis")
        .agg(F.max(F.struct("inspection_date", "rows_on_day")).alias("latest"))
        .select("camis", F.col("latest.inspection_date").alias("latest_date"),
                F.col("latest.rows_on_day").alias("rows_on_day"))
    )


def cuisine_violation_ranks(latest: DataFrame) -> DataFrame:
    """Rows per (cuisine, code) at latest inspections, codes ranked within each cuisine.

    NULL cuisine and NULL code are values like any other; ties share a rank
    and leave gaps, and every rank is kept.
    """
    return count_and_rank(latest, ["cuisine_description"], ["violation_code"]).select(
        "cuisine_description", "violation_code", "count", "rank")


def violations_per_year(latest: DataFrame) -> DataFrame:
    """Rows per (code, inspection year) at each restaurant's latest graded inspection.

    Only the latest day of every restaurant is counted, so earlier years are
    under-counted; see ``violations_per_year_history`` for the full history.
    """
    return latest.groupBy("violation_code", "inspection_year").agg(F.count(F.lit(1)).alias("count"))


def violations_per_season(latest: DataFrame) -> DataFrame:
    """Rows per (code, season) at latest graded inspections, all years pooled."""
    return (
        latest.withColumn("season", season_of_month("inspection_month"))
        .groupBy("violation_code", "season")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_violations_per_boro(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most cited codes per borough at latest inspections, ties at the cut kept."""
    return count_and_rank(latest, ["boro"], ["violation_code"], k=k).select(
        "violation_code", "boro", "count", "rank")


def chain_location_totals(latest: DataFrame) -> DataFrame:
    """Distinct restaurant locations per exact trading name (NULL names dropped)."""
    return (
        latest.where(F.col("dba").isNotNull())
        .groupBy("dba")
        .agg(F.count_distinct("camis").alias("locations"))
    )


def chain_violations(latest: DataFrame, min_locations: int = 2) -> DataFrame:
    """Codes cited at ``min_locations`` or more locations of a name, with the name's total.

    Rows are first reduced to distinct (dba, code, camis), a partial-aggregated
    group-by, so a busy chain is combined before it is shuffled; the per-name
    total is one row per name and joins back on ``dba``.
    """
    named = latest.where(F.col("dba").isNotNull())
    per_code = (
        named.select("dba", "violation_code", "camis").distinct()
        .groupBy("dba", "violation_code")
        .agg(F.count(F.lit(1)).alias("DistinctCount"))
        .where(F.col("DistinctCount") >= F.lit(min_locations))
    )
    totals = chain_location_totals(latest).withColumnRenamed("locations", "TotalLocations")
    return per_code.join(totals, on="dba", how="inner").select(
        "dba", "violation_code", "DistinctCount", "TotalLocations")


# The latest-grade query in Spark SQL over a view of the inspections, for
# callers who work in SQL.  ``:max_initial_score`` is a named parameter; the
# view name and the source column list are substituted once.  It returns the
# same rows as ``latest_grade``.
LATEST_GRADE_SPARK_SQL = """
WITH gradable AS (
  SELECT {columns}
  FROM {view}
  WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
    AND (inspection_type IN ('Cycle Inspection / Re-inspection', 'Pre-permit (Operational) / Re-inspection',
                             'Cycle Inspection / Reopening Inspection',
                             'Pre-permit (Operational) / Reopening Inspection')
         OR (inspection_type IN ('Cycle Inspection / Initial Inspection',
                                 'Pre-permit (Operational) / Initial Inspection')
             AND score <= :max_initial_score))
),
latest_day AS (
  SELECT camis, max(inspection_date) AS inspection_date
  FROM gradable
  WHERE grade IN ('A', 'B', 'C', 'P', 'Z')
  GROUP BY camis
)
SELECT g.*, CAST(year(g.inspection_date) AS INT) AS inspection_year,
       CAST(month(g.inspection_date) AS INT) AS inspection_month
FROM gradable g LEFT SEMI JOIN latest_day d
  ON g.camis = d.camis AND g.inspection_date = d.inspection_date
"""


def latest_grade_sql(inspections: DataFrame, view: str = "inspections",
                     max_initial_score: int = MAX_INITIAL_SCORE) -> DataFrame:
    """``latest_grade`` through Spark SQL: register ``inspections`` as ``view`` and run the CTE."""
    spark = inspections.sparkSession
    inspections.createOrReplaceTempView(view)
    columns = ", ".join("CAST(inspection_date AS DATE) AS inspection_date" if c == "inspection_date" else f"`{c}`"
                        for c in SOURCE_COLUMNS)
    text = LATEST_GRADE_SPARK_SQL.format(view=view, columns=columns)
    return spark.sql(text, args={"max_initial_score": max_initial_score})
