"""Dashboard panel queries: each returns the rows behind one panel.

The panels filter the derived tables by the parameters a user picked.
Parameters match exactly (no trimming or case folding); a NULL or empty
parameter matches nothing.  Every filter is part of the lazy plan, so Spark
prunes to the matching rows before anything reaches the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions import marker_color, parse_decimal, share_label, tooltip

ALL_CUISINES = "All"

# Every dashboard control and the table column it lists.
FILTER_CONTROLS: tuple[str, ...] = (
    "map_boro", "map_cuisine", "ranking_cuisine", "trend_code", "share_boro", "chain_dba", "dictionary_code",
)


Param = str | Column | None


def _matches(column: str, value: Param) -> Column:
    """Exact match on a picked value; NULL and empty picks match nothing.

    ``value`` may also be a scalar ``Column`` (for example a scalar subquery).
    """
    if isinstance(value, Column):
        return F.coalesce((F.col(column) == value) & (value != F.lit("")), F.lit(False))
    if value is None or value == "":
        return F.lit(False)
    return F.col(column) == F.lit(value)


def mappable_rows(latest: DataFrame) -> DataFrame:
    """Latest-grade rows whose coordinates both parse as decimal numbers (``0`` kept)."""
    return (
        latest.withColumn("lat_value", parse_decimal("latitude"))
        .withColumn("lon_value", parse_decimal("longitude"))
        .where(F.col("lat_value").isNotNull() & F.col("lon_value").isNotNull())
    )


def map_markers(latest: DataFrame, boro: Param, cuisine: Param) -> DataFrame:
    """One marker per latest-grade row of a borough and cuisine, repeats kept.

    The filters apply after the latest day was chosen, never before it.
    """
    return (
        mappable_rows(latest.where(_matches("boro", boro) & _matches("cuisine_description", cuisine)))
        .select(
            "camis",
            F.col("lat_value").alias("latitude"),
            F.col("lon_value").alias("longitude"),
            marker_color("grade").alias("marker_color"),
            tooltip("dba", "phone", "grade").alias("tooltip"),
        )
    )


def cuisine_top_violations(ranks: DataFrame, cuisine: Param = ALL_CUISINES, k: int = 5) -> DataFrame:
    """Top ``k`` codes of one cuisine, or of every cuisine for ``All``, ties kept."""
    top = ranks.where(F.col("rank") <= F.lit(k))
    if cuisine == ALL_CUISINES:
        return top
    return top.where(_matches("cuisine_description", cuisine))


def violation_year_trend(per_year: DataFrame, code: Param) -> DataFrame:
    """Yearly counts of one code, ascending by year; missing years are not filled."""
    return (per_year.where(_matches("violation_code", code))
            .select("inspection_year", "count")
            .orderBy(F.col("inspection_year").asc_nulls_last()))


def violation_season_trend(per_season: DataFrame, code: Param) -> DataFrame:
    """Season counts of one code in name order: Autumn, Spring, Summer, Winter."""
    return (per_season.where(_matches("violation_code", code))
            .select("season", "count")
            .orderBy(F.col("season").asc_nulls_last()))


def boro_violation_shares(top: DataFrame, boro: Param) -> DataFrame:
    """Share of each displayed top code within a borough.

    The denominator is the sum over the displayed rows only, not the
    borough's full total; it is a per-borough aggregate joined back on the
    borough, so no step gathers rows into one task.
    """
    shown = top.where(_matches("boro", boro))
    totals = shown.groupBy("boro").agg(F.sum("count").alias("total"))
    return (
        shown.join(totals, on="boro", how="inner")
        .select(
            "violation_code",
            "count",
            (F.lit(100.0) * F.col("count") / F.col("total")).alias("share_pct"),
            share_label("count", "total").alias("share_label"),
        )
    )


def chain_profile(chains: DataFrame, dba: Param) -> DataFrame:
    """Codes seen at two or more locations of one chain, with its location total."""
    return chains.where(_matches("dba", dba)).select("violation_code", "DistinctCount", "TotalLocations")


def violation_dictionary(latest: DataFrame, code: Param = None) -> DataFrame:
    """Description of every code (or one code): the least non-null text, repeatably."""
    rows = latest.where(F.col("violation_code").isNotNull())
    if isinstance(code, Column):
        rows = rows.where(F.col("violation_code") == code)
    elif code is not None:
        rows = rows.where(F.col("violation_code") == F.lit(code))
    return rows.groupBy("violation_code").agg(F.min("violation_description").alias("violation_description"))


def filter_options(
    latest: DataFrame,
    ranks: DataFrame,
    per_year: DataFrame,
    top: DataFrame,
    chains: DataFrame,
) -> DataFrame:
    """Distinct option values of the seven dashboard controls.

    NULL is an option in every list except the dictionary's; the ranking list
    also offers ``All``.
    """
    mappable = mappable_rows(latest)
    spark = latest.sparkSession
    lists = [
        mappable.select(F.lit("map_boro").alias("control"), F.col("boro").alias("value")),
        mappable.select(F.lit("map_cuisine").alias("control"), F.col("cuisine_description").alias("value")),
        ranks.select(F.lit("ranking_cuisine").alias("control"), F.col("cuisine_description").alias("value")),
        spark.createDataFrame([("ranking_cuisine", ALL_CUISINES)], "control string, value string"),
        per_year.select(F.lit("trend_code").alias("control"), F.col("violation_code").alias("value")),
        top.select(F.lit("share_boro").alias("control"), F.col("boro").alias("value")),
        chains.select(F.lit("chain_dba").alias("control"), F.col("dba").alias("value")),
        latest.where(F.col("violation_code").isNotNull())
        .select(F.lit("dictionary_code").alias("control"), F.col("violation_code").alias("value")),
    ]
    combined = lists[0]
    for more in lists[1:]:
        combined = combined.unionByName(more)
    return combined.distinct()


def most_cited_code(latest: DataFrame) -> Column:
    """Scalar column: the non-null code with the most latest-grade rows (least code on ties)."""
    return (latest.where(F.col("violation_code").isNotNull())
            .groupBy("violation_code").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("violation_code").asc())
            .limit(1).select("violation_code").scalar())


def largest_chain(chains: DataFrame) -> Column:
    """Scalar column: the name with the most locations (least name on ties)."""
    return (chains.select("dba", "TotalLocations").distinct()
            .orderBy(F.col("TotalLocations").desc(), F.col("dba").asc())
            .limit(1).select("dba").scalar())


PANELS: tuple[str, ...] = ("map", "ranking", "year_trend", "season_trend", "shares", "chain", "dictionary")


def panel_row_counts(
    latest: DataFrame,
    ranks: DataFrame,
    per_year: DataFrame,
    per_season: DataFrame,
    top: DataFrame,
    chains: DataFrame,
    k: int = 5,
) -> DataFrame:
    """(panel, key1, key2, shown): rows each panel shows for every parameter value.

    Each panel's answer is a group-by over its table, so answering any
    number of requests costs one aggregate per panel instead of one query per
    request.  ``key2`` is the cuisine for the map and ``''`` elsewhere.
    """
    def counted(df: DataFrame, panel: str, key1: str, key2: Column | None = None) -> DataFrame:
        k2 = key2 if key2 is not None else F.lit("")
        return (df.groupBy(F.col(key1).alias("key1"), k2.alias("key2"))
                .agg(F.count(F.lit(1)).alias("shown"))
                .select(F.lit(panel).alias("panel"), "key1", "key2", "shown"))

    top_ranks = ranks.where(F.col("rank") <= F.lit(k))
    parts = [
        counted(mappable_rows(latest), "map", "boro", F.col("cuisine_description")),
        counted(top_ranks.where(~F.col("cuisine_description").eqNullSafe(F.lit(ALL_CUISINES))),
                "ranking", "cuisine_description"),
        top_ranks.groupBy().agg(F.count(F.lit(1)).alias("shown")).select(
            F.lit("ranking").alias("panel"), F.lit(ALL_CUISINES).alias("key1"), F.lit("").alias("key2"), "shown"),
        counted(per_year, "year_trend", "violation_code"),
        counted(per_season, "season_trend", "violation_code"),
        counted(top, "shares", "boro"),
        counted(chains, "chain", "dba"),
        latest.where(F.col("violation_code").isNotNull()).select("violation_code").distinct().select(
            F.lit("dictionary").alias("panel"), F.col("violation_code").alias("key1"),
            F.lit("").alias("key2"), F.lit(1).cast("long").alias("shown")),
    ]
    answers = parts[0]
    for more in parts[1:]:
        answers = answers.unionByName(more)
    return answers


def batch_panel_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Rows shown for each logged panel request, answered in bulk by one join.

    Parameters are used exactly as given; a NULL or empty parameter, or an
    unknown panel, shows 0 rows.  The join is keyed on (panel, key1, key2);
    adaptive execution splits a request key that dominates the log.
    """
    panel = F.col("panel")
    key1 = (F.when(panel.isin("map", "shares"), F.col("boro"))
            .when(panel == "ranking", F.col("cuisine_description"))
            .when(panel.isin("year_trend", "season_trend", "dictionary"), F.col("violation_code"))
            .when(panel == "chain", F.col("dba")))
    key2 = F.when(panel == "map", F.col("cuisine_description")).otherwise(F.lit(""))
    keyed = requests.select("request_id", "panel", key1.alias("key1"), key2.alias("key2"))
    usable = (F.col("key1").isNotNull() & (F.col("key1") != "")
              & F.col("key2").isNotNull() & ((F.col("panel") != "map") | (F.col("key2") != "")))
    joined = keyed.join(answers, on=["panel", "key1", "key2"], how="left")
    return joined.select(
        "request_id", "panel",
        F.when(usable, F.coalesce(F.col("shown"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("shown"),
    )


def ordered_page(rows: DataFrame, order_by: list[str], offset: int, limit: int) -> DataFrame:
    """One page of ``rows`` in a total order: ``limit`` rows after skipping ``offset``.

    Give ``order_by`` columns that are unique together; with ties, rows at a
    page edge can repeat or vanish between pages.  Spark plans a top-k sort
    (``TakeOrderedAndProject``) for ``offset + limit`` rows, so each task keeps
    only its first ``offset + limit`` rows.
    """
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).offset(offset).limit(limit)
