"""How grades and violations vary over time, cuisine, borough and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions import is_issued_grade, season_of_month
from platewatch.operators import real_inspection_rows
from platewatch.plans.analyses import gradable_rows
from platewatch.schema import LETTER_GRADES


def grades_held_by_month(inspections: DataFrame) -> DataFrame:
    """Restaurants holding each grade at the end of every month, and their share of all graded ones.

    A restaurant holds the grade of a graded day until its next one.  Each such day adds one to
    its grade and takes one from the grade held before; the running sum of these changes over the
    months is the number of holders.  Windows see one row per restaurant and day, then one per month.
    """
    days = (gradable_rows(inspections).where(is_issued_grade("grade"))
            .groupBy("camis", "inspection_date").agg(F.min("grade").alias("grade")))
    before = F.lag("grade").over(Window.partitionBy("camis").orderBy("inspection_date"))
    changes = (days.withColumn("before", before)
               .select(F.trunc("inspection_date", "month").alias("month"),
                       F.explode(F.array(F.struct(F.col("grade"), F.lit(1).alias("n")),
                                         F.struct(F.col("before").alias("grade"), F.lit(-1).alias("n")))).alias("c"))
               .where(F.col("c.grade").isNotNull())
               .groupBy("month", F.col("c.grade").alias("grade")).agg(F.sum("c.n").alias("change")))
    every_month = (changes.agg(F.min("month").alias("first"), F.max("month").alias("last"))
                   .where(F.col("first").isNotNull())
                   .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    grid = every_month.join(changes.select("grade").distinct())
    held = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("grade").orderBy("month"))
    return (grid.join(changes, ["month", "grade"], "left")
            .withColumn("restaurants", held)
            .where(F.col("restaurants") > 0)
            .select("month", "grade", "restaurants",
                    (F.col("restaurants") / F.sum("restaurants").over(Window.partitionBy("month"))).alias("share")))


def violations_under_grade(inspections: DataFrame) -> DataFrame:
    """Violations found while a restaurant displayed each grade, and how long it had held it.

    The grade in force is that of the latest graded day before a violation's day.  Violations
    are first counted per restaurant, day and code; a restaurant's days and graded days are
    then sorted together, so the window sees at most two rows per day, whatever the rows.
    """
    found = (real_inspection_rows(inspections).where(F.col("violation_code").isNotNull())
             .groupBy("camis", "day", "violation_code")
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("critical_flag") == "Critical", 1)).alias("critical"))
             .groupBy("camis", "day").agg(F.collect_list(F.struct("violation_code", "n", "critical")).alias("codes")))
    graded = (gradable_rows(inspections).where(is_issued_grade("grade"))
              .groupBy("camis", F.to_date("inspection_date").alias("day")).agg(F.min("grade").alias("given")))
    before = (Window.partitionBy("camis").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1))
    held = F.last(F.when(F.col("given").isNotNull(), F.struct("given", F.col("day").alias("since"))), ignorenulls=True).over(before)
    rows = (found.unionByName(graded, allowMissingColumns=True).withColumn("held", held)
            .select("camis", F.col("held.given").alias("grade"), F.datediff("day", "held.since").alias("days"), F.inline("codes")))
    return (rows.groupBy("grade", "violation_code", "camis")
            .agg(F.sum("n").alias("n"), F.sum("critical").alias("critical"), F.sum(F.col("n") * F.col("days")).alias("days"))
            .groupBy("grade", "violation_code")
            .agg(F.sum("n").alias("violations"), F.sum("critical").alias("critical"), F.count(F.lit(1)).alias("restaurants"),
                 (F.sum("days") / F.sum("n")).alias("avg_days")))


def a_grade_survival(inspections: DataFrame) -> DataFrame:
    """Share of restaurants per cuisine that still have their A after each number of days at which one lost it.

    A restaurant counts from its first A to its first later B or C.  One that never lost its A
    counts as holding it up to its last graded day and leaves the group at risk after that
    (the Kaplan-Meier estimate).  Windows see one row per cuisine and number of days.
    """
    cuisines = (inspections.where(F.col("camis").isNotNull())
                .groupBy("camis").agg(F.min("cuisine_description").alias("cuisine_description")))
    days = (real_inspection_rows(inspections).where(F.col("grade").isin(*LETTER_GRADES))
            .groupBy("camis", "day").agg(F.min("grade").alias("grade")))
    first_a = F.min(F.when(F.col("grade") == "A", F.col("day"))).over(Window.partitionBy("camis"))
    held = (days.withColumn("since", first_a).where(F.col("day") >= F.col("since"))
            .groupBy("camis", "since").agg(F.min(F.when(F.col("grade") != "A", F.col("day"))).alias("lost_on"), F.max("day").alias("last"))
            .select("camis", F.datediff(F.coalesce("lost_on", "last"), "since").alias("days"), F.col("lost_on").isNotNull().alias("is_lost")))
    counts = (held.join(cuisines, "camis").groupBy("cuisine_description", "days")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_lost").alias("lost")))
    by_cuisine = Window.partitionBy("cuisine_description")
    at_risk = F.sum("n").over(by_cuisine.orderBy(F.desc("days")))
    still = F.product(1 - F.col("lost") / F.col("at_risk")).over(by_cuisine.orderBy("days"))
    return (counts.withColumn("at_risk", at_risk).where(F.col("lost") > 0)
            .select("cuisine_description", "days", "at_risk", "lost", still.alias("still_a")))


FACTORS: dict[str, str] = {"cuisine": "cuisine_description", "boro": "boro", "season": "season"}


def violation_factor_association(latest: DataFrame) -> DataFrame:
    """Chi-square and Cramer's V of each violation code against cuisine, borough and season.

    Rows are counted once per combination; everything after works on these counts.  Both lines of
    the table (with the code, with another) deviate by the same amounts, so one sum over the
    values gives both.  Values without the code add their whole expected count.
    """
    cells = (latest.where(F.col("violation_code").isNotNull())
             .withColumn("season", season_of_month("inspection_month"))
             .groupBy("violation_code", *FACTORS.values()).agg(F.count(F.lit(1)).alias("n")))
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("factor"), F.col(c).alias("value"))
                               for name, c in FACTORS.items())))
    counts = (cells.select("violation_code", "n", each.alias("f")).where(F.col("f.value").isNotNull())
              .groupBy(F.col("f.factor").alias("factor"), F.col("f.value").alias("value"), "violation_code")
              .agg(F.sum("n").alias("observed")))
    values = counts.groupBy("factor", "value").agg(F.sum("observed").alias("value_rows"))
    totals = values.groupBy("factor").agg(F.sum("value_rows").alias("total"), F.count(F.lit(1)).alias("k"))
    codes = counts.groupBy("factor", "violation_code").agg(F.sum("observed").alias("rows"))
    # The share of rows that a value holds; a code independent of the factor has the same share there.
    share = F.col("value_rows") / F.col("total")
    spread = F.sum((F.col("observed") - F.col("rows") * share) ** 2 / share)
    seen = (counts.join(values, ["factor", "value"]).join(totals, "factor").join(codes, ["factor", "violation_code"])
            .groupBy("factor", "violation_code", "rows", "total", "k")
            .agg(spread.alias("spread"), F.sum("value_rows").alias("seen_rows")))
    unseen = F.col("rows") * F.col("rows") * ((F.col("total") - F.col("seen_rows")) / F.col("total"))
    others = F.col("total") - F.col("rows")
    chi_square = F.when((F.col("k") > 1) & (others > 0),
                        (F.col("spread") + unseen) * F.col("total") / (F.col("rows") * others.cast("double")))
    return (seen.withColumn("chi_square", chi_square)
            .select("factor", "violation_code", "rows", "chi_square", (F.col("k") - 1).cast("int").alias("degrees"),
                    F.sqrt(F.col("chi_square") / F.col("total")).alias("cramers_v")))
