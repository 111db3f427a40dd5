"""How many others had something going on at the same time, counted without forming pairs.

Spans of days of one owner don't overlap each other.  An owner meets a span [a, b) if
the first of its spans that ends after a starts before b.  So the owners met are the
spans that start before b and whose predecessor ended by a, less those that ended by a
themselves.  Both are counts of points in a corner of the plane of days, and such a
corner is a few blocks of a power of two days each.  Running sums over the days within
a block give the counts: nothing grows with the square of the spans in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Calendar days from year 1 to 9999 are numbered from 1 to less than 2 ** LEVELS.
LEVELS = 22
FIRST_DAY = 2 ** 20
NEVER = 2 ** LEVELS


def _day_number(day: Column) -> Column:
    return F.unix_date(day) + FIRST_DAY


def _blocks(number: Column, holding: bool) -> Column:
    """(level, block) pairs: the blocks that hold a day, or those that make up the days up to it."""
    if holding:
        return F.array(*(F.struct(F.lit(level).alias("level"), F.shiftright(number, level).alias("block")) for level in range(LEVELS + 1)))
    upto = number + 1
    parts = F.array(*(F.struct(F.lit(level).alias("level"), (F.shiftright(upto, level) - 1).alias("block")) for level in range(LEVELS + 1)))
    return F.filter(parts, lambda part: part["block"] % 2 == 0)


def count_others_at_once(spans: DataFrame, group: str, owner: str, start: str, end: str) -> DataFrame:
    """``spans`` with ``others``: the other owners of the group with a span that shares a day with this one.

    A span holds the days from ``start`` to before ``end``, a NULL end lasts for good.  Spans
    of one owner must not overlap.  Group, owner and start are never NULL.  The days of a
    group bound what one task sorts, whatever the number of its spans.
    """
    earlier = Window.partitionBy(group, owner).orderBy(start)
    numbered = spans.select(
        F.col(group).alias("group"), _day_number(F.col(start)).alias("a"), F.coalesce(_day_number(F.col(end)), F.lit(NEVER)).alias("b"),
        F.coalesce(_day_number(F.lag(end).over(earlier)), F.lit(0)).alias("before"))
    # A point counts for a span if its day x is at most a and its day y is before b.
    point = F.explode(F.array(F.struct(F.col("before").alias("x"), F.col("a").alias("y"), F.lit(1).alias("n")),
                              F.struct(F.col("b").alias("x"), F.lit(0).alias("y"), F.lit(-1).alias("n"))))
    points = (numbered.select("group", point.alias("p")).where(F.col("p.x") < NEVER)
              .groupBy("group", "p.x", "p.y").agg(F.sum("p.n").alias("n"))
              .select("group", F.explode(_blocks(F.col("x"), holding=True)).alias("at"), "y", "n"))
    asked = (numbered.select("group", "a", "b").distinct()
             .select("group", "a", "b", F.explode(_blocks(F.col("a"), holding=False)).alias("at")))
    days = (points.union(asked.select("group", "at", F.col("b").alias("y"), F.lit(0).cast("long").alias("n")))
            .groupBy("group", "at", "y").agg(F.sum("n").alias("n")))
    before = Window.partitionBy("group", "at").orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select("group", "at", F.col("y").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"))
    # The span's own owner is among those counted.
    counts = (asked.join(sums, ["group", "at", "b"]).groupBy("group", "a", "b").agg((F.sum("n") - 1).alias("others"))
              .select(F.col("group").alias("met_group"), F.col("a").alias("met_a"), F.col("b").alias("met_b"), "others"))
    same = ((F.col(group) == F.col("met_group")) & (_day_number(F.col(start)) == F.col("met_a"))
            & (F.coalesce(_day_number(F.col(end)), F.lit(NEVER)) == F.col("met_b")))
    return spans.join(counts, same).drop("met_group", "met_a", "met_b")
