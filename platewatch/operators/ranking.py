"""Count rows per group and item, then rank items within each group.

Counting is a hash aggregate with map-side partial aggregation, so a hot key
is combined on every task before the shuffle and never reaches one reducer as
raw rows.  The window that ranks runs over the aggregate, which holds one row
per (group, item) - bounded by the number of distinct items, not by rows.
With a cut at ``k`` Spark plans a ``WindowGroupLimit`` below the shuffle, so
each task forwards only its local top ``k`` candidates per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_count(
    counted: DataFrame,
    group_cols: Sequence[str],
    count_col: str = "count",
    k: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank`` = 1 + number of rows of the same group with a larger count.

    Ties share a rank and gaps follow (SQL ``RANK``); NULL group values form
    one group each.  With ``k`` set, rows ranked above ``k`` are dropped, so
    ties at the cut are kept and a group may return more than ``k`` rows.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc())
    ranked = counted.withColumn(rank_col, F.rank().over(window).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(k))
    return ranked


def count_and_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    item_cols: Sequence[str],
    k: int | None = None,
    count_col: str = "count",
    rank_col: str = "rank",
) -> DataFrame:
    """Count rows per (group, item) and rank items within each group by count."""
    counted = rows.groupBy(*group_cols, *item_cols).agg(F.count(F.lit(1)).alias(count_col))
    return rank_by_count(counted, group_cols, count_col, k, rank_col)
