"""The daily refresh: fact table, latest grades, five summaries and SQL views.

Order matters and is enforced here: the fact table is written first, then
``latest_grade`` from the stored fact table, then each summary from the
stored ``latest_grade``.  Reading back what was written cuts the lineage, so
a lost executor never recomputes upstream tables, and each table is replaced
whole for its date (see ``TableStore``): a failed refresh leaves the previous
tables readable.

Restarting.  Every stored table carries the id of the fact-table load it was
derived from, published in the same step as its data.  A resumed refresh keeps
the tables that come from the current load and rebuilds the others, so a stop at
any point ends in the tables of one clean run, never a mix of two loads.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from platewatch.plans import analyses
from platewatch.sources.tables import TableStore, as_date

FACT_TABLE = "inspections"
LATEST_TABLE = "latest_grade"
SUMMARY_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "cuisine_violation_ranks": analyses.cuisine_violation_ranks,
    "violations_per_year": analyses.violations_per_year,
    "violations_per_season": analyses.violations_per_season,
    "top_violations_per_boro": analyses.top_violations_per_boro,
    "chain_violations": analyses.chain_violations,
}
REFRESH_TABLES: tuple[str, ...] = (FACT_TABLE, LATEST_TABLE, *SUMMARY_BUILDERS)


def register_views(store: TableStore, snapshot_date: str | dt.date,
                   tables: tuple[str, ...] = REFRESH_TABLES, prefix: str = "") -> None:
    """Expose each stored table of one date as a temporary SQL view named after it."""
    for name in tables:
        store.read(name, snapshot_date).createOrReplaceTempView(prefix + name)


def view_row_counts(spark: SparkSession, tables: tuple[str, ...] = REFRESH_TABLES,
                    prefix: str = "") -> DataFrame:
    """Row count of each registered view, read back through SQL."""
    parts = [f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM `{prefix}{name}`"
             for name in tables]
    return spark.sql(" UNION ALL ".join(parts))


def refresh(
    spark: SparkSession,
    store: TableStore,
    snapshot_date: str | dt.date,
    inspections: DataFrame | None = None,
    resume: bool = True,
    view_prefix: str = "",
    load_id: str | None = None,
) -> DataFrame:
    """Run the daily refresh for one date and return (table_name, rows) per table.

    With ``inspections`` given, it becomes the fact table of that date; without
    it the fact table already stored for the date is used.  With ``resume``,
    tables already derived from the current fact load are kept, the fact table
    too if ``load_id`` names the load it came from.
    """
    day = as_date(snapshot_date)
    stored = store.load_ids(FACT_TABLE).get(day)
    if inspections is not None and not (resume and load_id is not None and stored == load_id):
        stored = load_id or uuid.uuid4().hex
        store.write(FACT_TABLE, inspections, day, stored)

    def build(name: str, make: Callable[[], DataFrame]) -> None:
        if not (resume and stored is not None and store.load_ids(name).get(day) == stored):
            store.write(name, make(), day, stored)

    build(LATEST_TABLE, lambda: analyses.latest_grade(store.read(FACT_TABLE, day)))
    # The summaries depend only on the stored latest_grade: submit them as
    # concurrent Spark jobs so small ones share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=len(SUMMARY_BUILDERS)) as pool:
        futures = [pool.submit(build, name, lambda b=builder: b(store.read(LATEST_TABLE, day)))
                   for name, builder in SUMMARY_BUILDERS.items()]
        for future in futures:
            future.result()

    register_views(store, day, prefix=view_prefix)
    return view_row_counts(spark, prefix=view_prefix)
