"""Reading the whole inspection API into stored tables, and the scheduled job built on it.

A read is stored only when every page was served and all rows together equal the count
that the API gave first.  A read that fails leaves every stored table as it was.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.plans import refresh
from platewatch.sources import paged_api
from platewatch.sources.pages import type_source_columns
from platewatch.sources.snapshots import SNAPSHOT_TABLE, IncompleteRunError, SnapshotStore, load_fact_table
from platewatch.sources.tables import TableStore

log = logging.getLogger(__name__)


def store_api_rows(store: TableStore, name: str, day: dt.date, options: dict[str, str], count: int,
                   run: int | None = None) -> None:
    """Read the API's ``count`` rows and make them the ``day`` partition of table ``name``.

    With ``run`` the rows also carry this number as ``extract_id``.

    ``options`` are those of the ``inspection_pages`` source.  Raises ``IncompleteRunError``
    when a page has no good answer or the rows differ from the count.
    """
    paged_api.register(store.spark)
    source = {**options, "row_count": str(count), "typed": "false", "exact_pages": "false"}
    rows = type_source_columns(store.spark.read.format("inspection_pages").options(**source).load())
    if run is not None:
        rows = rows.withColumn("extract_id", F.lit(run).cast("bigint"))
    try:
        store.write(name, rows, day, None if run is None else str(run), expected_rows=count)
    except ValueError as error:
        raise IncompleteRunError(str(error)) from error
    except PySparkException as error:
        if paged_api.PageFailedError.__name__ not in str(error):
            raise
        raise IncompleteRunError(f"{day}: a page of the API could not be read") from error


def api_row_count(options: dict[str, str]) -> int | None:
    """The row count that the API gives, or None when it gives none."""
    try:
        return paged_api.ApiClient(options).row_count()
    except paged_api.PageFailedError as error:
        log.warning("%s", error)
        return None


def read_api_days(store: TableStore, name: str, days: dict[dt.date, dict[str, str]]) -> list[dt.date]:
    """Store the API's rows for each of ``days`` (with its source options); return the days read whole."""
    whole = []
    for day, options in sorted(days.items()):
        count = api_row_count(options)
        if count is None:
            continue
        try:
            store_api_rows(store, name, day, options, count)
        except IncompleteRunError as error:
            log.warning("%s", error)
        else:
            whole.append(day)
    return whole


RUN_SCHEMA = ("scrape_date date, succeeded boolean, expected_rows bigint, loaded_rows bigint, "
              "fact_rows bigint, latest_grade_rows bigint")


def _stored_rows(tables: TableStore, name: str) -> int:
    return tables.read(name).count() if tables.exists(name) else 0


def scheduled_run(snapshots: SnapshotStore, tables: TableStore, scrape_date: dt.date,
                  options: dict[str, str]) -> tuple:
    """One run of the daily job: fetch, land, load the fact table, rebuild what derives from it.

    Returns a row of ``RUN_SCHEMA``.  The date becomes the active snapshot, earlier ones stay
    readable as archived ones.
    """
    count = api_row_count(options)
    run = time.time_ns() // 1000
    loaded = 0
    succeeded = False
    if count is not None:
        try:
            store_api_rows(snapshots.snapshots, SNAPSHOT_TABLE, scrape_date, options, count, run)
            loaded = load_fact_table(snapshots, tables, scrape_date, expected_rows=count)
            refresh.refresh(tables.spark, tables, scrape_date, resume=False)
            succeeded = True
        except IncompleteRunError as error:
            log.warning("%s", error)
    log.info("%s: %d rows loaded", scrape_date, loaded)
    return (scrape_date, succeeded, count, loaded, _stored_rows(tables, refresh.FACT_TABLE),
            _stored_rows(tables, refresh.LATEST_TABLE))


def scheduled_runs(spark: SparkSession, root: str, days: dict[dt.date, dict[str, str]]) -> DataFrame:
    """Run the daily job for each of ``days`` in date order on the stores below ``root``; one row per run."""
    snapshots, tables = SnapshotStore(spark, root), TableStore(spark, f"{root}/tables")
    return spark.createDataFrame([scheduled_run(snapshots, tables, day, options) for day, options in sorted(days.items())],
                                 RUN_SCHEMA)
