"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads ``<source_dir>/<table>.parquet`` (``inspections``,
``count_responses``, ``page_responses``, ``panel_requests``), runs one plan and
returns its result as a lazy DataFrame.  Jobs that persist tables write them
under the shared folder named by ``spark.checkpoint.dir`` (see
``platewatch.session.store_dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.plans import analyses, approx, closures, current, history, links, names, nearby, prediction, quality, rankings, search, serving, trends, versions
from platewatch.plans import refresh as refresh_plan
from platewatch.schema import SOURCE_COLUMNS
from platewatch.session import read_table, store_dir, stream_path, table_fingerprint
from platewatch.sources import api_runs, paged_api, recorded_api, responses, snapshots
from platewatch.sources.tables import TableStore, as_date
from platewatch.streaming import inspections as inspection_streams
from platewatch.streaming import pages as page_streams
from platewatch.streaming.reinspections import ReinspectionStream

log = logging.getLogger(__name__)


def _inspections(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "inspections")


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.latest_grade(_inspections(spark, source_dir))


def _latest_shared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-grade rows computed once, written as a table in the shared folder and read back.

    For jobs that derive several tables from it: each branch then reads the
    written table instead of recomputing the latest day from the raw table,
    and the cut lineage means a lost executor recomputes nothing upstream.
    """
    return _write_table(spark, source_dir, "latest_grade", _latest(spark, source_dir))


def _run_date() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _tables(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore(spark, store_dir(spark, source_dir, "tables"))


def _write_table(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Replace today's partition of table ``name`` with ``df`` and read it back."""
    store = _tables(spark, source_dir)
    day = _run_date()
    store.write(name, df, day)
    return store.read(name, day)


# --- latest grade and the five summaries -----------------------------------

def latest_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return every gradable row of each restaurant's latest graded day."""
    return _write_table(spark, source_dir, "latest_grade", _latest(spark, source_dir))


def cuisine_violation_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return violation codes ranked within each cuisine."""
    return _write_table(spark, source_dir, "cuisine_violation_ranks",
                        analyses.cuisine_violation_ranks(_latest(spark, source_dir)))


def violations_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return violation rows per code and year at latest inspections."""
    return _write_table(spark, source_dir, "violations_per_year",
                        analyses.violations_per_year(_latest(spark, source_dir)))


def violations_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return violation rows per code and season at latest inspections."""
    return _write_table(spark, source_dir, "violations_per_season",
                        analyses.violations_per_season(_latest(spark, source_dir)))


def top_violations_per_boro(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the five most cited codes per borough, ties kept."""
    return _write_table(spark, source_dir, "top_violations_per_boro",
                        analyses.top_violations_per_boro(_latest(spark, source_dir)))


def chain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return codes cited at two or more locations of a trading name."""
    return _write_table(spark, source_dir, "chain_violations",
                        analyses.chain_violations(_latest(spark, source_dir)))


def latest_graded_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each restaurant's latest graded day and its number of gradable rows."""
    return analyses.latest_graded_date(_inspections(spark, source_dir))


def chain_location_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct locations per trading name at latest inspections."""
    return analyses.chain_location_totals(_latest(spark, source_dir))


# --- daily refresh ------------------------------------------------------------

def refresh_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole refresh from the inspections table; row count per table."""
    store = TableStore(spark, store_dir(spark, source_dir, "refresh"))
    counts = refresh_plan.refresh(spark, store, _run_date(), inspections=_inspections(spark, source_dir),
                                  resume=False)
    return counts


def refresh_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume today's refresh, rebuilding only what the stored load of the inspections table lacks.

    After a stop at any point the remaining tables are finished, and the result is
    that of one clean run.  If the inspections table has changed since, everything
    is built from the new one.
    """
    store = TableStore(spark, store_dir(spark, source_dir, "refresh"))
    return refresh_plan.refresh(spark, store, _run_date(), inspections=_inspections(spark, source_dir), resume=True,
                                load_id=table_fingerprint(spark, source_dir, "inspections"))


# --- current state of restaurants and chains ---------------------------------

def _cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return current.restaurant_grade_card(_latest(spark, source_dir))


def restaurant_grade_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary card per restaurant from its latest graded day."""
    return _cards(spark, source_dir)


def chain_vs_independent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation rows per restaurant at chain versus independent restaurants."""
    return current.chain_vs_independent(_latest(spark, source_dir))


def chain_boro_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations of each chain per borough."""
    return current.chain_boro_spread(_latest(spark, source_dir))


def chain_grade_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a chain's locations hold the same current grade."""
    return current.chain_grade_consistency(_cards(spark, source_dir))


def grade_distribution_by_boro(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of current grades within each borough."""
    return current.grade_distribution_by_boro(_cards(spark, source_dir))


def critical_share_by_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of critical violation rows per cuisine."""
    return current.critical_share_by_cuisine(_latest(spark, source_dir))


def geo_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants and mean score per 0.01-degree map cell."""
    return current.geo_grid_density(_latest(spark, source_dir))


def cuisine_season_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes ranked within each cuisine and season."""
    return rankings.cuisine_season_ranks(_latest(spark, source_dir))


def boro_cuisine_top_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five codes per borough and cuisine pair."""
    return rankings.boro_cuisine_top_violations(_latest(spark, source_dir))


def zipcode_top_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five codes per zip code."""
    return rankings.zipcode_top_violations(_latest(spark, source_dir))


def cuisine_violation_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more often each code occurs in a cuisine than overall."""
    return rankings.cuisine_violation_lift(_latest(spark, source_dir))


# --- approximate aggregates ---------------------------------------------------

def approx_chain_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct locations per trading name."""
    return approx.approx_chain_locations(_latest(spark, source_dir))


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile score per borough."""
    return approx.approx_score_quantiles(_latest(spark, source_dir))


def approx_top_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent codes per borough over the whole history."""
    return approx.approx_top_codes(_inspections(spark, source_dir))


def approx_restaurants_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct restaurants inspected per month."""
    return approx.approx_restaurants_per_month(_inspections(spark, source_dir))


# --- whole history -------------------------------------------------------------

def violations_per_year_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation rows per code and year over the whole history."""
    return history.violations_per_year_history(_inspections(spark, source_dir))


def violations_per_season_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation rows per code and season over the whole history."""
    return history.violations_per_season_history(_inspections(spark, source_dir))


def code_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes ranked per year with their rank the year before."""
    return history.code_rank_by_year(_inspections(spark, source_dir))


def monthly_inspection_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inspections and violation rows per borough and month."""
    return history.monthly_inspection_volume(_inspections(spark, source_dir))


def inspection_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inspections per type and year, types as recorded."""
    return history.inspection_type_mix(_inspections(spark, source_dir))


def grade_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Graded inspections per grade and year."""
    return history.grade_mix_by_year(_inspections(spark, source_dir))


def score_stats_by_boro_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score statistics per borough and year."""
    return history.score_stats_by_boro_year(_inspections(spark, source_dir))


def new_restaurants_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants first inspected in each month."""
    return history.new_restaurants_per_month(_inspections(spark, source_dir))


def closure_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closures per borough and year."""
    return history.closure_events(_inspections(spark, source_dir))


def restaurant_inspection_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each restaurant's inspection days with gaps, violations and score."""
    return history.restaurant_inspection_timeline(_inspections(spark, source_dir))


def grade_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between letter grades from one graded inspection to the next."""
    return history.grade_transitions(_inspections(spark, source_dir))


def reinspection_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of the re-inspection after each failed initial inspection."""
    return history.reinspection_outcomes(_inspections(spark, source_dir))


def repeat_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants cited for the same code at consecutive inspections."""
    return history.repeat_violations(_inspections(spark, source_dir))


def inspection_gap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest gap between inspections per borough."""
    return history.inspection_gap_stats(_inspections(spark, source_dir))


def code_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of codes cited together at the same inspection."""
    return history.code_cooccurrence(_inspections(spark, source_dir))


# --- data quality ---------------------------------------------------------------

def inspection_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each basic data rule."""
    return quality.inspection_quality_report(_inspections(spark, source_dir))


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole rows occurring more than once, with their copies."""
    return quality.duplicate_row_report(_inspections(spark, source_dir))


def coordinate_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinate status per borough."""
    return quality.coordinate_quality(_inspections(spark, source_dir))


def violation_description_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes with more than one description text."""
    return quality.violation_description_variants(_inspections(spark, source_dir))


def late_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recording lag buckets per inspection year."""
    return quality.late_records(_inspections(spark, source_dir))


def linked_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants linked through a shared phone or address, transitively."""
    return links.linked_locations(_inspections(spark, source_dir))


# --- dashboard panels -------------------------------------------------------------

def map_markers(spark: SparkSession, source_dir: str, boro: str = "Queens", cuisine: str = "Pizza") -> DataFrame:
    """Map markers of one borough and cuisine."""
    return serving.map_markers(_latest(spark, source_dir), boro, cuisine)


def cuisine_top_violations(spark: SparkSession, source_dir: str, cuisine: str = serving.ALL_CUISINES) -> DataFrame:
    """Top five codes of one cuisine, or of every cuisine."""
    return serving.cuisine_top_violations(analyses.cuisine_violation_ranks(_latest(spark, source_dir)), cuisine)


def violation_year_trend(spark: SparkSession, source_dir: str, code: str | None = None) -> DataFrame:
    """Yearly counts of one code (by default the most cited one), in year order."""
    latest = _latest(spark, source_dir)
    pick = code if code is not None else serving.most_cited_code(latest)
    return serving.violation_year_trend(analyses.violations_per_year(latest), pick)


def violation_season_trend(spark: SparkSession, source_dir: str, code: str | None = None) -> DataFrame:
    """Season counts of one code (by default the most cited one), in name order."""
    latest = _latest(spark, source_dir)
    pick = code if code is not None else serving.most_cited_code(latest)
    return serving.violation_season_trend(analyses.violations_per_season(latest), pick)


def boro_violation_shares(spark: SparkSession, source_dir: str, boro: str = "Queens") -> DataFrame:
    """Share of each displayed top code within one borough."""
    return serving.boro_violation_shares(analyses.top_violations_per_boro(_latest(spark, source_dir)), boro)


def chain_profile(spark: SparkSession, source_dir: str, dba: str | None = None) -> DataFrame:
    """Codes at two or more locations of one chain (by default the largest)."""
    chains = analyses.chain_violations(_latest(spark, source_dir))
    return serving.chain_profile(chains, dba if dba is not None else serving.largest_chain(chains))


def violation_dictionary(spark: SparkSession, source_dir: str, code: str | None = None) -> DataFrame:
    """Description of every code, or of one code."""
    return serving.violation_dictionary(_latest(spark, source_dir), code)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Option lists of the seven dashboard controls."""
    latest = _latest_shared(spark, source_dir)
    return serving.filter_options(
        latest, analyses.cuisine_violation_ranks(latest), analyses.violations_per_year(latest),
        analyses.top_violations_per_boro(latest), analyses.chain_violations(latest))


def batch_panel_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows shown for each logged dashboard panel request."""
    latest = _latest_shared(spark, source_dir)
    answers = serving.panel_row_counts(
        latest, analyses.cuisine_violation_ranks(latest), analyses.violations_per_year(latest),
        analyses.violations_per_season(latest), analyses.top_violations_per_boro(latest),
        analyses.chain_violations(latest))
    return serving.batch_panel_requests(read_table(spark, source_dir, "panel_requests"), answers)


# --- scraper runs, snapshots and the fact table ----------------------------------

def _responses(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "count_responses"), read_table(spark, source_dir, "page_responses")


def _ingest_stores(spark: SparkSession, source_dir: str) -> tuple[snapshots.SnapshotStore, TableStore]:
    root = store_dir(spark, source_dir, "ingest")
    return snapshots.SnapshotStore(spark, root), TableStore(spark, f"{root}/tables")


def _landed_store(spark: SparkSession, source_dir: str) -> snapshots.SnapshotStore:
    store, _ = _ingest_stores(spark, source_dir)
    snapshots.land_snapshot(store, *_responses(spark, source_dir))
    return store


def extract_page_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned page requests of every scraper run."""
    return responses.page_plan(*_responses(spark, source_dir))


def extract_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-run check of count, pages served and rows read."""
    return responses.extract_validation(*_responses(spark, source_dir))


def paged_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of every whole scraper run."""
    return responses.paged_ingest(*_responses(spark, source_dir))


def land_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each date's latest whole run and return the whole snapshot store."""
    store, _ = _ingest_stores(spark, source_dir)
    return snapshots.land_snapshot(store, *_responses(spark, source_dir))


def snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed date: run, rows, distinct rows, restaurants and status."""
    return snapshots.snapshot_history(_landed_store(spark, source_dir))


def load_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the fact table from the active snapshot, log its row count and return it."""
    store = _landed_store(spark, source_dir)
    _, tables = _ingest_stores(spark, source_dir)
    day = store.active_date()
    log.info("loaded %d rows of %s", snapshots.load_fact_table(store, tables, day), day)
    return tables.read(snapshots.FACT_TABLE, day)


def daily_scrape(spark: SparkSession, source_dir: str, scrape_date: str | None = None) -> DataFrame:
    """Scrape one date (default: the newest with a whole run) and return the reloaded fact table."""
    store, tables = _ingest_stores(spark, source_dir)
    day = snapshots.daily_scrape(store, tables, *_responses(spark, source_dir), scrape_date)
    return tables.read(snapshots.FACT_TABLE, day)


def daily_run(spark: SparkSession, source_dir: str, scrape_date: str | None = None) -> DataFrame:
    """Scrape, reload the fact table, then rebuild every derived table; row count per table."""
    store, tables = _ingest_stores(spark, source_dir)
    day = snapshots.daily_scrape(store, tables, *_responses(spark, source_dir), scrape_date)
    return refresh_plan.refresh(spark, tables, day, inspections=None, resume=False)


def snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows added or removed between consecutive landed snapshots."""
    return snapshots.snapshot_changes(_landed_store(spark, source_dir))


def late_grade_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inspections whose grade arrived in a later snapshot."""
    return snapshots.late_grade_updates(_landed_store(spark, source_dir))


def history_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every landed snapshot into the history table and return it."""
    store = _landed_store(spark, source_dir)
    _, tables = _ingest_stores(spark, source_dir)
    return snapshots.history_merge(store, tables)


# --- the paged API, played back from recorded answers ------------------------------

def _api_days(spark: SparkSession, source_dir: str) -> dict[dt.date, dict[str, str]]:
    """Source options for each day of which the API's answers are recorded."""
    answers = read_table(spark, source_dir, "api_answers")
    root = f"{store_dir(spark, source_dir, 'api')}/answers-{uuid.uuid4().hex}"
    recorded_api.store_answers(answers, root)
    days = (answers.groupBy(*recorded_api.REQUEST).agg(F.min("page_limit").alias("page_limit"), F.count("*").alias("attempts"))
            .groupBy("served_on").agg(F.min("page_limit").alias("page_limit"), F.max("attempts").alias("attempts")))
    return {day["served_on"]: {"endpoint": f"{root}/served_on={day['served_on']}", "fetcher": "platewatch.sources.recorded_api:fetch",
                               "page_size": str(day["page_limit"]), "attempts": str(day["attempts"]), "retry_seconds": "0"}
            for day in days.collect()}


def _api_snapshots(spark: SparkSession, source_dir: str) -> tuple[DataFrame, list[dt.date]]:
    """Rows of the days that the paged API serves whole, and these days."""
    store = TableStore(spark, store_dir(spark, source_dir, "api"), partition_column="served_on")
    whole = api_runs.read_api_days(store, "rows", _api_days(spark, source_dir))
    if not whole:
        return spark.createDataFrame([], f"served_on date, {paged_api.SCHEMA_DDL}"), whole
    return store.read_all("rows", whole).select("served_on", *SOURCE_COLUMNS), whole


def paged_api_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every day that the paged API serves whole, read through the data source."""
    return _api_snapshots(spark, source_dir)[0]


def restaurant_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return every version of each restaurant's profile over the API's days."""
    return _write_table(spark, source_dir, "restaurant_versions", versions.restaurant_versions(*_api_snapshots(spark, source_dir)))


def scheduled_runs(spark: SparkSession, source_dir: str, scrape_date: str | None = None) -> DataFrame:
    """Run the daily job against the API for every served day, or for ``scrape_date`` alone, on new stores."""
    days = _api_days(spark, source_dir)
    if scrape_date is not None:
        days = {as_date(scrape_date): days[as_date(scrape_date)]}
    return api_runs.scheduled_runs(spark, f"{store_dir(spark, source_dir, 'api')}/runs-{uuid.uuid4().hex}", days)


# --- streaming ---------------------------------------------------------------------

def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    return store_dir(spark, source_dir, f"stream-{name}")


def _latest_stream(spark: SparkSession, source_dir: str) -> inspection_streams.LatestGradeStream:
    root = _stream_root(spark, source_dir, "latest")
    state = inspection_streams.LatestGradeStream(spark, f"{root}/state")
    stream = inspection_streams.read_inspection_stream(spark, stream_path(source_dir, "inspections"))
    state.run(stream, f"{root}/checkpoint")
    return state


def streaming_latest_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-grade rows maintained from the inspection stream (restartable)."""
    return _latest_stream(spark, source_dir).latest_grade()


def streaming_top_violations_per_boro(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five codes per borough maintained from the inspection stream (restartable)."""
    return _latest_stream(spark, source_dir).top_violations_per_boro()


def streaming_violation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running violation counts per borough, code and month from the inspection stream."""
    root = _stream_root(spark, source_dir, "counts")
    stream = inspection_streams.read_inspection_stream(spark, stream_path(source_dir, "inspections"))
    return inspection_streams.streaming_violation_counts(stream, f"{root}/counts", f"{root}/checkpoint")


def streaming_page_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land whole scraper runs from response streams (restartable) and return the store."""
    root = _stream_root(spark, source_dir, "pages")
    counts, pages = _responses(spark, source_dir)
    stream = page_streams.read_response_streams(spark, stream_path(source_dir, "count_responses"),
                                                stream_path(source_dir, "page_responses"), counts.schema, pages.schema)
    return page_streams.PageLandingStream(spark, f"{root}/state").run(stream, f"{root}/checkpoint")


def missing_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that scraper runs still lack a good answer to, from the response streams (restartable)."""
    root = _stream_root(spark, source_dir, "missing")
    counts, pages = _responses(spark, source_dir)
    requests = page_streams.MissingRequestStream(spark, f"{root}/state")
    requests.run(page_streams.read_response_streams(spark, stream_path(source_dir, "count_responses"),
                                                    stream_path(source_dir, "page_responses"), counts.schema, pages.schema), f"{root}/checkpoint")
    return requests.missing()


def overdue_reinspections(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Failed initial inspections overdue for re-inspection, from the inspection stream (restartable)."""
    root = _stream_root(spark, source_dir, "reinspections")
    state = ReinspectionStream(spark, f"{root}/state")
    state.run(inspection_streams.read_inspection_stream(spark, stream_path(source_dir, "inspections")), f"{root}/checkpoint")
    return state.overdue(days)


# --- names, cuisines and prediction --------------------------------------------------

def chain_name_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trading names grouped into chains regardless of case, punctuation and stop words."""
    return names.chain_name_normalization(_inspections(spark, source_dir))


def cuisine_reclassification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants whose name points to another cuisine than the one filed."""
    return names.cuisine_reclassification(_inspections(spark, source_dir))


def cuisine_correction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the inspections with corrected cuisines; the cuisine ranking from them beside the earlier one."""
    inspections = _inspections(spark, source_dir)
    refiled = inspections.withColumn("cuisine_description", names.corrected_cuisine(names.CUISINE_CORRECTIONS))
    corrected = _write_table(spark, source_dir, "corrected_inspections", refiled)
    return names.cuisine_correction(analyses.cuisine_violation_ranks(analyses.latest_grade(inspections)),
                                    analyses.cuisine_violation_ranks(analyses.latest_grade(corrected)))


def restaurant_search(spark: SparkSession, source_dir: str, phrase: str = "cafe") -> DataFrame:
    """Grade cards of the restaurants whose name contains a phrase."""
    return search.restaurant_search(_cards(spark, source_dir), phrase)


def grades_held_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants holding each grade at the end of every month."""
    return trends.grades_held_by_month(_inspections(spark, source_dir))


def violations_under_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations found while a restaurant displayed each grade."""
    return trends.violations_under_grade(_inspections(spark, source_dir))


def a_grade_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long restaurants of each cuisine keep their A."""
    return trends.a_grade_survival(_inspections(spark, source_dir))


def nearest_a_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each restaurant without an A, the nearest one of its cuisine that has one."""
    return nearby.nearest_a_grade(_latest_shared(spark, source_dir))


def poor_score_clusters(spark: SparkSession, source_dir: str, min_score: int = 28, radius_m: float = 250,
                        min_restaurants: int = 5) -> DataFrame:
    """Clusters of restaurants with poor scores that lie close to each other."""
    return nearby.poor_score_clusters(_latest_shared(spark, source_dir), min_score, radius_m, min_restaurants)


def overlapping_closures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each closure with the restaurants of its neighbourhood that were closed at the same time."""
    return closures.overlapping_closures(_inspections(spark, source_dir))


def violation_sets(spark: SparkSession, source_dir: str, min_share: float = 0.005) -> DataFrame:
    """Sets of three or more violation codes that are often cited together."""
    return history.violation_sets(_inspections(spark, source_dir), min_share)


def similar_names(spark: SparkSession, source_dir: str, min_length: int = 8) -> DataFrame:
    """Pairs of trading names that differ by a typing error or two, over both inspection tables."""
    rows = [read_table(spark, source_dir, name).select("camis", "dba") for name in ("inspections", "visit_history")]
    return names.similar_names(rows[0].unionByName(rows[1]), min_length)


def violation_factor_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly each violation code depends on cuisine, borough and season."""
    return trends.violation_factor_association(_latest(spark, source_dir))


def grade_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted grade of each restaurant's next graded inspection."""
    return prediction.grade_prediction(_inspections(spark, source_dir))
