"""Raw CSV page files: writing a snapshot as CSV pages and scanning pages back.

Some deployments keep the raw extract as CSV files, one folder per scrape
date.  Writing uses Spark's CSV writer with every field quoted, ``"`` escaped
by doubling and whitespace kept, bounded to ``page_size`` rows per file;
reading uses the CSV reader with the fixed 27-column schema and
``multiLine`` so that quoted line breaks stay inside their field.  Empty
fields read back as NULL.  A ``multiLine`` file cannot be split, so bounded
pages also bound the work of one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.schema import DEFAULT_PAGE_SIZE, INSPECTION_SCHEMA, SOURCE_COLUMNS, SOURCE_TIME_FORMAT
from platewatch.sources.pages import page_text_rows, type_source_columns
from platewatch.sources.tables import TableStore

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": SOURCE_TIME_FORMAT,
    "emptyValue": "",
    "nullValue": "",
}


def write_csv_pages(rows: DataFrame, root: str, page_size: int = DEFAULT_PAGE_SIZE) -> None:
    """Write rows (``scrape_date`` + 27 columns) as CSV pages under ``root/scrape_date=.../``.

    Each date's folder is replaced whole (dynamic partition overwrite).
    """
    (rows.select("scrape_date", *SOURCE_COLUMNS)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", str(page_size))
     .options(**CSV_OPTIONS)
     .partitionBy("scrape_date")
     .csv(root))


def read_csv_pages(spark: SparkSession, root: str, scrape_date: str | dt.date | None = None) -> DataFrame:
    """Scan CSV pages written by ``write_csv_pages``: ``scrape_date`` and the 27 typed columns."""
    reader = (spark.read.schema(INSPECTION_SCHEMA)
              .options(**CSV_OPTIONS)
              .option("multiLine", "true")
              .option("mode", "FAILFAST"))
    pages = reader.csv(root)
    if scrape_date is not None:
        day = scrape_date if isinstance(scrape_date, dt.date) else dt.date.fromisoformat(str(scrape_date))
        pages = pages.where(F.col("scrape_date") == F.lit(day))
    return pages.select(F.col("scrape_date").cast("date").alias("scrape_date"), *SOURCE_COLUMNS)


def read_dated_page_folders(spark: SparkSession, root: str) -> DataFrame:
    """Scan pages stored as ``root/<year>/<month>/<day>/*.csv`` (unpadded parts), with ``scrape_date``.

    The date comes from each file's path, so the folders need no
    ``key=value`` names.
    """
    pages = (spark.read.schema(INSPECTION_SCHEMA)
             .options(**CSV_OPTIONS)
             .option("multiLine", "true")
             .option("mode", "FAILFAST")
             .option("recursiveFileLookup", "true")
             .csv(root))
    path = F.col("_metadata.file_path")
    pattern = r"/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]+$"
    parts = F.regexp_extract(path, pattern, 0)
    day = F.make_date(F.regexp_extract(path, pattern, 1).cast("int"),
                      F.regexp_extract(path, pattern, 2).cast("int"),
                      F.regexp_extract(path, pattern, 3).cast("int"))
    return pages.where(parts != "").select(day.alias("scrape_date"), *SOURCE_COLUMNS)


ARCHIVE_TABLE = "page_archive"
PAGE_FILE = r"/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/data_([0-9]+)\.csv$"


def convert_page_archive(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Convert all page files ``root/<year>/<month>/<day>/data_<offset>.csv`` into one typed table.

    The table is kept by ``scrape_date`` in ``store`` and returned as read back: scrape_date,
    page_offset and the 27 columns, one row per data row.  A file is parsed as a whole, like a page
    served by the API, so one that is not a page of the 27 columns gives no rows.  Converting again
    replaces each date by the same rows.
    """
    files = (spark.read.text(root, wholetext=True, recursiveFileLookup=True)
             .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"))
             .where(F.col("path").rlike(PAGE_FILE)))
    year, month, day, offset = (F.regexp_extract("path", PAGE_FILE, part) for part in range(1, 5))
    pages = files.select(F.make_date(year.cast("int"), month.cast("int"), day.cast("int")).alias("scrape_date"),
                         offset.cast("bigint").alias("page_offset"), "body")
    keys = ("scrape_date", "page_offset")
    store.write_dated(ARCHIVE_TABLE, type_source_columns(page_text_rows(pages, keys), keys))
    return store.read_all(ARCHIVE_TABLE).select(*keys, *SOURCE_COLUMNS)
