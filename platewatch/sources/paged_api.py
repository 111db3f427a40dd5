"""A Spark data source that reads the inspection API page by page.

``spark.read.format("inspection_pages").option("endpoint", url).load()``
asks the API for its row count while planning, then makes one input
partition per page (``$limit``/``$offset``, ordered by ``order``), so the
pages are fetched in parallel by executor tasks instead of one loop.  A request
that does not answer 200 with a count, or with a CSV page of the 27 columns, is
repeated.  A page without a good answer, or with other rows than its place in the
count requires, fails the task (and after Spark's retries, the read) rather than
being skipped.  Land the result once (see ``api_runs``): every action on the
DataFrame fetches again.

Options: ``page_size`` (rows per request), ``order`` (give a unique
ordering to avoid rows repeating or vanishing at page edges),
``max_concurrent_pages`` (at most this many requests at once),
``pause_seconds`` (wait after each page), ``attempts`` (times a request is made
at most), ``retry_seconds`` (wait before the second attempt, doubled before each
further one), ``row_count`` (a count already asked for), ``exact_pages`` (``false``:
leave it to the caller to compare all rows with the count), ``typed`` (``false``:
all columns as the text served) and ``app_token``.

Fetching is pluggable: the ``fetcher`` option names an importable function
``fetch(url, params, headers) -> (status, text)``; the default uses HTTP GET.
The header ``X-Attempt`` tells it how often the request has been made.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from platewatch.schema import DEFAULT_PAGE_SIZE, INTEGER_COLUMNS, SOURCE_COLUMNS, TIMESTAMP_COLUMNS
from platewatch.sources.pages import page_batches

# The reader runs on executors; ship this module by value so they need no
# installed copy of the package (a custom fetcher must still be importable).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA_DDL = ", ".join(
    f"`{c}` {'timestamp_ntz' if c in TIMESTAMP_COLUMNS else 'int' if c in INTEGER_COLUMNS else 'string'}"
    for c in SOURCE_COLUMNS)
TEXT_DDL = ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS)


def http_fetch(url: str, params: dict[str, str], headers: dict[str, str]) -> tuple[int, str]:
    """GET ``url`` with query ``params``; return (status, body text)."""
    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=300) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _load_fetcher(name: str | None):
    if not name:
        return http_fetch
    module, _, func = name.partition(":")
    return getattr(importlib.import_module(module), func)


def _typed(name: str, text: str | None):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text) if name in TIMESTAMP_COLUMNS else int(text)


def _arrow_type(name: str) -> pa.DataType:
    return pa.timestamp("us") if name in TIMESTAMP_COLUMNS else pa.int32()


def _typed_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of text fields with times and numbers in their types."""
    return pa.RecordBatch.from_arrays(
        [pa.array([_typed(name, text) for text in column.to_pylist()], _arrow_type(name)) if name in (*TIMESTAMP_COLUMNS, *INTEGER_COLUMNS) else column
         for name, column in zip(SOURCE_COLUMNS, batch.columns)], names=list(SOURCE_COLUMNS))


class PageFailedError(RuntimeError):
    """A page or the count could not be read completely."""


def _count(text: str | None) -> int | None:
    """The row count in a count response, or None when it holds none."""
    try:
        value = json.loads(text)[0]["count"]
    except (ValueError, KeyError, IndexError, TypeError):
        return None
    return int(value) if not isinstance(value, bool) and re.fullmatch("[0-9]+", str(value)) else None


class ApiClient:
    """Makes requests with the options of the source, repeating those that fail."""

    def __init__(self, options: dict[str, str]):
        self.endpoint = options["endpoint"]
        self.fetcher_name = options.get("fetcher")
        self.attempts = int(options.get("attempts", "5"))
        self.retry_seconds = float(options.get("retry_seconds", "1"))
        token = options.get("app_token")
        self.headers = {"X-App-Token": token} if token else {}

    def ask(self, params: dict[str, str], parse, what: str):
        """What ``parse`` makes of the first good answer; it returns None for a bad one."""
        fetch = _load_fetcher(self.fetcher_name)
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.retry_seconds * 2 ** (attempt - 2))
            status, text = fetch(self.endpoint, params, {**self.headers, "X-Attempt": str(attempt)})
            answer = parse(text) if status == 200 else None
            if answer is not None:
                return answer
        raise PageFailedError(f"{what}: no good answer in {self.attempts} attempts, the last with status {status}")

    def row_count(self) -> int:
        return self.ask({"$select": "count(*)"}, _count, "row count")


def _is_on(options: dict[str, str], name: str) -> bool:
    return options.get(name, "true").lower() == "true"


class PagePartition(InputPartition):
    """Pages one task fetches in turn: (offset, limit, expected rows) each."""

    def __init__(self, index: int, pages: list[tuple[int, int, int]]):
        super().__init__(index)
        self.pages = pages


class InspectionPagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.client = ApiClient(options)
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.order = options.get("order", "camis")
        self.pause = float(options.get("pause_seconds", "0"))
        self.typed = _is_on(options, "typed")
        self.exact_pages = _is_on(options, "exact_pages")
        cap = options.get("max_concurrent_pages")
        self.max_concurrent = int(cap) if cap else None
        known = options.get("row_count")
        self.count = int(known) if known else self.client.row_count()

    def partitions(self):
        pages = [(offset, self.page_size, min(self.page_size, self.count - offset))
                 for offset in range(0, self.count, self.page_size)]
        # With a cap, pages are dealt round-robin to at most that many tasks,
        # so no more requests than that reach the API at once.
        slots = len(pages) if not self.max_concurrent else min(len(pages), self.max_concurrent)
        return [PagePartition(i, pages[i::slots]) for i in range(slots)]

    def read(self, partition: PagePartition | None):
        if partition is None:
            # An empty source plans no pages; Spark still runs one empty task.
            return
        for offset, limit, expected in partition.pages:
            params = {"$limit": str(limit), "$offset": str(offset), "$order": self.order}
            rows, batches = self.client.ask(params, page_batches, f"page at offset {offset}")
            if self.exact_pages and rows != expected:
                raise PageFailedError(f"page at offset {offset} holds {rows} rows, expected {expected}")
            yield from map(_typed_batch, batches) if self.typed else batches
            if self.pause:
                time.sleep(self.pause)


class InspectionPagesSource(DataSource):
    """``format("inspection_pages")``: the paged inspection API as a batch source."""

    @classmethod
    def name(cls) -> str:
        return "inspection_pages"

    def schema(self) -> str:
        return SCHEMA_DDL if _is_on(self.options, "typed") else TEXT_DDL

    def reader(self, schema) -> DataSourceReader:
        return InspectionPagesReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("inspection_pages")`` available in this session."""
    spark.dataSource.register(InspectionPagesSource)
