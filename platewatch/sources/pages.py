"""Parsing CSV page bodies served by the inspection API.

A page body is CSV text: a header line naming the 27 source columns, then
data rows with double-quoted fields, ``""`` for a quote, and commas and line
breaks allowed inside fields; an empty field is NULL.  Parsing runs on the
executors with ``mapInPandas`` (Arrow batches), one body at a time, using the
standard ``csv`` module; the resulting text fields are typed afterwards with
Spark casts, so Python does only the splitting.

Memory per task stays bounded: Arrow input batches are capped by
``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default), so large
page bodies arrive a few at a time, and rows are split off and leave in chunks
of ``ROWS_PER_BATCH``, so a page's rows are never held together.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.schema import INTEGER_COLUMNS, SOURCE_COLUMNS, TIMESTAMP_COLUMNS

# Ship this module's parsing functions to the Python workers by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = list(SOURCE_COLUMNS)
# A line with its end, which may be any of the three.
LINE = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+")
# Rows emitted per Arrow batch when a large page is split into rows.
ROWS_PER_BATCH = 10000
# Arrow reads a page in pieces of at most this many bytes, up to 32 of them ahead.
PIECE_BYTES = 2 ** 20

SUMMARY_SCHEMA = "response_id bigint, header_ok boolean, data_rows bigint"
TEXT_ROW_COLUMNS = "row_no bigint, " + ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS)


def _after_header(body: str):
    """A ``csv.reader`` that has read a page body's header; ``csv.Error`` if that doesn't name the 27 columns."""
    # The csv module's default of 131,072 characters a field would turn a page with a longer one down.
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(line[0] for line in LINE.finditer(body))
    if next(reader, None) != HEADER:
        raise csv.Error("the header doesn't name the source columns")
    return reader


def page_records(body: str) -> Iterator[list[str]]:
    """Records of a page body after its header, one at a time; ``csv.Error`` where it is not a page of the 27 columns."""
    reader = _after_header(body)
    for record in reader:
        if record:
            if len(record) != len(HEADER):
                raise csv.Error(f"{len(record)} fields in line {reader.line_num}")
            yield record


def split_records(body: str | None) -> list[list[str]] | None:
    """Records of a page body after its header, or None when it is not a page of the 27 columns."""
    try:
        return None if body is None else list(page_records(body))
    except csv.Error:
        return None


def count_records(body: str | None) -> int | None:
    """Number of records of a page body, or None when it is not a page of the 27 columns."""
    try:
        return None if body is None else sum(1 for _ in page_records(body))
    except csv.Error:
        return None


class _Encoded(io.RawIOBase):
    """A text as a file of its UTF-8 bytes, of which only the piece being read is held."""

    def __init__(self, text: str):
        self.text, self.at = text, 0

    def readable(self) -> bool:
        return True

    def read(self, size: int = PIECE_BYTES) -> bytes:
        # A character takes four bytes at most.
        piece = self.text[self.at:self.at + max(1, size // 4)]
        self.at += len(piece)
        return piece.encode()


def _arrow_batches(body: str) -> Iterator[pa.RecordBatch]:
    """A page's rows as split by Arrow, which is many times as fast as the ``csv`` module but turns more texts down."""
    _after_header(body)
    yield from arrow_csv.open_csv(
        _Encoded(body), arrow_csv.ReadOptions(use_threads=False, block_size=PIECE_BYTES), arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types=dict.fromkeys(HEADER, pa.string()), null_values=[""], strings_can_be_null=True))


def _record_batches(body: str) -> Iterator[pa.RecordBatch]:
    records = page_records(body)
    while chunk := list(islice(records, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array([text or None for text in column], pa.string()) for column in zip(*chunk)], names=HEADER)


def page_batches(body: str | None) -> tuple[int, Iterator[pa.RecordBatch]] | None:
    """A page's number of rows and their text fields in batches, or None when it is not a page of the 27 columns.

    Empty fields are NULL.  The page is read once to its end for the number, then again for the
    batches, so its rows are never held together.
    """
    try:
        return None if body is None else (sum(batch.num_rows for batch in _arrow_batches(body)), _arrow_batches(body))
    except pa.ArrowInvalid:
        count = count_records(body)
        return None if count is None else (count, _record_batches(body))
    except csv.Error:
        return None


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ok, counts = [], []
        for body in batch["body"]:
            records = count_records(body)
            ok.append(records is not None)
            counts.append(records or 0)
        yield pd.DataFrame({"response_id": batch["response_id"].astype("int64"),
                            "header_ok": ok, "data_rows": pd.Series(counts, dtype="int64")})


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Data rows of each body, after the columns that come with it."""
    for batch in batches:
        keys = batch.drop(columns="body")
        for number, body in enumerate(batch["body"]):
            # Only a body that is a page to its end has rows, so it is read once before any of them leaves.
            count = count_records(body) or 0
            records = page_records(body) if count else iter(())
            for start in range(0, count, ROWS_PER_BATCH):
                chunk = list(islice(records, ROWS_PER_BATCH))
                frame = pd.DataFrame(chunk, columns=HEADER).replace("", None)
                frame.insert(0, "row_no", range(start, start + len(chunk)))
                for name in reversed(keys.columns):
                    frame.insert(0, name, keys[name].iloc[number])
                yield frame


def page_summaries(responses: DataFrame) -> DataFrame:
    """(response_id, header_ok, data_rows) for every response body given."""
    return responses.select("response_id", "body").mapInPandas(_summaries, SUMMARY_SCHEMA)


def page_text_rows(responses: DataFrame, keys: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """(``keys``, row_no, 27 text fields) for every data row of the bodies given."""
    given = responses.select(*keys, "body")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields[:-1]]
    return given.mapInPandas(_rows, ", ".join([*columns, TEXT_ROW_COLUMNS]))


def type_source_columns(text_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the 27 text fields to the source types; unparseable values become NULL.

    Times are ``yyyy-MM-ddTHH:mm:ss.SSS`` without a zone, read as TIMESTAMP_NTZ.
    """
    typed = []
    for name in SOURCE_COLUMNS:
        c = F.col(name)
        if name in TIMESTAMP_COLUMNS:
            c = c.try_cast("timestamp_ntz")
        elif name in INTEGER_COLUMNS:
            c = c.try_cast("int")
        typed.append(c.alias(name))
    return text_rows.select(*keep, *typed)
