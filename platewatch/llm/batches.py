"""Helpers for operators that run Python over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Characters of text handled at a time by one Python worker.
SLICE_CHARS = 8_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1,
                max_chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into runs of rows of about ``max_chars`` characters, with their texts.

    A NULL text reads as the empty string.  A single longer text forms a run of
    its own, so memory is bounded by the longest text, not by the row count.
    """
    for batch in batches:
        texts = batch.column(column)
        start, held, chars = 0, [], 0
        for row in range(batch.num_rows):
            text = texts[row].as_py() or ""
            if held and chars + len(text) > max_chars:
                yield batch.slice(start, row - start), held
                start, held, chars = row, [], 0
            held.append(text)
            chars += len(text)
        if held:
            yield batch.slice(start), held


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              rows: Callable[[list[str]], list[pa.Array]]) -> DataFrame:
    """Apply ``rows`` to the texts of ``docs`` and return the id with the columns it makes.

    ``rows`` gets a list of texts and returns one Arrow array per column of
    ``schema`` (a DDL string without the id).  No shuffle: every input row gives
    one output row in the same partition, and other input columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), *rows(texts)], [id_col, *names])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {schema}")
