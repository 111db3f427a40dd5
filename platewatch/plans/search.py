"""Looking restaurants up by a phrase of their trading name."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATIN_MARKS = regex.compile(r"(\p{Latin})\p{M}+")
_DROPPED = regex.compile("['’.]")
_GAPS = regex.compile(r"[\p{P}\p{White_Space}]+")


def search_key(text: str | None) -> str:
    """A name as it is compared: case, Latin accents, apostrophes and full stops ignored.

    Runs of other punctuation and white space become one blank.  Marks of other scripts
    belong to their letters and stay; composed and decomposed characters give the same key.
    """
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text or "").casefold())
    composed = unicodedata.normalize("NFC", _LATIN_MARKS.sub(r"\1", folded))
    return _GAPS.sub(" ", _DROPPED.sub("", composed)).strip(" ")


def restaurant_search(cards: DataFrame, phrase: str | None) -> DataFrame:
    """The cards whose name contains ``phrase``, also inside a word; an empty phrase finds nothing."""
    wanted = search_key(phrase)
    if not wanted:
        return cards.where(F.lit(False))

    def matches(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in names:
            yield batch.map(lambda name: wanted in search_key(name)).astype(bool)

    return cards.where(F.col("dba").isNotNull()).where(F.pandas_udf(matches, "boolean")("dba"))
