"""Column expressions for the inspection domain.

Everything here is a plain ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and can be pushed
into scans by Catalyst where it is a filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.schema import (
    ALWAYS_GRADABLE_TYPES,
    GRADE_COLORS,
    INITIAL_INSPECTION_TYPES,
    ISSUED_GRADES,
    MAX_INITIAL_SCORE,
    OTHER_GRADE_COLOR,
    PLACEHOLDER_DAY,
    SEASON_MONTHS,
)

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inspection_day(c: str | Column = "inspection_date") -> Column:
    """Calendar day of an inspection timestamp; the time of day is dropped."""
    return F.to_date(_col(c))


def is_placeholder_day(c: str | Column = "inspection_date") -> Column:
    """True for the 1900-01-01 date the source gives never-inspected restaurants."""
    return F.to_date(_col(c)) == F.lit(PLACEHOLDER_DAY).cast("date")


def is_real_inspection(c: str | Column = "inspection_date") -> Column:
    """A non-null inspection date other than the never-inspected placeholder."""
    col = _col(c)
    return col.isNotNull() & ~is_placeholder_day(col)


def is_gradable(max_initial_score: int = MAX_INITIAL_SCORE) -> Column:
    """Inspection kinds that can close with a letter grade.

    Re-inspections and reopening inspections always qualify; an initial
    inspection qualifies only with a score of at most ``max_initial_score``
    (a NULL score fails).  Types compare exactly, case and blanks included.
    The predicate is NULL (not true) for unknown values, which a filter
    drops; it is left in this plain form so it reaches the Parquet reader as
    a pushed-down filter.
    """
    itype = F.col("inspection_type")
    initial_pass = itype.isin(*INITIAL_INSPECTION_TYPES) & (F.col("score") <= F.lit(max_initial_score))
    return itype.isin(*ALWAYS_GRADABLE_TYPES) | initial_pass


def is_issued_grade(c: str | Column = "grade") -> Column:
    """True when a grade card was issued: A, B, C or the pending cards P and Z (NULL grade: NULL)."""
    return _col(c).isin(*ISSUED_GRADES)


def season_of_month(c: str | Column = "inspection_month") -> Column:
    """Season name of a month number; NULL for anything outside 1..12."""
    month = _col(c)
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when(month.isin(*months), F.lit(name)) if expr is None
                else expr.when(month.isin(*months), F.lit(name)))
    return expr


def month_start(c: str | Column = "inspection_date") -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (NULL when the text is NULL)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """Parse decimal-number text to DOUBLE; NULL when missing or not a number."""
    col = _col(c)
    return F.when(is_decimal_text(col), col.cast("double"))


def coordinate_status(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Classify a coordinate pair as missing, unparseable, zero or valid."""
    lat, lon = _col(lat), _col(lon)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when(~(is_decimal_text(lat) & is_decimal_text(lon)), F.lit("unparseable"))
        .when((lat.cast("double") == 0) & (lon.cast("double") == 0), F.lit("zero"))
        .otherwise(F.lit("valid"))
    )


def marker_color(c: str | Column = "grade") -> Column:
    """Map colour of a grade: A green, B orange, C red, anything else gray."""
    grade = _col(c)
    expr = None
    for letter, color in GRADE_COLORS.items():
        expr = (F.when(grade == letter, F.lit(color)) if expr is None
                else expr.when(grade == letter, F.lit(color)))
    return expr.otherwise(F.lit(OTHER_GRADE_COLOR))


def _or_none(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def tooltip(dba: str | Column = "dba", phone: str | Column = "phone", grade: str | Column = "grade") -> Column:
    """Marker tooltip ``{dba}<br>Phone: {phone}<br>Grade: {grade}``; NULLs read ``None``."""
    return F.concat(
        _or_none(_col(dba)), F.lit("<br>Phone: "), _or_none(_col(phone)),
        F.lit("<br>Grade: "), _or_none(_col(grade)),
    )


def share_label(count: str | Column, total: str | Column) -> Column:
    """Percentage label with one decimal, rounded half up on whole tenths.

    ``t = floor((2000 * count + total) / (2 * total))`` tenths of a percent,
    computed in integers so 1 of 16 reads ``6.3%`` on every engine.
    """
    n, d = _col(count).cast("long"), _col(total).cast("long")
    tenths = F.floor((F.lit(2000) * n + d) / (F.lit(2) * d)).cast("long")
    return F.concat(
        (tenths / 10).cast("long").cast("string"), F.lit("."),
        (tenths % 10).cast("string"), F.lit("%"),
    )
