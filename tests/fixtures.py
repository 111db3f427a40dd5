"""Small hand-built inspection tables for edge-case tests.

Every name, code and address here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from platewatch.schema import INSPECTION_SCHEMA, SOURCE_COLUMNS

TYPES = {
    "C": "Cycle Inspection", "P": "Pre-permit (Operational)",
    "I": "Initial Inspection", "R": "Re-inspection", "O": "Reopening Inspection",
}


def inspection_type(code: str) -> str:
    if code == "XX":
        return "Other / Initial Inspection"
    return f"{TYPES[code[0]]} / {TYPES[code[1]]}"


def make_inspections(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows given as dicts of some of the 27 columns; the rest are NULL."""
    full = [tuple(r.get(c) for c in SOURCE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, INSPECTION_SCHEMA)


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


# (id, camis, dba, boro, cuisine, inspection_date, type, score, grade, code, kept)
LATEST_CASES = [
    (1, "1", "ALPHA", "Queens", "Pizza", "2022-01-10 00:00:00", "CI", 10, "A", "04L", False),
    (2, "1", "ALPHA", "Queens", "Pizza", "2023-03-05 09:00:00", "CR", 20, "B", "04L", True),
    (3, "1", "ALPHA", "Queens", "Pizza", "2023-03-05 09:00:00", "CR", 20, "B", "10F", True),
    (4, "1", "ALPHA", "Queens", "Pizza", "2023-08-01 00:00:00", "CI", 14, "A", "02B", False),
    (5, "2", "ALPHA", "Bronx", "Pizza", "2023-12-01 15:00:00", "PI", 13, "A", "04L", True),
    (6, "2", "ALPHA", "Bronx", "Pizza", "2023-12-01 08:00:00", "CO", None, None, "08A", True),
    (7, "2", "ALPHA", "Bronx", "Pizza", "2023-12-01 15:00:00", "XX", 5, "A", "20D", False),
    (8, "3", "ALPHA", "Queens", "Pizza", "2022-07-04 00:00:00", "PR", 0, "A", None, True),
    (9, "4", "BETA", "Queens", "Thai", "2023-09-09 00:00:00", "PO", 30, "P", "04L", True),
    (10, "4", "BETA", "Queens", "Thai", "2023-09-09 00:00:00", "PO", 30, "P", "04L", True),
    (11, "4", "BETA", "Queens", "Thai", "2023-11-11 00:00:00", "CR", 12, "N", "10F", False),
    (12, "5", None, "Bronx", "Thai", "2023-02-02 00:00:00", "CR", 30, "C", "10F", True),
    (13, "6", None, "Bronx", "Thai", "2023-02-03 00:00:00", "CR", 28, "Z", "10F", True),
    (14, "7", "GAMMA", "Queens", "Thai", "2023-05-05 00:00:00", "CI", None, "A", "02B", False),
    (15, None, "DELTA", "Queens", "Thai", "2023-06-06 00:00:00", "CR", 9, "A", "02B", False),
    (16, "8", "ALPHA", "Bronx", "Pizza", None, "CR", 9, "A", "02B", False),
]


def latest_case_table(spark: SparkSession) -> DataFrame:
    rows = []
    for (i, camis, dba, boro, cuisine, date, itype, score, grade, code, _kept) in LATEST_CASES:
        rows.append({"camis": camis, "dba": dba, "boro": boro, "cuisine_description": cuisine,
                     "inspection_date": ts(date), "inspection_type": inspection_type(itype), "score": score,
                     "grade": grade, "violation_code": code, "building": str(i)})
    return make_inspections(spark, rows)
