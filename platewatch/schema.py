"""The inspection record layout and the domain constants the queries share."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 columns of one inspection record, in source (CSV) order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "camis", "dba", "boro", "building", "street", "zipcode", "phone",
    "cuisine_description", "inspection_date", "action", "violation_code",
    "violation_description", "critical_flag", "score", "grade", "grade_date",
    "record_date", "inspection_type", "latitude", "longitude", "community_board",
    "council_district", "census_tract", "bin", "bbl", "nta", "location_point1",
)

TIMESTAMP_COLUMNS: frozenset[str] = frozenset({"inspection_date", "grade_date", "record_date"})
INTEGER_COLUMNS: frozenset[str] = frozenset({"score"})


def _field_type(name: str) -> T.DataType:
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if name in INTEGER_COLUMNS:
        return T.IntegerType()
    return T.StringType()


INSPECTION_SCHEMA = T.StructType([T.StructField(c, _field_type(c), True) for c in SOURCE_COLUMNS])

# Inspection types after which a letter grade can be issued.  Re-inspections and
# reopening inspections always count; initial inspections only with a passing score.
ALWAYS_GRADABLE_TYPES: tuple[str, ...] = (
    "Cycle Inspection / Re-inspection",
    "Pre-permit (Operational) / Re-inspection",
    "Cycle Inspection / Reopening Inspection",
    "Pre-permit (Operational) / Reopening Inspection",
)
INITIAL_INSPECTION_TYPES: tuple[str, ...] = (
    "Cycle Inspection / Initial Inspection",
    "Pre-permit (Operational) / Initial Inspection",
)
RE_INSPECTION_TYPES: tuple[str, ...] = (
    "Cycle Inspection / Re-inspection",
    "Pre-permit (Operational) / Re-inspection",
)
# Highest score at which an initial inspection earns an A.
MAX_INITIAL_SCORE = 13

# Grades that close an inspection with a card: letters and the two pending cards.
ISSUED_GRADES: tuple[str, ...] = ("A", "B", "C", "P", "Z")
LETTER_GRADES: tuple[str, ...] = ("A", "B", "C")
# Every grade value the source defines ('N' is "not yet graded").
KNOWN_GRADES: tuple[str, ...] = ("A", "B", "C", "N", "P", "Z")

BOROUGHS: tuple[str, ...] = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island")

# Day the source uses for restaurants that were never inspected.
PLACEHOLDER_DAY = "1900-01-01"

# Page size the source serves at most per request.
DEFAULT_PAGE_SIZE = 50000

# Season of each calendar month.
SEASON_MONTHS: dict[str, tuple[int, ...]] = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

# Marker colour of each letter grade on the map; anything else is gray.
GRADE_COLORS: dict[str, str] = {"A": "green", "B": "orange", "C": "red"}
OTHER_GRADE_COLOR = "gray"

# Time format of timestamps in the source's CSV pages.
SOURCE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
