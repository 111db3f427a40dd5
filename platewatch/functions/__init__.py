"""Reusable column expressions of the inspection domain (all JVM-side, no UDFs)."""

from platewatch.functions.columns import (
    coordinate_status,
    inspection_day,
    is_decimal_text,
    is_gradable,
    is_issued_grade,
    is_placeholder_day,
    is_real_inspection,
    marker_color,
    month_start,
    parse_decimal,
    season_of_month,
    share_label,
    tooltip,
)

__all__ = [
    "coordinate_status",
    "inspection_day",
    "is_decimal_text",
    "is_gradable",
    "is_issued_grade",
    "is_placeholder_day",
    "is_real_inspection",
    "marker_color",
    "month_start",
    "parse_decimal",
    "season_of_month",
    "share_label",
    "tooltip",
]
