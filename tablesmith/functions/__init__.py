"""Column-level parsing and predicate expressions built from Spark built-ins."""

from tablesmith.functions.parse import (
    clean_text,
    floor_bucket,
    format_slash_date,
    moment_of,
    parse_clock_time,
    parse_day_first_date,
    parse_decimal_text,
    parse_whole_dollars,
    recode,
)
from tablesmith.functions.predicates import (
    has_day_first_shape,
    has_iso_shape,
    is_missing,
    is_negative,
)

__all__ = [
    "clean_text",
    "floor_bucket",
    "format_slash_date",
    "has_day_first_shape",
    "has_iso_shape",
    "is_missing",
    "is_negative",
    "moment_of",
    "parse_clock_time",
    "parse_day_first_date",
    "parse_decimal_text",
    "parse_whole_dollars",
    "recode",
]
