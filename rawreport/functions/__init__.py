"""Column-level helpers built only from Spark's native expressions."""

from rawreport.functions.text import (
    NUMBER_REGEX,
    browser_token,
    char_count,
    field,
    field_count,
    is_number,
    starts_with_any,
    to_number,
)
from rawreport.functions.timestamps import TS14_FORMAT, instant_to_wall_clock, is_ts14, parse_ts14, ts14_instant

__all__ = [
    "NUMBER_REGEX",
    "TS14_FORMAT",
    "browser_token",
    "char_count",
    "field",
    "field_count",
    "is_number",
    "instant_to_wall_clock",
    "is_ts14",
    "parse_ts14",
    "starts_with_any",
    "to_number",
    "ts14_instant",
]
