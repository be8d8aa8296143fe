"""Strict parsing of 14-digit request times (``yyyyMMddHHmmss``) without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS14_FORMAT = "yyyyMMddHHmmss"
# Six groups of digits behind an "x". A text of any other shape keeps its "x" and so is no time.
_TS14_SHAPE = r"^x([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"


def _spelled_out(text: Column, zone: str = "") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of 14 digits.

    ``text`` stands in it only once, as a filter works out every mention anew, and here
    that often means to split a whole line.
    """
    return F.regexp_replace(F.concat(F.lit("x"), text), _TS14_SHAPE, "$1-$2-$3 $4:$5:$6" + zone)


def parse_ts14(text: Column) -> Column:
    """``TIMESTAMP_NTZ`` of a ``yyyyMMddHHmmss`` text, or NULL when it is not one.

    The text must be exactly 14 ASCII digits forming a real calendar date and time
    (hour 00-23, minute and second 00-59, leap years honoured). Truncated, empty,
    lettered or impossible values give NULL; nothing raises.
    """
    return _spelled_out(text).try_cast("timestamp_ntz")


def is_ts14(text: Column) -> Column:
    """True when ``text`` is a valid 14-digit request time (False for NULL)."""
    return F.coalesce(parse_ts14(text).isNotNull(), F.lit(False))


def ts14_instant(text: Column) -> Column:
    """The valid request time as a ``TIMESTAMP`` instant, reading the digits as UTC.

    Streaming watermarks need a ``TIMESTAMP`` event-time column; building it from the
    same fields in UTC keeps every hour boundary equal to the wall-clock hour of the
    digits, with no daylight-saving gaps.
    """
    return _spelled_out(text, "Z").try_cast("timestamp")


def instant_to_wall_clock(ts: Column) -> Column:
    """``TIMESTAMP_NTZ`` wall clock in UTC of a ``TIMESTAMP`` instant."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
