"""Text expressions: literal field splitting, browser tokens and number recognition.

All helpers return ``Column`` objects made of built-in functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An unsigned decimal: ASCII digits with at most one point and at least one digit,
# such as "5", "5.", ".5" or "4.25". No sign, exponent, spaces or commas.
NUMBER_REGEX = r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(line: ColumnOrName, n: int, sep: str = "\t") -> Column:
    """Field ``n`` (counted from 1) of a literally split line.

    A missing field is the empty string and a NULL line gives NULL. Nothing is trimmed
    or unquoted, unlike the CSV reader; unlike ``split(...)[i]`` a short line never
    raises under ANSI mode.
    """
    return F.split_part(_col(line), F.lit(sep), F.lit(n))


def field_count(line: ColumnOrName, sep: str = "\t") -> Column:
    """Number of ``sep``-separated fields in a line (NULL for a NULL line)."""
    c = _col(line)
    return F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit(""))) + 1


def browser_token(user_agent: ColumnOrName) -> Column:
    """Text before the first ``/``, or the whole user agent if it has none.

    Case and spaces are kept: ``My Bot/1.0`` gives ``My Bot``.
    """
    return F.substring_index(_col(user_agent), "/", 1)


def char_count(c: ColumnOrName) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def is_number(value: ColumnOrName) -> Column:
    """True when the text is an unsigned decimal as defined by ``NUMBER_REGEX``."""
    return _col(value).rlike(NUMBER_REGEX)


def to_number(value: ColumnOrName) -> Column:
    """The value as a double when it is a number, else NULL; never raises."""
    c = _col(value)
    return F.when(is_number(c), c.try_cast("double"))


def starts_with_any(value: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """True when the text starts with any of the given prefixes."""
    c = _col(value)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond
