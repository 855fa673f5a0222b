"""Calendar dates built from the separate year, month and day fields of an export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from geozones.functions.numbers import parse_int

# Dates outside this range cannot be held by the nanosecond timestamps the
# export's original tooling used, so such parts count as unparseable.
DATE_RANGE_MIN = dt.date(1677, 9, 22)
DATE_RANGE_MAX = dt.date(2262, 4, 11)


def any_date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """As :func:`date_from_parts`, but dates outside the range may stay."""
    # As text, each part is parsed once; years under 1000 give no date, and lie outside the range.
    parts = [parse_int(part).cast("string") for part in (year, month, day)]
    return F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2]).try_cast("date")


def date_in_range(built: Column) -> Column:
    """The date, or null outside :data:`DATE_RANGE_MIN`..:data:`DATE_RANGE_MAX`."""
    return F.when(built.between(F.lit(DATE_RANGE_MIN), F.lit(DATE_RANGE_MAX)), built)


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date for integer-text parts; null if a part is missing or not digits,
    the date does not exist (month 13, 31 April, 30 February) or lies outside
    :data:`DATE_RANGE_MIN`..:data:`DATE_RANGE_MAX`. Never raises under ANSI mode.
    """
    return date_in_range(any_date_from_parts(year, month, day))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")
