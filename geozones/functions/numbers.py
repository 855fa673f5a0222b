"""Strict number parsing for coordinate and date-part text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with at most one dot, optional
# exponent; surrounding white space is allowed and captured away.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A plain non-negative integer, digits only.
INTEGER_PATTERN = r"^[0-9]+$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Double value of decimal text; null for anything else and for non-finite values.

    ``try_cast`` alone would accept ``NaN``, ``inf`` and ``45.7d``, so the
    text must match :data:`DECIMAL_PATTERN` first. An overflowing exponent
    such as ``1e400`` parses to infinity and is nulled as well.
    """
    return below_infinity(any_decimal(c))


def any_decimal(c: Column | str) -> Column:
    """As :func:`parse_decimal`, but an overflowing exponent gives infinity."""
    # Text that doesn't match gives empty text, which is no number.
    return F.regexp_extract(_as_col(c), DECIMAL_PATTERN, 1).try_cast("double")


def below_infinity(value: Column) -> Column:
    """The number, or null if it is infinite."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_int(c: Column | str) -> Column:
    """Integer value of digits-only text; null otherwise or when it overflows an int."""
    col = _as_col(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def whole_number(c: Column | str) -> Column:
    """Value of whole-number text with an optional sign and blanks around it; null otherwise or beyond 64 bits."""
    col = _as_col(c)
    return F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.regexp_extract(col, r"[+-]?[0-9]+", 0).try_cast("bigint"))


def quoted(name: str) -> Column:
    """The column of that name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def finite(c: Column | str) -> Column:
    """True for a finite, non-NaN double; null for null."""
    col = _as_col(c)
    return ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def nan_to_null(c: Column | str) -> Column:
    """The value, with NaN turned into null."""
    col = _as_col(c)
    return F.when(~F.isnan(col), col)
