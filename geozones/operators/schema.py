"""Column-name conformance of raw exports: trimming, required columns, dropped columns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DATE_TAKEN_PARTS = tuple(f"date_taken_{p}" for p in ("year", "month", "day", "hour", "minute"))
DATE_UPLOAD_PARTS = tuple(f"date_upload_{p}" for p in ("year", "month", "day", "hour", "minute"))

# Columns the cleaner reads: the ten date parts and both coordinates.
REQUIRED_COLUMNS = DATE_TAKEN_PARTS + DATE_UPLOAD_PARTS + ("lat", "long")

# Time-of-day parts the cleaner drops, in the order the report names them.
DROPPED_TIME_COLUMNS = ("date_taken_minute", "date_taken_hour", "date_upload_minute", "date_upload_hour")

# Names given to blank header cells: "Unnamed: N" by spreadsheet tools, "_cN" by Spark's CSV reader.
_BLANK_HEADER = re.compile(r"^(Unnamed: \d+|_c\d+)$")


class MissingColumnsError(ValueError):
    """An export lacks columns the cleaner needs."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__(f"Missing columns: {', '.join(self.missing)}")


def trim_headers(df: DataFrame) -> DataFrame:
    """Strips surrounding white space from column names, not from values."""
    return df.toDF(*[c.strip() for c in df.columns])


def column_presence(columns: list[str], required=REQUIRED_COLUMNS) -> list[tuple[str, bool]]:
    """(name, present) for each required name, names compared after trimming."""
    have = {c.strip() for c in columns}
    return [(name, name in have) for name in required]


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Raises :class:`MissingColumnsError` naming absent columns in sorted order."""
    missing = [name for name, ok in column_presence(df.columns, required) if not ok]
    if missing:
        raise MissingColumnsError(missing)


def presence_frame(spark: SparkSession, df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: its name and whether ``df`` has it."""
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("present", T.BooleanType())])
    return spark.createDataFrame(column_presence(df.columns, required), schema)


def dropped_columns(columns: list[str]) -> list[str]:
    """The time-of-day parts that exist, in report order, then all blank-header columns."""
    present = set(columns)
    return [c for c in DROPPED_TIME_COLUMNS if c in present] + [c for c in columns if _BLANK_HEADER.match(c)]


# Columns that the cleaner reads or reports by name; all others only pass through.
KNOWN_COLUMNS = (*REQUIRED_COLUMNS, "id", "owner", "title", "tags")


def set_aside(df: DataFrame, order: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with neutral names for the columns that the cleaner doesn't know, and the way back to their own.

    So an export may have columns named like the cleaner's own, such as ``reason``. ``order`` is the column that
    numbers the lines; with ``row_seq``, the lines come from a feed that also tells when it received them.
    """
    known = {*KNOWN_COLUMNS, order, *dropped_columns(df.columns), *(["received_at"] if order == "row_seq" else [])}
    names = [c if c in known else f"extra {i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), {new: own for new, own in zip(names, df.columns) if new != own}
