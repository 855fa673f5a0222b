"""Point tables of any layout: find the coordinate columns, rename them, validate them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from geozones.functions.numbers import nan_to_null, parse_decimal

# Normalised names tried in order when the requested names are absent.
LAT_ALIASES = ("lat", "latitude", "y", "gpslat")
LON_ALIASES = ("long", "lon", "longitude", "lng", "x", "gpslon")


class CoordinateColumnError(KeyError):
    """No usable coordinate column, or renaming would create two columns of one name."""


def plain(name: str) -> str:
    """A column name reduced to its lower-case letters and digits."""
    return re.sub(r"[\W_]+", "", name).lower()


def _best_column(columns: list[str], wanted: str, aliases: tuple[str, ...]) -> str | None:
    """The column whose name fits best; of equally good ones the last."""
    fits = [plain(wanted), *aliases]
    ranked = [(-1 if name == wanted else fits.index(plain(name)), -place, name)
              for place, name in enumerate(columns) if name == wanted or plain(name) in fits]
    return min(ranked)[2] if ranked else None


def resolve_coordinate_columns(columns: list[str], lat_col: str = "lat", lon_col: str = "long") -> tuple[str, str]:
    """The (latitude, longitude) column names of a table.

    A name fits best as requested to the letter, then by its letters and digits
    alone, then as one of the aliases in their order.
    """
    found = _best_column(columns, lat_col, LAT_ALIASES), _best_column(columns, lon_col, LON_ALIASES)
    if None in found:
        raise CoordinateColumnError(f"no latitude/longitude columns among {list(columns)}")
    if found[0] == found[1]:
        raise CoordinateColumnError(f"column {found[0]!r} cannot be both latitude and longitude")
    for column, new_name in zip(found, ("lat", "long")):
        if new_name in set(columns) - {column}:
            raise CoordinateColumnError(f"renaming {column!r} to {new_name!r} would clash with an existing column")
    return found


def with_standard_coordinates(df: DataFrame, lat_col: str = "lat", lon_col: str = "long") -> DataFrame:
    """The table with its coordinate columns renamed ``lat`` and ``long``, in place, as doubles.

    Text coordinates are parsed strictly; NaN becomes null.
    """
    lat, lon = resolve_coordinate_columns(df.columns, lat_col, lon_col)
    def as_double(name: str):
        c = F.col(f"`{name}`")
        if isinstance(df.schema[name].dataType, StringType):
            return parse_decimal(c)
        return nan_to_null(c.cast("double"))

    cols = []
    for c in df.columns:
        if c == lat:
            cols.append(as_double(c).alias("lat"))
        elif c == lon:
            cols.append(as_double(c).alias("long"))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def load_points(df: DataFrame, lat_col: str = "lat", lon_col: str = "long") -> DataFrame:
    """Rows of a point table whose two coordinates are present (not null, not NaN),
    with coordinates renamed ``lat`` and ``long``; other columns pass through."""
    std = with_standard_coordinates(df, lat_col, lon_col)
    return std.where(F.col("lat").isNotNull() & F.col("long").isNotNull())


def point_reason(lat, lon):
    """First reason a point is unfit for clustering, or null when it is fit:
    missing, not_finite, out_of_range, null_island."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    inf = F.lit(float("inf"))
    return (
        F.when(la.isNull() | lo.isNull() | F.isnan(la) | F.isnan(lo), F.lit("missing"))
        .when((F.abs(la) == inf) | (F.abs(lo) == inf), F.lit("not_finite"))
        .when(~la.between(-90.0, 90.0) | ~lo.between(-180.0, 180.0), F.lit("out_of_range"))
        .when((la == 0.0) & (lo == 0.0), F.lit("null_island"))
    )
