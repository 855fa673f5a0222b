"""Radius joins on the sphere without a cartesian product.

Points are binned on a latitude/longitude grid whose cells are at least the
radius wide: latitude cells by the radius itself, longitude cells by the
widest longitude gap a pair within the radius can have at the data's largest
absolute latitude (cells wrap at the antimeridian). Each point is listed in
its own cell and joined with the points listed under the 3 × 3 cells around
it, an equi-join on the cell key, and the exact great-circle test follows.
Only half of the 3 × 3 stencil is listed, so each unordered pair is produced
once.

Identical coordinates are collapsed into weighted positions before the join,
so repeated positions cost one row. Dense cells remain the cost centre; with
adaptive execution on, Spark splits skewed join partitions across tasks.
"""

from __future__ import annotations

import math

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.functions.geo import EARTH_RADIUS_KM, haversine_km

KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0


def grid_steps(radius_km: float, max_abs_lat: float) -> tuple[float, int]:
    """(latitude cell in degrees, number of longitude cells around the globe)."""
    if radius_km <= 0:
        raise ValueError("radius must be positive")
    dlat = radius_km / KM_PER_DEGREE * (1 + 1e-9)
    max_abs_lat = min(90.0, abs(max_abs_lat) + dlat)
    s = math.sin(radius_km / (2 * EARTH_RADIUS_KM)) / max(math.cos(math.radians(max_abs_lat)), 1e-300)
    if s >= 1:
        return dlat, 1
    dlon = 2 * math.degrees(math.asin(s)) * (1 + 1e-9)
    return dlat, max(1, int(math.floor(360.0 / dlon)))


@dataclass(frozen=True)
class Grid:
    """The span of absolute latitudes that a set of points has; cells are sized by it."""

    min_abs_lat: float
    max_abs_lat: float

    @classmethod
    def of(cls, points: DataFrame, lat: str = "lat") -> "Grid":
        low, high = points.agg(F.min(F.abs(F.col(lat))), F.max(F.abs(F.col(lat)))).first()
        return cls(float(low or 0.0), float(high or 0.0))

    def contraction_steps(self, radius_km: float) -> tuple[float, int]:
        """Degrees of latitude in a cell, and cells around the globe, such that a cell is at most half the radius wide."""
        half = radius_km / 2.0 / KM_PER_DEGREE
        return half, math.ceil(360.0 * max(math.cos(math.radians(self.min_abs_lat)), 1e-12) / half)

    def wide_cell(self, radius_km: float, lat: str = "lat", lon: str = "long") -> Column:
        """A cell key ``(cy, cx)``; points within ``radius_km`` of each other are in the same cell or in neighbouring ones."""
        cy, cx = _cell_cols(lat, lon, *grid_steps(radius_km, self.max_abs_lat))
        return F.struct(cy.alias("cy"), cx.alias("cx"))

    def cells_around(self, cell: Column, radius_km: float) -> Column:
        """A wide cell and its neighbours, each once."""
        n_lon = grid_steps(radius_km, self.max_abs_lat)[1]
        return F.array(*[F.struct((cell["cy"] + dy).alias("cy"), F.pmod(cell["cx"] + dx, F.lit(n_lon)).alias("cx"))
                         for dy in range(-1, 2) for dx in (range(-1, 2) if n_lon >= 3 else range(n_lon))])


def contraction_cell(lat: str, lon: str, radius_km: float, grid: Grid) -> Column:
    """A cell key ``(y, x)``; any two points of one cell are closer than ``radius_km``."""
    dlat, n_lon = grid.contraction_steps(radius_km)
    x = F.floor((F.col(lon) + 180.0) / (360.0 / n_lon)).cast("long")
    return F.struct(F.floor(F.col(lat) / dlat).cast("long").alias("y"), F.pmod(x, F.lit(n_lon)).alias("x"))


def _cell_cols(lat: str, lon: str, dlat: float, n_lon: int):
    cy = F.floor((F.col(lat) + 90.0) / dlat).cast("long")
    cx = F.pmod(F.floor((F.col(lon) + 180.0) / (360.0 / n_lon)).cast("long"), F.lit(n_lon))
    return cy, cx


def radius_pairs(points: DataFrame, radius_km: float, id_col: str, lat: str = "lat", lon: str = "long",
                 strict: bool = False, carry: list[str] | None = None, grid: Grid | None = None) -> DataFrame:
    """Unordered pairs ``(src, dst, km)`` with ``src < dst`` whose great-circle distance
    is at most (``strict``: below) ``radius_km``. ``carry`` columns come along
    as ``src_<c>`` and ``dst_<c>``. ``id_col`` must be unique."""
    carry = carry or []
    dlat, n_lon = grid_steps(radius_km, (grid or Grid.of(points, lat)).max_abs_lat)
    cy, cx = _cell_cols(lat, lon, dlat, n_lon)
    base = points.select(F.col(id_col).alias("_id"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"),
                         *[F.col(c).alias(f"_c_{c}") for c in carry], cy.alias("_cy"), cx.alias("_cx"))
    # Half stencil: a point is listed under its own cell and the four cells
    # "before" it, so each pair of neighbouring cells meets exactly once and
    # only pairs inside one cell need the id order test.
    shifts = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                       for dy, dx in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    near = base.select("*", F.explode(shifts).alias("_o")).select(
        F.col("_id").alias("_nid"), F.col("_lat").alias("_nlat"), F.col("_lon").alias("_nlon"),
        *[F.col(f"_c_{c}").alias(f"_n_{c}") for c in carry],
        F.col("_cy").alias("_ocy"), F.col("_cx").alias("_ocx"),
        (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
        F.pmod(F.col("_cx") + F.col("_o.dx"), F.lit(n_lon)).alias("_cx"),
    )
    if n_lon < 3:
        near = near.dropDuplicates(["_nid", "_cy", "_cx"])
    same_cell = (F.col("_ocy") == F.col("_cy")) & (F.col("_ocx") == F.col("_cx"))
    joined = base.join(near, ["_cy", "_cx"]).where(
        (~same_cell & (F.col("_id") != F.col("_nid"))) | (same_cell & (F.col("_id") < F.col("_nid"))))
    km = haversine_km("_lat", "_lon", "_nlat", "_nlon")
    close = (km < radius_km) if strict else (km <= radius_km)
    out = joined.withColumn("km", km).where(close)
    swap = F.col("_id") > F.col("_nid")
    pairs = out.select(F.least("_id", "_nid").alias("src"), F.greatest("_id", "_nid").alias("dst"), "km",
                      *[F.when(swap, F.col(f"_n_{c}")).otherwise(F.col(f"_c_{c}")).alias(f"src_{c}") for c in carry],
                      *[F.when(swap, F.col(f"_c_{c}")).otherwise(F.col(f"_n_{c}")).alias(f"dst_{c}") for c in carry])
    # With fewer than three longitude cells the stencil wraps onto itself.
    return pairs.dropDuplicates(["src", "dst"]) if n_lon < 3 else pairs


def near_positions(points: DataFrame, others: DataFrame, radius_km: float, grid: Grid, strict: bool,
                   condition: Column | None = None) -> DataFrame:
    """Each of ``points`` with each of ``others`` within ``radius_km`` (``strict``: closer).

    The columns of ``others`` are named ``near_<column>``; ``km`` is the distance. Points are sent to the cells
    around them, so make ``points`` the smaller side. Both need ``lat`` and ``long``.
    """
    listed = points.select("*", F.explode(grid.cells_around(grid.wide_cell(radius_km), radius_km)).alias("_cell"))
    there = others.select(grid.wide_cell(radius_km).alias("_cell"), *[F.col(c).alias(f"near_{c}") for c in others.columns])
    km = haversine_km("lat", "long", "near_lat", "near_long")
    joined = listed.join(there, "_cell")
    joined = joined.where(condition) if condition is not None else joined
    return joined.withColumn("km", km).where(F.col("km") < radius_km if strict else F.col("km") <= radius_km).drop("_cell")


def weighted_positions(points: DataFrame, id_col: str, lat: str = "lat", lon: str = "long") -> DataFrame:
    """Distinct coordinates with their point count ``w`` and smallest id ``pid``."""
    return points.groupBy(lat, lon).agg(F.count(F.lit(1)).alias("w"), F.min(id_col).alias("pid"))
