"""Great-circle, unit-sphere, grid and Web Mercator expressions, all native columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every great-circle distance, in km.
EARTH_RADIUS_KM = 6371.0


def _c(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    h = sin²(Δφ/2) + cos φ₁ cos φ₂ sin²(Δλ/2), capped at 1 with ``when`` so a
    null stays null; distance = 2R·asin(√h).
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """(x, y, z) on the unit sphere: (cos φ cos λ, cos φ sin λ, sin φ)."""
    phi, lmb = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def lat_lon_from_vector(x, y, z) -> tuple[Column, Column]:
    """Latitude asin(z/|v|) and longitude atan2(y, x) in degrees; null for a zero vector."""
    xc, yc, zc = _c(x), _c(y), _c(z)
    norm = F.sqrt(xc * xc + yc * yc + zc * zc)
    lat = F.degrees(F.asin(F.try_divide(zc, F.when(norm > 0, norm))))
    lon = F.degrees(F.atan2(yc, xc))
    return lat, F.when(norm > 0, lon)


def mercator_cell(lat, lon, zoom: Column | int, cell_px: int = 80, tile_px: int = 256) -> tuple[Column, Column]:
    """Screen cell (x, y) of a point at a Web Mercator zoom level.

    World width W = tile_px·2^zoom pixels; px = (λ + 180)/360·W,
    py = (1 − ln(tan φ + 1/cos φ)/π)/2·W; the cell is floor(p / cell_px).
    """
    z = _c(zoom) if not isinstance(zoom, int) else F.lit(zoom)
    world = F.lit(float(tile_px)) * F.pow(F.lit(2.0), z)
    phi = F.radians(_c(lat))
    px = (_c(lon) + 180.0) / 360.0 * world
    py = (F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / 2.0 * world
    return F.floor(px / cell_px), F.floor(py / cell_px)


def micro_degree_cell(c, cell_micro: int = 1000) -> Column:
    """Grid index of a coordinate: floor(round(deg·1e6) / cell_micro)."""
    micro = F.round(_c(c) * 1e6).cast("long")
    return F.floor(micro / F.lit(cell_micro)).cast("long")


def valid_coordinates(lat, lon) -> Column:
    """True when both coordinates are finite and within ±90 / ±180."""
    la, lo = _c(lat), _c(lon)
    inf = F.lit(float("inf"))
    return (
        la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
        & (F.abs(la) < inf) & (F.abs(lo) < inf)
        & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
    )
