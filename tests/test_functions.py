"""Column expressions against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from geozones.functions.dates import date_from_parts
from geozones.functions.display import ZONE_HEX_COLORS, palette_color, popup, silhouette_band
from geozones.functions.geo import haversine_km, lat_lon_from_vector, unit_vector


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0]["v"]


@pytest.mark.parametrize("a,b,km", [
    ((0.0, 0.0), (0.0, 1.0), 111.194927),
    ((0.0, 179.9), (0.0, -179.9), 22.238985),
    ((0.0, 0.0), (0.0, 180.0), 20015.086796),
])
def test_haversine(spark, a, b, km):
    assert round(_one(spark, haversine_km(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1]))), 6) == km


def test_haversine_of_a_missing_point_is_null(spark):
    assert _one(spark, haversine_km(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(1.0))) is None


def test_unit_vector_round_trip_and_antimeridian_mean(spark):
    x, y, z = unit_vector(F.lit(45.75), F.lit(4.85))
    lat, lon = lat_lon_from_vector(x, y, z)
    assert math.isclose(_one(spark, lat), 45.75, abs_tol=1e-9)
    assert math.isclose(_one(spark, lon), 4.85, abs_tol=1e-9)
    ax, ay, az = unit_vector(F.lit(0.0), F.lit(179.0))
    bx, by, bz = unit_vector(F.lit(0.0), F.lit(-179.0))
    _, mean_lon = lat_lon_from_vector((ax + bx) / 2, (ay + by) / 2, (az + bz) / 2)
    assert math.isclose(abs(_one(spark, mean_lon)), 180.0, abs_tol=1e-9)


def test_palette_popup_and_bands(spark):
    assert _one(spark, palette_color(F.lit(13), ZONE_HEX_COLORS)) == ZONE_HEX_COLORS[3]
    assert _one(spark, popup("Cluster ", F.lit(4))) == "Cluster 4"
    bands = {s: _one(spark, silhouette_band(F.lit(s))) for s in (0.71, 0.5, 0.3, 0.1)}
    assert bands == {0.71: "excellent", 0.5: "good", 0.3: "fair", 0.1: "weak"}


def test_half_even_rounding(spark):
    assert _one(spark, F.bround(F.lit(2.5), 0)) == 2.0
    assert _one(spark, F.bround(F.lit(0.125), 2)) == 0.12


@pytest.mark.parametrize("parts,want", [
    (("2015", "2", "3"), "2015-02-03"), (("2016", "2", "29"), "2016-02-29"), (("2015", "2", "29"), None),
    (("2015", "4", "31"), None), (("1677", "9", "21"), None), (("2262", "4", "11"), "2262-04-11"),
    (("20x5", "1", "1"), None),
])
def test_dates_from_parts(spark, parts, want):
    got = _one(spark, date_from_parts(*[F.lit(p) for p in parts]))
    assert (got.isoformat() if got else None) == want
