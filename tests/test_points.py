"""Finding coordinate columns by name or alias, and loading and validating point rows."""

import pytest

from geozones.sources.points import (
    CoordinateColumnError,
    load_points,
    plain,
    point_reason,
    resolve_coordinate_columns,
)


def test_names_normalise_to_letters_and_digits():
    assert plain(" GPS_Lat ") == "gpslat"


@pytest.mark.parametrize("columns,want", [
    (["lat", "long"], ("lat", "long")),
    (["Latitude", "LNG"], ("Latitude", "LNG")),
    ([" lat", " long"], (" lat", " long")),
    (["y", "x"], ("y", "x")),
    (["lat", "lon", "long"], ("lat", "long")),
    (["gps_lat", "gps_lon"], ("gps_lat", "gps_lon")),
])
def test_resolution_order(columns, want):
    assert resolve_coordinate_columns(columns) == want


def test_later_normalised_name_wins():
    assert resolve_coordinate_columns(["LAT ", "Lat", "long"]) == ("Lat", "long")


def test_missing_or_clashing_columns_are_refused():
    with pytest.raises(KeyError):
        resolve_coordinate_columns(["a", "b"])
    with pytest.raises(CoordinateColumnError):
        resolve_coordinate_columns(["latitude", "lat_text", "long", "lat"], lat_col="latitude")


def test_load_and_validate_points(spark):
    # Made-up device rows, including the odd values a feed sends.
    rows = [(1, 45.75, 4.85), (2, None, 4.85), (3, float("nan"), 4.85), (4, 95.0, 4.85),
            (5, float("inf"), 4.85), (6, 0.0, 0.0), (7, 45.76, -200.0)]
    df = spark.createDataFrame(rows, "point_id long, latitude double, lng double")
    loaded = {r["point_id"] for r in load_points(df).collect()}
    assert loaded == {1, 4, 5, 6, 7}
    reasons = {r["point_id"]: r["reason"] for r in
               df.select("point_id", point_reason("latitude", "lng").alias("reason")).collect()}
    assert reasons == {1: None, 2: "missing", 3: "missing", 4: "out_of_range", 5: "not_finite",
                       6: "null_island", 7: "out_of_range"}
