"""Named jobs against their result SQL in DuckDB over the smallest tables."""

import pytest

from geozones.plans import cleaning, places
from tests.oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_clean_photos_on_odd_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    compare(cleaning.clean_photos(spark, base), duck(base), cleaning.CLEAN_PHOTOS_SQL, places=6)


def test_marker_cells_match_per_zoom_sql(spark, sf_small):
    # Cells and counts exactly; means within float summation order (they can sit on a rounding tie).
    got = {(r["zoom"], r["cell_x"], r["cell_y"]): r for r in places.marker_cells(spark, sf_small).collect()}
    want = duck(sf_small).execute(places.MARKER_CELLS_SQL).fetchall()
    assert len(got) == len(want)
    for zoom, cx, cy, n, mlat, mlong in want:
        row = got[(zoom, cx, cy)]
        assert row["n_markers"] == n
        assert abs(row["mean_lat"] - mlat) < 1e-9 and abs(row["mean_long"] - mlong) < 1e-9
