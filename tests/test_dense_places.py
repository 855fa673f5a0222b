"""Keywords, visitors, flows, outlines and the private map against plain Python over a small table."""

import collections
import itertools
import json
import math

import pandas as pd
import pytest

from geozones.plans import dense_places as dp


@pytest.fixture(scope="module")
def photos(spark, sf_mid):
    return dp.zoned_photos(spark, sf_mid)


@pytest.fixture(scope="module")
def rows(photos):
    return photos.collect()


def tags_of(row):
    return {t.lower().strip() for t in (row["tags"] or "").split(",")} - {""}


def test_keywords(photos, rows):
    everywhere = collections.Counter(t for r in rows for t in tags_of(r))
    want = {}
    for zone in {r["zone"] for r in rows} - {None}:
        own = [r for r in rows if r["zone"] == zone]
        held = collections.Counter(t for r in own for t in tags_of(r))
        scores = {t: n / len(own) * math.log((n / len(own)) / (everywhere[t] / len(rows))) for t, n in held.items()}
        best = sorted((t for t in scores if scores[t] > 0), key=lambda t: (-round(scores[t], 12), t.encode()))[:10]
        want |= {(zone, i): (t, held[t]) for i, t in enumerate(best, 1)}
    assert len(want) > 50
    assert {(r["zone"], r["rank"]): (r["tag"], r["n_photos"]) for r in dp.keywords(photos).collect()} == want


def test_tourist_places(spark, sf_mid, rows, monkeypatch, photos):
    monkeypatch.setattr(dp, "zoned_photos", lambda *_: photos)
    days = collections.defaultdict(set)
    for r in rows:
        days[r["owner"], r["taken_date"].year].add(r["taken_date"])
    found = dp.tourist_places(spark, sf_mid).collect()
    want = {}
    for zone in {r["zone"] for r in rows} - {None}:
        stays = {(r["owner"], r["taken_date"].year) for r in rows if r["zone"] == zone and r["owner"] is not None}
        tourists = sum((max(days[s]) - min(days[s])).days <= 30 for s in stays)
        want[zone] = (sum(r["zone"] == zone for r in rows), tourists, len(stays) - tourists)
    assert {r["zone"]: (r["n_photos"], r["n_tourists"], r["n_residents"]) for r in found} == want
    assert [r["zone"] for r in sorted(found)] == sorted(want, key=lambda z: (-want[z][1], z))


def test_place_flows(spark, sf_mid, rows, monkeypatch, photos):
    monkeypatch.setattr(dp, "zoned_photos", lambda *_: photos)
    days = collections.defaultdict(list)
    for r in rows:
        if None not in (r["zone"], r["owner"], r["minute"]):
            days[r["owner"], r["taken_date"]].append((r["minute"], r["row_seq"], r["zone"]))
    moves = collections.defaultdict(list)
    for (owner, _), day in days.items():
        for one, two in itertools.pairwise(sorted(day)):
            if one[2] != two[2]:
                moves[one[2], two[2]].append(owner)
    assert moves
    assert {tuple(r) for r in dp.place_flows(spark, sf_mid).collect()} == {(*k, len(v), len(set(v))) for k, v in moves.items()}


@pytest.mark.parametrize("points,want", [
    ([(0, 0)] * 3, [(0, 0)]),
    ([(0, 0), (2, 2), (1, 1), (2, 2)], [(0, 0), (2, 2)]),
    ([(0, 1), (0, 0), (4, 0), (4, 3), (2, 0), (1, 1), (0, 2)], [(0, 0), (4, 0), (4, 3), (0, 2)]),
])
def test_hulls(points, want):
    found = dp.hull_corners(pd.DataFrame({"zone": 1, "x": [p[0] for p in points], "y": [p[1] for p in points]}))
    assert list(zip(found["x"], found["y"])) == want and found["corner_no"].tolist() == list(range(1, len(want) + 1))


def test_outlines_hold_their_zones(photos, rows):
    corners = dp.outlines(photos)
    found = collections.defaultdict(list)
    for r in sorted(corners.collect()):
        found[r["zone"]].append((round(r["long"] * 1e6), round(r["lat"] * 1e6)))
    for r in rows:
        if r["zone"] is not None:
            x, y, way = round(r["long"] * 1e6), round(r["lat"] * 1e6), found[r["zone"]]
            for (ax, ay), (bx, by) in zip(way, way[1:] + way[:1]):
                assert (bx - ax) * (y - ay) - (by - ay) * (x - ax) >= 0
    features = json.loads("".join(r["line"] for r in dp.geojson_lines(corners).collect()))["features"]
    assert [f["properties"]["zone"] for f in features] == sorted(found)


def test_private_map_counts_enough_people_once(spark, sf_mid, rows):
    found = {(r["level"], r["cell_lat"], r["cell_long"]): (r["n_photos"], r["n_owners"])
             for r in dp.private_density_map(spark, sf_mid).collect()}
    left, want = rows, {}
    for level in range(10):
        cells = collections.defaultdict(list)
        for r in left:
            cells[tuple(round(r[c] * 1e6) // 1000 >> level for c in ("lat", "long"))].append(r)
        left = []
        for cell, own in cells.items():
            owners = {r["owner"] for r in own} - {None}
            if len(owners) >= 10:
                want[level, *cell] = len(own), len(owners)
            else:
                left += own
    assert found == want
