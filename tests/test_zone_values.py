"""Values of the k-means zones, their map layers and the nearest centroids, computed again from the photos."""

from collections import Counter

import numpy as np
import pytest

from geozones.functions.display import MARKER_COLORS
from geozones.plans import kmeans_zones
from geozones.plans.cleaning import clean_table


@pytest.fixture(scope="module")
def kept(spark, sf_small):
    return {r["row_seq"]: r for r in clean_table(spark, sf_small).select("row_seq", "id", "lat", "long").collect()}


@pytest.fixture(scope="module")
def label_of(spark, sf_small):
    return {r["row_seq"]: r["cluster_label"] for r in kmeans_zones.kmeans_labels(spark, sf_small).collect()}


def unit(lat, lon):
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def places(rows):
    return np.array([(r["lat"], r["long"]) for r in rows])


def test_every_photo_is_in_the_zone_with_the_nearest_mean(kept, label_of):
    assert label_of.keys() == kept.keys()
    at, labels = places(kept.values()), np.array([label_of[i] for i in kept])
    means = np.array([at[labels == k].mean(axis=0) for k in range(kmeans_zones.ZONES_K)])
    far = ((at[:, None] - means) ** 2).sum(axis=-1)
    assert np.allclose(far[np.arange(len(at)), labels], far.min(axis=1), atol=1e-12)


def test_zone_sizes_and_centres(spark, sf_small, kept, label_of):
    sizes = [tuple(r) for r in kmeans_zones.cluster_sizes(spark, sf_small).collect()]
    assert sizes == sorted(Counter(label_of.values()).items())
    zones = kmeans_zones.kmeans_zones(spark, sf_small).collect()
    assert [z["cluster_label"] for z in zones] == list(range(kmeans_zones.ZONES_K))
    for z in zones:
        members = [kept[i] for i, label in label_of.items() if label == z["cluster_label"]]
        assert z["n_photos"] == sum(m["id"] is not None for m in members)
        assert (z["mean_lat"], z["mean_long"]) == pytest.approx(tuple(places(members).mean(axis=0)), abs=1e-6)


def test_map_sample_of_the_zones(spark, sf_small, kept, label_of):
    rows = kmeans_zones.sampled_cluster_layer(spark, sf_small, n=100).collect()
    assert len({r["row_seq"] for r in rows}) == len(rows) == 100
    for r in rows:
        label = label_of[r["row_seq"]]
        assert (r["lat"], r["long"]) == (kept[r["row_seq"]]["lat"], kept[r["row_seq"]]["long"])
        assert (r["cluster_label"], r["color"], r["popup"]) == (label, MARKER_COLORS[label], f"Cluster {label}")
        assert (r["radius"], r["opacity"]) == (3, 0.6)


def test_sphere_centroids_are_the_means_of_the_photos_nearest_to_them(spark, sf_small, kept):
    points = spark.createDataFrame([(i, r["lat"], r["long"]) for i, r in kept.items()], "row_seq long, lat double, long double")
    vectors, result = kmeans_zones.fit_sphere_centroids(points, 12)
    table = kmeans_zones.centroid_table(spark, result).orderBy("centroid_id").collect()
    vectors.unpersist()
    at, centers = unit(*places(kept.values()).T), np.array(result.centers)
    own = ((at[:, None] - centers) ** 2).sum(axis=-1).argmin(axis=1)
    assert [r["n_points"] for r in table] == np.bincount(own, minlength=12).tolist()
    for k, r in enumerate(table):
        mean = at[own == k].mean(axis=0)
        assert np.allclose(unit(r["lat"], r["long"]), mean / np.linalg.norm(mean), atol=1e-9)


def test_elbow_curve_falls_below_one_mean(spark, sf_small, kept):
    rows = kmeans_zones.elbow_curve(spark, sf_small, k_max=5).orderBy("k").collect()
    at = places(kept.values())
    assert [r["k"] for r in rows] == [2, 3, 4, 5]
    assert all(0 < r["inertia"] <= ((at - at.mean(axis=0)) ** 2).sum() for r in rows)
