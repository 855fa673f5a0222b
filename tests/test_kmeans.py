"""K-means fixed points and the Euclidean silhouette against direct computation."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from geozones.operators import kmeans
from geozones.operators.kmeans import START_GRID, _cell_means, assign, fit_kmeans, inertia
from geozones.operators.silhouette import mean_silhouette, sampled_silhouette, silhouette_samples


def test_four_point_silhouette(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0), (2, 1.0, 0.0, 0), (3, 4.0, 0.0, 1), (4, 5.0, 0.0, 1)],
                               "row_seq long, lat double, long double, label int")
    score = mean_silhouette(df, "label", ["lat", "long"]).collect()[0]["silhouette"]
    assert math.isclose(score, (7 / 9 + 5 / 7) / 2, abs_tol=1e-9)


def test_silhouette_matches_numpy(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.random(), rnd.random(), rnd.randrange(3)) for i in range(60)]
    rows.append((60, 0.5, 0.5, 3))  # a lone point scores 0
    df = spark.createDataFrame(rows, "row_seq long, lat double, long double, label int")
    got = {r["row_seq"]: r["silhouette"] for r in silhouette_samples(df, "label", ["lat", "long"]).collect()}
    x = np.array([[r[1], r[2]] for r in rows])
    lab = np.array([r[3] for r in rows])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    for i in range(len(rows)):
        same = (lab == lab[i]) & (np.arange(len(rows)) != i)
        if not same.any():
            assert got[i] == 0
            continue
        a = d[i, same].mean()
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        assert math.isclose(got[i], (b - a) / max(a, b), abs_tol=1e-9)


def test_sampled_silhouette_scores_its_sample_against_all_points(spark):
    rnd = random.Random(4)
    df = spark.createDataFrame([(i, rnd.gauss(i % 3, 0.2), rnd.random(), i % 3) for i in range(300)],
                               "row_seq long, lat double, long double, label int").persist()
    exact = mean_silhouette(df, "label", ["lat", "long"]).first()["silhouette"]
    for block_size in (40, 1000):  # several blocks on both sides, then one
        row = sampled_silhouette(df, "label", ["lat", "long"], 299, block_size=block_size).first()
        assert (row["n_points"], row["n_labels"], row["sampled_points"]) == (300, 3, 299)
        assert abs(row["silhouette"] - exact) < 2 / 299  # one point is left out


def test_fit_is_a_fixed_point(spark):
    rnd = random.Random(9)
    rows = [(i, c[0] + rnd.gauss(0, 0.01), c[1] + rnd.gauss(0, 0.01))
            for i in range(300) for c in [[(45.75, 4.85), (45.76, 4.83), (45.74, 4.87)][i % 3]]]
    df = spark.createDataFrame(rows, "row_seq long, lat double, long double").persist()
    result = fit_kmeans(df, ["lat", "long"], 3, seed=42)
    labelled = assign(df, result, "label").collect()
    for k, c in enumerate(result.centers):
        members = [(r["lat"], r["long"]) for r in labelled if r["label"] == k]
        assert members
        assert math.isclose(c[0], sum(m[0] for m in members) / len(members), abs_tol=1e-9)
        assert math.isclose(c[1], sum(m[1] for m in members) / len(members), abs_tol=1e-9)
    assert inertia(df, result) >= 0


def test_the_start_reads_a_bounded_number_of_cells(spark):
    df = spark.range(200_000).select(F.rand(1).alias("lat"), (F.rand(2) * 2).alias("long")).persist()
    means = _cell_means(df, ["lat", "long"], 9).toPandas()
    assert len(means) <= (START_GRID + 1) ** 2 < df.count()
    assert means["n"].sum() == df.count()
    mean = df.agg(F.avg("lat"), F.avg("long")).first()
    assert np.allclose([np.average(means[c], weights=means["n"]) for c in ("lat", "long")], mean)


def test_many_centres_settle_in_few_passes_over_the_points(spark):
    df = spark.range(150_000).select(F.rand(5).alias("lat"), (F.rand(6) * F.rand(7)).alias("long")).persist()
    result = fit_kmeans(df, ["lat", "long"], 60)
    assert result.polish_rounds <= 20
    x, c = df.toPandas().to_numpy(), np.array(result.centers)
    label = ((x[:, None, :] - c) ** 2).sum(axis=2).argmin(axis=1)
    assert np.bincount(label, minlength=60).tolist() == list(result.sizes)
    assert np.allclose([x[label == i].mean(axis=0) for i in range(60)], c, rtol=0, atol=1e-8)


def test_borders_that_one_task_cannot_hold_are_settled_pass_by_pass(spark, monkeypatch):
    df = spark.range(3000).select(F.rand(8).alias("lat"), F.rand(9).alias("long")).persist()
    monkeypatch.setattr(kmeans, "BORDER_POINTS", 100)
    result = fit_kmeans(df, ["lat", "long"], 5)
    x, c = df.toPandas().to_numpy(), np.array(result.centers)
    label = ((x[:, None, :] - c) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose([x[label == i].mean(axis=0) for i in range(5)], c, rtol=0, atol=1e-8)
