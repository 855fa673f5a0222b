"""K-means zones of the clean photos in flat degrees, their evaluation and their map layer,
plus sphere k-means centroids for large-data hierarchical zoning."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geozones.functions.dates import date_from_parts, month_start
from geozones.functions.display import MARKER_COLORS, palette_color, popup, silhouette_band
from geozones.functions.geo import lat_lon_from_vector, unit_vector
from geozones.operators.kmeans import KMeansResult, assign, fit_kmeans, inertia
from geozones.operators.sampling import sample_exact
from geozones.operators.silhouette import (
    mean_silhouette,
    sample_size_for,
    sampled_silhouette,
    silhouette_samples,
)
from geozones.plans.cleaning import clean_table
from geozones.plans.places import with_nearest_area
from geozones.plans.points import fit_points

ZONES_K = 9
SEED = 42
FEATURES = ["lat", "long"]


def kept_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept photos with the columns zone jobs use, persisted for iterative fits."""
    clean = clean_table(spark, base_dir).select(
        "row_seq", "id", "owner", "lat", "long", "date_taken_year", "date_taken_month", "date_taken_day")
    return clean.persist(StorageLevel.MEMORY_AND_DISK)


def fit_zones(spark: SparkSession, base_dir: str, k: int = ZONES_K) -> tuple[DataFrame, KMeansResult]:
    """The kept photos and one converged flat k-means fit of them."""
    points = kept_points(spark, base_dir)
    return points, fit_kmeans(points, FEATURES, k, seed=SEED)


def labelled_photos(spark: SparkSession, base_dir: str, k: int = ZONES_K) -> DataFrame:
    """Every kept photo with its zone label from one fit."""
    points, result = fit_zones(spark, base_dir, k)
    return assign(points, result, "cluster_label")


def kmeans_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept photo with its k-means zone label (k = 9, flat degrees)."""
    return labelled_photos(spark, base_dir).select("row_seq", "id", "lat", "long", "cluster_label")


def kmeans_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: photos with an id, and the zone centre rounded half-even to 6 decimals."""
    labelled = labelled_photos(spark, base_dir)
    return labelled.groupBy("cluster_label").agg(
        F.count("id").cast("long").alias("n_photos"),
        F.bround(F.avg("lat"), 6).alias("mean_lat"), F.bround(F.avg("long"), 6).alias("mean_long"),
    ).orderBy("cluster_label")


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member rows per zone, null ids included, ordered by label."""
    labelled = labelled_photos(spark, base_dir)
    return labelled.groupBy("cluster_label").agg(F.count(F.lit(1)).cast("long").alias("n_rows")).orderBy(
        "cluster_label")


def elbow_curve(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 20, parallel: int = 8) -> DataFrame:
    """Inertia of a converged fit for each k. Fits are independent, so several run
    at once from driver threads over the same cached points."""
    points = kept_points(spark, base_dir).select(*FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    points.count()

    def one(k: int) -> tuple[int, float]:
        return k, inertia(points, fit_kmeans(points, FEATURES, k, seed=SEED))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(one, range(k_min, k_max + 1)))
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("inertia", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def _photo_silhouettes(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = labelled_photos(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return silhouette_samples(labelled, "cluster_label", FEATURES)


def kmeans_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept photo: its zone, a, b and silhouette (Euclidean degrees, exact)."""
    return _photo_silhouettes(spark, base_dir).select("row_seq", "cluster_label", "a", "b", "silhouette")


def kmeans_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of the zones and its band."""
    labelled = labelled_photos(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    score = mean_silhouette(labelled, "cluster_label", FEATURES)
    return score.select("n_points", F.col("n_labels").alias("n_clusters"), "silhouette",
                        silhouette_band("silhouette").alias("band"))


def silhouette_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members and mean silhouette per zone."""
    s = _photo_silhouettes(spark, base_dir)
    return s.groupBy("cluster_label").agg(F.count(F.lit(1)).cast("long").alias("n_photos"),
                                          F.avg("silhouette").alias("mean_silhouette"))


def zone_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept photos per zone and month of capture."""
    labelled = labelled_photos(spark, base_dir)
    month = month_start(date_from_parts("date_taken_year", "date_taken_month", "date_taken_day"))
    return labelled.groupBy("cluster_label", month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_photos"))


def zone_owner_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: photos, distinct owners and the largest single owner's share.
    Counts per (zone, owner) are aggregated first, so a prolific owner costs one row per zone."""
    labelled = labelled_photos(spark, base_dir)
    per_owner = labelled.groupBy("cluster_label", "owner").agg(F.count(F.lit(1)).alias("n"))
    per_zone = per_owner.groupBy("cluster_label").agg(
        F.sum("n").alias("n_photos"), F.count("owner").alias("n_owners"),
        F.max(F.when(F.col("owner").isNotNull(), F.col("n"))).alias("top"))
    return per_zone.select("cluster_label", F.col("n_photos").cast("long"), F.col("n_owners").cast("long"),
                           (F.col("top") / F.col("n_photos")).alias("top_owner_share"))


def sampled_cluster_layer(spark: SparkSession, base_dir: str, n: int = 2000, seed: int = 0) -> DataFrame:
    """A seeded sample of labelled photos with zone colour, popup and marker style."""
    labelled = labelled_photos(spark, base_dir).select("row_seq", "lat", "long", "cluster_label")
    picked = sample_exact(labelled, n, seed)
    return picked.select(
        "row_seq", "lat", "long", "cluster_label",
        palette_color("cluster_label", MARKER_COLORS).alias("color"),
        popup("Cluster ", "cluster_label").alias("popup"),
        F.lit(3).alias("radius"), F.lit(0.6).alias("opacity"))


def kmeans_assign_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fit device point with the nearest zone centre (Euclidean degrees, ties to the lowest label)."""
    _, result = fit_zones(spark, base_dir)
    points = fit_points(spark, base_dir).select("point_id", "lat", "long")
    labelled = assign(points, result, "cluster_label")
    lat_arr = F.array(*[F.lit(float(c[0])) for c in result.centers])
    lon_arr = F.array(*[F.lit(float(c[1])) for c in result.centers])
    return labelled.select("point_id", "cluster_label",
                           F.element_at(lat_arr, F.col("cluster_label") + 1).alias("center_lat"),
                           F.element_at(lon_arr, F.col("cluster_label") + 1).alias("center_long"))


# ---------------------------------------------------------------- sphere centroids

SPHERE_FEATURES = ["x", "y", "z"]
N_CENTROIDS = 200


def fit_sphere_centroids(points: DataFrame, m: int = N_CENTROIDS, seed: int = 0) -> tuple[DataFrame, KMeansResult]:
    """Converged k-means of ``points`` (lat, long) as unit vectors; returns the vectors and the fit."""
    x, y, z = unit_vector("lat", "long")
    vectors = points.select("*", x.alias("x"), y.alias("y"), z.alias("z")).persist(StorageLevel.MEMORY_AND_DISK)
    return vectors, fit_kmeans(vectors, SPHERE_FEATURES, m, seed=seed)


def centroid_table(spark: SparkSession, result: KMeansResult) -> DataFrame:
    """Centroid id, latitude and longitude of each mean vector put back on the sphere, and its size."""
    rows = [(i, float(c[0]), float(c[1]), float(c[2]), int(n)) for i, (c, n) in enumerate(zip(result.centers,
                                                                                              result.sizes))]
    df = spark.createDataFrame(rows, "centroid_id int, x double, y double, z double, n_points long")
    lat, lon = lat_lon_from_vector("x", "y", "z")
    return df.select("centroid_id", lat.alias("lat"), lon.alias("long"), "n_points")


def sphere_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """200 k-means centroids of the kept photos on the unit sphere."""
    points = kept_points(spark, base_dir).select("row_seq", "lat", "long")
    _, result = fit_sphere_centroids(points)
    return centroid_table(spark, result)


# ---------------------------------------------------------------- study-area labelling


def _area_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    points = clean_table(spark, base_dir).select("row_seq", "lat", "long")
    return with_nearest_area(spark, base_dir, points).persist(StorageLevel.MEMORY_AND_DISK)


def area_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean silhouette of the kept photos labelled by nearest study-area centre."""
    return mean_silhouette(_area_labelled(spark, base_dir), "area_id", FEATURES)


def area_silhouette_approx(spark: SparkSession, base_dir: str, error: float = 0.02, seed: int = 0) -> DataFrame:
    """The same score from a sample sized for ``error`` at 99% confidence, scored against all photos."""
    labelled = _area_labelled(spark, base_dir)
    return sampled_silhouette(labelled, "area_id", FEATURES, sample_size_for(error), seed)
