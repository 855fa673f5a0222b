"""Jobs over the device point feed: loading by column aliases, validation, first rows, distinct positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.operators.sampling import first_rows
from geozones.session import job_folder
from geozones.sources.points import load_points as load_point_table
from geozones.sources.points import point_reason
from geozones.sources.tables import geo_points

POINT_COLUMNS = ("point_id", "lat", "long", "recorded_at", "device", "accuracy_m")


def load_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The point feed with its coordinate columns found by alias and renamed lat/long;
    rows missing a coordinate dropped."""
    return load_point_table(geo_points(spark, base_dir))


def tag_points(points: DataFrame, lat: str = "latitude", lon: str = "lng") -> DataFrame:
    """Every point row with ``reason`` (null when fit for clustering)."""
    return points.withColumn("reason", point_reason(lat, lon))


def fit_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point rows fit for clustering, coordinates renamed lat and long."""
    tagged = tag_points(geo_points(spark, base_dir)).where(F.col("reason").isNull()).drop("reason")
    return load_point_table(tagged)


def validate_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes fit rows to the point table and unfit rows, with their reason, to a
    quarantine table; returns the quarantine."""
    out = job_folder(spark, "validate_points")
    tagged = tag_points(geo_points(spark, base_dir))
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/points")
    tagged.where(F.col("reason").isNotNull()).select("point_id", "latitude", "lng", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def first_n_points(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` rows by point_id, then rows missing a coordinate dropped."""
    head = first_rows(geo_points(spark, base_dir), n, "point_id")
    return load_point_table(head).select("point_id", "lat", "long")


def distinct_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit points collapsed to distinct (lat, long) with their count and smallest point_id."""
    fit = fit_points(spark, base_dir)
    return fit.groupBy("lat", "long").agg(F.count(F.lit(1)).cast("long").alias("n_points"),
                                          F.min("point_id").alias("min_point_id"))


# ---------------------------------------------------------------- result SQL (DuckDB dialect)

_REASON_SQL = """CASE
  WHEN latitude IS NULL OR lng IS NULL OR isnan(latitude) OR isnan(lng) THEN 'missing'
  WHEN isinf(latitude) OR isinf(lng) THEN 'not_finite'
  WHEN NOT (latitude BETWEEN -90 AND 90) OR NOT (lng BETWEEN -180 AND 180) THEN 'out_of_range'
  WHEN latitude = 0 AND lng = 0 THEN 'null_island' END"""

LOAD_POINTS_SQL = """SELECT point_id, latitude AS lat, lng AS long, recorded_at, device, accuracy_m FROM geo_points
WHERE latitude IS NOT NULL AND lng IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(lng)"""

VALIDATE_POINTS_SQL = f"""SELECT point_id, latitude, lng, reason FROM (
  SELECT point_id, latitude, lng, {_REASON_SQL} AS reason FROM geo_points) WHERE reason IS NOT NULL"""

FIRST_N_POINTS_SQL = """SELECT point_id, latitude AS lat, lng AS long FROM (
  SELECT * FROM geo_points ORDER BY point_id LIMIT 1000)
WHERE latitude IS NOT NULL AND lng IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(lng)"""

DISTINCT_POSITIONS_SQL = f"""SELECT latitude AS lat, lng AS long, CAST(count(*) AS BIGINT) AS n_points,
  min(point_id) AS min_point_id
FROM geo_points WHERE ({_REASON_SQL}) IS NULL GROUP BY 1, 2"""
