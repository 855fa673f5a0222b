"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PHOTO_RECORDS = "photo_records"
PHOTO_OWNERS = "photo_owners"
STUDY_AREAS = "study_areas"
GEO_POINTS = "geo_points"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``base_dir`` by name; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def photo_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw photo export: one row per exported line, every field as text."""
    return read_table(spark, base_dir, PHOTO_RECORDS)


def photo_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner profiles, one row per owner account."""
    return read_table(spark, base_dir, PHOTO_OWNERS)


def study_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named study boxes (a short, fixed list)."""
    return read_table(spark, base_dir, STUDY_AREAS)


def geo_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed device point feed."""
    return read_table(spark, base_dir, GEO_POINTS)
