"""Clean-table CSV export for downstream scripts, and the check that it reads back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from geozones.operators.cleaning import CLEAN_COLUMNS
from geozones.plans.cleaning import CLEAN_PHOTOS_SQL, clean_table
from geozones.session import job_folder, written
from geozones.sources.csv import (current_csv, infer_types, publish_csv, read_csv_headed, read_csv_text, read_csv_typed,
                                  typed)

CLEAN_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c == "row_seq" else T.DoubleType() if c in ("lat", "long") else T.StringType())
    for c in CLEAN_COLUMNS
])


def export_clean(spark: SparkSession, base_dir: str, root: str) -> str:
    """Publishes the clean table as a new CSV version under ``root``; returns its folder."""
    return publish_csv(spark, clean_table(spark, base_dir).select(*CLEAN_COLUMNS), root)


def export_clean_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exports the kept photos as headed CSV and returns the export read back as text."""
    root = job_folder(spark, "clean_csv")
    export_clean(spark, base_dir, root)
    return read_csv_text(spark, current_csv(spark, root), list(CLEAN_COLUMNS))


def csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exports the kept photos, then reads the export with the clean table's schema."""
    root = job_folder(spark, "clean_csv")
    export_clean(spark, base_dir, root)
    return read_csv_typed(spark, current_csv(spark, root), CLEAN_SCHEMA)


def infer_csv_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type of each column of the clean CSV export, found from its values; also stores the export as a typed table."""
    root = job_folder(spark, "clean_csv")
    export_clean(spark, base_dir, root)
    text = read_csv_headed(spark, current_csv(spark, root))
    types = written(infer_types(text), "csv-types")
    typed(text, {r["column_name"]: r["data_type"] for r in types.collect()}).write.parquet(f"{root}/typed")
    return types


# ---------------------------------------------------------------- result SQL (DuckDB dialect)

CSV_ROUND_TRIP_SQL = CLEAN_PHOTOS_SQL
