"""Whole-table zone jobs against laws that any right result keeps."""

from pyspark.sql import functions as F

import pytest

from geozones.operators.kmeans import fit_kmeans
from geozones.plans.cleaning import run_cleaning_job
from geozones.session import job_folder
from geozones.sources.tables import photo_records


def test_a_fit_that_hits_its_limit_is_refused(spark):
    points = spark.range(500).select((F.rand(1) * 10).alias("lat"), (F.rand(2) * 10).alias("long")).persist()
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_kmeans(points, ["lat", "long"], 20, max_iter=1, max_polish=1)


def test_export_without_ids_is_cleaned_and_keeps_its_own_columns(spark, sf_small):
    raw = photo_records(spark, sf_small).drop("id").withColumns({"_category": F.lit("x"), "_c7": F.lit("blank")})
    paths = run_cleaning_job(spark, raw, job_folder(spark, "no-ids"))
    clean = spark.read.parquet(paths["clean"])
    assert "_category" in clean.columns and "_c7" not in clean.columns
    report = [r["value"] for r in spark.read.text(paths["report"]).collect()]
    assert report[0].startswith("Duplicates removed (full row): ")
    assert "_c7" in next(line for line in report if line.startswith("Columns removed"))
