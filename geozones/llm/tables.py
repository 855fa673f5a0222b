"""Intermediate tables of the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.session import job_folder

# Up to so many ids are sent to every task.
BROADCAST_IDS = 1_000_000
# Rows that a task exchanges with Python at once; Spark's usual 10,000 take much memory with long texts.
ARROW_ROWS = 1_000
_ARROW_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The same rows, written as Parquet under the shared checkpoint folder and read back.

    This cuts lineage: a lost executor costs the running stage, not the stages before.
    """
    spark = df.sparkSession
    path = job_folder(spark, name) + "/table"
    usual = spark.conf.get(_ARROW_ROWS_KEY)
    spark.conf.set(_ARROW_ROWS_KEY, str(ARROW_ROWS))
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(_ARROW_ROWS_KEY, usual)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it: a place for values of an operator's own."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever characters their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def filtered(docs: DataFrame, keep) -> DataFrame:
    """``docs`` less the rows that ``keep``, from Arrow batches to smaller ones, leaves out; names may hold any character."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``docs`` less the ids in ``dropped``; texts only move if those ids are too many to send to every task."""
    dropped = written(dropped.select(id_col), "dropped-ids")
    side = F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped
    return docs.join(side, id_col, "left_anti").select(*columns_of(docs))
