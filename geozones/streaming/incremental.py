"""The cleaner as a scheduled incremental job over newly received lines.

Each run takes the lines whose ``received_at`` falls on the days after the
last finished day, up to and including ``through_day`` (one day for a daily
run, many for a catch-up), and merges them into the current state:

* ``decisions``: one row per id (all missing ids share one key), the line
  with the lowest ``row_seq`` seen so far, so a later-received line with a
  lower ``row_seq`` replaces the earlier decision (an upsert by id);
* ``lines``: ``row_seq`` and id key of every line seen, by batch;
* ``clean``, ``quarantine`` and ``counts``: rebuilt from the two above.

Every table of a run is written to a folder named by its ``through_day``;
the run then records that day in ``progress``. A stop before that record
leaves the previous state current, and the rerun rewrites the same folders;
a run for a day already finished does nothing. Since the lowest ``row_seq``
per id does not depend on how lines are batched, the final clean table equals
the one-pass cleaner's whatever the batch boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.operators.cleaning import CleaningRules, clean_frame_from_tagged, normalize, reason_table, tag_rules
from geozones.operators.schema import require_columns
from geozones.sources.files import path_exists
from geozones.streaming.cleaner import id_key


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def last_finished_day(spark: SparkSession, root: str) -> dt.date | None:
    """The last day recorded as finished, or None before the first run."""
    path = _path(root, "progress")
    if not path_exists(spark, path):
        return None
    return spark.read.schema("day date").parquet(path).agg(F.max("day")).first()[0]


def _version(day: dt.date) -> str:
    return f"through={day.isoformat()}"


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The named table as of the last finished run."""
    day = last_finished_day(spark, root)
    return None if day is None else spark.read.parquet(_path(root, name, _version(day)))


def _day_start(day: dt.date):
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def received_between(after_day: dt.date | None, through_day: dt.date):
    """Lines received after ``after_day`` through ``through_day`` (whole calendar days),
    as plain range predicates on ``received_at`` so they reach the Parquet scan."""
    cond = F.col("received_at") < _day_start(through_day + dt.timedelta(days=1))
    if after_day is not None:
        cond = cond & (F.col("received_at") >= _day_start(after_day + dt.timedelta(days=1)))
    return cond


def run_incremental(spark: SparkSession, raw: DataFrame, root: str, through_day: dt.date,
                    rules: CleaningRules = CleaningRules()) -> bool:
    """Merges the lines received after the last finished day through ``through_day``.

    Returns False (and changes nothing) when ``through_day`` is already finished.
    """
    last = last_finished_day(spark, root)
    if last is not None and through_day <= last:
        return False
    norm = normalize(raw)
    require_columns(norm)
    batch = norm.where(received_between(last, through_day)).withColumn("_k", id_key(F.col("id")))
    data_cols = [c for c in batch.columns if c != "_k"]
    candidates = batch.groupBy("_k").agg(F.min_by(F.struct(*data_cols), "row_seq").alias("_row"))
    previous = current_table(spark, root, "decisions")
    if previous is not None:
        candidates = candidates.unionByName(previous.select("_k", F.struct(*data_cols).alias("_row")))
    decisions = candidates.groupBy("_k").agg(F.min_by("_row", "_row.row_seq").alias("_row")).select("_k", "_row.*")
    version = _version(through_day)
    decisions.write.mode("overwrite").parquet(_path(root, "decisions", version))
    decisions = spark.read.parquet(_path(root, "decisions", version))
    batch.select("row_seq", "id", "_k").write.mode("overwrite").parquet(_path(root, "lines", version))
    # Lines of finished runs plus this one; a folder left by an unfinished run
    # for another day is ignored.
    lines = spark.read.parquet(_path(root, "lines"))
    this_run = F.col("through").cast("date") == F.lit(through_day)
    lines = lines.where(this_run if last is None else this_run | (F.col("through").cast("date") <= F.lit(last)))

    tagged = tag_rules(decisions, F.lit(False), rules).persist(StorageLevel.MEMORY_AND_DISK)
    clean_frame_from_tagged(tagged.drop("_k")).write.mode("overwrite").parquet(_path(root, "clean", version))
    duplicates = lines.join(decisions.select("row_seq").hint("merge"), "row_seq", "left_anti").select(
        "row_seq", "id", F.lit("duplicate").alias("reason"))
    rejected = tagged.where(F.col("reason") != "kept").select("row_seq", "id", "reason")
    quarantine = duplicates.unionByName(rejected)
    quarantine.write.mode("overwrite").parquet(_path(root, "quarantine", version))
    counts = spark.read.parquet(_path(root, "quarantine", version)).groupBy("reason").count().unionByName(
        tagged.where(F.col("reason") == "kept").groupBy("reason").count())
    (reason_table(spark).join(counts, "reason", "left")
     .select("step", "reason", F.coalesce("count", F.lit(0)).cast("long").alias("n_rows"))
     .write.mode("overwrite").parquet(_path(root, "counts", version)))
    tagged.unpersist()
    spark.createDataFrame([(through_day,)], "day date").write.mode("append").parquet(_path(root, "progress"))
    return True


def final_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean table as of the last finished run."""
    table = current_table(spark, root, "clean")
    if table is None:
        raise RuntimeError("no finished incremental run")
    return table
