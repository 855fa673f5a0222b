"""The audited cleaner: every raw line gets exactly one reason, the first rule it fails.

Rules, in order: ``duplicate`` (not the first line of its id), ``date_parse``
(a date cannot be built), ``taken_bounds`` and ``upload_bounds`` (date outside
``min_date``..``as_of``), ``chronology`` (uploaded on a day before it was
taken), ``outside_area`` (a coordinate is not a finite number or lies outside
the box). Survivors are ``kept``. Dedup comes first, so a bad first copy hides
later good ones, exactly as the first-copy rule demands.

The tagged table is the single source for the clean table, the quarantine and
all counts: one scan, one balanced shuffle for dedup, one projection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geozones.functions.dates import any_date_from_parts, date_from_parts, date_in_range
from geozones.functions.missing import null_tokens_all
from geozones.functions.numbers import any_decimal, below_infinity
from geozones.operators.dedup import FIRST_FLAG, first_of_equal_rows, flag_first_rows
from geozones.operators.schema import dropped_columns, require_columns, set_aside, trim_headers

# Removal reasons in rule order, then the survivors' label; step numbers count from 1.
REASONS = ("duplicate", "date_parse", "taken_bounds", "upload_bounds", "chronology", "outside_area", "kept")
REMOVAL_REASONS = REASONS[:-1]

# The city study box, inclusive, in degrees.
CITY_BOX = (45.719722, 45.796944, 4.793333, 4.895833)

# Columns of the clean table, in order.
CLEAN_COLUMNS = (
    "row_seq", "id", "owner", "title", "tags",
    "date_taken_year", "date_taken_month", "date_taken_day",
    "date_upload_year", "date_upload_month", "date_upload_day",
    "lat", "long",
)


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of one cleaning run. ``as_of`` stands for "now" and is fixed per run."""

    lat_min: float = CITY_BOX[0]
    lat_max: float = CITY_BOX[1]
    lon_min: float = CITY_BOX[2]
    lon_max: float = CITY_BOX[3]
    min_date: dt.date = dt.date(1900, 1, 1)
    as_of: dt.date = dt.date(2026, 1, 1)
    key: str | None = "id"
    order: str = "row_seq"

    def with_box(self, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> "CleaningRules":
        return replace(self, lat_min=lat_min, lat_max=lat_max, lon_min=lon_min, lon_max=lon_max)


def normalize(raw: DataFrame) -> DataFrame:
    """Trimmed headers and every missing-value token turned into null; all lines kept."""
    return null_tokens_all(trim_headers(raw))


def dates() -> dict[str, Column]:
    """``taken_date`` and ``upload_date``, built from the day-precision parts."""
    return {
        "taken_date": date_from_parts("date_taken_year", "date_taken_month", "date_taken_day"),
        "upload_date": date_from_parts("date_upload_year", "date_upload_month", "date_upload_day"),
    }


def with_dates(df: DataFrame) -> DataFrame:
    """Adds ``taken_date`` and ``upload_date``."""
    return df.withColumns(dates())


def _rule(c: Column) -> Column:
    """A rule result where null (an unknown comparison) counts as failing the check."""
    return F.coalesce(c, F.lit(False))


def date_reason(taken: Column, upload: Column, rules: CleaningRules) -> Column:
    """The first date rule a line breaks, or null when all pass."""
    lo, hi = F.lit(rules.min_date), F.lit(rules.as_of)
    return (
        F.when(taken.isNull() | upload.isNull(), F.lit("date_parse"))
        .when(~_rule(taken.between(lo, hi)), F.lit("taken_bounds"))
        .when(~_rule(upload.between(lo, hi)), F.lit("upload_bounds"))
        .when(~_rule(upload >= taken), F.lit("chronology"))
    )


def in_box(lat: Column, lon: Column, rules: CleaningRules) -> Column:
    """Both coordinates present and inside the inclusive box (a null bound matches nothing)."""
    return _rule(
        lat.between(F.lit(rules.lat_min), F.lit(rules.lat_max))
        & lon.between(F.lit(rules.lon_min), F.lit(rules.lon_max))
    )


def tag_lines(raw: DataFrame, rules: CleaningRules = CleaningRules(), duplicates: bool = True) -> DataFrame:
    """Every raw line with parsed dates and coordinates and its ``reason``; without ``duplicates``, these are left out unparsed.

    Output: the normalised raw columns (``lat``/``long`` still text), plus
    ``taken_date``, ``upload_date``, ``lat_value``, ``long_value`` and ``reason``.
    Fails before any job runs when a required column is missing.
    """
    df = normalize(raw)
    require_columns(df)
    if rules.key is not None and rules.key in df.columns:
        flagged = flag_first_rows(df, rules.key, rules.order)
        is_dup = ~F.col(FIRST_FLAG)
    else:
        data_cols = [c for c in df.columns if c not in (rules.order, "received_at")]
        firsts = first_of_equal_rows(df.select(rules.order, *data_cols), data_cols, rules.order)
        flagged = df.join(firsts.select(rules.order, F.lit(True).alias(FIRST_FLAG)).hint("merge"), rules.order, "left")
        is_dup = ~F.coalesce(F.col(FIRST_FLAG), F.lit(False))
    flagged = flagged if duplicates else flagged.where(~is_dup)
    return tag_rules(flagged, is_dup, rules).drop(FIRST_FLAG)


def tag_rules(flagged: DataFrame, is_dup: Column, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Adds parsed dates and coordinates and ``reason`` to normalised lines whose
    duplicate flag ``is_dup`` was decided by the caller.

    The parsed values come from a generator of one row a line, which Spark runs
    once. As plain columns, they would be parsed again wherever a rule names
    them, since a filter on ``reason`` is moved below the columns it is made of.
    Ranges are checked behind the generator, as each check names its value again.
    """
    parsed = {
        "taken_date": any_date_from_parts("date_taken_year", "date_taken_month", "date_taken_day"),
        "upload_date": any_date_from_parts("date_upload_year", "date_upload_month", "date_upload_day"),
        "lat_value": any_decimal("lat"), "long_value": any_decimal("long"),
    }
    flagged = flagged.select("*", F.stack(F.lit(1), *parsed.values()).alias(*parsed)).withColumns({
        **{c: date_in_range(F.col(c)) for c in ("taken_date", "upload_date")},
        **{c: below_infinity(F.col(c)) for c in ("lat_value", "long_value")}})
    reason = (
        F.when(is_dup, F.lit("duplicate"))
        .otherwise(F.coalesce(
            date_reason(F.col("taken_date"), F.col("upload_date"), rules),
            F.when(~in_box(F.col("lat_value"), F.col("long_value"), rules), F.lit("outside_area")),
            F.lit("kept"),
        ))
    )
    return flagged.withColumn("reason", reason)


def kept_rows(tagged: DataFrame) -> DataFrame:
    """The clean table from a tagged frame: kept lines, numeric coordinates, time parts dropped."""
    left_out = {"taken_date", "upload_date", "lat_value", "long_value", "reason", "lat", "long", "received_at",
                *dropped_columns(tagged.columns)}
    cols = [c for c in tagged.columns if c not in left_out]
    kept = tagged.where(F.col("reason") == "kept")
    return kept.select(*cols, F.col("lat_value").alias("lat"), F.col("long_value").alias("long"))


def clean_frame(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The clean table in the standard column order; columns that the cleaner doesn't know follow unchanged."""
    raw, own_names = set_aside(trim_headers(raw), rules.order)
    return clean_frame_from_tagged(tag_lines(raw, rules, duplicates=False)).withColumnsRenamed(own_names)


def clean_frame_from_tagged(tagged: DataFrame) -> DataFrame:
    """The clean table in the standard column order, from a tagged frame."""
    kept = kept_rows(tagged)
    ordered = [c for c in CLEAN_COLUMNS if c in kept.columns]
    extra = [c for c in kept.columns if c not in CLEAN_COLUMNS]
    return kept.select(*ordered, *extra)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """The quarantine: every removed line's number, ``id`` if the export has one, and ``reason``."""
    return tagged.where(F.col("reason") != "kept").select(
        *[c for c in ("row_seq", "record_no", "id", "reason") if c in tagged.columns])


def reason_table(spark: SparkSession) -> DataFrame:
    """The seven reasons with their step numbers 1 to 7."""
    schema = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("reason", T.StringType())])
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(REASONS)], schema)


def reason_counts(tagged: DataFrame) -> DataFrame:
    """Lines per reason, all seven reasons present (zeros included), ordered by step."""
    spark = tagged.sparkSession
    counts = tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        F.broadcast(reason_table(spark))
        .join(counts, "reason", "left")
        .select("step", "reason", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
        .orderBy("step")
    )


def summary(tagged: DataFrame) -> DataFrame:
    """One row: initial, final and removed line counts and the share removed (half-even, 2 places)."""
    agg = tagged.agg(
        F.count(F.lit(1)).alias("initial_rows"),
        F.count_if(F.col("reason") == "kept").alias("final_rows"),
    )
    return agg.select(
        F.col("initial_rows").cast("long"),
        F.col("final_rows").cast("long"),
        (F.col("initial_rows") - F.col("final_rows")).cast("long").alias("removed_rows"),
        F.bround(F.try_divide(100.0 * (F.col("initial_rows") - F.col("final_rows")),
                              F.col("initial_rows").cast("double")), 2).alias("pct_removed"),
    )
