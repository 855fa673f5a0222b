"""Cleaning jobs over a folder of tables: the cleaner, its audit and its report.

Every job takes ``(spark, base_dir)`` and returns a DataFrame; the ones that
must leave tables behind write them under a fresh folder of the session's
shared checkpoint root.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geozones.functions.dates import date_from_parts, month_start
from geozones.functions.missing import null_tokens_all
from geozones.functions.numbers import parse_decimal
from geozones.operators import cleaning as C
from geozones.operators.dedup import first_of_equal_rows, first_rows
from geozones.operators.schema import DROPPED_TIME_COLUMNS, dropped_columns, presence_frame, require_columns, set_aside
from geozones.session import job_folder
from geozones.sources.csv import read_csv_records, write_csv
from geozones.sources.files import write_text_file
from geozones.sources.tables import photo_records

RULES = C.CleaningRules()

RAW_COLUMNS = (
    "row_seq", "id", "owner", "lat", "long", "title", "tags",
    "date_taken_year", "date_taken_month", "date_taken_day", "date_taken_hour", "date_taken_minute",
    "date_upload_year", "date_upload_month", "date_upload_day", "date_upload_hour", "date_upload_minute",
    "received_at",
)


def tagged_lines(spark: SparkSession, base_dir: str, rules: C.CleaningRules = RULES, duplicates: bool = True) -> DataFrame:
    """Every raw line of the export with its cleaning reason; ``duplicates`` may be left out."""
    return C.tag_lines(photo_records(spark, base_dir), rules, duplicates)


def clean_table(spark: SparkSession, base_dir: str, rules: C.CleaningRules = RULES) -> DataFrame:
    """The clean photo table (kept lines), computed lazily from the raw export."""
    return C.clean_frame(photo_records(spark, base_dir), rules)


# ---------------------------------------------------------------- the cleaning job


def run_cleaning_job(spark: SparkSession, raw: DataFrame, out_dir: str,
                     rules: C.CleaningRules = RULES) -> dict[str, str]:
    """Cleans ``raw`` and writes, under ``out_dir``: ``tagged`` (every line with its
    reason, partitioned by reason), ``clean`` (kept lines, replacing any earlier
    table), ``quarantine`` (removed lines with reason) and ``report`` (the text
    report). The tagged table is written once; the other outputs are cheap
    partition-pruned reads of it. Columns that the cleaner doesn't know pass
    through to ``clean``, whatever their names.
    """
    raw, own_names = set_aside(C.trim_headers(raw), rules.order)
    require_columns(raw)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("tagged", "clean", "quarantine", "report")}
    tagged = C.tag_lines(raw, rules)
    tagged.write.mode("overwrite").partitionBy("reason").parquet(paths["tagged"])
    stored = spark.read.parquet(paths["tagged"])
    C.clean_frame_from_tagged(stored).withColumnsRenamed(own_names).write.mode("overwrite").parquet(paths["clean"])
    C.rejected_rows(stored).write.mode("overwrite").parquet(paths["quarantine"])
    write_text_file(report_lines(stored, raw.columns), paths["report"])
    return paths


def clean_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole cleaner: dedup by id, date rules, city box; returns the written clean table."""
    paths = run_cleaning_job(spark, photo_records(spark, base_dir), job_folder(spark, "clean_photos"))
    return spark.read.parquet(paths["clean"]).select(*C.CLEAN_COLUMNS)


def clean_csv_export(spark: SparkSession, path: str, out_dir: str, rules: C.CleaningRules = RULES) -> dict[str, str]:
    """Cleans a raw export as it is delivered: a headed CSV file, or a folder of such files in the order of their names.

    Writes the tables of ``run_cleaning_job`` and ``csv``, the kept records as
    headed CSV. Records are known by ``record_no``, their place in the export
    from 1. Fails naming the missing columns, sorted, if any are required.
    """
    records = read_csv_records(spark, path)
    paths = run_cleaning_job(spark, records, out_dir, replace(rules, order="record_no"))
    paths["csv"] = f"{out_dir.rstrip('/')}/csv"
    write_csv(spark.read.parquet(paths["clean"]).orderBy("record_no"), paths["csv"])
    return paths


def rejection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines removed by each rule (first failing rule), plus the kept count, all seven reasons."""
    return C.reason_counts(tagged_lines(spark, base_dir))


def cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, kept and removed, and the share removed."""
    return C.summary(tagged_lines(spark, base_dir))


def report_lines(tagged: DataFrame, raw_columns: list[str]) -> DataFrame:
    """The cleaning report as ``(line_no, line)`` rows in the fixed wording and order.

    The seven counts and the summary are one small aggregate; the text is built
    from them as column expressions.
    """
    spark = tagged.sparkSession
    counts = tagged.groupBy().agg(*[
        F.count_if(F.col("reason") == r).alias(r) for r in C.REASONS
    ], F.count(F.lit(1)).alias("initial"))
    names = [c.strip() for c in raw_columns]
    removed = dropped_columns(names)
    compared = "id" if "id" in names else "full row"
    removed_text = ", ".join(removed) if removed else "None (columns not found)"
    pct = F.bround(F.try_divide(100.0 * (F.col("initial") - F.col("kept")), F.col("initial").cast("double")), 2)
    pct_text = F.coalesce(F.format_string("%.2f", pct), F.lit("n/a"))
    texts = [
        F.concat(F.lit(f"Duplicates removed ({compared}): "), F.col("duplicate").cast("string")),
        F.concat(F.lit("Rows removed (date parsing error): "), F.col("date_parse").cast("string")),
        F.concat(F.lit("Rows removed (taken date out of bounds [1900-now]): "), F.col("taken_bounds").cast("string")),
        F.concat(F.lit("Rows removed (upload date out of bounds [1900-now]): "), F.col("upload_bounds").cast("string")),
        F.concat(F.lit("Rows removed (upload before taken): "), F.col("chronology").cast("string")),
        F.concat(F.lit("Rows removed (outside Lyon geographic area): "), F.col("outside_area").cast("string")),
        F.lit(f"Columns removed: {removed_text}"),
        F.lit(""),
        F.lit("Summary:"),
        F.concat(F.lit("  Initial rows: "), F.col("initial").cast("string")),
        F.concat(F.lit("  Final rows: "), F.col("kept").cast("string")),
        F.concat(F.lit("  Total removed: "), (F.col("initial") - F.col("kept")).cast("string"),
                 F.lit(" ("), pct_text, F.lit("%)")),
    ]
    lines = F.array(*[F.struct(F.lit(i + 1).alias("line_no"), t.alias("line")) for i, t in enumerate(texts)])
    del spark
    return counts.select(F.inline(lines)).select(F.col("line_no").cast("int"), F.col("line").cast("string"))


def cleaning_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report lines; also written as one UTF-8 text file under a job folder."""
    raw = photo_records(spark, base_dir)
    tagged = C.tag_lines(raw, RULES).persist()
    lines = report_lines(tagged, raw.columns).orderBy("line_no").persist()
    write_text_file(lines, f"{job_folder(spark, 'cleaning_report')}/report")
    tagged.unpersist()
    return lines


def rejected_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table: each removed line's row_seq, id and first failing rule."""
    raw = photo_records(spark, base_dir)
    out = f"{job_folder(spark, 'quarantine')}/quarantine"
    C.rejected_rows(C.tag_lines(raw, RULES)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("row_seq", "id", "reason")


# ---------------------------------------------------------------- single steps


def normalize_raw_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line with missing-value tokens turned into nulls, nothing else changed."""
    return null_tokens_all(photo_records(spark, base_dir)).select(*RAW_COLUMNS)


def parse_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric lat and long of every raw line; non-numbers and non-finite values are null."""
    df = null_tokens_all(photo_records(spark, base_dir).select("row_seq", "lat", "long"))
    return df.select("row_seq", parse_decimal("lat").alias("lat"), parse_decimal("long").alias("long"))


def photo_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture and upload dates of every raw line, from the year, month and day parts."""
    df = C.with_dates(null_tokens_all(photo_records(spark, base_dir)))
    return df.select("row_seq", "taken_date", "upload_date")


def dedup_first_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first exported line of each photo id (exact text, nulls together)."""
    df = null_tokens_all(photo_records(spark, base_dir))
    cols = [c for c in RAW_COLUMNS if c not in DROPPED_TIME_COLUMNS]
    return first_rows(df, "id", "row_seq").select(*cols)


def dedup_full_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First line of each set of lines equal in every data column, with the set's size."""
    df = null_tokens_all(photo_records(spark, base_dir))
    data_cols = [c for c in RAW_COLUMNS if c not in ("row_seq", "received_at")]
    firsts = first_of_equal_rows(df, data_cols, "row_seq", carry=["received_at"])
    return firsts.select(*RAW_COLUMNS, F.col("n_copies").cast("long"))


def date_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw line (no dedup), the first date rule it breaks, or ok."""
    df = C.with_dates(null_tokens_all(photo_records(spark, base_dir)))
    reason = F.coalesce(C.date_reason(F.col("taken_date"), F.col("upload_date"), RULES), F.lit("ok"))
    return df.select("row_seq", "taken_date", "upload_date", reason.alias("date_reason"))


def validate_photo_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each column the cleaner requires, and whether the export has it."""
    return presence_frame(spark, photo_records(spark, base_dir))


def duplicate_copy_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of ids by number of exported lines per id (null ids left out)."""
    df = null_tokens_all(photo_records(spark, base_dir).select("id")).where(F.col("id").isNotNull())
    per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    return per_id.groupBy("copies").agg(F.count(F.lit(1)).alias("n_ids")).select(
        F.col("copies").cast("long"), F.col("n_ids").cast("long"))


def late_arrival_counts(spark: SparkSession, base_dir: str, late_days: int = 30) -> DataFrame:
    """Per month of arrival: all lines, lines received more than ``late_days`` after
    their upload day, and lines whose upload date is unknown."""
    df = null_tokens_all(photo_records(spark, base_dir).select(
        "received_at", "date_upload_year", "date_upload_month", "date_upload_day"))
    upload = date_from_parts("date_upload_year", "date_upload_month", "date_upload_day")
    lag = F.datediff(F.to_date("received_at"), upload)
    return df.groupBy(month_start("received_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(lag > late_days).alias("n_late"),
        F.count_if(upload.isNull()).alias("n_unknown"),
    ).select("month", *[F.col(c).cast("long") for c in ("n_lines", "n_late", "n_unknown")])


def rejections_per_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removed lines per owner and reason (null owners one group)."""
    tagged = tagged_lines(spark, base_dir)
    return (tagged.where(F.col("reason") != "kept").groupBy("owner", "reason")
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))


def area_clean_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaner rerun with each study area's box in place of the city box:
    kept and outside_area counts per area. Dedup and date rules do not depend on
    the box, so lines are tagged once and only the box test is repeated, as one
    conditional count per area in a single pass."""
    from geozones.operators.areas import bounded_areas, box_condition

    tagged = tagged_lines(spark, base_dir)
    areas = bounded_areas(spark, base_dir)
    candidates = tagged.where(F.col("reason").isin("kept", "outside_area"))
    lat, lon = F.col("lat_value"), F.col("long_value")
    aggs = [F.count(F.lit(1)).alias("n_candidates")]
    aggs += [F.count_if(box_condition(a, lat, lon)).alias(f"k{i}") for i, a in enumerate(areas)]
    row = candidates.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a["area_id"]).cast("int").alias("area_id"), F.col(f"k{i}").alias("n_kept"))
        for i, a in enumerate(areas)
    ]) if areas else F.array().cast("array<struct<area_id:int,n_kept:bigint>>")
    return row.select(F.col("n_candidates"), F.inline(rows)).select(
        "area_id", F.col("n_kept").cast("long"), (F.col("n_candidates") - F.col("n_kept")).cast("long").alias("n_outside"))


# ---------------------------------------------------------------- result SQL
#
# The same rules stated as plain SQL over the ``photo_records`` table (DuckDB
# dialect); the tests compare each job with its statement.


def _na_sql(col: str) -> str:
    from geozones.functions.missing import NA_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def _date_sql(y: str, m: str, d: str) -> str:
    def num(c: str) -> str:
        return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
    yi, mi, di = num(y), num(m), num(d)
    return (
        f"CASE WHEN ({yi}) BETWEEN 1677 AND 2262 AND ({mi}) BETWEEN 1 AND 12 THEN "
        f"CASE WHEN ({di}) BETWEEN 1 AND day(last_day(make_date(({yi}), ({mi}), 1))) THEN "
        f"CASE WHEN make_date(({yi}), ({mi}), ({di})) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' "
        f"THEN make_date(({yi}), ({mi}), ({di})) END END END"
    )


def _decimal_sql(c: str) -> str:
    pat = r"\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*"
    v = f"TRY_CAST(regexp_extract({c}, '{pat}', 1) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({c}, '{pat}') AND isfinite({v}) THEN {v} END"


_TEXT_COLS = [c for c in RAW_COLUMNS if c not in ("row_seq", "received_at")]

NORMALIZED_LINES_SQL = (
    "SELECT row_seq, "
    + ", ".join(f"{_na_sql(c)} AS {c}" for c in _TEXT_COLS)
    + ", received_at FROM photo_records"
)

TAGGED_LINES_CTE = f"""
n AS ({NORMALIZED_LINES_SQL}),
f AS (SELECT min(row_seq) AS row_seq, TRUE AS is_first FROM n GROUP BY id),
d AS (
  SELECT n.*, coalesce(f.is_first, FALSE) AS is_first,
    {_date_sql('n.date_taken_year', 'n.date_taken_month', 'n.date_taken_day')} AS taken_date,
    {_date_sql('n.date_upload_year', 'n.date_upload_month', 'n.date_upload_day')} AS upload_date,
    {_decimal_sql('n.lat')} AS lat_value,
    {_decimal_sql('n.long')} AS long_value
  FROM n LEFT JOIN f ON n.row_seq = f.row_seq
),
t AS (
  SELECT d.*, CASE
    WHEN NOT is_first THEN 'duplicate'
    WHEN taken_date IS NULL OR upload_date IS NULL THEN 'date_parse'
    WHEN NOT coalesce(taken_date BETWEEN DATE '1900-01-01' AND DATE '2026-01-01', FALSE) THEN 'taken_bounds'
    WHEN NOT coalesce(upload_date BETWEEN DATE '1900-01-01' AND DATE '2026-01-01', FALSE) THEN 'upload_bounds'
    WHEN NOT coalesce(upload_date >= taken_date, FALSE) THEN 'chronology'
    WHEN NOT coalesce(lat_value BETWEEN 45.719722 AND 45.796944
                      AND long_value BETWEEN 4.793333 AND 4.895833, FALSE) THEN 'outside_area'
    ELSE 'kept' END AS reason
  FROM d
)"""

CLEAN_PHOTOS_SQL = f"""WITH {TAGGED_LINES_CTE}
SELECT row_seq, id, owner, title, tags, date_taken_year, date_taken_month, date_taken_day,
       date_upload_year, date_upload_month, date_upload_day, lat_value AS lat, long_value AS long
FROM t WHERE reason = 'kept'"""

REJECTION_COUNTS_SQL = f"""WITH {TAGGED_LINES_CTE},
r(step, reason) AS (VALUES (1, 'duplicate'), (2, 'date_parse'), (3, 'taken_bounds'), (4, 'upload_bounds'),
                           (5, 'chronology'), (6, 'outside_area'), (7, 'kept'))
SELECT CAST(r.step AS INTEGER) AS step, r.reason,
       CAST(coalesce((SELECT count(*) FROM t WHERE t.reason = r.reason), 0) AS BIGINT) AS n_rows
FROM r ORDER BY step"""

CLEANING_SUMMARY_SQL = f"""WITH {TAGGED_LINES_CTE}
SELECT CAST(count(*) AS BIGINT) AS initial_rows,
       CAST(count(*) FILTER (WHERE reason = 'kept') AS BIGINT) AS final_rows,
       CAST(count(*) - count(*) FILTER (WHERE reason = 'kept') AS BIGINT) AS removed_rows,
       round_even(100.0 * (count(*) - count(*) FILTER (WHERE reason = 'kept')) / nullif(count(*), 0), 2)
         AS pct_removed
FROM t"""

REJECTED_PHOTOS_SQL = f"""WITH {TAGGED_LINES_CTE}
SELECT row_seq, id, reason FROM t WHERE reason <> 'kept'"""

NORMALIZE_RAW_PHOTOS_SQL = NORMALIZED_LINES_SQL

PARSE_COORDINATES_SQL = f"""WITH n AS ({NORMALIZED_LINES_SQL})
SELECT row_seq, {_decimal_sql('lat')} AS lat, {_decimal_sql('long')} AS long FROM n"""

PHOTO_DATES_SQL = f"""WITH n AS ({NORMALIZED_LINES_SQL})
SELECT row_seq,
  {_date_sql('date_taken_year', 'date_taken_month', 'date_taken_day')} AS taken_date,
  {_date_sql('date_upload_year', 'date_upload_month', 'date_upload_day')} AS upload_date
FROM n"""

DEDUP_FIRST_BY_ID_SQL = f"""WITH n AS ({NORMALIZED_LINES_SQL}),
f AS (SELECT min(row_seq) AS row_seq FROM n GROUP BY id)
SELECT row_seq, id, owner, lat, long, title, tags, date_taken_year, date_taken_month, date_taken_day,
       date_upload_year, date_upload_month, date_upload_day, received_at
FROM n WHERE row_seq IN (SELECT row_seq FROM f)"""

_DATA_COLS = ", ".join(_TEXT_COLS)

DEDUP_FULL_ROWS_SQL = f"""WITH n AS ({NORMALIZED_LINES_SQL})
SELECT min(row_seq) AS row_seq, {_DATA_COLS}, arg_min(received_at, row_seq) AS received_at,
       CAST(count(*) AS BIGINT) AS n_copies
FROM n GROUP BY ALL"""

DATE_CHECKS_SQL = f"""WITH {TAGGED_LINES_CTE}
SELECT row_seq, taken_date, upload_date, CASE
    WHEN taken_date IS NULL OR upload_date IS NULL THEN 'date_parse'
    WHEN NOT (taken_date BETWEEN DATE '1900-01-01' AND DATE '2026-01-01') THEN 'taken_bounds'
    WHEN NOT (upload_date BETWEEN DATE '1900-01-01' AND DATE '2026-01-01') THEN 'upload_bounds'
    WHEN upload_date < taken_date THEN 'chronology'
    ELSE 'ok' END AS date_reason
FROM d"""

DUPLICATE_COPY_HISTOGRAM_SQL = f"""WITH n AS ({NORMALIZED_LINES_SQL}),
c AS (SELECT id, count(*) AS copies FROM n WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(copies AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS n_ids FROM c GROUP BY copies"""

LATE_ARRIVAL_COUNTS_SQL = f"""WITH {TAGGED_LINES_CTE}
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE date_diff('day', upload_date, CAST(received_at AS DATE)) > 30) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE upload_date IS NULL) AS BIGINT) AS n_unknown
FROM d GROUP BY 1"""

REJECTIONS_PER_OWNER_SQL = f"""WITH {TAGGED_LINES_CTE}
SELECT owner, reason, CAST(count(*) AS BIGINT) AS n_rows FROM t WHERE reason <> 'kept' GROUP BY owner, reason"""

AREA_CLEAN_COUNTS_SQL = f"""WITH {TAGGED_LINES_CTE},
c AS (SELECT lat_value, long_value FROM t WHERE reason IN ('kept', 'outside_area'))
SELECT a.area_id,
  CAST((SELECT count(*) FROM c WHERE c.lat_value BETWEEN a.lat_min AND a.lat_max
        AND c.long_value BETWEEN a.lon_min AND a.lon_max) AS BIGINT) AS n_kept,
  CAST((SELECT count(*) FROM c) - (SELECT count(*) FROM c WHERE c.lat_value BETWEEN a.lat_min AND a.lat_max
        AND c.long_value BETWEEN a.lon_min AND a.lon_max) AS BIGINT) AS n_outside
FROM study_areas a
WHERE a.lat_min IS NOT NULL AND a.lat_max IS NOT NULL AND a.lon_min IS NOT NULL AND a.lon_max IS NOT NULL"""

CLEANING_REPORT_LINES_SQL = f"""WITH {TAGGED_LINES_CTE},
c AS (SELECT
  count(*) FILTER (WHERE reason = 'duplicate') AS dup, count(*) FILTER (WHERE reason = 'date_parse') AS dp,
  count(*) FILTER (WHERE reason = 'taken_bounds') AS tb, count(*) FILTER (WHERE reason = 'upload_bounds') AS ub,
  count(*) FILTER (WHERE reason = 'chronology') AS ch, count(*) FILTER (WHERE reason = 'outside_area') AS oa,
  count(*) FILTER (WHERE reason = 'kept') AS kept, count(*) AS initial FROM t)
SELECT CAST(line_no AS INTEGER) AS line_no, line FROM (
  SELECT 1 AS line_no, 'Duplicates removed (id): ' || dup AS line FROM c
  UNION ALL SELECT 2, 'Rows removed (date parsing error): ' || dp FROM c
  UNION ALL SELECT 3, 'Rows removed (taken date out of bounds [1900-now]): ' || tb FROM c
  UNION ALL SELECT 4, 'Rows removed (upload date out of bounds [1900-now]): ' || ub FROM c
  UNION ALL SELECT 5, 'Rows removed (upload before taken): ' || ch FROM c
  UNION ALL SELECT 6, 'Rows removed (outside Lyon geographic area): ' || oa FROM c
  UNION ALL SELECT 7, 'Columns removed: date_taken_minute, date_taken_hour, date_upload_minute, date_upload_hour'
  UNION ALL SELECT 8, ''
  UNION ALL SELECT 9, 'Summary:'
  UNION ALL SELECT 10, '  Initial rows: ' || initial FROM c
  UNION ALL SELECT 11, '  Final rows: ' || kept FROM c
  UNION ALL SELECT 12, '  Total removed: ' || (initial - kept) || ' ('
    || printf('%.2f', round_even(100.0 * (initial - kept) / initial, 2)) || '%)' FROM c
) ORDER BY line_no"""

VALIDATE_PHOTO_SCHEMA_SQL = """SELECT column_name, present FROM (VALUES
  ('date_taken_year', TRUE), ('date_taken_month', TRUE), ('date_taken_day', TRUE), ('date_taken_hour', TRUE),
  ('date_taken_minute', TRUE), ('date_upload_year', TRUE), ('date_upload_month', TRUE), ('date_upload_day', TRUE),
  ('date_upload_hour', TRUE), ('date_upload_minute', TRUE), ('lat', TRUE), ('long', TRUE)) v(column_name, present)
WHERE (SELECT count(*) FROM photo_records) >= 0"""
