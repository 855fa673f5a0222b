"""Cleaning rules on small built exports, including odd rows."""

import datetime as dt

import pytest

from geozones.operators.cleaning import CleaningRules, clean_frame, reason_counts, summary, tag_lines
from geozones.operators.schema import require_columns

COLS = ["row_seq", "id", "owner", "lat", "long", "title", "tags",
        "date_taken_year", "date_taken_month", "date_taken_day", "date_taken_hour", "date_taken_minute",
        "date_upload_year", "date_upload_month", "date_upload_day", "date_upload_hour", "date_upload_minute",
        "received_at"]
SCHEMA = ", ".join(f"{c} {'long' if c == 'row_seq' else 'timestamp' if c == 'received_at' else 'string'}"
                   for c in COLS)
T0 = dt.datetime(2020, 1, 1)


def line(seq, id_, lat="45.75", lon="4.85", taken=("2015", "6", "1"), upload=("2015", "6", "2"), owner="o1"):
    # Made-up export lines for the test.
    return (seq, id_, owner, lat, lon, "t", "a,b", *taken, "10", "5", *upload, "11", "7", T0)


def reasons(spark, rows, rules=CleaningRules()):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["row_seq"]: r["reason"] for r in tag_lines(df, rules).collect()}


def test_first_copy_wins_and_ids_are_text(spark):
    rows = [line(1, "7"), line(2, "7"), line(3, "007"), line(4, None), line(5, "NA"), line(6, "")]
    got = reasons(spark, rows)
    assert got[1] == "kept" and got[2] == "duplicate" and got[3] == "kept"
    # A missing id and the missing-value tokens are one key: only the first survives.
    assert got[4] == "kept" and got[5] == "duplicate" and got[6] == "duplicate"


def test_bad_first_copy_hides_a_good_later_one(spark):
    got = reasons(spark, [line(1, "9", lat="abc"), line(2, "9")])
    assert got == {1: "outside_area", 2: "duplicate"}


@pytest.mark.parametrize("taken,upload,want", [
    (("2015", "2", "30"), ("2015", "3", "1"), "date_parse"),
    (("9999", "1", "1"), ("2015", "3", "1"), "date_parse"),
    (("1850", "1", "1"), ("2015", "3", "1"), "taken_bounds"),
    (("2015", "1", "1"), ("2100", "1", "1"), "upload_bounds"),
    (("2015", "3", "2"), ("2015", "3", "1"), "chronology"),
    (("2015", "3", "1"), ("2015", "3", "1"), "kept"),
    (("2015", "13", "1"), ("2015", "3", "1"), "date_parse"),
    ((None, "1", "1"), ("2015", "3", "1"), "date_parse"),
])
def test_date_rules(spark, taken, upload, want):
    assert reasons(spark, [line(1, "a", taken=taken, upload=upload)])[1] == want


@pytest.mark.parametrize("lat,lon,want", [
    ("45.719722", "4.793333", "kept"), ("45.796944", "4.895833", "kept"), (" 45.75 ", "4.85", "kept"),
    ("45,75", "4.85", "outside_area"), ("inf", "4.85", "outside_area"), ("1e400", "4.85", "outside_area"),
    ("NaN", "4.85", "outside_area"), (None, "4.85", "outside_area"), ("4.85", "45.75", "outside_area"),
    ("0", "0", "outside_area"), ("45.8", "4.85", "outside_area"),
])
def test_box_rule(spark, lat, lon, want):
    assert reasons(spark, [line(1, "a", lat=lat, lon=lon)])[1] == want


def test_counts_add_up_and_zero_reasons_appear(spark):
    rows = [line(1, "a"), line(2, "a"), line(3, "b", lat="x"), line(4, "c")]
    df = spark.createDataFrame(rows, SCHEMA)
    tagged = tag_lines(df)
    counts = {r["reason"]: r["n_rows"] for r in reason_counts(tagged).collect()}
    assert len(counts) == 7 and sum(counts.values()) == 4
    assert counts["upload_bounds"] == 0
    s = summary(tagged).collect()[0]
    assert (s["initial_rows"], s["final_rows"], s["removed_rows"], s["pct_removed"]) == (4, 2, 2, 50.0)
    assert clean_frame(df).count() == 2


def test_empty_export_has_null_share(spark):
    s = summary(tag_lines(spark.createDataFrame([], SCHEMA))).collect()[0]
    assert s["initial_rows"] == 0 and s["pct_removed"] is None


def test_missing_columns_are_reported_sorted(spark):
    df = spark.createDataFrame([(1, "a")], "row_seq long, id string")
    with pytest.raises(ValueError) as err:
        require_columns(df)
    assert "date_taken_day" in str(err.value)


def test_results_survive_repartitioning(spark):
    rows = [line(i, str(i % 7), lat=f"45.7{i % 10}") for i in range(1, 200)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(r["row_seq"] for r in clean_frame(df).collect())
    b = sorted(r["row_seq"] for r in clean_frame(df.repartition(13)).collect())
    assert a == b


def test_no_python_udf_in_cleaning(spark):
    df = spark.createDataFrame([line(1, "a")], SCHEMA)
    plan = clean_frame(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_exports_without_ids_keep_the_first_of_equal_lines(spark):
    rows = [line(5, "a"), line(2, "a"), line(7, "b"), line(9, "a", lat="45.76")]
    df = spark.createDataFrame(rows, SCHEMA).drop("id")
    got = {r["row_seq"]: r["reason"] for r in tag_lines(df, CleaningRules(key=None)).collect()}
    # Lines 5 and 2 are equal in every data column; 7 equals them too once the id is gone.
    assert got == {2: "kept", 5: "duplicate", 7: "duplicate", 9: "kept"}


def test_kept_lines_parse_each_date_part_once(spark):
    kept = clean_frame(spark.createDataFrame([line(1, "7"), line(2, "8")], SCHEMA)).select("row_seq", "lat")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(date_taken_year") == plan.count("RLIKE(date_upload_day") == 1


def test_clean_lines_leave_duplicates_unparsed(spark):
    lines = spark.createDataFrame([line(1, "7"), line(2, "7"), line(3, "8", lat="1e400")], SCHEMA)
    parsed = tag_lines(lines, duplicates=False)
    assert {r["row_seq"]: (r["reason"], r["lat_value"]) for r in parsed.collect()} == {
        1: ("kept", 45.75), 3: ("outside_area", None)}
    assert "LeftOuter" not in clean_frame(lines)._jdf.queryExecution().optimizedPlan().toString()


def test_no_value_is_parsed_again_for_its_range(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = clean_frame(spark.createDataFrame([line(1, "7")], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("RLIKE(date_taken_year") == plan.count("regexp_extract(lat") == 1
