"""Raw CSV exports and type inference. All files are made up for these tests."""

import pytest

from geozones.operators.schema import REQUIRED_COLUMNS, MissingColumnsError
from geozones.plans.cleaning import clean_csv_export
from geozones.sources.csv import infer_types, typed

HEADER = ["id", *[f" {c}" for c in REQUIRED_COLUMNS], " title", " reason", "row_seq", "received_at", "lat_value", "", " "]


def line(id_, title, lat="45.75", taken="2015"):
    dates = [taken, "6", "1", "10", "5", "2016", "6", "2", "11", "7"]
    return ",".join([id_, *dates, lat, "4.85", title, "own reason", "9", "then", "own", "", ""])


def write(folder, *files):
    folder.mkdir()
    for i, lines in enumerate(files):
        (folder / f"part-{i}.csv").write_bytes("\n".join([",".join(HEADER), *lines, ""]).encode())
    return str(folder)


def test_records_are_numbered_across_line_breaks_and_files(spark, tmp_path):
    path = write(tmp_path / "in", [line("7", '"two\nlines, ""quoted"""'), line("7", "later copy"), line("8", "bad", lat="x")],
                 [line("8", "hidden"), line("9", "  padded\t"), line("10", "old", taken="1850")])
    paths = clean_csv_export(spark, path, str(tmp_path / "out"))
    kept = spark.read.parquet(paths["clean"]).orderBy("record_no").collect()
    assert [(r["record_no"], r["id"], r["title"]) for r in kept] == [(1, "7", 'two\nlines, "quoted"'), (5, "9", "  padded\t")]
    assert {(r["reason"], r["row_seq"], r["received_at"], r["lat_value"]) for r in kept} == {("own reason", "9", "then", "own")}
    rejected = spark.read.parquet(paths["quarantine"]).collect()
    assert {(r["record_no"], r["reason"]) for r in rejected} == {(2, "duplicate"), (3, "outside_area"), (4, "duplicate"),
                                                               (6, "taken_bounds")}
    report = [r["value"] for r in spark.read.text(paths["report"]).collect()]
    assert report[0] == "Duplicates removed (id): 2" and report[6].endswith("date_upload_hour, _c18, _c19")
    assert spark.read.csv(paths["csv"], header=True, multiLine=True, escape='"').count() == 2


def test_missing_columns_are_named(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id, lat,date_taken_day\n1,2,3\n")
    with pytest.raises(MissingColumnsError) as error:
        clean_csv_export(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert error.value.missing == sorted(set(REQUIRED_COLUMNS) - {"lat", "date_taken_day"})


@pytest.mark.parametrize("values,want,missing", [
    (["1", " -02 ", "+3", None, "NA"], "bigint", 2), (["9223372036854775807"], "bigint", 0),
    (["9223372036854775808", "1"], "double", 0), (["1", "2.5", ".5e3 "], "double", 0), (["1e400"], "string", 0),
    (["1", "two"], "string", 0), (["1", " "], "string", 0), ([None, ""], "string", 2), (["inf"], "string", 0), ([], "string", 0),
])
def test_types_follow_from_all_values(spark, values, want, missing):
    text = spark.createDataFrame([(v,) for v in values], "v string").toDF("a.b")
    assert [tuple(r) for r in infer_types(text).collect()] == [("a.b", want, missing)]
    table = typed(text, {"a.b": want})
    assert table.dtypes == [("a.b", want)]
    assert sum(r[0] is None for r in table.collect()) == missing
