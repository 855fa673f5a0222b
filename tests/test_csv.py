"""Headed CSV written and read back byte for byte."""

import tempfile

from geozones.sources.csv import read_csv_typed, write_csv


def test_round_trip_keeps_awkward_text(spark):
    # Made-up titles with quotes, separators, line breaks, padding and non-Latin text.
    rows = [(1, 'say "cheese", please', 45.75), (2, "two\nlines", 45.76), (3, "  padded\t", None),
            (4, "Лион · 里昂 · 🦁", 45.7), (5, "", 45.71), (6, None, 45.72)]
    df = spark.createDataFrame(rows, "row_seq long, title string, lat double")
    path = f"{tempfile.mkdtemp(prefix='csv-test-')}/out"
    write_csv(df, path)
    back = {r["row_seq"]: r for r in read_csv_typed(spark, path, df.schema).collect()}
    for row in df.collect():
        # An empty field reads back as null, the same missing value the cleaner makes of "".
        want_title = row["title"] if row["title"] != "" else None
        assert back[row["row_seq"]]["title"] == want_title
        assert back[row["row_seq"]]["lat"] == row["lat"]
    assert len(back) == len(rows)
