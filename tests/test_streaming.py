"""Streaming and incremental cleaners on small built exports."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from geozones.operators.cleaning import clean_frame
from geozones.streaming import incremental
from tests.test_cleaning import SCHEMA, line

AREAS_SCHEMA = ("area_id int, name string, lat_min double, lat_max double, lon_min double, lon_max double, "
                "center_lat double, center_long double")


def _arrivals():
    # Made-up export lines; received_at sets the arrival order.
    rows = []
    base = dt.datetime(2021, 3, 1, 8)
    specs = [(10, "a", 0), (3, "a", 1), (11, "b", 0), (12, None, 1), (13, "NA", 2), (14, "c", 2),
             (2, "c", 3), (15, "d", 3), (16, "e", 4)]
    for seq, id_, hours in specs:
        r = list(line(seq, id_, lat="abc" if id_ == "e" else "45.75"))
        r[-1] = base + dt.timedelta(hours=hours)
        rows.append(tuple(r))
    return rows


def _land(spark, rows, landing, name, mtime):
    folder = tempfile.mkdtemp(dir=landing.rsplit("/", 1)[0])
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    dst = os.path.join(landing, name)
    with open(os.path.join(folder, part), "rb") as src, open(dst, "wb") as out:
        out.write(src.read())
    os.utime(dst, (mtime, mtime))


def test_incremental_equals_one_pass_whatever_the_batches(spark):
    rows = []
    for i in range(1, 60):
        r = list(line(i, str(i % 11), lat="45.75" if i % 5 else "x"))
        r[-1] = dt.datetime(2021, 1, 1) + dt.timedelta(days=(i * 7) % 20)
        rows.append(tuple(r))
    raw = spark.createDataFrame(rows, SCHEMA)
    want = sorted(r["row_seq"] for r in clean_frame(raw).collect())
    for cuts in ([dt.date(2021, 1, 31)], [dt.date(2021, 1, 5), dt.date(2021, 1, 12), dt.date(2021, 1, 31)]):
        root = tempfile.mkdtemp(prefix="incremental-test-")
        for cut in cuts:
            assert incremental.run_incremental(spark, raw, root, cut)
        assert not incremental.run_incremental(spark, raw, root, cuts[-1])
        got = sorted(r["row_seq"] for r in incremental.final_clean(spark, root).collect())
        assert got == want
        counts = incremental.current_table(spark, root, "counts").agg(F.sum("n_rows")).collect()[0][0]
        assert counts == len(rows)


def test_incremental_day_range_reaches_the_scan(spark, sf_small):
    from geozones.sources.tables import photo_records

    raw = photo_records(spark, sf_small)
    q = raw.where(incremental.received_between(dt.date(2015, 1, 1), dt.date(2015, 1, 31)))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(received_at" in plan and "GreaterThanOrEqual(received_at" in plan
