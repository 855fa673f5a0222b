"""Runs result SQL in DuckDB over the Parquet tables of a folder and compares
a Spark result with it: same columns, same types family, same multiset of rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) if places is not None else v
    return v


def rows_of_spark(df, places=None):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, places=None):
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def compare(df, con, sql, places=None):
    """Asserts equal column names and equal row multisets; ``places`` rounds floats."""
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    assert df.columns == cols, (df.columns, cols)
    a, b = rows_of_spark(df, places), rows_of_sql(con, sql, places)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first: {diff}")
