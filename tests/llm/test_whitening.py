"""Embedding whitening against numpy's eigenvectors. All vectors are drawn for these tests."""

import numpy as np
import pytest

from geozones.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def table():
    r = np.random.default_rng(1)
    spread = np.diag(np.linspace(2, 0.2, 12)) @ r.normal(size=(12, 12))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(r.normal(size=(500, 12)) @ spread + 3)]
    return rows + [(0, rows[0][1])] * 30  # one vector many times


def test_components_match_eigenvectors(spark, table):
    odd = [(900, None), (901, []), (902, [1.0] * 11), (903, [float("nan")] * 12), (904, [float("inf")] + [0.0] * 11),
           (905, [None] + [0.0] * 11), (906, [3e38] * 12)]
    df = spark.createDataFrame(table + odd, SCHEMA).repartition(7)
    model = whitening.fit(df, components=5)
    result = whitening.whitened(df, model)
    x = np.floor(1024 * np.array([v for _, v in table])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    away = x - sums / n
    values, vectors = np.linalg.eigh(away.T @ away / n)
    assert model.n == n and (model.sums == sums).all()
    assert np.allclose(model.eigenvalues, values[::-1][:5], rtol=1e-12)
    assert np.isclose(model.total_variance, values.sum(), rtol=1e-12)
    assert np.allclose(np.abs(model.components @ vectors[:, ::-1][:, :5]), np.eye(5), atol=1e-10)
    rows = sorted(result.collect())
    assert [r["vec_id"] for r in rows] == sorted(i for i, _ in table)
    exact = {i: sum((n * int(a) - int(s))**2 for a, s in zip(row, sums)) for (i, _), row in zip(table, x)}
    assert all(r["deviation"] == exact[r["vec_id"]] for r in rows)
    assert whitening.identity_error(result, 5) < 1e-9


def test_vectors_on_a_line_have_one_component(spark):
    df = spark.createDataFrame([(i, [i / 4, -i / 2, 0.0]) for i in range(9)], SCHEMA)
    model = whitening.fit(df)
    assert np.allclose(np.abs(model.components), np.array([[1, 2, 0]]) / 5**0.5)
    assert all(len(r["whitened"]) == 1 for r in whitening.whitened(df, model).collect())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3])
def test_without_variance_there_are_no_components(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    model = whitening.fit(df)
    result = whitening.whitened(df, model)
    assert [list(r["whitened"]) for r in result.collect()] == [[] for _, v in rows if v]
    assert len(model.eigenvalues) == 0 and whitening.identity_error(result, 0) == 0
