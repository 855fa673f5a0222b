"""Whitens embeddings: uncorrelated components of unit variance, found from the covariance of all vectors.

Entries become whole numbers on a fixed grid, so sums over any number of tasks
are exact. The scatter matrix is gathered around the rounded mean. The driver
factors it by Cholesky with pivoting and turns the triangular factor's columns
until they are orthogonal (one-sided Jacobi). Their lengths then give the
eigenvalues, and the columns at unit length are the components. Only matrices
of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm.tables import written
from geozones.sources.tables import read_table

GRID_STEPS = 1024
GRID_OFFSET = 100_000
COMPONENTS = 8
# Up to this size, doubles hold every whole number.
LARGEST_ENTRY = 2.0**52
# Rows multiplied at once.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What a fit found; row i of ``components`` belongs to ``eigenvalues[i]``, in falling order."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float


def _on_grid(column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, x)``: which rows hold a usable vector, and the whole numbers of these."""
    right_length = pc.fill_null(pc.equal(pc.list_value_length(column), dimension), False)
    rows = np.flatnonzero(right_length)
    entries = pc.fill_null(column.filter(right_length).flatten().cast(pa.float64()), float("nan"))
    x = np.floor(entries.to_numpy(zero_copy_only=False).reshape(-1, dimension) * GRID_STEPS) + GRID_OFFSET
    usable = (np.abs(x) <= LARGEST_ENTRY).all(axis=1)
    return rows[usable], x[usable].astype(np.int64)


def _blocks(batches, dimension: int) -> Iterator[np.ndarray]:
    for batch in batches:
        _, x = _on_grid(batch.column(0), dimension)
        for first in range(0, len(x), BLOCK_ROWS):
            yield x[first:first + BLOCK_ROWS]


def _summed(vectors: DataFrame, dimension: int, cells: int, kind: str,
            of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of_block`` over blocks of all rows; a task hands on one row for each cell."""
    def sums(batches):
        total = sum(map(of_block, _blocks(batches, dimension)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(total)], ["cell", "value"])

    rows = vectors.mapInArrow(sums, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    result = np.zeros(cells, dtype=np.int64 if kind == "bigint" else np.float64)
    for row in rows.collect():
        result[row["cell"]] = row["value"]
    return result


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor ``l`` with ``l @ l.T == scatter``: triangular but for the order of its rows, one column for each rank."""
    left, columns = scatter.astype(np.float64).copy(), []
    smallest = len(left) * np.finfo(np.float64).eps * max(left.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(left)):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= smallest:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(left)).T


def jacobi_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The columns of ``factor`` turned among themselves until all are orthogonal, longest first."""
    columns = factor.T.copy()
    n = len(columns) + len(columns) % 2
    columns = np.vstack([columns, np.zeros((n - len(columns), columns.shape[1]))])
    order = np.arange(n)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(n - 1):  # a round of pairs without a common column; n - 1 rounds meet every pair once
            one, two = order[:n // 2], order[n // 2:][::-1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            size = np.sqrt(aa * bb)
            turned = np.abs(ab) > 1e-15 * size
            largest = max(largest, (np.abs(ab[turned]) / size[turned]).max(initial=0.0))
            slope = (bb - aa) / (2 * np.where(turned, ab, 1.0))
            tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
            tangent = np.where(turned, tangent, 0.0)[:, None]
            cosine = 1 / np.hypot(1.0, tangent)
            columns[one], columns[two] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if largest < 1e-14:
            break
    lengths = np.sqrt((columns**2).sum(1))
    return columns[np.argsort(-lengths, kind="stable")[:factor.shape[1]]].T


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learns the whitening from all usable vectors, as ``whitened`` describes them; at most ``components`` are kept."""
    vectors = vectors.select(F.col(vector_col).cast("array<double>").alias("vector"))
    usual = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count() \
        .orderBy(F.desc("count"), "size").first()
    d = usual["size"] if usual else 0
    if not d:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    *sums, n = _summed(vectors, d, d + 1, "bigint", lambda x: np.append(x.sum(axis=0), len(x)))
    sums, n = np.array(sums), int(n)
    center = np.array([int(s) // max(n, 1) for s in sums])
    upper = np.triu_indices(d)

    def products(x: np.ndarray) -> np.ndarray:
        x = (x - center).astype(np.float64)
        return (x.T @ x)[upper]

    scatter = np.zeros((d, d))
    scatter[upper] = _summed(vectors, d, len(upper[0]), "double", products)
    scatter = np.triu(scatter) + np.triu(scatter, 1).T
    beside = (sums - n * center) / max(n, 1)  # what rounding the mean left over
    scatter -= n * np.outer(beside, beside)
    columns = jacobi_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns**2).sum(0))
    return Whitening(n, sums, (columns / lengths).T[:components], lengths[:components]**2 / max(n, 1),
                     float(scatter.trace()) / max(n, 1))


def _whiten(batches, model: Whitening):
    mean = model.sums / max(model.n, 1)
    scale = (model.components / np.sqrt(model.eigenvalues)[:, None]).T
    for batch in batches:
        rows, x = _on_grid(batch.column(1), len(model.sums))
        away = model.n * x - model.sums
        fits = (away.astype(np.float64)**2).sum(axis=1) < 9.2e18
        deviation = pa.array((away**2).sum(axis=1), mask=~fits)
        values = (x - mean) @ scale
        lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scale.shape[1], values.ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), deviation, lists],
                                         ["id", "deviation", "whitened"])


def whitened(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, deviation, whitened)`` for every usable vector, repeated rows and ids included.

    Usable vectors have the dimension that most have (ties: the smallest) and
    only finite entries; null and empty ones and those with null entries are
    left out. An entry c counts as ``floor(1024 * c) + 100000``; vectors where
    that passes 2^52 are left out too. ``whitened`` has a value for each
    component of ``model``: fewer than asked for if the vectors span fewer
    directions. ``deviation`` is the exact sum over dimensions of ``(n * x -
    sum)^2``, null where it passes 64 bits.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    if not model.n:
        return rows.limit(0).select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("deviation"),
                                    F.col("vector").alias("whitened"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda b: _whiten(b, model), f"id {kind}, deviation bigint, whitened array<double>") \
        .withColumnRenamed("id", id_col)


def identity_error(result: DataFrame, components: int) -> float:
    """The largest absolute entry of the whitened values' covariance less the identity matrix; 0 without values."""
    value = [F.get("whitened", F.lit(i)) for i in range(components)]
    pairs = [F.abs(F.covar_pop(value[i], value[j]) - int(i == j)) for i in range(components) for j in range(i + 1)]
    return float(max((error or 0.0 for error in result.agg(*pairs).first()), default=0.0)) if pairs else 0.0


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding's values on the eight strongest components, with how well these fit the whole table."""
    vectors = read_table(spark, base_dir, "embeddings")
    model = fit(vectors)
    result = written(whitened(vectors, model), "whitened")
    shares = F.array(*[F.lit(float(e / model.total_variance)) for e in model.eigenvalues]).cast("array<double>")
    return result.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(result, len(model.eigenvalues))).alias("identity_error"))
