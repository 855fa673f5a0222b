"""K-means that ends at a converged Lloyd solution.

The start is a fit of weighted cell means, whose number doesn't grow with the
points. With many points, means of ever finer cells bring the centres closer to
where they end. Lloyd rounds over all points follow until
the centres are the means of their members.
A pass over all points adds them up per centre and finds how far centres may
move before a point changes sides. While they move less than that, only points
near a border between centres matter. A bounded number of these goes to one
task, which runs many rounds on them and the totals of the rest; then the next
pass begins. So few passes are needed, and the rounds are the same as if each
went over all points. The centre of an empty cluster moves onto the point
farthest from its own centre. Only centres and totals reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of centres inlined into a projection when labelling points.
MAX_CENTERS = 4096

# Centres closer than this between two rounds count as unchanged. It lies well above the rounding noise of
# averages, whose order of summation differs between rounds.
CENTER_TOLERANCE = 1e-9

# The start is fitted to cell means of more than so many points. Cells along the longest side of their grid, the fewest
# cells a centre, and how often cells may be made four times finer for that.
START_POINTS = 100_000
START_GRID = 256
CELLS_PER_CENTER = 20
START_TIMES_FINER = 8
# Finer cells are worth a fit of their own if they hold so many points on average.
POINTS_PER_CELL = 4
# Centres of cell means may stop this far from their end.
START_TOLERANCE = 1e-8

# Most points near borders that one task takes. In it, more points than the second number are split the same way.
BORDER_POINTS = 400_000
FEW_POINTS = 5_000

# Distances that a task holds at once.
CHUNK_DISTANCES = 200_000

# Points are counted by how far centres may move, in steps of a quarter of an octave from the least one.
LEAST_ROOM = 2.0 ** -40
ROOM_STEPS = 200


@dataclass(frozen=True)
class KMeansResult:
    """Centres indexed by label (0..k-1) and the number of passes over all points used after the start."""

    features: tuple[str, ...]
    centers: tuple[tuple[float, ...], ...]
    sizes: tuple[int, ...]
    polish_rounds: int

    @property
    def k(self) -> int:
        return len(self.centers)


def _centers_literal(centers, features) -> Column:
    if len(centers) > MAX_CENTERS:
        raise ValueError(f"at most {MAX_CENTERS} centres are supported")
    return F.array(*[
        F.struct(F.lit(i).cast("int").alias("cid"), *[F.lit(float(v)).alias(f"c{j}") for j, v in enumerate(c)])
        for i, c in enumerate(centers)
    ])


def nearest_label(centers, features, squared_col: str | None = None) -> tuple[Column, Column]:
    """(label, squared distance) of the nearest centre; ties go to the lowest label."""
    arr = _centers_literal(centers, features)

    def d2(c):
        terms = [F.pow(F.col(f) - c[f"c{j}"], 2) for j, f in enumerate(features)]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    best = F.array_min(F.transform(arr, lambda c: F.struct(d2(c).alias("d2"), c["cid"].alias("cid"))))
    return best["cid"], best["d2"]


def assign(points: DataFrame, result: KMeansResult, label_col: str = "cluster_label") -> DataFrame:
    """Adds the label of the nearest centre."""
    label, _ = nearest_label(result.centers, list(result.features))
    return points.withColumn(label_col, label)


def _means_by_cell(points: DataFrame, features: list[str], low: list[float], cells: float) -> DataFrame:
    """The mean and number ``n`` of the points in each occupied cell, with ``cells`` cells a unit, persisted."""
    cell = [F.floor((F.col(c) - F.lit(a)) * F.lit(cells)).alias(f"_{c}") for c, a in zip(features, low)]
    means = points.groupBy(*cell).agg(F.count(F.lit(1)).cast("double").alias("n"), *[F.avg(c).alias(c) for c in features])
    return means.select(*features, "n").persist(StorageLevel.MEMORY_AND_DISK)


def _extent(points: DataFrame, features: list[str]) -> tuple[int, list[float], float]:
    """The number of points, their least coordinates, and the start's cells a unit."""
    n, *ends = points.agg(F.count(F.lit(1)), *[f(c) for f in (F.min, F.max) for c in features]).first()
    low, high = ends[:len(features)], ends[len(features):]
    return n, low, START_GRID / (max((h - a for a, h in zip(low, high)), default=0.0) or 1.0) if n else 1.0


def _cell_means(points: DataFrame, features: list[str], k: int) -> DataFrame:
    """The mean and number ``n`` of the points in each occupied cell of a grid that is fine enough for ``k`` centres.

    Few points are kept as they are.
    """
    n, low, cells = _extent(points, features)
    if n <= START_POINTS:
        return points.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("n"))
    for finer in range(START_TIMES_FINER):
        means = _means_by_cell(points, features, low, cells * 4 ** finer)
        if means.count() >= CELLS_PER_CENTER * k:
            return means
        means.unpersist()
    return means


def _finer_means(points: DataFrame, features: list[str]) -> Iterator[DataFrame]:
    """Means of ever finer cells than the start's, as long as cells hold several points."""
    n, low, cells = _extent(points, features)
    for finer in range(1, START_TIMES_FINER if n > START_POINTS else 0):
        means = _means_by_cell(points, features, low, cells * 4 ** finer)
        several = means.count() * POINTS_PER_CELL <= n
        if several:
            yield means
        means.unpersist()
        if not several:
            return


def _start(points: DataFrame, features: list[str], k: int, seed: int, max_iter: int) -> np.ndarray:
    """Centres fitted to the cell means by k-means++ and Lloyd rounds, in one task as there are few cells."""
    def fitted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = pd.concat(list(batches) or [pd.DataFrame(columns=[*features, "n"])]).sort_values(features)
        x, w = cells[features].to_numpy(dtype=float), cells["n"].to_numpy(dtype=float)
        if not len(x):
            return
        middle, draw = np.average(x, axis=0, weights=w), np.random.default_rng(seed)
        x = x - middle
        centers = [x[draw.choice(len(x), p=w / w.sum())]]
        away = ((x - centers[0]) ** 2).sum(axis=1)
        while len(centers) < k and away.any():
            # The best of a few draws.
            tried = draw.choice(len(x), size=5, p=away * w / (away * w).sum())
            left = [np.minimum(away, ((x - x[i]) ** 2).sum(axis=1)) for i in tried]
            best = int(np.argmin([far @ w for far in left]))
            centers.append(x[tried[best]])
            away = left[best]
        c = np.array(centers)
        for _ in range(max_iter):
            label = ((c ** 2).sum(axis=1) - 2 * (x @ c.T)).argmin(axis=1)
            n = np.bincount(label, weights=w, minlength=len(c))
            sums = np.stack([np.bincount(label, weights=w * x[:, j], minlength=len(c)) for j in range(len(features))], axis=1)
            moved = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], c)
            still = np.abs(moved - c).max() <= 1e-9
            c = moved
            if still:
                break
        yield pd.DataFrame(c + middle, columns=features)

    means = _cell_means(points, features, k)
    rows = means.select(*features, "n").coalesce(1).mapInPandas(fitted, ", ".join(f"{c} double" for c in features)).collect()
    means.unpersist()
    return np.array([list(r) for r in rows], dtype=float)


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, and how far all centres may move before another one can be nearer."""
    label, room = np.empty(len(x), dtype=np.int64), np.empty(len(x))
    chunk = max(1, CHUNK_DISTANCES // len(centers))
    for start in range(0, len(x), chunk):
        part = x[start:start + chunk]
        # Each distance is computed on its own, so it doesn't depend on which points are held together.
        squares = np.zeros((len(part), len(centers)))
        for j in range(x.shape[1]):
            apart = part[:, j:j + 1] - centers[:, j]
            squares += np.multiply(apart, apart, out=apart)
        at, own = np.arange(len(part)), squares.argmin(axis=1)
        nearest = squares[at, own]
        squares[at, own] = np.inf
        label[start:start + chunk] = own
        room[start:start + chunk] = (np.sqrt(squares.min(axis=1)) - np.sqrt(nearest)) / 2
    return label, room


def _totals(x: np.ndarray, w: np.ndarray, label: np.ndarray, origins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of each centre and the sum of their offsets from its origin, as small numbers lose less to rounding."""
    k = len(origins)
    sums = [np.bincount(label, weights=w * (x[:, j] - origins[label, j]), minlength=k) for j in range(x.shape[1])]
    return np.bincount(label, weights=w, minlength=k), np.stack(sums, axis=1)


def _room_step(room: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.clip(np.ceil(4 * np.log2(room / LEAST_ROOM)), 0, ROOM_STEPS - 1).astype(np.int64)


def _adding_up(centers: np.ndarray, features: list[str]) -> Callable:
    """A task that adds up its points per nearest centre, as rows of ``label``, ``n`` and offsets from that centre.

    Labels from the number of centres on count points by their room.
    """
    k = len(centers)

    def task(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = np.zeros(k + ROOM_STEPS), np.zeros((k + ROOM_STEPS, len(features)))
        for batch in batches:
            x = batch[features].to_numpy(dtype=float)
            label, room = _nearest(x, centers)
            members, offsets = _totals(x, batch["n"].to_numpy(), label, centers)
            n[:k] += members
            sums[:k] += offsets
            n[k:] += np.bincount(_room_step(room), minlength=ROOM_STEPS)
        yield pd.DataFrame({"label": np.arange(len(n)), "n": n, **{c: sums[:, j] for j, c in enumerate(features)}})

    return task


def _lloyd(points: DataFrame, features: list[str], centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members of each centre, the sum of their offsets from it, and how many points have how much room."""
    k = len(centers)
    n, sums = np.zeros(k + ROOM_STEPS), np.zeros((k + ROOM_STEPS, len(features)))
    schema = "label int, n double, " + ", ".join(f"{c} double" for c in features)
    added = points.mapInPandas(_adding_up(centers, features), schema)
    for r in added.groupBy("label").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in features]).collect():
        n[r["label"]], sums[r["label"]] = r["n"], [r[c] for c in features]
    return n[:k], sums[:k], n[k:]


def _rounds(x: np.ndarray, w: np.ndarray, n: np.ndarray, sums: np.ndarray, origins: np.ndarray,
            centers: np.ndarray, room: float, limit: int) -> np.ndarray:
    """Centres after Lloyd rounds, which end when the centres stay or one has moved by more than ``room``.

    ``n`` and ``sums`` are totals of members besides ``x``, which keep their
    centre within that room. Rounds mostly go over the points with the least room.
    """
    begun = centers
    for _ in range(limit):
        label, own_room = _nearest(x, centers)
        near = np.zeros(len(x), dtype=bool)
        if len(x) > FEW_POINTS:
            inner = np.partition(own_room, len(x) // 8)[len(x) // 8]
            near = own_room <= inner
        held, offsets = _totals(x[~near], w[~near], label[~near], origins)
        if near.any() and not near.all():
            moved = _rounds(x[near], w[near], n + held, sums + offsets, origins, centers, inner, limit)
        else:
            held, offsets = _totals(x, w, label, origins)
            members = n + held
            moved = np.where(members[:, None] > 0, origins + (sums + offsets) / np.maximum(members, 1)[:, None], centers)
        still = np.abs(moved - centers).max() <= CENTER_TOLERANCE / 10
        centers = moved
        if still or np.linalg.norm(centers - begun, axis=1).max() > room:
            break
    return centers


def _ahead(points: DataFrame, features: list[str], centers: np.ndarray, n: np.ndarray, sums: np.ndarray, room: float,
           limit: int) -> np.ndarray:
    """The centres after as many rounds as the points with at most ``room`` decide, run in one task."""
    def near_borders(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[_nearest(batch[features].to_numpy(dtype=float), centers)[1] <= room]

    def moved(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near = np.concatenate([np.zeros((0, len(features) + 1)), *[b.to_numpy(dtype=float) for b in batches]])
        x, w = near[:, :-1], near[:, -1]
        held, offsets = _totals(x, w, _nearest(x, centers)[0], centers)
        found = _rounds(x, w, n - held, sums - offsets, centers, centers, room, limit)
        yield pd.DataFrame(found, columns=features).assign(label=np.arange(len(found)))

    schema = ", ".join(f"{c} double" for c in features)
    rows = points.mapInPandas(near_borders, f"{schema}, n double").repartition(1).mapInPandas(moved, f"{schema}, label int").collect()
    return np.array([[r[c] for c in features] for r in sorted(rows, key=lambda r: r["label"])])


def _settled(points: DataFrame, features: list[str], centers: np.ndarray, tolerance: float, max_iter: int,
             max_polish: int) -> tuple[np.ndarray, np.ndarray, int] | None:
    """Centres that are the means of their members, their sizes and the passes used; None beyond the limits."""
    for passes in range(1, max_polish + 1):
        n, sums, rooms = _lloyd(points, features, centers)
        step = sums / np.maximum(n, 1)[:, None]
        empty = np.flatnonzero(n == 0)
        if len(empty):
            _, d2 = nearest_label(centers, features)
            far = points.select("*", d2.alias("_d2")).orderBy(F.desc("_d2")).limit(len(empty)).collect()
            centers = centers + step
            for i, row in zip(empty, far):
                centers[i] = [row[f] for f in features]
            continue
        if np.abs(step).max() <= tolerance:
            return centers + step, n, passes
        within = int(np.searchsorted(np.cumsum(rooms), BORDER_POINTS, "right"))
        room = math.inf if within == ROOM_STEPS else LEAST_ROOM * 2.0 ** ((within - 1) / 4) if within else 0.0
        if np.linalg.norm(step, axis=1).max() > room:
            centers = centers + step
        else:
            centers = _ahead(points, features, centers, n, sums, room, max_iter * max_polish)
    return None


def fit_kmeans(points: DataFrame, features: list[str], k: int, seed: int = 42, max_iter: int = 300,
               max_polish: int = 1000) -> KMeansResult:
    """A converged k-means solution of ``points`` on ``features`` (Euclidean).

    ``points`` should be persisted by the caller when it is expensive to
    recompute; it is read about twice per pass. A fit that has not converged within the
    limits, or would leave a cluster empty, raises ``RuntimeError``.
    """
    features = list(features)
    points = points.select(*features, F.lit(1.0).alias("n"))
    centers = _start(points, features, k, seed, max_iter)
    if len(centers) < k:
        raise ValueError(f"only {len(centers)} distinct centres found for k={k}; too few distinct points")
    for means in _finer_means(points, features):
        closer = _settled(means, features, centers, START_TOLERANCE, max_iter, max_polish)
        centers = closer[0] if closer else centers
    found = _settled(points, features, centers, CENTER_TOLERANCE, max_iter, max_polish)
    if not found:
        raise RuntimeError(f"k-means did not converge within {max_iter} rounds and {max_polish} more; raise the limits")
    centers, n, passes = found
    return KMeansResult(tuple(features), tuple(tuple(map(float, c)) for c in centers), tuple(map(int, n)), passes)


def inertia(points: DataFrame, result: KMeansResult) -> float:
    """Sum of squared Euclidean distances from each point to its nearest centre."""
    _, d2 = nearest_label(result.centers, list(result.features))
    return float(points.select(F.sum(d2).alias("s")).collect()[0]["s"] or 0.0)
