"""Silhouette in plain Euclidean distance, exact or from a sample of points.

For a point p in cluster A, a = mean distance to the other points of A and
b = the smallest mean distance to the points of another cluster;
s = (b − a) / max(a, b), and 0 for a one-point cluster. Every point needs its
summed distance to every cluster, which :mod:`geozones.operators.distance_sums`
computes to rounding without visiting all pairs. Points at identical
coordinates and label are collapsed into one weighted position first.

:func:`sampled_silhouette` scores a sample of fixed size against all points.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.operators.distance_sums import distance_sums
from geozones.operators.sampling import sample_exact

# About the most positions a block; each is compared with those of its own and the neighbouring blocks.
DEFAULT_BLOCK = 1024

# Most distinct labels supported (one partial-sum column per label).
MAX_LABELS = 1024


def _positions(points: DataFrame, features: list[str], label: str, id_col: str) -> DataFrame:
    """Distinct (features, label) with weight and a representative id."""
    return points.groupBy(*features, label).agg(F.count(F.lit(1)).alias("_w"), F.min(id_col).alias("_pid"))


def _label_sizes(points: DataFrame, label: str) -> list[tuple]:
    rows = points.groupBy(label).agg(F.count(F.lit(1)).alias("n")).limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"at most {MAX_LABELS} distinct labels are supported")
    return sorted((r[label], int(r["n"])) for r in rows)


def _scores(sums: DataFrame, k: int, sizes: list[int]) -> DataFrame:
    """a, b and silhouette from per-label sums; needs ``_li`` (own label index)."""
    s_arr = F.array(*[F.col(f"_s{i}") for i in range(k)])
    n_arr = F.array(*[F.lit(float(n)) for n in sizes])
    own_n = F.element_at(n_arr, F.col("_li") + 1)
    a = F.when(own_n > 1, F.element_at(s_arr, F.col("_li") + 1) / (own_n - 1))
    means = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                        lambda i: F.when(i != F.col("_li"), F.element_at(s_arr, i + 1) / F.element_at(n_arr, i + 1)))
    b = F.array_min(F.filter(means, lambda m: m.isNotNull()))
    sil = (
        F.when(own_n <= 1, F.lit(0.0))
        .when(b.isNull(), F.lit(None).cast("double"))
        .when(F.greatest(a, b) == 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return sums.withColumns({"a": a, "b": b}).withColumn("silhouette", sil)


def silhouette_samples(points: DataFrame, label: str, features: list[str], id_col: str = "row_seq",
                       block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per point: ``id_col``, ``label``, a, b and silhouette, exactly."""
    sizes = _label_sizes(points, label)
    labels = [lab for lab, _ in sizes]
    index = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    pos = _positions(points, features, label, id_col).withColumn("_li", index[F.col(label)])
    pos = pos.persist(StorageLevel.MEMORY_AND_DISK)
    k = len(labels)
    sums = distance_sums(pos.select(*features, "_li", "_w"), pos, features, k, pos.count(), block_size)
    scored = _scores(sums, k, [n for _, n in sizes])
    per_point = points.withColumn("_li", index[F.col(label)]).join(
        scored.select(*features, "_li", "a", "b", "silhouette"), [*features, "_li"])
    return per_point.select(id_col, label, "a", "b", "silhouette")


def mean_silhouette(points: DataFrame, label: str, features: list[str], id_col: str = "row_seq",
                    block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """One row: n_points, n_labels and the mean silhouette (null unless 2 <= labels <= n − 1)."""
    samples = silhouette_samples(points, label, features, id_col, block_size)
    agg = samples.agg(F.count(F.lit(1)).alias("n_points"), F.count_distinct(label).alias("n_labels"),
                      F.avg("silhouette").alias("s"))
    valid = (F.col("n_labels") >= 2) & (F.col("n_labels") <= F.col("n_points") - 1)
    return agg.select(F.col("n_points").cast("long"), F.col("n_labels").cast("int"),
                      F.when(valid, F.col("s")).alias("silhouette"))


def sample_size_for(error: float, confidence_z: float = 2.5758293035489004, sd_bound: float = 1.0) -> int:
    """Points to score so the sample mean lies within ``error`` of the full mean with the
    confidence of ``confidence_z`` (normal approximation), using the worst-case
    standard deviation ``sd_bound`` of a value in [-1, 1]."""
    return int(math.ceil((confidence_z * sd_bound / error) ** 2))


def sampled_silhouette(points: DataFrame, label: str, features: list[str], n_sample: int, seed: int = 0,
                       id_col: str = "row_seq", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """One row: exact n_points and n_labels, the mean silhouette of ``n_sample`` points
    drawn without replacement (each scored exactly against all points), and
    ``sampled_points`` (0 when every point was scored)."""
    sizes = _label_sizes(points, label)
    n_points = sum(n for _, n in sizes)
    labels = [lab for lab, _ in sizes]
    k = len(labels)
    valid = 2 <= k <= n_points - 1
    if n_sample >= n_points or not valid:
        exact = mean_silhouette(points, label, features, id_col, block_size)
        return exact.withColumn("sampled_points", F.lit(0).cast("long"))
    index = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    pos = _positions(points, features, label, id_col).withColumn("_li", index[F.col(label)])
    pos = pos.persist(StorageLevel.MEMORY_AND_DISK)
    picked = sample_exact(points, n_sample, seed, id_col)
    left = _positions(picked, features, label, id_col).withColumn("_li", index[F.col(label)]) \
        .withColumnRenamed("_w", "_m")
    sums = distance_sums(left.select(*features, "_li", "_m"), pos, features, k, pos.count(), block_size)
    scored = _scores(sums, k, [n for _, n in sizes])
    agg = scored.agg((F.sum(F.col("silhouette") * F.col("_m")) / F.sum("_m")).alias("silhouette"))
    return agg.select(F.lit(n_points).cast("long").alias("n_points"), F.lit(k).cast("int").alias("n_labels"),
                      F.col("silhouette"), F.lit(n_sample).cast("long").alias("sampled_points"))
