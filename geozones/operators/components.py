"""Connected components of an edge table by min-label propagation with pointer jumping.

Each round, every node takes the smallest label among itself and its
neighbours, then jumps to the label of its label (pointer jumping), which
halves chain lengths and keeps the round count near logarithmic in the
component diameter rather than linear. Labels are written every round, so
plans stay short, nothing stays cached and a lost executor costs one round.
Nodes with very many neighbours and labels that very many nodes share are
spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.operators.lookups import lookup_join
from geozones.session import written

# A graph with at most so many edges is labelled in one task.
TASK_EDGES = 200_000


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where component is the smallest node id in the node's component.

    ``nodes`` holds every node (isolated ones included) in ``node_col``;
    ``edges`` holds undirected edges ``src``–``dst``.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(F.col("a") != F.col("b"))
    both = written(both.distinct(), "edges")
    labels = written(nodes.select(F.col(node_col).alias("node")).distinct().withColumn("label", F.col("node")), "labels")
    while True:
        nearby = lookup_join(both, labels.withColumnRenamed("node", "b"), ["b"], "a", growing=True).groupBy("a").agg(
            F.min("label").alias("nearest"))
        step = labels.join(nearby.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("nearest", "label")).alias("label"))
        step = written(step, "nearest-labels")
        if step.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("node", node_col).withColumnRenamed("label", "component")
        jumps = step.select("label").distinct().join(
            step.select(F.col("node").alias("label"), F.col("label").alias("next")), "label") \
            .where(F.col("next") != F.col("label"))
        labels = written(lookup_join(step.select("node", "label"), jumps, ["label"], "node", "left", growing=True).select(
            "node", F.coalesce("next", "label").alias("label")), "labels")


def components(nodes: DataFrame, edges: DataFrame, node_col: str = "node", src: str = "src", dst: str = "dst",
               task_edges: int = TASK_EDGES) -> DataFrame:
    """As ``connected_components``, but a graph of few edges takes one pass in one task instead of several rounds.

    Nodes are plain values such as numbers or strings. Nodes without edges are never sent to that task.
    """
    links = written(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")), "edges")
    if links.count() > task_edges:
        return connected_components(nodes, links, node_col, "a", "b")
    kind = links.schema["a"].dataType.simpleString()
    found = links.coalesce(1).mapInArrow(_joined, f"node {kind}, component {kind}")
    labels = written(nodes.select(F.col(node_col).alias("node")).distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")), "labels")
    return labels.toDF(node_col, "component")


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of the edges with the least node that it is linked with."""
    above = {}

    def least(node):
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    kind = None
    for edges in batches:
        kind = edges.schema.field(0).type
        for a, b in zip(edges.column(0).to_pylist(), edges.column(1).to_pylist()):
            low, high = sorted((least(a), least(b)))
            above[high] = low
    if above:
        yield pa.RecordBatch.from_arrays([pa.array(list(above), kind), pa.array(list(map(least, list(above))), kind)],
                                         ["node", "component"])
