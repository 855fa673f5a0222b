"""A Merkle manifest of a dataset: one root digest for all rows, and for each row the path that proves it.

Rows form a tree for each group, and the groups' roots form the tree above
them. A tree's leaves are dealt to blocks of equal, aligned size. Each block
hashes its own subtree. Then blocks swap roots in a butterfly: in every round,
aligned groups of as many subtrees as a node has children exchange them, and
every block hashes the node above by itself. So each block gathers the upper
part of its rows' paths on the way up, and nothing has to be passed down.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geozones.llm.tables import written

FANOUT = 2
# A block holds at most so many rows.
BLOCK_ROWS = 4096

PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of the texts joined, as lowercase hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """The digest of one row; each value counts with its length in bytes, null as ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path; it equals the manifest's if the row is as it was."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings_digest(path: Column) -> Column:
    """One digest for all siblings along a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def _levels(nodes: int, fanout: int) -> int:
    """How many times ``nodes`` are joined by ``fanout`` until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // fanout), levels + 1
    return levels


def _block_size(fanout: int, most: int) -> int:
    """The largest whole subtree with at most ``most`` leaves."""
    size = fanout
    while size * fanout <= most:
        size *= fanout
    return size


def _placed(leaves: DataFrame, size: int) -> DataFrame:
    """``leaves`` with their block and place by ``tree`` and ``key``, and ``nodes``, how many the tree has.

    Places come from counts for each sorted partition, so a large tree is never in one task.
    """
    order = ["tree", "key", "leaf"]
    rows = written(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("row", 33)  # the partition's number in the id that Spark gave
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("nodes"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.withColumn("part", part).join(parts, ["tree", "part"]) \
        .withColumn("place", F.col("row") + F.col("shift")) \
        .withColumn("block", F.floor(F.col("place") / size)).drop("part", "row", "shift")


def _subtree(rows: pa.Table, fanout: int, size: int) -> tuple[pa.Table, list[list[str]]]:
    """A block's rows in order, and its nodes from the leaves up to its root."""
    rows = rows.sort_by("place")
    nodes = [rows["leaf"].to_pylist()]
    for _ in range(min(_levels(rows["nodes"][0].as_py(), fanout), _levels(size, fanout))):
        below = nodes[-1]
        nodes.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest()
                      for i in range(0, len(below), fanout)])
    return rows, nodes


def _block_roots(placed: DataFrame, fanout: int, size: int) -> DataFrame:
    """``(tree, block, blocks, root)``: a row for each block, with how many its tree has."""
    def root(rows: pa.Table) -> pa.Table:
        rows, nodes = _subtree(rows, fanout, size)
        first = rows.slice(0, 1)
        return pa.table({"tree": first["tree"], "block": first["block"],
                         "blocks": [-(-first["nodes"][0].as_py() // size)], "root": nodes[-1]})

    return written(placed.select("tree", "block", "place", "nodes", "leaf").groupBy("tree", "block")
                   .applyInArrow(root, "tree string, block bigint, blocks bigint, root string"), "block-roots")


def _exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """``(tree, block, root, path)``: the root of the whole tree, and each block's path to it."""
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    blocks, width = blocks.withColumn("path", F.array().cast(PATH)), 1
    while width < most:
        within = F.col("block") % width
        group = F.col("block") - F.col("block") % (width * fanout)
        starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda i: group + i * width),
                          lambda start: start < F.col("blocks"))
        # All blocks of a subtree know its root; asking the one in the same place spreads the questions.
        asked = blocks.where(F.col("blocks") > width).select("tree", "block", F.posexplode(
            F.transform(starts, lambda s: s + within % F.least(F.lit(width), F.col("blocks") - s))).alias("i", "partner"))
        answers = asked.join(blocks.select("tree", F.col("block").alias("partner"), "root"), ["tree", "partner"]) \
            .groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("i", "root"))).alias("run"))
        run = F.transform("run", lambda answer: answer["root"])
        own = F.floor(F.col("block") % (width * fanout) / width).cast("int")
        step = F.struct(F.array_join(F.slice(run, F.lit(1), own), "").alias("left"),
                        F.array_join(F.slice(run, own + 2, F.lit(fanout)), "").alias("right"))
        joined = blocks.join(answers, ["tree", "block"], "left")
        blocks = written(joined.select(
            "tree", "block", "blocks", F.when(F.col("run").isNull(), F.col("root"))
            .otherwise(digest(F.array_join(run, ""))).alias("root"),
            F.when(F.col("run").isNull(), F.col("path")).otherwise(F.array_append("path", step)).alias("path")),
            "exchanged-roots")
        width *= fanout
    return blocks


def _leaf_paths(placed: DataFrame, blocks: DataFrame, fanout: int, size: int) -> DataFrame:
    """Every row of ``placed`` with its tree's ``subroot``, the ``root`` and the whole ``path`` to it.

    ``blocks`` has these for each block; a block's subtree adds the path below.
    """
    kept = [f for f in placed.schema if f.name not in ("tree", "nodes", "place", "block")]

    def paths(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows, nodes = _subtree(rows, fanout, size)
        above = block["path"][0].as_py()
        left, right, steps = [s["left"] for s in above], [s["right"] for s in above], []
        at = np.arange(len(rows))
        for level in nodes[:-1]:
            steps.append(len(left) + at)
            for i in range(len(level)):
                first = i - i % fanout
                left.append("".join(level[first:i]))
                right.append("".join(level[i + 1:first + fanout]))
            at = at // fanout
        steps += [np.full(len(rows), i) for i in range(len(above))]
        taken = pa.array(np.stack(steps, axis=1).ravel() if steps else np.zeros(0, np.int64))
        path = pa.StructArray.from_arrays([pa.array(left, pa.string()).take(taken),
                                           pa.array(right, pa.string()).take(taken)], ["left", "right"])
        ends = np.arange(len(rows) + 1, dtype=np.int32) * len(steps)
        same = pa.array(np.zeros(len(rows), np.int64))
        return pa.table([*(rows[f.name] for f in kept), block["subroot"].take(same), block["root"].take(same),
                         pa.ListArray.from_arrays(ends, path)], [*(f.name for f in kept), "subroot", "root", "path"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return placed.groupBy("tree", "block") \
        .cogroup(blocks.select("tree", "block", "subroot", "root", "path").groupBy("tree", "block")) \
        .applyInArrow(paths, f"{schema}, subroot string, root string, path {PATH}")


def merkle_manifest(rows: DataFrame, leaf: Column, key_col: str, group_col: str, carry: dict[str, Column] | None = None,
                    fanout: int = FANOUT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(key, leaf, subroot, root, path)`` for every row, and the columns of ``carry``.

    ``leaf`` is the row's digest, such as ``record_digest`` gives. Within a
    group, rows stand in the order of ``key_col`` (nulls first, equal keys by
    their digest). Runs of ``fanout`` nodes, the last one maybe shorter, are
    hashed until one is left: the group's ``subroot``. Subroots, in the order
    of their groups' UTF-8 bytes (null first), lead to ``root`` in the same
    way. A step of ``path`` has the digests left and right of the row's node in
    its run. Repeated rows have leaves of their own. No rows give no rows.
    """
    carry, size = carry or {}, _block_size(fanout, block_rows)
    group = F.col(group_col).cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(key_col).alias("key"),
                         leaf.alias("leaf"), F.struct(F.lit(0), *[c.alias(n) for n, c in carry.items()]).alias("carry"))
    placed = _placed(leaves, size)
    blocks = _exchanged(_block_roots(placed, fanout, size), fanout)
    groups = _placed(blocks.where(F.col("block") == 0).select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf")), size)
    above = _exchanged(_block_roots(groups, fanout, size), fanout).withColumn("subroot", F.col("root"))
    above = written(_leaf_paths(groups, above, fanout, size), "group-paths").select(
        F.col("key").alias("tree"), F.col("leaf").alias("subroot"), F.col("root").alias("top"), F.col("path").alias("rest"))
    blocks = blocks.join(above, "tree").select("tree", "block", "subroot", F.col("top").alias("root"),
                                               F.concat("path", "rest").alias("path"))
    return _leaf_paths(placed, blocks, fanout, size).select(
        F.col("key").alias(key_col), "leaf", "subroot", "root", "path", *[f"carry.{name}" for name in carry])
