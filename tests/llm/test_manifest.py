"""The Merkle manifest against trees hashed in plain Python. All rows are made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from geozones.llm import merkle

COLUMNS = ("id", "part", "text")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, fanout):
    """The root and, for each node, its path: what stands left and right of it in its run, level by level."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(above):
            run = at - at % fanout
            paths[k].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + fanout])))
            above[k] = at // fanout
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    found = [(i, "large" if i % 3 else "é", f"text {i}") for i in range(100)]
    return found + [(3, None, None), (None, "large", ""), (7, "large", "again"), (7, "large", "again"), (5, "one", "x" * 99_999)]


@pytest.mark.parametrize("fanout,block_rows", [(2, 4), (3, 9), (2, 4096)])
def test_paths_match_plain_trees(spark, rows, fanout, block_rows):
    docs = spark.createDataFrame(rows, "id long, part string, text string").withColumn("tree", F.lit("a clashing name"))
    digest = merkle.record_digest(*[F.col(c) for c in COLUMNS])
    found = merkle.merkle_manifest(docs.repartition(5), digest, "id", "part", {"text": F.col("text")}, fanout, block_rows)
    want, groups = [], sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in groups:
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[g] = own, *tree([leaf(r) for r in own], fanout)
    root, tops = tree([trees[g][1] for g in groups], fanout)
    for g, top in zip(groups, tops):
        own, subroot, paths = trees[g]
        want += [(r[0], leaf(r), subroot, root, p + top, r[2]) for r, p in zip(own, paths)]
    got = [(r["id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]], r["text"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_only_changed_rows_miss_the_root(spark, rows):
    docs = spark.createDataFrame(rows, "id long, part string, text string")
    changed = F.when(F.col("id") % 10 == 4, F.lit("tampered")).otherwise(F.col("text"))
    checked = merkle.record_digest(F.col("id"), F.col("part"), changed)
    found = merkle.merkle_manifest(docs, merkle.record_digest(*[F.col(c) for c in COLUMNS]), "id", "part", {"now": checked})
    for r in found.select("id", (merkle.folded_root(F.col("now"), F.col("path")) == F.col("root")).alias("same")).collect():
        assert r["same"] == (r["id"] is None or r["id"] % 10 != 4)


def test_one_row_is_its_own_root_and_none_give_none(spark):
    docs = spark.createDataFrame([(1, "a", "b")], "id long, part string, text string")
    digest = merkle.record_digest(*[F.col(c) for c in COLUMNS])
    row = merkle.merkle_manifest(docs, digest, "id", "part").first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert merkle.merkle_manifest(docs.limit(0), digest, "id", "part").count() == 0
