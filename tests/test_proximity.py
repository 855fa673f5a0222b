"""Grid radius join, neighbour counts and chain components against brute force."""

import itertools
import math
import random

from pyspark.sql import functions as F

from geozones.functions.geo import EARTH_RADIUS_KM
from geozones.operators.components import components, connected_components
from geozones.operators.density import density_zones
from geozones.operators.lookups import lookup_join
from geozones.operators.neighbours import Grid, radius_pairs


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def _points(n=80, seed=5):
    rnd = random.Random(seed)
    pts = [(45.75 + rnd.gauss(0, 0.001), 4.85 + rnd.gauss(0, 0.0015)) for _ in range(n)]
    pts += [(0.0, 179.9995), (0.0, -179.9995), (89.9999, 10.0), (89.9999, -170.0)]  # antimeridian and pole
    pts += [pts[0], pts[0]]  # repeated coordinates
    pts += [(45.7534 + rnd.gauss(0, 0.0001), 4.8534 + rnd.gauss(0, 0.0001)) for _ in range(150)]  # a dense hotspot
    pts += [(45.76 + i * 0.00044, 4.86) for i in range(12)]  # a chain of single steps
    return pts


def _frame(spark, pts):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "row_seq long, lat double, long double")


def test_radius_pairs_equal_brute_force(spark):
    pts = _points()
    got = {(r["src"], r["dst"]) for r in radius_pairs(_frame(spark, pts), 0.05, "row_seq").collect()}
    want = {(i, j) for i, j in itertools.combinations(range(len(pts)), 2) if hav(pts[i], pts[j]) <= 0.05}
    assert got == want
    strict = {(r["src"], r["dst"]) for r in radius_pairs(_frame(spark, pts), 0.05, "row_seq", strict=True).collect()}
    assert strict == {(i, j) for i, j in want if hav(pts[i], pts[j]) < 0.05}


def test_radius_join_has_no_cartesian_product(spark):
    plan = radius_pairs(_frame(spark, _points(10)), 0.05, "row_seq")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _linked_behind_representatives(radius=0.05):
    """Two close groups whose least ids are farther apart than the radius."""
    step = Grid(45.0, 46.0).contraction_steps(radius / 4)[0]
    return [((round(45.75 / step) + parts) * step, 4.85) for parts in (0.1, 0.9, 8.9, 8.1)]


def dbscan(pts, radius, min_points):
    """(is_core, zone) of each point by the textbook rules."""
    near = [[j for j, q in enumerate(pts) if hav(p, q) <= radius] for p in pts]
    core = [len(n) >= min_points for n in near]
    zone = {}
    for i in range(len(pts)):
        if core[i] and i not in zone:
            zone[i], open_points = i, [i]
            while open_points:
                for j in near[open_points.pop()]:
                    if core[j] and j not in zone:
                        zone[j] = i
                        open_points.append(j)
    for i in range(len(pts)):
        if not core[i] and (found := [(hav(pts[i], pts[j]), j) for j in near[i] if core[j]]):
            zone[i] = zone[min(found)[1]]
    return [(core[i], zone.get(i)) for i in range(len(pts))]


def test_density_zones_equal_plain_dbscan(spark):
    for seed, min_points in ((5, 4), (6, 10), (7, 1), (8, 12)):
        pts = _points(seed=seed)
        pts += [(45.77, 4.87)] * min_points + [(45.77, 4.87 + s * 0.0005) for s in (-1, 1)]  # a lone position and its border
        want = dbscan(pts, 0.05, min_points)
        rows = density_zones(_frame(spark, pts), "row_seq", 0.05, min_points).collect()
        assert len(rows) == len(pts)
        for r in rows:
            is_core, zone = want[r["row_seq"]]
            assert (r["is_core"], r["zone"]) == (is_core, zone)
            assert r["n_members"] == (None if zone is None else sum(z == zone for _, z in want))


def test_density_zones_of_groups_whose_least_ids_are_far_apart(spark):
    rows = density_zones(_frame(spark, _linked_behind_representatives()), "row_seq", 0.05, 2).collect()
    assert [(r["is_core"], r["zone"], r["n_members"]) for r in rows] == [(True, 0, 4)] * 4


def test_density_zones_of_no_points(spark):
    assert density_zones(_frame(spark, _points(3)).limit(0), "row_seq", 0.05, 10).count() == 0


def test_components_of_a_long_chain(spark):
    n = 200
    nodes = spark.range(n).select(F.col("id").alias("node"))
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    out = connected_components(nodes, edges, "node").collect()
    assert {r["component"] for r in out} == {0}


def test_components_in_one_task_and_in_rounds(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(220)] + [(7, 7)]
    nodes, edges = spark.range(300).toDF("node"), spark.createDataFrame(pairs, "src long, dst long")
    rounds = {tuple(r) for r in connected_components(nodes, edges).collect()}
    for task_edges in (0, 1000):
        assert {tuple(r) for r in components(nodes, edges, task_edges=task_edges).collect()} == rounds
    assert components(nodes, edges.limit(0)).where("node = component").count() == 300


def test_growing_lookups_are_not_gathered_on_the_driver(spark):
    rows, lookup = spark.range(100).selectExpr("id", "id % 7 AS key"), spark.range(7).selectExpr("id AS key", "id * 2 AS twice")
    found = lookup_join(rows, lookup, ["key"], "id", growing=True)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["id"], r["twice"]) for r in found.collect()} == {(i, i % 7 * 2) for i in range(100)}


def test_components_may_name_their_nodes_component(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "component string")
    edges = spark.createDataFrame([("b", "a")], "src string, dst string")
    found = components(nodes, edges, "component").toDF("node", "least")
    assert {tuple(r) for r in found.collect()} == {("a", "a"), ("b", "a"), ("c", "c")}
