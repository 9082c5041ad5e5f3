"""Polygons of thousands of vertices, and shapes moved between datums. All shapes are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from premises.operators.spatial_join import NearestSpec, clipped_cells, nearest_by_layer, points_within, prepare_polygons
from tests import brute

RINGS = "rings array<array<struct<x:double,y:double>>>"


def wandering(rng, cx, cy, size, n):
    """A closed ring on whole metres, with level and upright edges, around a centre."""
    points = []
    for i in range(n):
        r = size * (0.7 + 0.3 * rng.random())
        points.append((float(round(cx + r * math.cos(2 * math.pi * i / n))), float(round(cy + r * math.sin(2 * math.pi * i / n)))))
        if i % 3 == 0:
            points.append((points[-1][0] + 5.0, points[-1][1]))
    return [*points, points[0]]


@pytest.mark.parametrize("broadcast", [True, False])
def test_each_point_meets_only_the_edges_of_its_cell(spark, broadcast):
    rng = random.Random(8)
    shapes = [(1, [wandering(rng, 1000, 1000, 900, 1500), wandering(rng, 1000, 1000, 300, 700)]), (2, [wandering(rng, 2600, 900, 700, 900)])]
    corners = rng.sample(shapes[0][1][0] + shapes[0][1][1] + shapes[1][1][0], 60)
    points = [(x + dx, y) for x, y in corners for dx in (0.0, 3.0)] + [(rng.uniform(-100, 3500), rng.uniform(-100, 2100)) for _ in range(120)]
    polygons = prepare_polygons(spark.createDataFrame(shapes, f"pid int, {RINGS}"))
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "k int, point struct<x:double,y:double>")
    expected = {}
    for i, (x, y) in enumerate(points):
        near = [(brute.point_distance([[{"x": a, "y": b} for a, b in r] for r in rings], x, y), pid) for pid, rings in shapes]
        expected[i] = min(((d, p) for d, p in near if d <= 10), default=None)
    found = nearest_by_layer(frame, "k", [NearestSpec("near", polygons, 10.0, 250.0, ["pid"], broadcast_polygons=broadcast)]).collect()
    assert {r["k"]: r["near"] and r["near"]["pid"] for r in found} == {k: v and v[1] for k, v in expected.items()}
    assert {r["k"]: r["near"]["distance_m"] for r in found if r["near"]} == pytest.approx({k: v[0] for k, v in expected.items() if v})
    assert clipped_cells(polygons, 10.0, 250.0).agg(F.max(F.size("_edges"))).first()[0] < 700


def test_polygons_without_points_nearby_are_left_out(spark):
    square = lambda x: [[(x, 0.0), (x + 10, 0.0), (x + 10, 10.0), (x, 10.0), (x, 0.0)]]
    polygons = prepare_polygons(spark.createDataFrame([(i, square(i * 20.0)) for i in range(100)], f"pid int, {RINGS}")).drop("rings")
    points = spark.createDataFrame([(1, (505.0, 5.0)), (2, (15.0, 5.0)), (3, None)], "k int, point struct<x:double,y:double>")
    for few in (True, False):
        found = points_within(points, polygons, 5.0, 50.0, broadcast_polygons=False, few_points=few)
        assert sorted((r["k"], r["pid"], r["distance_m"]) for r in found.collect()) == [(1, 25, 0.0), (2, 0, 5.0), (2, 1, 5.0)]
