"""Geometry expressions against the plain-Python brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from premises.functions import geometry as geo
from tests import brute

# Shapes made up for the tests: a square with a hole, a U shape and a
# two-part polygon.
SQUARE_WITH_HOLE = [
    [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)],
    [(3, 3), (7, 3), (7, 7), (3, 7), (3, 3)],
]
U_SHAPE = [[(0, 0), (9, 0), (9, 9), (6, 9), (6, 3), (3, 3), (3, 9), (0, 9), (0, 0)]]
TWO_PARTS = [[(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)], [(5, 5), (8, 5), (8, 8), (5, 8), (5, 5)]]
SHAPES = [SQUARE_WITH_HOLE, U_SHAPE, TWO_PARTS]

RINGS = "array<array<struct<x:double,y:double>>>"


def _rings(shape):
    return [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in shape]


def _df(spark, shapes):
    return spark.createDataFrame([(i, _rings(s)) for i, s in enumerate(shapes)], f"id int, rings {RINGS}")


def test_point_polygon_distance_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-3, 13), rnd.uniform(-3, 13)) for _ in range(150)] + [(5.0, 5.0), (0.0, 5.0), (3.0, 3.0), (4.5, 9.0)]
    polys = _df(spark, SHAPES).withColumn("e", geo.ring_edges(F.col("rings")))
    p = spark.createDataFrame(pts, "px double, py double")
    got = (
        polys.crossJoin(p)
        .select("id", "px", "py", geo.point_polygon_distance(F.col("e"), F.col("px"), F.col("py")).alias("d"))
        .collect()
    )
    for r in got:
        want = brute.point_distance(_rings(SHAPES[r.id]), r.px, r.py)
        assert r.d == pytest.approx(want, abs=1e-9), (r.id, r.px, r.py)


def test_polygon_distance_matches_brute_force(spark):
    rnd = random.Random(11)
    shapes = []
    for _ in range(25):
        x, y, w, h = rnd.uniform(0, 30), rnd.uniform(0, 30), rnd.uniform(1, 8), rnd.uniform(1, 8)
        shapes.append([[(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]])
    shapes += SHAPES + [[[(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]]]  # a square inside the hole
    df = _df(spark, shapes).withColumn("e", geo.ring_edges(F.col("rings")))
    a = df.select(*[F.col(c).alias("a_" + c) for c in df.columns])
    b = df.select(*[F.col(c).alias("b_" + c) for c in df.columns])
    got = a.crossJoin(b).select(
        "a_id", "b_id", geo.polygon_distance(F.col("a_e"), F.col("a_rings"), F.col("b_e"), F.col("b_rings")).alias("d")
    ).collect()
    for r in got:
        want = brute.polygon_distance(_rings(shapes[r.a_id]), _rings(shapes[r.b_id]))
        assert r.d == pytest.approx(want, abs=1e-9), (r.a_id, r.b_id)


def test_area_and_centroid_with_hole(spark):
    row = _df(spark, [SQUARE_WITH_HOLE, TWO_PARTS]).select(
        geo.polygon_area(F.col("rings")).alias("a"), geo.polygon_centroid(F.col("rings")).alias("c")
    ).collect()
    assert row[0].a == pytest.approx(100 - 16)
    assert (row[0].c.x, row[0].c.y) == (pytest.approx(5.0), pytest.approx(5.0))
    assert row[1].a == pytest.approx(4 + 9)
    assert row[1].c.x == pytest.approx((4 * 1 + 9 * 6.5) / 13)


def test_interior_point_is_inside(spark):
    rows = _df(spark, SHAPES).select("id", geo.interior_point(F.col("rings")).alias("p")).collect()
    for r in rows:
        assert brute.inside(_rings(SHAPES[r.id]), r.p.x, r.p.y)
        assert brute.point_distance(_rings(SHAPES[r.id]), r.p.x, r.p.y) == 0.0


def test_bbox(spark):
    r = _df(spark, [U_SHAPE]).select(*[v.alias(k) for k, v in geo.bbox(F.col("rings")).items()]).collect()[0]
    assert (r.min_x, r.min_y, r.max_x, r.max_y) == (0, 0, 9, 9)
