"""Shared areas of polygons and the fate of parcels, on shapes made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from premises.functions import geometry as geo
from tests import brute

RINGS = "array<array<struct<x: double, y: double>>>"


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def staircase(rng):
    """A ring on whole coordinates whose sides run along the axes, often through each other."""
    xs, ys = [rng.randrange(8) for _ in range(4)], [rng.randrange(8) for _ in range(4)]
    return [p for i in range(4) for p in ((xs[i], ys[i]), (xs[(i + 1) % 4], ys[i]))]


def floats(rings):
    return [[(float(x), float(y)) for x, y in ring] for ring in rings]


def test_shared_area_equals_counting_squares(spark):
    rng = random.Random(7)
    shapes = [[staircase(rng) for _ in range(rng.choice([1, 1, 2]))] for _ in range(240)]
    rows = [(i, floats(shapes[i]), floats(shapes[i + 1])) for i in range(0, 240, 2)]
    df = spark.createDataFrame(rows, f"i int, a {RINGS}, b {RINGS}")
    area = geo.overlap_area(geo.ring_edges(F.col("a")), geo.ring_edges(F.col("b")))
    as_points = lambda rings: [[{"x": x, "y": y} for x, y in ring] for ring in rings]
    for i, found in df.select("i", area).collect():
        a, b = as_points(shapes[i]), as_points(shapes[i + 1])
        squares = sum(brute.inside(a, x + 0.5, y + 0.5) and brute.inside(b, x + 0.5, y + 0.5) for x in range(8) for y in range(8))
        assert found == pytest.approx(squares, abs=1e-9)


def test_shared_area_of_slanted_and_crossing_shapes(spark):
    diamond, bow = [(0, -1), (1, 0), (0, 1), (-1, 0)], [(0, 0), (2, 2), (2, 0), (0, 2)]
    cases = [([diamond], [box(-1, -1, 1, 1)], 2.0), ([diamond], [box(0, 0, 5, 5)], 0.5), ([bow], [bow], 2.0), ([bow], [box(0, 0, 1, 2)], 1.0), ([diamond], [box(2, 2, 3, 3)], 0.0), ([], [diamond], 0.0)]
    df = spark.createDataFrame([(floats(a), floats(b), e) for a, b, e in cases], f"a {RINGS}, b {RINGS}, expected double")
    area = geo.overlap_area(geo.ring_edges(F.col("a")), geo.ring_edges(F.col("b")))
    assert all(found == pytest.approx(expected, abs=1e-12) for found, expected in df.select(area, "expected").collect())
