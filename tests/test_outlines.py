"""Outlines against the distance of random places. All shapes are made up for the tests."""

from __future__ import annotations

import cmath
import math
import random

import pytest

from premises import jobs
from premises.operators.outlines import outline
from premises.plans import flags
from tests import brute

REACH = 60.96


def ring(*points):
    return [{"x": x + 4e5, "y": y + 4.5e6} for x, y in [*points, points[0]]]


def turned(rings, angle):
    turn = lambda p: (complex(p["x"] - 4e5, p["y"] - 4.5e6)) * cmath.exp(1j * angle)
    return [[{"x": turn(p).real + 4e5, "y": turn(p).imag + 4.5e6} for p in r] for r in rings]


SQUARE = [ring((0, 0), (50, 0), (50, 30), (0, 30))]
SHAPES = {
    "square": SQUARE,
    "turned": turned(SQUARE, 0.7),
    "thin": [ring((0, 0), (200, 0.5), (0, 1))],
    "u": [ring((0, 0), (300, 0), (300, 250), (260, 250), (260, 40), (40, 40), (40, 250), (0, 250))],
    "u_closing": [ring((0, 0), (260, 0), (260, 250), (150, 250), (150, 210), (220, 210), (220, 40), (40, 40), (40, 210), (70, 210), (70, 250), (0, 250))],
    "hole": [ring((0, 0), (400, 0), (400, 400), (0, 400)), ring((50, 50), (350, 50), (350, 350), (50, 350))],
    "small_hole": [ring((0, 0), (200, 0), (200, 200), (0, 200)), ring((50, 50), (150, 50), (150, 150), (50, 150))],
    "parts": [ring((0, 0), (50, 0), (50, 50), (0, 50)), ring((150, 20), (200, 20), (200, 70), (150, 70))],
    "far_parts": [ring((0, 0), (50, 0), (50, 50), (0, 50)), ring((500, 0), (550, 0), (550, 50), (500, 50))],
    "touching_parts": [ring((0, 0), (50, 0), (50, 50), (0, 50)), ring((50, 0), (90, 0), (90, 50), (50, 50))],
    "straight_vertices": [ring((0, 0), (20, 0), (40, 0), (60, 0), (60, 30), (30, 30), (0, 30))],
    "round": [ring(*[(90 * math.cos(i / 30), 90 * math.sin(i / 30)) for i in range(188)])],
}


@pytest.mark.parametrize("name", SHAPES)
def test_outline_holds_what_is_within_reach(name):
    rings, rng = SHAPES[name], random.Random(2)
    found = [[{"x": x, "y": y} for x, y in r] for r in outline(rings, REACH)]
    assert found and all(r[0] == r[-1] for r in found)
    vertices = [p for r in found for p in r]
    assert all(abs(brute.point_distance(rings, p["x"], p["y"]) - REACH) < 0.01 for p in vertices)
    xs, ys = [p["x"] for p in vertices], [p["y"] for p in vertices]
    places = [(rng.uniform(min(xs), max(xs)), rng.uniform(min(ys), max(ys))) for _ in range(1500)]
    places += [(p["x"] + rng.uniform(-0.3, 0.3), p["y"] + rng.uniform(-0.3, 0.3)) for p in rng.choices(vertices, k=1500)]
    for x, y in places:
        distance = brute.point_distance(rings, x, y)
        if abs(distance - REACH) > 0.1:
            assert brute.inside(found, x, y) == (distance < REACH), (x, y, distance)
    edges = [(r[i], r[i + 1], n, i, len(r) - 1) for n, r in enumerate(found) for i in range(len(r) - 1)]
    point = lambda p: (p["x"] - 4e5, p["y"] - 4.5e6)
    for k, (a, b, n, i, size) in enumerate(edges):
        for c, d, m, j, _ in edges[k + 1 :]:
            if n != m or j - i not in (1, size - 1):
                assert not brute.segments_meet(point(a), point(b), point(c), point(d)), (a, b, c, d)


def test_shapes_without_ground():
    assert outline([], REACH) == outline([[]], REACH) == outline([ring((1, 1))], REACH) == []


def test_published_shapes_follow_the_flag_areas(spark, small):
    shapes = jobs.publish_flag_area_shapes(spark, small).collect()
    areas = jobs.load_flag_areas(spark, small).collect()
    key = lambda r: (r["site_kind"], r["site_id"], r["parcel_id"])
    assert sorted(map(key, shapes), key=str) == sorted(map(key, areas), key=str)
    own = {key(r): r["rings"] for r in areas}
    for r in shapes:
        box = [(p["x"], p["y"]) for ring in own[key(r)] for p in ring]
        reached = [(p["x"], p["y"]) for ring in r["rings"] for p in ring]
        for side in (0, 1):
            assert min(p[side] for p in reached) == pytest.approx(min(p[side] for p in box) - flags.FLAG_RADIUS_M, abs=0.1)
        assert r["area_m2"] > math.pi * flags.FLAG_RADIUS_M**2
