"""Spatial joins, connected components, projection and hex cells."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from premises.functions.hexcell import CELL_AREA_M2, CELL_RADIUS_M, hex_axial, hex_cell, hex_center
from premises.functions.projection import from_lon_lat, to_lon_lat
from premises.operators.components import connected_components
from premises.operators.spatial_join import NearestSpec, nearest_by_layer, polygon_pairs_within, prepare_polygons
from tests import brute

RINGS = "array<array<struct<x:double,y:double>>>"


def _boxes(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x, y, w, h = rnd.uniform(0, 200), rnd.uniform(0, 200), rnd.uniform(2, 30), rnd.uniform(2, 30)
        rows.append((i, f"p{i}", [[{"x": x, "y": y}, {"x": x + w, "y": y}, {"x": x + w, "y": y + h},
                                   {"x": x, "y": y + h}, {"x": x, "y": y}]]))
    return spark.createDataFrame(rows, f"pid long, name string, rings {RINGS}"), rows


@pytest.mark.parametrize("broadcast", [None, True, False], ids=["counted", "broadcast", "shuffled"])
def test_nearest_is_independent_of_cell_size_and_matches_brute_force(spark, broadcast):
    polys, rows = _boxes(spark, 40, 3)
    rnd = random.Random(5)
    pts = [(i, {"x": rnd.uniform(-20, 240), "y": rnd.uniform(-20, 240)}) for i in range(300)] + [(300, None)]
    points = spark.createDataFrame(pts, "id long, point struct<x:double,y:double>")
    prepared = prepare_polygons(polys)
    results = []
    for cell in (7.0, 50.0, 1000.0):
        spec = NearestSpec("near", prepared, 12.0, cell, ["pid"], ["name"], broadcast_polygons=broadcast)
        out = nearest_by_layer(points, "id", [spec]).select("id", "near").collect()
        results.append({r.id: (None if r.near is None else (round(r.near.distance_m, 9), r.near.pid)) for r in out})
    assert results[0] == results[1] == results[2]
    for i, p in pts:
        if p is None:
            assert results[0][i] is None
            continue
        dists = sorted((brute.point_distance(r[2], p["x"], p["y"]), r[0]) for r in rows)
        best = next(((round(d, 9), pid) for d, pid in dists if d <= 12.0), None)
        assert results[0][i] == best


def test_polygon_pairs_match_brute_force(spark):
    polys, rows = _boxes(spark, 60, 9)
    prepared = prepare_polygons(polys.select("pid", "rings"))
    want = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and brute.polygon_distance(a[2], b[2]) <= 5.0:
                want.add((a[0], b[0]))
    for cell in (10.0, 80.0):
        got = polygon_pairs_within(prepared, prepared, 5.0, cell, exclude_self="pid").select("l_pid", "r_pid").collect()
        assert len(got) == len(set(got))
        assert {(r.l_pid, r.r_pid) for r in got} == want


def test_connected_components_with_a_hub(spark):
    rnd = random.Random(1)
    nodes = list(range(400))
    pairs = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(250)]
    pairs += [(0, n) for n in range(300, 400)]  # one hub linked to a quarter of the nodes
    pairs += [(7, 7), (8, 9), (9, 8)]  # self loop and a repeated edge
    v = spark.createDataFrame([(n,) for n in nodes], "node long")
    e = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.node: r.component for r in connected_components(v, e).collect()}
    assert got == brute.components(nodes, pairs)


def test_projection_round_trip_and_central_meridian(spark):
    rnd = random.Random(2)
    rows = [(rnd.uniform(200000, 800000), rnd.uniform(3.9e6, 4.7e6)) for _ in range(200)]
    df = spark.createDataFrame(rows, "x double, y double")
    ll = df.select("x", "y", to_lon_lat(F.col("x"), F.col("y")).alias("ll"))
    back = ll.select("x", "y", from_lon_lat(F.col("ll.lon"), F.col("ll.lat")).alias("b")).collect()
    for r in back:
        assert abs(r.b.x - r.x) < 1e-3 and abs(r.b.y - r.y) < 1e-3
    origin = spark.createDataFrame([(-111.0, 0.0)], "lon double, lat double").select(
        from_lon_lat(F.col("lon"), F.col("lat")).alias("p")
    ).collect()[0].p
    assert origin.x == pytest.approx(500000.0, abs=1e-6) and origin.y == pytest.approx(0.0, abs=1e-6)


def test_hex_cells(spark):
    rnd = random.Random(4)
    rows = [(rnd.uniform(400000, 401000), rnd.uniform(4.5e6, 4.501e6)) for _ in range(500)] + [(None, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    out = df.select(
        "x", "y", hex_cell(F.col("x"), F.col("y")).alias("cell"), hex_axial(F.col("x"), F.col("y")).alias("ax")
    ).select("*", hex_center(F.col("ax.q"), F.col("ax.r")).alias("c")).collect()
    for r in out:
        if r.x is None:
            assert r.cell is None
            continue
        assert len(r.cell) == 15 and r.cell == r.cell.lower()
        # The point lies within the circumradius of its cell's centre.
        assert ((r.c.x - r.x) ** 2 + (r.c.y - r.y) ** 2) ** 0.5 <= CELL_RADIUS_M + 1e-9
    area = 3 * 3 ** 0.5 / 2 * CELL_RADIUS_M**2
    assert area == pytest.approx(CELL_AREA_M2)
