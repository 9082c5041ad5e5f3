"""Results that must hold for odd rows, reruns and later sessions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from premises import jobs
from premises.functions import geometry as geo
from premises.operators.spatial_join import NearestSpec, nearest_by_layer, nearest_unbounded, prepare_polygons
from premises.plans import addresses, history
from premises.sources import tables
from premises.sources.layers import read_layer
from premises.streaming.latest import run_batches

POINT = "point struct<x:double,y:double>"
RINGS = "rings array<array<struct<x:double,y:double>>>"


def square(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def test_hole_touching_the_shell_subtracts(spark):
    hole = [(0.0, 4.0), (4.0, 2.0), (4.0, 6.0), (0.0, 4.0)]  # one corner lies on the shell
    shapes = spark.createDataFrame([([square(0.0, 0.0, 10.0), hole],), ([hole, square(0.0, 0.0, 10.0)],), ([square(0.0, 0.0, 10.0), square(3.0, 3.0, 4.0)],)], RINGS)
    assert [r[0] for r in shapes.select(geo.polygon_area(F.col("rings"))).collect()] == pytest.approx([92.0, 92.0, 84.0])


@pytest.mark.parametrize("broadcast", [True, False])
def test_repeated_and_missing_keys_keep_their_own_nearest_polygon(spark, broadcast):
    polygons = prepare_polygons(spark.createDataFrame([(1, [square(0.0, 0.0, 10.0)]), (2, [square(500.0, 0.0, 10.0)])], f"pid int, {RINGS}"))
    points = spark.createDataFrame([(7, (5.0, 5.0)), (7, (505.0, 5.0)), (7, (250.0, 5.0)), (None, (5.0, 5.0)), (8, None)], f"k int, {POINT}")
    found = nearest_by_layer(points, "k", [NearestSpec("near", polygons, 1.0, 100.0, ["pid"], broadcast_polygons=broadcast)])
    rows = [(r["k"], r["point"] and r["point"]["x"], r["near"] and r["near"]["pid"]) for r in found.collect()]
    assert sorted(rows, key=str) == sorted([(7, 5.0, 1), (7, 505.0, 2), (7, 250.0, None), (None, 5.0, 1), (8, None, None)], key=str)


def test_nearest_at_any_distance(spark):
    polygons = prepare_polygons(spark.createDataFrame([(1, [square(0.0, 0.0, 10.0)])], f"pid int, {RINGS}"))
    points = spark.createDataFrame([(1, (5e8, 0.0)), (2, (-50.0, 0.0)), (3, None), (4, (float("nan"), 0.0))], f"k int, {POINT}")
    near = nearest_unbounded(points, "k", polygons, ["pid"], [], 10.0, 1000.0)
    assert {r["k"]: r["nearest"]["distance_m"] for r in near.collect()} == pytest.approx({1: 5e8 - 10, 2: 50.0})
    none = nearest_unbounded(points, "k", polygons.where("pid > 1"), ["pid"], [], 10.0, 1000.0)
    assert none.select("nearest.distance_m").collect() == []


def test_old_files_are_streamed(spark, scratch):
    source = f"{scratch}/in"
    for value in (1, 2):
        spark.range(value, value + 1).coalesce(1).write.mode("append").parquet(source)
    parts = [f"{source}/{f}" for f in os.listdir(source) if f.endswith(".parquet")]
    os.utime(parts[0], (time.time() - 90 * 86400,) * 2)
    found = []
    run_batches(spark, source, spark.range(1).schema, lambda batch, _: found.extend(batch.collect()), f"{scratch}/state")
    assert len(found) == 2


def test_profile_counts_instants(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    instants = spark.createDataFrame([(1,), (2,)], "n int").select(F.timestamp_seconds(F.lit(1730617200) + 3600 * F.col("n")).alias("at"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")  # both show 01:00 on the night clocks go back
        assert addresses.address_column_profile(instants).first()["distinct_values"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_address_table_leaves_out_unusable_rows_and_a_second_export_matches_the_first(spark, small):
    table = jobs.build_address_table(spark, small)
    assert table.where(F.col("mat_id").isNull() | (F.col("mat_id") == "") | F.col("mat_id").startswith("_")).count() == 0
    jobs.export_address_table(spark, small).collect()
    second = jobs.export_address_table(spark, small).first()
    assert second["ids"] == second["matched"] == table.count() and second["new_ids"] == 0


def test_snapshot_of_an_earlier_day_reports_its_own_rows(spark, scratch):
    rows = lambda *v: {"layer": spark.createDataFrame([(x,) for x in v], "v int")}
    tables.publish_snapshot(rows(1, 2), scratch, dt.date(2026, 1, 2))
    os.makedirs(f"{scratch}/layer/_new/stopped/run_date=20260103")  # a later day that never finished
    stored = tables.publish_snapshot(rows(3), scratch, dt.date(2026, 1, 1))
    assert [r.v for r in spark.read.parquet(stored["layer"]).collect()] == [3]
    assert sorted(r.v for r in spark.read.parquet(f"{scratch}/latest/layer").collect()) == [1, 2]


def test_crosswalk_names_the_only_candidate(spark):
    first, second = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    rows = [
        (first, "a1", "1 Main St", "X"), (first, "a2", "2 Main St", None), (first, "a3", "3 Main St", "X"), (first, "a4", None, "X"), (first, "a5", "5 Main St", "X"),
        (second, "b1", " 1 MAIN ST", "x"), (second, "b2", "2 main st", None), (second, "b3", "2 Main St", None), (second, "a5", "9 Main St", "Y"), (second, "b4", None, "X"),
    ]
    exports = spark.createDataFrame(rows, "exported_on date, mat_id string, full_add string, city string")
    found = {r["old_mat_id"]: (r["new_mat_id"], r["candidates"]) for r in history.address_id_crosswalk(exports).collect()}
    assert found == {"a1": ("b1", 1), "a2": (None, 2), "a3": (None, 0), "a4": (None, 0)}


def test_history_rebuilds_every_copy(spark, small):
    copies = read_layer(spark, small, "license_copies")
    held, values = set(), ["lic_id", "lic_number", "address", "county", "comp_zone", "flag"]
    changes = history.license_table_history(copies).collect()
    for at in sorted({r["run_at"] for r in changes}):
        own = [r for r in changes if r["run_at"] == at]
        held -= {tuple(r[c] for c in values) for r in own if r["change"] == "gone"}
        held |= {tuple(r[c] for c in values) for r in own if r["change"] == "written"}
        assert held == {tuple(r) for r in copies.where(F.col("run_at") == at).select(*values).distinct().collect()}
