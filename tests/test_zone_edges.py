"""Zone-boundary reports on hand-built layers where licenses sit outside
every zone, on shared edges and near corners."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from premises import jobs

RING = "array<array<struct<x:double,y:double>>>"


def _square(x0, y0, x1, y1):
    return [[{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]]


@pytest.fixture
def layers(spark, scratch):
    # Two zones sharing the edge x = 100 and a county covering only the first; made up for the test.
    boundaries = spark.createDataFrame(
        [
            (1, "zone", "ZA", "G1", _square(0.0, 0.0, 100.0, 100.0)),
            (2, "zone", "ZB", None, _square(100.0, 0.0, 200.0, 100.0)),
            (3, "county", "C1", None, _square(0.0, 0.0, 100.0, 100.0)),
        ],
        f"boundary_id long, layer string, name string, group_name string, rings {RING}",
    )
    stamp = dt.datetime(2024, 1, 1)
    licenses = spark.createDataFrame(
        [
            (10, "BR1", {"x": 50.0, "y": 50.0}, None),  # inside ZA
            (11, "BR2", {"x": 100.0, "y": 50.0}, ""),  # on the shared edge: both zones at 0 m
            (12, "BR3", {"x": 100.5, "y": 50.0}, " "),  # inside ZB, 0.5 m from ZA
            (13, "BR4", {"x": 250.0, "y": 50.0}, "C1"),  # 50 m east of ZB
            (14, "BR5", {"x": 201.0, "y": 50.0}, None),  # exactly 1 m east of ZB
            (15, "BR6", None, None),  # no point
        ],
        "lic_id long, lic_number string, point struct<x:double,y:double>, county string",
    ).withColumn("edited_at", F.lit(stamp))
    root = os.path.join(scratch, "layers")
    boundaries.write.parquet(os.path.join(root, "boundaries.parquet"))
    licenses.write.parquet(os.path.join(root, "licenses.parquet"))
    return root


def test_assign_zones_ties_and_tolerance(spark, layers):
    got = {r.lic_id: (r.comp_zone, r.comp_group) for r in jobs.assign_zones(spark, layers).collect()}
    assert got == {
        10: ("ZA", "G1"),
        11: ("ZA", "G1"),  # tie at 0 m goes to the lower boundary_id
        12: ("ZB", None),  # matched zone without a group keeps NULL
        13: ("", ""),
        14: ("ZB", None),  # exactly 1 m away is within reach
        15: ("", ""),
    }


def test_licenses_outside_zones(spark, layers):
    got = {r.lic_id: (r.nearest_zone, r.nearest_m) for r in jobs.licenses_outside_zones(spark, layers).collect()}
    assert set(got) == {13}
    assert got[13][0] == "ZB" and got[13][1] == pytest.approx(50.0)


def test_licenses_on_zone_edges(spark, layers):
    got = {r.lic_id: (r.zones, r.chosen) for r in jobs.licenses_on_zone_edges(spark, layers).collect()}
    assert got == {11: (2, "ZA"), 12: (2, "ZB")}


def test_pending_backlog_and_stale_counties(spark, layers):
    got = {r.lic_id: r.stuck for r in jobs.pending_license_backlog(spark, layers).collect()}
    assert got == {10: False, 11: False, 12: False, 14: True, 15: True}
    stale = {r.lic_id: (r.stored_county, r.county) for r in jobs.stale_license_counties(spark, layers).collect()}
    assert stale == {13: ("C1", "")}
