"""Runs that store their results: what they report, store and publish."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from premises import jobs, refresh
from premises.plans import audits, licensing, publishing
from premises.sources.layers import read_layer


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refresh_reports_what_the_single_jobs_give(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    if not os.path.isdir(root):
        pytest.skip(f"no {name} dataset")
    report = {r["measure"]: r["value"] for r in refresh.full_refresh(spark, root).collect()}
    changes, flagged = jobs.reconcile_roster(spark, root), jobs.flag_parcels(spark, root)
    aside = jobs.unknown_license_codes(spark, root).count()
    audit = {r["check"]: r["unmatched"] for r in jobs.audit_license_addresses(spark, root).collect()}
    unmatched = jobs.validate_proposed_addresses(spark, root)
    assert report == {
        "flag_locations": jobs.build_flag_locations(spark, root).count(),
        "flag_areas": jobs.build_flag_areas(spark, root).count(),
        "parcels": flagged.count(),
        "flagged_parcels": flagged.where("flagged").count(),
        "addresses_set_aside": jobs.address_point_quarantine(spark, root).count(),
        "licenses_set_aside": aside,
        "licenses_enriched": read_layer(spark, root, "licenses").count() - aside,
        "licenses_to_remove": changes.where("action = 'remove'").count(),
        "licenses_to_add": changes.where("action = 'add'").count(),
        "license_addresses_unmatched": audit["address"],
        "license_address_cities_unmatched": audit["address_city"],
        "proposed_addresses_unmatched": unmatched.where("check = 'address'").count(),
        "proposed_address_cities_unmatched": unmatched.where("check = 'address_city'").count(),
    }
    stored = spark.read.parquet(jobs.output_dir(spark, root, "refresh/parcels"))
    assert stored.count() == report["parcels"]


def test_jobs_store_the_columns_they_write(spark, small):
    zones = {r["lic_id"]: r["comp_zone"] for r in jobs.assign_zones(spark, small).collect()}
    table = spark.read.parquet(jobs.output_dir(spark, small, "license_zones"))
    assert {r["lic_id"]: r["comp_zone"] for r in table.collect()} == zones
    assert set(read_layer(spark, small, "licenses").columns) < set(table.columns)


def test_listed_licenses_follow_the_roster(spark):
    # Licenses, roster lines and addresses made up for this test.
    licenses = spark.createDataFrame(
        [(1, "AB1", "One", "1 Main St", (0.0, 0.0)), (2, "AB2", "Two", "2 Main St", (1.0, 0.0)), (3, None, "Three", None, None)],
        "lic_id long, lic_number string, dba_name string, address string, point struct<x:double,y:double>",
    )
    line = ("ab9", "new", "holder", "3 o'main st", "active", "2026-01", None)
    roster = spark.createDataFrame(
        [("ab1", "one", "holder", "1 main st", "active", "2026-01", None), line, line, ("zz1", "odd", "holder", "nowhere", "active", "2026-01", None)],
        "license_no string, dba_name string, holder_name string, premise_address string, license_status string, period string, issued_on date",
    )
    points = spark.createDataFrame(
        [(8, "3 OMain St", (8.0, 8.0)), (7, "3 O'Main St", (7.0, 7.0)), (6, "3 O'Main St", None)], "addr_id long, full_add string, point struct<x:double,y:double>"
    )
    types = spark.createDataFrame([("AB",), ("AB",)], "type_code string")
    listed = publishing.listed_licenses(licenses, audits.reconcile_roster(roster, licenses), points)
    known, aside = publishing.split_by_code(listed, types)
    rows = {(r["source"], r["lic_id"], r["lic_number"], r["point"] and r["point"]["x"]) for r in known.collect()}
    assert rows == {("kept", 1, "AB1", 0.0), ("added", None, "AB9", 7.0)} and known.count() == 2
    assert {(r["lic_number"], r["reason"]) for r in aside.collect()} == {(None, "no_number"), ("ZZ1", "unknown_code")}


def test_published_layer_has_every_derived_column(spark, small):
    layer = refresh.publish_license_layer(spark, small)
    assert layer.columns == list(publishing.LAYER_COLUMNS)
    fresh = jobs.enrich_licenses(spark, small).select("lic_id", F.col("comp_zone").alias("zone"), F.col("county").alias("there"))
    kept = layer.where("source = 'kept'")
    assert kept.count() > 0
    assert kept.join(fresh, "lic_id").where("comp_zone <=> zone AND county <=> there").count() == kept.count()
    assert layer.where(licensing.license_type(F.col("lic_number")) != F.col("lic_type")).count() == 0
