"""Relational operators and file sources on hand-made rows."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from premises.operators import relational as rel
from premises.plans import addresses, flags
from premises.sources import files


def test_update_where_leaves_other_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "X")], "id int, county string")
    out = rel.update_where(df, F.col("county").isNull() | (F.col("county") == ""), lambda d: d.withColumn("county", F.lit("NEW")))
    assert sorted(map(tuple, out.collect())) == [(1, "NEW"), (2, "NEW"), (3, "X")]


def test_append_to_schema_target_wins(spark):
    target = spark.createDataFrame([(1, "a")], "id long, name string")
    src = spark.createDataFrame([(2, 9.5)], "id int, extra double")
    out = rel.append_to_schema(target, src)
    assert out.columns == ["id", "name"]
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, None)]


def test_diff_keys_two_ways_with_repeats(spark):
    wanted = spark.createDataFrame([("A",), ("B",), ("B",), ("",)], "k string")
    actual = spark.createDataFrame([("B",), ("C",), ("C",)], "k string")
    got = sorted(map(tuple, rel.diff_keys(wanted, actual, "k").collect()))
    assert got == [("", "add"), ("A", "add"), ("C", "remove")]


def test_missing_keys_is_distinct(spark):
    left = spark.createDataFrame([("A",), ("A",), (None,), ("B",)], "k string")
    right = spark.createDataFrame([("B",)], "k string")
    assert [r.k for r in rel.missing_keys(left, right, "k").collect()] == ["A"]


def test_missing_keys_are_searched_where_the_other_side_is_read(spark, monkeypatch):
    left = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("c",), ("c",), (None,)], "k string")
    few = rel.missing_keys(left, right, "k")
    assert "LeftSemi" in few._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(rel, "BROADCAST_MAX_KEYS", 1)
    many = rel.missing_keys(left, right, "k")
    assert "LeftSemi" not in many._jdf.queryExecution().executedPlan().toString()
    assert [r.k for r in few.collect()] == [r.k for r in many.collect()] == ["b"]


def test_keep_preferred_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), ("x", 5, "c"), ("x", 3, "d")], "k string, o int, v string")
    got = set(map(tuple, rel.keep_preferred(df, "k", [F.col("o")]).collect()))
    assert got == {(None, 1, "a"), ("x", 3, "d")}


def test_preview_rows_with_offset(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "i int")
    assert [r.i for r in rel.preview_rows(df, ["i"], n=3, offset=2).collect()] == [2, 3, 4]


def test_read_osm_elements_and_playgrounds(spark, scratch):
    # A saved map-service response, made up for the test.
    response = {"elements": [
        {"type": "node", "id": 1, "lat": 40.0, "lon": -111.0, "tags": {"leisure": "playground", "name": "P1"}},
        {"type": "way", "id": 2, "center": {"lat": 40.1, "lon": -111.1}, "tags": {"leisure": "playground", "access": "private"}},
        {"type": "way", "id": 3, "center": {"lat": 40.2, "lon": -111.2}, "tags": {"leisure": "playground", "access": "Private"}},
        {"type": "relation", "id": 4, "center": {"lat": 40.3, "lon": -111.3}, "tags": {"leisure": "playground"}},
        {"type": "node", "id": 1, "lat": 40.0, "lon": -111.0, "tags": {"leisure": "playground", "name": "P1"}},
    ]}
    path = os.path.join(scratch, "page1.json")
    with open(path, "w") as fh:
        json.dump(response, fh)
    elements = files.read_osm_elements(spark, path)
    assert elements.count() == 5
    public = flags.public_playgrounds(elements).collect()
    # Exact-case access values only: 'Private' stays public; relations and repeats drop.
    assert sorted((r.element_id, r.lat) for r in public) == [(1, 40.0), (3, 40.2)]


def test_read_roster_csv_by_period(spark, scratch):
    for period, rows in (("2026-01", ["A1,X"]), ("2026-02", ["B2,Y", "B2,Y"])):
        folder = os.path.join(scratch, "roster", f"period={period}")
        os.makedirs(folder)
        with open(os.path.join(folder, "sheet.csv"), "w") as fh:
            fh.write("license_no,dba_name\n" + "\n".join(rows) + "\n")
    df = files.read_roster_csv(spark, os.path.join(scratch, "roster"), "2026-02")
    assert sorted(map(tuple, df.select("license_no", "dba_name").collect())) == [("B2", "Y"), ("B2", "Y")]


def test_flagged_parcel_count(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, True)], "parcel_id long, flagged boolean")
    assert tuple(flags.flagged_parcel_count(df).collect()[0]) == (3, 2)


def test_rows_kept_per_key_are_joined_where_they_are(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 1, "z")], "k string, o int, v string")
    kept = rel.keep_preferred(df, "k", [F.col("o")])
    other = rel.keep_preferred(df.withColumnRenamed("v", "w"), "k", [-F.col("o")]).drop("o")
    joined = kept.join(other, "k")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert set(map(tuple, joined.collect())) == {("a", 1, "y", "x"), ("b", 1, "z", "z")}


def test_license_keys_are_sent_out_if_few(spark, monkeypatch):
    points = spark.createDataFrame([(1, "1 O'NEIL ST"), (2, "2 ELM ST"), (3, None)], "addr_id int, full_add string")
    licenses = spark.createDataFrame([("1 O'NEIL ST,",), ("9 ASH ST",), (None,)], "address string")
    for most, sent in ((2, True), (1, False)):
        monkeypatch.setattr(addresses, "BROADCAST_MAX_KEYS", most)
        found = addresses.with_license_membership(points, licenses)
        assert ("ResolvedHint (strategy=broadcast)" in found._jdf.queryExecution().analyzed().toString()) == sent
        assert dict(found.select("addr_id", "licensed").collect()) == {1: "yes", 2: "no", 3: "no"}
