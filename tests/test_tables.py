"""Tables replaced and updated in place, read directly as any Spark user would. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from premises.sources import tables

SCHEMA = "k string, at int, v string"


def held(spark, table, *columns):
    return sorted((tuple(r) for r in spark.read.parquet(table).select(*columns).collect()), key=str)


def files_of(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet") and "/_" not in d}


def test_a_rerun_leaves_each_row_once(spark, scratch):
    table = f"{scratch}/out/table"
    for rows in ([(1,), (2,), (2,)], [(3,)], [(3,)], []):
        tables.replace_table(spark.createDataFrame(rows, "v int"), table)
        assert held(spark, table, "v") == sorted(rows)


def test_a_write_stopped_between_its_moves_is_finished(spark, scratch):
    table = f"{scratch}/table"
    tables.replace_table(spark.createDataFrame([(1,)], "v int"), table)
    spark.createDataFrame([(2,)], "v int").write.parquet(f"{scratch}/_new/table/20260101T000000")
    os.makedirs(f"{scratch}/_new/table/20260102T000000/part")  # stopped while it was written
    assert [r.v for r in tables.read_table(spark, table).collect()] == [2]
    assert held(spark, table, "v") == [(2,)]


def test_upsert_keeps_the_greatest_row_per_key(spark, scratch):
    table = f"{scratch}/keyed"
    rows = lambda *r: spark.createDataFrame(r, SCHEMA)
    assert tables.rows_by_key(spark, table) is None
    tables.upsert(rows(*[(f"k{i}", 1, "old") for i in range(50)], ("k1", 3, "late edit"), (None, 9, "no key")), table, "k", ["at"])
    before = files_of(table)
    changes = rows(("k1", 2, "stale"), ("k2", 2, "new"), ("k2", 1, "older"), ("k99", 1, "added"))
    replaced = tables.upsert(changes, table, "k", ["at"])
    expected = {f"k{i}": "old" for i in range(50)} | {"k1": "late edit", "k2": "new", "k99": "added"}
    assert dict(held(spark, table, "k", "v")) == expected and len(held(spark, table, "k")) == len(expected)
    after = files_of(table)
    assert 1 <= replaced <= 2 and len(before - after) <= 2
    assert tables.upsert(changes, table, "k", ["at"]) == 0 and files_of(table) == after


def test_update_and_match_change_only_what_differs(spark, scratch):
    table = f"{scratch}/keyed"
    layer = spark.createDataFrame([(f"k{i}", i, None) for i in range(40)] + [("k3", 3, None), (None, 7, "odd")], SCHEMA)
    tables.match_by_key(layer, table, "k")
    assert held(spark, table, "k", "at", "v") == sorted(map(tuple, layer.collect()), key=str)
    wanted = F.col("at") == 3
    assert tables.update_rows(spark, table, wanted, lambda rows: rows.withColumn("v", F.lit("done"))) == 1
    assert held(spark, table, "k", "at", "v").count(("k3", 3, "done")) == 2
    assert tables.update_rows(spark, table, wanted, lambda rows: rows.withColumn("v", F.lit("done"))) == 0
    kept = layer.where("at = 5")
    tables.match_by_key(kept, table, "k")
    assert held(spark, table, "k", "at") == [("k5", 5)]
