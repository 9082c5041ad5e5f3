"""Sinks, snapshots and streams: round trips, reruns and resumes."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from premises import jobs
from premises.plans import addresses, audits, licensing
from premises.sources import files, tables
from premises.sources.layers import read_layer
from premises.streaming import feeds


def test_csv_round_trip_without_index(spark, scratch):
    df = spark.createDataFrame([(1, "a b", "x"), (2, "c,d", None)], "id int, s string, t string")
    path = files.write_csv(df, f"{scratch}/out")
    back = files.read_csv(spark, path, schema="id int, s string, t string")
    assert sorted(map(tuple, back.collect())) == [(1, "a b", "x"), (2, "c,d", None)]
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline().strip()
    assert header == "id,s,t"


def test_snapshot_rerun_replaces_its_date_and_latest_follows_newest(spark, scratch):
    a = spark.createDataFrame([(1,), (2,)], "v int")
    b = spark.createDataFrame([(3,)], "v int")
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    tables.publish_snapshot({"layer": a}, scratch, day1)
    first = sorted(os.listdir(f"{scratch}/layer/run_date=20260101"))
    tables.publish_snapshot({"layer": b}, scratch, day2)
    tables.publish_snapshot({"layer": a}, scratch, day2)  # rerun of day 2
    held = sorted((r.run_date, r.v) for r in spark.read.parquet(f"{scratch}/layer").collect())
    assert held == [(20260101, 1), (20260101, 2), (20260102, 1), (20260102, 2)]
    assert sorted(os.listdir(f"{scratch}/layer/run_date=20260101")) == first
    assert sorted(r.v for r in spark.read.parquet(f"{scratch}/latest/layer").collect()) == [1, 2]


def test_reconciliation_files(spark, small, scratch):
    result = jobs.reconcile_roster(spark, small)
    paths = audits.write_reconciliation(result, scratch)
    removed = [r.license_no for r in files.read_csv(spark, paths["licenses_to_remove"]).collect()]
    assert removed == sorted(removed)
    assert len(removed) == result.where(F.col("action") == "remove").count()
    added = files.read_csv(spark, paths["licenses_to_add"])
    assert added.count() == result.where(F.col("action") == "add").count()


def test_quarantine_written_apart(spark, small, scratch):
    ap = read_layer(spark, small, "address_points")
    paths = addresses.write_quarantine(ap, scratch)
    bad = spark.read.parquet(paths["quarantine"])
    good = spark.read.parquet(paths["valid"])
    assert bad.count() + good.count() == ap.count()
    assert bad.count() == jobs.address_point_quarantine(spark, small).count()
    assert good.where(F.col("reason").isNotNull()).count() == 0


def test_incremental_license_table_is_safe_to_rerun(spark, small, scratch):
    layer = read_layer(spark, small, "licenses")
    assert jobs.update_license_table(spark, small, scratch) > 0
    first = spark.read.parquet(f"{scratch}/licenses")  # read as it stands
    rows = sorted(map(tuple, first.collect()), key=str)
    assert len(rows) == layer.count()
    settled = layer.where(~licensing.pending_predicate())
    assert first.select(*layer.columns).join(settled.select("lic_id"), "lic_id", "left_semi").exceptAll(settled).count() == 0
    pending = {tuple(r) for r in jobs.enrich_pending_licenses(spark, small).collect()}
    assert {tuple(r) for r in first.where("flag IS NOT NULL").select(*licensing.ENRICHED_COLUMNS).collect()} == pending
    # A rerun changes nothing, so every file stays.
    held = set(first.inputFiles())
    assert jobs.update_license_table(spark, small, scratch) == 0
    assert set(spark.read.parquet(f"{scratch}/licenses").inputFiles()) == held


def test_stream_resumes_and_keeps_latest(spark, small, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    shutil.copy(os.path.join(small, "address_points.parquet"), f"{src}/part-0.parquet")
    state = f"{scratch}/state"
    first = feeds.current_addresses(spark, src, state).collect()
    # A later edit of one source address arrives as a new file.
    row = sorted(first, key=lambda r: r.source_uid)[0]
    ap = read_layer(spark, small, "address_points").where(F.col("addr_id") == row.addr_id)
    newer = ap.withColumn("edited_at", F.col("edited_at") + F.expr("INTERVAL 1 DAY")).withColumn(
        "full_add", F.lit("1 NEW ST")
    )
    newer.coalesce(1).write.parquet(f"{scratch}/tmp_new")
    part = [f for f in os.listdir(f"{scratch}/tmp_new") if f.endswith(".parquet")][0]
    shutil.copy(f"{scratch}/tmp_new/{part}", f"{src}/part-1.parquet")
    second = {r.source_uid: r for r in feeds.current_addresses(spark, src, state).collect()}
    assert len(second) == len(first)
    assert second[row.source_uid].full_add == "1 NEW ST"
    # The stored table, read as it stands, holds one row per key.
    table = spark.read.parquet(f"{state}/address_table/table")
    assert table.count() == table.select("source_uid").distinct().count() == len(second)


def test_replaced_files_start_a_stream_afresh(spark, scratch):
    # Addresses and proposals made up for the test.
    points, proposals = f"{scratch}/address_points.parquet", f"{scratch}/proposed_addresses.parquet"
    at = dt.datetime(2026, 1, 1)

    def replace_points(*rows):
        """The table is one file, which keeps its name."""
        folder = f"{tempfile.mkdtemp(dir=scratch)}/table"
        schema = "source_uid string, addr_id long, edited_at timestamp, loaded_at timestamp, full_add string"
        spark.createDataFrame([(uid, 1, at, at, place) for uid, place in rows], schema).coalesce(1).write.parquet(folder)
        shutil.copyfile(next(f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet")), points)

    def replace_proposals(*rows):
        """The table is a folder, whose files get new names."""
        spark.createDataFrame(rows, "period string, address string, city string").write.mode("overwrite").parquet(proposals)

    def current():
        latest = jobs.latest_address_by_source(spark, scratch).collect()
        review = jobs.proposed_address_feed(spark, scratch).collect()
        return sorted((r["source_uid"], r["full_add"]) for r in latest), [tuple(r) for r in review]

    replace_points(("a", "1 ELM ST"), ("b", "2 ELM ST"))
    replace_proposals(("2026-01", "1 Elm St", "X"), ("2026-01", "3 Elm St", "X"))
    assert current() == ([("a", "1 ELM ST"), ("b", "2 ELM ST")], [("2026-01", 2, 1)])
    replace_points(("a", "1 ELM ST"), ("c", "3 ELM ST"))
    assert current() == ([("a", "1 ELM ST"), ("c", "3 ELM ST")], [("2026-01", 2, 0)])
    replace_proposals(("2026-02", "9 Elm St", "X"))
    assert current() == ([("a", "1 ELM ST"), ("c", "3 ELM ST")], [("2026-02", 1, 1)])
