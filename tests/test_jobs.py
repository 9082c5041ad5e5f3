"""Jobs whose results no check SQL states, checked by brute force on the
smallest dataset or by the properties their purpose promises."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from premises import jobs
from premises.plans import addresses, flags, licensing
from premises.sources.layers import read_layer
from tests import brute


def _areas(spark, root):
    names = ("parks", "parcels", "places", "civic_sites", "osm_elements")
    return flags.flag_areas(*[read_layer(spark, root, n) for n in names])


def test_flag_parcels_matches_brute_force(spark, small):
    areas = [a.rings for a in _areas(spark, small).select("rings").collect()]
    got = {r.parcel_id: (r.flagged, r.flag_text) for r in jobs.flag_parcels(spark, small).collect()}
    parcels = read_layer(spark, small, "parcels").select("parcel_id", "rings").collect()
    assert len(got) == len(parcels)
    for p in parcels:
        want = p.rings is not None and any(brute.polygon_distance(p.rings, a) <= flags.FLAG_RADIUS_M for a in areas)
        assert got[p.parcel_id] == (want, "True" if want else "False")


def test_flagged_parcels_by_county_adds_up(spark, small):
    per_parcel = pd.DataFrame([r.asDict() for r in jobs.flag_parcels(spark, small).collect()])
    counties = read_layer(spark, small, "parcels").select("parcel_id", "county_name").toPandas()
    merged = counties.merge(per_parcel, on="parcel_id")
    want = merged.groupby("county_name").agg(parcels=("parcel_id", "size"), flagged=("flagged", "sum"))
    got = jobs.flagged_parcels_by_county(spark, small).toPandas().set_index("county_name")
    assert got["parcels"].to_dict() == want["parcels"].to_dict()
    assert got["flagged"].to_dict() == want["flagged"].astype(int).to_dict()
    assert (got["share"] - got["flagged"] / got["parcels"]).abs().max() < 1e-12


def test_parcel_adjacency_groups_match_brute_force(spark, small):
    parcels = [p for p in read_layer(spark, small, "parcels").select("parcel_id", "rings").collect() if p.rings]
    pairs = [
        (a.parcel_id, b.parcel_id)
        for i, a in enumerate(parcels)
        for b in parcels[i + 1:]
        if brute.polygon_distance(a.rings, b.rings) == 0.0
    ]
    want = brute.components([p.parcel_id for p in parcels], pairs)
    got = jobs.parcel_adjacency_groups(spark, small).collect()
    assert {r.parcel_id: r.group_id for r in got} == want
    sizes = pd.Series(want).value_counts()
    assert all(r.group_size == sizes[r.group_id] for r in got)


def test_flag_area_clusters_match_brute_force(spark, small):
    areas = _areas(spark, small).select("site_kind", "site_id", "parcel_id", "rings").collect()
    def key(a):
        return (a.site_kind, a.site_id, a.parcel_id is not None, a.parcel_id or 0)

    pairs = [
        (key(a), key(b))
        for i, a in enumerate(areas)
        for b in areas[i + 1:]
        if brute.polygon_distance(a.rings, b.rings) <= 2 * flags.FLAG_RADIUS_M
    ]
    comp = brute.components([key(a) for a in areas], pairs)
    got = {(r.site_kind, r.site_id, r.parcel_id): r for r in jobs.flag_area_clusters(spark, small).collect()}
    assert len(got) == len(areas)
    for a in areas:
        least = comp[key(a)]
        label = f"{least[0]}:{least[1]}:{least[3] if least[2] else ''}"
        row = got[(a.site_kind, a.site_id, a.parcel_id)]
        assert row.cluster_id == label
        assert row.cluster_size == sum(1 for v in comp.values() if v == least)


def test_interior_points_lie_inside_parks(spark, small):
    parks = {p.park_id: p.rings for p in read_layer(spark, small, "parks").collect()}
    pts = jobs.park_interior_points(spark, small).collect()
    assert len(pts) == len(parks)
    for r in pts:
        assert brute.inside(parks[r.park_id], r.x, r.y)
    locs = jobs.build_flag_locations(spark, small).where(F.col("category") == "park").collect()
    assert all(brute.inside(parks[r.site_id], r.x, r.y) for r in locs)


def test_parcel_centroids_of_rectangles(spark, small):
    parcels = {p.parcel_id: p.rings for p in read_layer(spark, small, "parcels").collect() if p.rings}
    got = jobs.parcel_centroids(spark, small).collect()
    assert len(got) == len(parcels)
    for r in got:
        xs = [v.x for v in parcels[r.parcel_id][0]]
        ys = [v.y for v in parcels[r.parcel_id][0]]
        if len(parcels[r.parcel_id]) == 1 and len(set(xs)) == 2 and len(set(ys)) == 2:
            assert r.x == pytest.approx((min(xs) + max(xs)) / 2) and r.y == pytest.approx((min(ys) + max(ys)) / 2)
        assert -115 < r.longitude < -105 and 30 < r.latitude < 45


def test_area_quantiles_are_within_rank_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    from premises.functions import geometry as geo

    areas = read_layer(spark, root, "parcels").where(F.col("rings").isNotNull()).select(
        "county_name", geo.polygon_area(F.col("rings")).alias("a")
    ).toPandas()
    got = jobs.approx_parcel_area_quantiles(spark, root).toPandas().set_index("county_name")
    for county, grp in areas.groupby("county_name"):
        vals = sorted(grp["a"])
        n = len(vals)
        for q, col in ((0.5, "p50_m2"), (0.95, "p95_m2")):
            v = got.loc[county, col]
            lo = sum(1 for x in vals if x < v - 1e-9)
            hi = sum(1 for x in vals if x <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_distinct_within_tolerance_and_exact_when_small(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ap = read_layer(spark, root, "address_points").select("add_system", "full_add").toPandas()
    exact = ap.groupby("add_system", dropna=False)["full_add"].nunique()
    got = jobs.approx_distinct_addresses_by_system(spark, root).toPandas().set_index("add_system")["approx_addresses"]
    assert len(got) == len(exact)
    for system, n in exact.items():
        est = got[system]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_dedup_address_sources_matches_pandas(spark, small):
    ids = jobs.address_ids(spark, small).toPandas()
    lic = jobs.address_license_membership(spark, small).toPandas()
    raw = read_layer(spark, small, "address_points").select("addr_id", "source_uid").toPandas()
    df = raw.merge(ids, on="addr_id").merge(lic, on="addr_id")
    df["rank"] = (df["licensed"] != "yes").astype(int)
    df["key"] = df["source_uid"].fillna("\0null")
    want = df.sort_values(["rank", "mat_id", "addr_id"]).groupby("key", sort=False).head(1)
    got = jobs.dedup_address_sources(spark, small).toPandas()
    assert sorted(got["addr_id"]) == sorted(want["addr_id"])
    report = jobs.address_dedup_report(spark, small).collect()[0]
    assert report.rows_after == len(got) and report.rows_before == len(raw)
    assert report.removed == report.rows_before - report.rows_after


def test_address_table_ids_unique_and_stable(spark, small):
    first = jobs.build_address_table(spark, small)
    rows = first.collect()
    assert len(rows) == len({r.mat_id for r in rows})
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = jobs.build_address_table(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    report = addresses.address_match_rate(first, first).collect()[0]
    assert (report.matched, report.new_ids, report.matched_pct) == (len(rows), 0, 100.0)


def test_pending_merge_keeps_other_rows_and_is_idempotent(spark, small):
    lic, lt, b = [read_layer(spark, small, n) for n in ("licenses", "license_types", "boundaries")]
    areas = _areas(spark, small)
    first = licensing.merge_pending(lic, licensing.enrich_pending_licenses(lic, lt, b, areas)).checkpoint()
    kept = lic.where(~licensing.pending_predicate())
    untouched = first.join(kept.select("lic_id"), "lic_id", "left_semi").select(*lic.columns)
    assert sorted(map(tuple, untouched.collect()), key=str) == sorted(map(tuple, kept.collect()), key=str)
    assert first.count() == lic.count()
    second = licensing.merge_pending(first, licensing.enrich_pending_licenses(first, lt, b, areas))
    cols = first.columns
    assert sorted(map(tuple, second.select(*cols).collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
