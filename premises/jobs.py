"""Runnable jobs: each takes a session and a dataset root, reads the whole
layers it needs and returns its result as a DataFrame.

Jobs that write (exports, snapshots, streaming tables) put their output
under the shared checkpoint folder of the cluster (``spark.checkpoint.dir``),
in a sub-folder named after the job and the dataset root.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premises.plans import address_links, addresses, audits, flags, history, licensing, parcels, profiles, zoning
from premises.session import lasting_dir
from premises.sources import files, tables
from premises.sources.layers import read_layer, table_path
from premises.streaming import feeds


def output_dir(spark: SparkSession, root: str, job: str) -> str:
    """Where a job's stored results for a dataset folder stand."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return lasting_dir(spark, "premises-output", job, tag)


def stored(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Store a result table in place of the one before and read it back."""
    table = output_dir(spark, root, name)
    tables.replace_table(df, table)
    return spark.read.schema(df.schema).parquet(table)


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_layer(spark, root, n) for n in names]


def load_flag_areas(spark: SparkSession, root: str) -> DataFrame:
    """The flag areas (with their polygons) built from a dataset folder."""
    parks, parcel, places, civic, osm = _read(spark, root, "parks", "parcels", "places", "civic_sites", "osm_elements")
    return flags.flag_areas(parks, parcel, places, civic, osm)


# Zones, grids and licenses -------------------------------------------------

def assign_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone and group of every license; the license table with both columns is stored."""
    lic, b = _read(spark, root, "licenses", "boundaries")
    return stored(spark, root, "license_zones", zoning.assign_zones(lic, b)).select("lic_id", "comp_zone", "comp_group")


def replay_zone_changes(spark: SparkSession, root: str) -> DataFrame:
    return zoning.replay_zone_changes(*_read(spark, root, "licenses", "zone_editions"))


def assign_address_systems(spark: SparkSession, root: str) -> DataFrame:
    """City of every license by address grid; the license table with it is stored."""
    lic, b = _read(spark, root, "licenses", "boundaries")
    return stored(spark, root, "license_cities", zoning.assign_address_systems(lic, b)).select("lic_id", "city")


def license_type_decode(spark: SparkSession, root: str) -> DataFrame:
    lic, lt = _read(spark, root, "licenses", "license_types")
    out = licensing.decode_license_types(lic.select("lic_id", "lic_number"), lt)
    return out.select("lic_id", "lic_type", *licensing.DECODE_COLUMNS)


def unknown_license_codes(spark: SparkSession, root: str) -> DataFrame:
    lic, lt = _read(spark, root, "licenses", "license_types")
    return licensing.unknown_license_codes(lic, lt)


def duplicate_license_numbers(spark: SparkSession, root: str) -> DataFrame:
    return licensing.duplicate_license_numbers(read_layer(spark, root, "licenses"))


def enrich_licenses(spark: SparkSession, root: str) -> DataFrame:
    lic, lt, b = _read(spark, root, "licenses", "license_types", "boundaries")
    stored(spark, root, "licenses_set_aside", licensing.unknown_license_codes(lic, lt))
    out = stored(spark, root, "licenses_enriched", licensing.enrich_licenses(lic, lt, b, load_flag_areas(spark, root)))
    return out.select(*licensing.ENRICHED_COLUMNS)


def enrich_pending_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses waiting for enrichment, enriched; the license table is updated with them.

    The table holds the license layer with its pending rows enriched. Only
    buckets in which a row changed are written anew.
    """
    lic, lt, b = _read(spark, root, "licenses", "license_types", "boundaries")
    out = stored(spark, root, "licenses_newly_enriched", licensing.enrich_pending_licenses(lic, lt, b, load_flag_areas(spark, root)))
    tables.match_by_key(licensing.merge_pending(lic, out), output_dir(spark, root, "license_table"), "lic_id")
    return out.select(*licensing.ENRICHED_COLUMNS)


def update_license_table(spark: SparkSession, root: str, store: str) -> int:
    """Enrich the pending rows of a license table in place; returns how many of its buckets changed.

    The table is ``<store>/licenses``, made from the license layer on the first
    run. Pending rows that cannot be decoded are stored in
    ``<store>/unknown_codes``. Other rows are left as they are, and after a stop
    the table holds either the old or the new rows of a bucket, so a rerun is
    safe.
    """
    lic, lt, b = _read(spark, root, "licenses", "license_types", "boundaries")
    table, areas = f"{store}/licenses", load_flag_areas(spark, root)
    if tables.read_table(spark, table) is None:
        nothing_pending = licensing.enrich_pending_licenses(lic.limit(0), lt, b, areas)
        tables.match_by_key(lic.unionByName(nothing_pending, allowMissingColumns=True), table, "lic_id")
    waiting = tables.read_table(spark, table).where(licensing.pending_predicate())
    tables.replace_table(licensing.unknown_license_codes(waiting, lt), f"{store}/unknown_codes")

    def enrich(rows: DataFrame) -> DataFrame:
        return licensing.enrich_licenses(rows, lt, b, areas, flag_as_yes_no=True)

    return tables.update_rows(spark, table, licensing.pending_predicate(), enrich)


def stale_license_counties(spark: SparkSession, root: str) -> DataFrame:
    lic, b = _read(spark, root, "licenses", "boundaries")
    return licensing.stale_license_counties(lic, b)


def zone_license_summary(spark: SparkSession, root: str) -> DataFrame:
    lic, b, lt = _read(spark, root, "licenses", "boundaries", "license_types")
    return licensing.zone_license_summary(lic, b, lt)


def county_license_summary(spark: SparkSession, root: str) -> DataFrame:
    lic, b, lt = _read(spark, root, "licenses", "boundaries", "license_types")
    return licensing.county_license_summary(lic, b, lt)


def renewal_calendar(spark: SparkSession, root: str) -> DataFrame:
    lic, lt = _read(spark, root, "licenses", "license_types")
    return licensing.renewal_calendar(lic, lt)


def pending_license_backlog(spark: SparkSession, root: str) -> DataFrame:
    lic, b = _read(spark, root, "licenses", "boundaries")
    return licensing.pending_license_backlog(lic, b)


def licenses_outside_zones(spark: SparkSession, root: str) -> DataFrame:
    lic, b = _read(spark, root, "licenses", "boundaries")
    return licensing.licenses_outside_zones(lic, b)


def licenses_on_zone_edges(spark: SparkSession, root: str) -> DataFrame:
    lic, b = _read(spark, root, "licenses", "boundaries")
    return licensing.licenses_on_zone_edges(lic, b)


def licenses_near_sites(spark: SparkSession, root: str) -> DataFrame:
    return licensing.licenses_near_sites(read_layer(spark, root, "licenses"), load_flag_areas(spark, root))


def licenses_per_protected_site(spark: SparkSession, root: str) -> DataFrame:
    return licensing.licenses_per_protected_site(read_layer(spark, root, "licenses"), load_flag_areas(spark, root))


def compliance_review_queue(spark: SparkSession, root: str) -> DataFrame:
    lic, lt = _read(spark, root, "licenses", "license_types")
    return licensing.compliance_review_queue(lic, lt, load_flag_areas(spark, root))


def link_licenses_to_addresses(spark: SparkSession, root: str) -> DataFrame:
    lic, ap = _read(spark, root, "licenses", "address_points")
    return address_links.link_licenses_to_addresses(lic, ap)


def license_address_geocode_check(spark: SparkSession, root: str) -> DataFrame:
    lic, ap = _read(spark, root, "licenses", "address_points")
    return licensing.license_address_geocode_check(lic, ap)


# Protected sites and parcels ----------------------------------------------

def places_of_worship(spark: SparkSession, root: str) -> DataFrame:
    return flags.places_of_worship(read_layer(spark, root, "places")).select("place_id", "name", "category")


def ingest_osm_playgrounds(spark: SparkSession, root: str) -> DataFrame:
    return flags.public_playgrounds(read_layer(spark, root, "osm_elements"))


def playground_projected_points(spark: SparkSession, root: str) -> DataFrame:
    pts = flags.playground_points(read_layer(spark, root, "osm_elements"))
    return pts.select("element_id", F.col("point.x").alias("x"), F.col("point.y").alias("y"))


def park_interior_points(spark: SparkSession, root: str) -> DataFrame:
    return flags.park_interior_points(read_layer(spark, root, "parks")).select("park_id", "x", "y")


def build_flag_locations(spark: SparkSession, root: str) -> DataFrame:
    parks, places, civic, osm = _read(spark, root, "parks", "places", "civic_sites", "osm_elements")
    return flags.flag_locations(parks, places, civic, osm)


def site_parcel_matches(spark: SparkSession, root: str) -> DataFrame:
    parcel, places, civic, osm = _read(spark, root, "parcels", "places", "civic_sites", "osm_elements")
    sites = flags.protected_sites(places, civic, osm)
    return flags.site_parcel_matches(sites, parcel).select("site_kind", "site_id", "parcel_id", "distance_m")


def build_flag_areas(spark: SparkSession, root: str) -> DataFrame:
    """The flag areas; they and the protected sites as points are stored."""
    stored(spark, root, "flag_locations", build_flag_locations(spark, root))
    areas = stored(spark, root, "flag_areas", load_flag_areas(spark, root))
    return areas.select("site_kind", "site_id", "parcel_id", "site_name", "county", "radius_m")


def publish_flag_area_shapes(spark: SparkSession, root: str) -> DataFrame:
    """The flag areas with outlines that include their reach; the latest copy is replaced."""
    return stored(spark, root, "flag_area_shapes", flags.flag_area_shapes(load_flag_areas(spark, root)))


def flag_area_buffers(spark: SparkSession, root: str) -> DataFrame:
    return flags.flag_area_buffers(load_flag_areas(spark, root))


def _flagged_parcels(spark: SparkSession, root: str) -> DataFrame:
    areas = stored(spark, root, "parcels_flagged_by", load_flag_areas(spark, root))
    return flags.flag_parcels(read_layer(spark, root, "parcels"), areas)


def flag_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Every parcel with its flag; the parcel table and the count of flagged ones are stored."""
    out = stored(spark, root, "parcels_flagged", _flagged_parcels(spark, root))
    stored(spark, root, "parcels_flagged_count", flags.flagged_parcel_count(out))
    return out.select(
        "parcel_id", "flagged", F.when(F.col("flagged"), F.lit("True")).otherwise(F.lit("False")).alias("flag_text")
    )


def flagged_parcels_by_county(spark: SparkSession, root: str) -> DataFrame:
    return parcels.flagged_parcels_by_county(_flagged_parcels(spark, root))


def flag_area_clusters(spark: SparkSession, root: str) -> DataFrame:
    return parcels.flag_area_clusters(load_flag_areas(spark, root))


def parcel_adjacency_groups(spark: SparkSession, root: str) -> DataFrame:
    return parcels.parcel_adjacency_groups(read_layer(spark, root, "parcels"))


def reproject_parcel_editions(spark: SparkSession, root: str) -> DataFrame:
    return parcels.reproject_parcel_editions(read_layer(spark, root, "parcel_editions"))


def parcel_lineage(spark: SparkSession, root: str) -> DataFrame:
    return parcels.parcel_lineage(read_layer(spark, root, "parcel_editions"))


def parcel_centroids(spark: SparkSession, root: str) -> DataFrame:
    return parcels.parcel_centroids(read_layer(spark, root, "parcels"))


def approx_parcel_area_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return parcels.approx_parcel_area_quantiles(read_layer(spark, root, "parcels"))


def park_area_by_county(spark: SparkSession, root: str) -> DataFrame:
    return parcels.park_area_by_county(read_layer(spark, root, "parks"))


def parcel_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    parcel, ap = _read(spark, root, "parcels", "address_points")
    return parcels.parcel_number_conflicts(parcel, ap)


def parcels_without_addresses(spark: SparkSession, root: str) -> DataFrame:
    parcel, ap = _read(spark, root, "parcels", "address_points")
    return parcels.parcels_without_addresses(parcel, ap)


def address_points_outside_parcels(spark: SparkSession, root: str) -> DataFrame:
    ap, parcel = _read(spark, root, "address_points", "parcels")
    return parcels.address_points_outside_parcels(ap, parcel)


def publish_flag_snapshot(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Publish the three flag layers under the run date and report row counts.

    Flag locations and flag areas are published first; the flagged parcels
    are then computed from the flag areas just written, so the site-parcel
    search runs once and the published layers agree with each other.
    """
    parks, places, civic, osm, parcel = _read(spark, root, "parks", "places", "civic_sites", "osm_elements", "parcels")
    day = run_date or dt.date.today()
    out_root = output_dir(spark, root, "flag_snapshot")
    stored = tables.publish_snapshot(
        {
            "flag_locations": flags.flag_locations(parks, places, civic, osm),
            "flag_areas": flags.flag_areas(parks, parcel, places, civic, osm),
        },
        out_root,
        day,
    )
    areas = spark.read.parquet(stored["flag_areas"])
    flagged = flags.flag_parcels(parcel, areas).where(F.col("flagged"))
    stored.update(tables.publish_snapshot({"flagged_parcels": flagged}, out_root, day))
    parts = [spark.read.parquet(p).agg(F.count("*").alias("rows")).select(F.lit(n).alias("layer"), "rows")
             for n, p in stored.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Addresses ----------------------------------------------------------------

def address_unit_street_labels(spark: SparkSession, root: str) -> DataFrame:
    return addresses.with_labels(read_layer(spark, root, "address_points")).select("addr_id", "unit", "street")


def address_system_city(spark: SparkSession, root: str) -> DataFrame:
    ap = read_layer(spark, root, "address_points")
    return ap.select("addr_id", addresses.system_city(F.col("add_system"), F.col("city")).alias("city"))


def address_license_membership(spark: SparkSession, root: str) -> DataFrame:
    ap, lic = _read(spark, root, "address_points", "licenses")
    return addresses.with_license_membership(ap.select("addr_id", "full_add"), lic).select("addr_id", "licensed")


def address_group_and_flag(spark: SparkSession, root: str) -> DataFrame:
    ap, b = _read(spark, root, "address_points", "boundaries")
    out = addresses.with_group_and_flag(ap.select("addr_id", "point"), b, load_flag_areas(spark, root))
    return out.select("addr_id", "comp_group", "flag")


def flagged_addresses_by_system(spark: SparkSession, root: str) -> DataFrame:
    ap, b = _read(spark, root, "address_points", "boundaries")
    out = addresses.with_group_and_flag(ap.select("addr_id", "add_system", "point"), b, load_flag_areas(spark, root))
    return profiles.flagged_addresses_by_system(out)


def address_lon_lat(spark: SparkSession, root: str) -> DataFrame:
    return addresses.with_lon_lat(read_layer(spark, root, "address_points")).select("addr_id", "longitude", "latitude")


def address_hex_cells(spark: SparkSession, root: str) -> DataFrame:
    ap = read_layer(spark, root, "address_points")
    return addresses.with_cells(ap).select("addr_id", "cell")


def address_ids(spark: SparkSession, root: str) -> DataFrame:
    return addresses.with_address_ids(read_layer(spark, root, "address_points")).select("addr_id", "mat_id")


def dedup_address_sources(spark: SparkSession, root: str) -> DataFrame:
    ap, lic = _read(spark, root, "address_points", "licenses")
    return addresses.dedup_address_sources(ap, lic).select("source_uid", "addr_id")


def address_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_dedup_report(read_layer(spark, root, "address_points"))


def address_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_column_profile(read_layer(spark, root, "address_points"))


def addresses_per_parcel(spark: SparkSession, root: str) -> DataFrame:
    return addresses.addresses_per_parcel(read_layer(spark, root, "address_points"))


def late_address_rows(spark: SparkSession, root: str) -> DataFrame:
    return addresses.late_address_rows(read_layer(spark, root, "address_points"))


def preview_addresses(spark: SparkSession, root: str) -> DataFrame:
    ap = read_layer(spark, root, "address_points")
    return ap.orderBy("addr_id").limit(5).select("addr_id", "full_add", "add_system")


def address_point_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable address points with a reason; they and the usable ones are stored apart."""
    ap = read_layer(spark, root, "address_points")
    addresses.write_quarantine(ap, output_dir(spark, root, "address_points_checked"))
    _, bad = addresses.split_quarantine(ap)
    return bad.select("addr_id", "reason")


def build_address_table(spark: SparkSession, root: str) -> DataFrame:
    ap, b, lic = _read(spark, root, "address_points", "boundaries", "licenses")
    return addresses.build_address_table(ap, b, load_flag_areas(spark, root), lic)


def address_match_rate_against(spark: SparkSession, root: str, previous_csv: str) -> DataFrame:
    """Address ids of this run against a previous run's CSV export."""
    ap, b, lic = _read(spark, root, "address_points", "boundaries", "licenses")
    current = addresses.build_address_table(ap, b, load_flag_areas(spark, root), lic)
    previous = files.read_csv(spark, previous_csv, columns=["mat_id"])
    return addresses.address_match_rate(current, previous)


def export_address_table(spark: SparkSession, root: str) -> DataFrame:
    """Export the master address table as a dated CSV next to earlier runs and
    report the match rate against the newest earlier export."""
    ap, b, lic = _read(spark, root, "address_points", "boundaries", "licenses")
    mat = addresses.build_address_table(ap, b, load_flag_areas(spark, root), lic)
    folder = output_dir(spark, root, "address_table")
    earlier = files.newest_dated_attempt(spark, folder)
    previous = None if earlier is None else files.read_csv(spark, earlier, columns=["mat_id"])
    day = files.run_date_text(dt.date.today())
    path = files.write_csv(mat, f"{folder}/run_date={day}")
    current = files.read_csv(spark, path, columns=["mat_id"])
    report = addresses.address_match_rate(current, previous if previous is not None else current.limit(0))
    return report.select(F.lit(path).alias("path"), "*")


def license_table_history(spark: SparkSession, root: str) -> DataFrame:
    return history.license_table_history(read_layer(spark, root, "license_copies"))


def address_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids added and removed between exports; the counts per address system are stored beside them."""
    diff = history.address_table_diff(read_layer(spark, root, "address_exports"))
    tables.replace_table(history.address_diff_counts(diff), output_dir(spark, root, "address_diff_counts"))
    return diff


def address_id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return history.address_id_crosswalk(read_layer(spark, root, "address_exports"))


# Roster and proposals -------------------------------------------------------

def ingest_roster(spark: SparkSession, root: str) -> DataFrame:
    return audits.ingest_roster(read_layer(spark, root, "roster")).select(*audits.ROSTER_COLUMNS)


def reconcile_roster(spark: SparkSession, root: str) -> DataFrame:
    """Licenses to remove and roster rows to add; a file of each is written."""
    roster, lic = _read(spark, root, "roster", "licenses")
    changes = stored(spark, root, "roster_changes", audits.reconcile_roster(roster, lic))
    audits.write_reconciliation(changes, output_dir(spark, root, "roster_files"))
    return changes


def roster_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return audits.roster_duplicate_lines(read_layer(spark, root, "roster"))


def roster_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.roster_status_counts(read_layer(spark, root, "roster"))


def inactive_published_licenses(spark: SparkSession, root: str) -> DataFrame:
    lic, roster = _read(spark, root, "licenses", "roster")
    return audits.inactive_published_licenses(lic, roster)


def audit_license_addresses(spark: SparkSession, root: str) -> DataFrame:
    lic, ap = _read(spark, root, "licenses", "address_points")
    return audits.audit_license_addresses(lic, ap)


def validate_proposed_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Proposed values missing from the address list; they and their counts are stored."""
    prop, ap = _read(spark, root, "proposed_addresses", "address_points")
    unmatched = stored(spark, root, "proposals_unmatched", audits.validate_proposed_addresses(prop, ap))
    stored(spark, root, "proposals_unmatched_count", audits.unmatched_counts(unmatched))
    return unmatched


def suggest_proposed_addresses(spark: SparkSession, root: str) -> DataFrame:
    prop, ap = _read(spark, root, "proposed_addresses", "address_points")
    return address_links.suggest_proposed_addresses(audits.validate_proposed_addresses(prop, ap), ap)


def proposal_site_check(spark: SparkSession, root: str) -> DataFrame:
    prop, ap = _read(spark, root, "proposed_addresses", "address_points")
    return audits.proposal_site_check(prop, ap, load_flag_areas(spark, root))


def duplicate_proposals(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_proposals(read_layer(spark, root, "proposed_addresses"))


# Profiles -----------------------------------------------------------------

def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.layer_row_counts(spark, root)


def approx_distinct_addresses_by_system(spark: SparkSession, root: str) -> DataFrame:
    return profiles.approx_distinct_addresses_by_system(read_layer(spark, root, "address_points"))


def address_points_by_zone_group(spark: SparkSession, root: str) -> DataFrame:
    ap, b = _read(spark, root, "address_points", "boundaries")
    return profiles.address_points_by_zone_group(ap, b)


def addresses_outside_counties(spark: SparkSession, root: str) -> DataFrame:
    ap, b = _read(spark, root, "address_points", "boundaries")
    return profiles.addresses_outside_counties(ap, b)


def address_system_mismatch(spark: SparkSession, root: str) -> DataFrame:
    ap, b = _read(spark, root, "address_points", "boundaries")
    return profiles.address_system_mismatch(ap, b)


# Streams ------------------------------------------------------------------

def latest_address_by_source(spark: SparkSession, root: str) -> DataFrame:
    return feeds.current_addresses(spark, table_path(root, "address_points"), output_dir(spark, root, "streams"))


def license_edit_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    return feeds.current_licenses(spark, table_path(root, "licenses"), output_dir(spark, root, "streams"))


def proposed_address_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.proposal_review(
        spark, table_path(root, "proposed_addresses"), table_path(root, "address_points"), output_dir(spark, root, "streams")
    )

