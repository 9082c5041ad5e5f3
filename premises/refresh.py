"""Runs that store every result of a refresh and report on it.

Each table is written once and read back by the steps that need it, so a lost
executor or a stopped run costs one step. A rerun replaces the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premises import jobs
from premises.plans import addresses, audits, flags, licensing, publishing
from premises.sources.layers import read_layer


def _measures(df: DataFrame, **values: Column) -> DataFrame:
    """``measure, value``: one row per aggregate, 0 where nothing counts."""
    row = df.agg(*[F.coalesce(v, F.lit(0)).cast("long").alias(name) for name, v in values.items()])
    return row.unpivot([], list(values), "measure", "value")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the site, parcel, address and license jobs and the audits in order.

    Stores every result and returns ``measure, value``: what was stored and
    what needs attention.
    """
    layers = ("parks", "parcels", "places", "civic_sites", "osm_elements", "boundaries", "address_points", "licenses", "license_types", "roster", "proposed_addresses")
    parks, parcels, places, civic, osm, zones, points, licenses, types, roster, proposed = (read_layer(spark, root, n) for n in layers)
    rows = F.count("*")

    def keep(name: str, df: DataFrame) -> DataFrame:
        return jobs.stored(spark, root, f"refresh/{name}", df)

    locations = keep("flag_locations", flags.flag_locations(parks, places, civic, osm))
    areas = keep("flag_areas", flags.flag_areas(parks, parcels, places, civic, osm))
    flagged = keep("parcels", flags.flag_parcels(parcels, areas))

    unusable = keep("addresses_set_aside", addresses.split_quarantine(points)[1])
    keep("address_table", addresses.build_address_table(points, zones, areas, licenses))

    known, unknown = publishing.split_by_code(licenses, types)
    unknown = keep("licenses_set_aside", unknown)
    enriched = keep("licenses", licensing.enrich_licenses(known, types, zones, areas))

    changes = keep("roster_changes", audits.reconcile_roster(roster, licenses))
    audits.write_reconciliation(changes, jobs.output_dir(spark, root, "refresh"))
    audit = keep("license_address_audit", audits.audit_license_addresses(licenses, points))
    unmatched = keep("proposals_unmatched", audits.validate_proposed_addresses(proposed, points))

    by_address, by_city = F.col("check") == "address", F.col("check") == "address_city"
    report = [
        _measures(locations, flag_locations=rows),
        _measures(areas, flag_areas=rows),
        _measures(flagged, parcels=rows, flagged_parcels=F.count_if("flagged")),
        _measures(unusable, addresses_set_aside=rows),
        _measures(unknown, licenses_set_aside=rows),
        _measures(enriched, licenses_enriched=rows),
        _measures(changes, licenses_to_remove=F.count_if(F.col("action") == "remove"), licenses_to_add=F.count_if(F.col("action") == "add")),
        _measures(
            audit,
            license_addresses_unmatched=F.sum(F.when(by_address, F.col("unmatched"))),
            license_address_cities_unmatched=F.sum(F.when(by_city, F.col("unmatched"))),
        ),
        _measures(unmatched, proposed_addresses_unmatched=F.count_if(by_address), proposed_address_cities_unmatched=F.count_if(by_city)),
    ]
    return keep("report", reduce(DataFrame.unionByName, report))


def publish_license_layer(spark: SparkSession, root: str) -> DataFrame:
    """The license layer brought up to date with the roster, stored and returned.

    Rows whose type cannot be decoded are stored apart, with a reason, and so
    are the numbers of licenses removed and added.
    """
    licenses, roster, points, types, zones = (read_layer(spark, root, n) for n in ("licenses", "roster", "address_points", "license_types", "boundaries"))

    def keep(name: str, df: DataFrame) -> DataFrame:
        return jobs.stored(spark, root, f"license_layer/{name}", df)

    changes = keep("roster_changes", audits.reconcile_roster(roster, licenses))
    known, unknown = publishing.split_by_code(keep("listed", publishing.listed_licenses(licenses, changes, points)), types)
    keep("set_aside", unknown)
    layer = keep("licenses", publishing.derived_layer(known, types, zones, jobs.load_flag_areas(spark, root)))
    removed = _measures(changes, removed=F.count_if(F.col("action") == "remove"))
    keep("report", removed.unionByName(_measures(layer, added=F.count_if(F.col("source") == "added"))))
    return layer
