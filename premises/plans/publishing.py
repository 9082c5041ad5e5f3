"""Bring the published license layer up to date with the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.functions import text
from premises.operators.spatial_join import sized_broadcast
from premises.plans import zoning
from premises.plans.audits import ROSTER_COLUMNS
from premises.plans.licensing import CODE_TABLE_BROADCAST_ROWS, enrich_licenses, license_type

LAYER_COLUMNS = (
    "source", "lic_id", "lic_number", "dba_name", "address", "city", "lic_type", "lic_descr", "lic_group", "renew_date",
    "comp_needed", "longitude", "latitude", "comp_zone", "comp_group", "county", "flag",
)


def split_by_code(licenses: DataFrame, license_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(licenses whose type can be decoded, the others with a ``reason``)."""
    codes = sized_broadcast(license_types.select(F.col("type_code").alias("_code")).distinct(), CODE_TABLE_BROADCAST_ROWS)
    typed = licenses.withColumn("_code", license_type(F.col("lic_number")))
    reason = F.when(F.col("lic_number").isNull(), F.lit("no_number")).otherwise(F.lit("unknown_code"))
    aside = typed.join(codes, "_code", "left_anti").withColumn("reason", reason)
    return typed.join(codes, "_code", "left_semi").drop("_code"), aside.drop("_code")


def listed_licenses(licenses: DataFrame, changes: DataFrame, address_points: DataFrame) -> DataFrame:
    """License rows the roster still lists and, once each, the rows it adds.

    ``changes`` comes from :func:`premises.plans.audits.reconcile_roster`. An
    added license stands at the address point that carries its address, the
    lowest ``addr_id`` of several.
    """
    gone = changes.where("action = 'remove'").select(F.col("license_no").alias("lic_number"))
    kept = licenses.withColumn("lic_number", text.license_number_key(F.col("lic_number"))).join(gone, "lic_number", "left_anti")
    places = (
        address_points.where(F.col("point").isNotNull())
        .groupBy(text.upper_strip(text.remove_apostrophes(F.col("full_add"))).alias("_key"))
        .agg(F.min(F.struct("addr_id", "point")).alias("_first"))
    )
    added = changes.where("action = 'add'").select(*ROSTER_COLUMNS).distinct()
    added = added.withColumn("_key", text.upper_strip(text.license_address_key(F.col("premise_address")))).join(places, "_key", "left")
    return kept.select(F.lit("kept").alias("source"), "lic_id", "lic_number", "dba_name", "address", "point").unionByName(
        added.select(
            F.lit("added").alias("source"),
            F.lit(None).cast("long").alias("lic_id"),
            F.col("license_no").alias("lic_number"),
            "dba_name",
            F.col("premise_address").alias("address"),
            F.col("_first.point").alias("point"),
        )
    )


def derived_layer(listed: DataFrame, license_types: DataFrame, boundaries: DataFrame, areas: DataFrame) -> DataFrame:
    """Every derived column of the published layer, worked out anew from number and point."""
    enriched = enrich_licenses(listed, license_types, boundaries, areas, flag_as_yes_no=True)
    return zoning.assign_address_systems(enriched, boundaries).select(*LAYER_COLUMNS)
