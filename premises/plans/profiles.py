"""Size and quality profiles of the input layers, and address-point
summaries by address system and compliance group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premises.functions import text
from premises.operators.spatial_join import NearestSpec, nearest_by_layer
from premises.functions.geometry_sql import strip_sql
from premises.plans.layers import BOUNDARY_CELL_M, POINT_TOLERANCE_M, boundary_layer, nearest_boundary_sql, points_sql
from premises.sources.layers import LAYERS, read_layer

# Relative standard deviation of the distinct-count sketch (1%, so 5% is five sigma).
SKETCH_RSD = 0.01
# Groups whose estimate is below this are recounted exactly; it is far above
# any estimate a true count under 100 can produce at this sketch precision.
EXACT_BELOW = 200


def layer_row_counts(spark: SparkSession, root: str, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """Row count of every input layer, repeated rows counted."""
    parts = [read_layer(spark, root, name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("layer"), "rows")
             for name in layers]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_addresses_by_system(address_points: DataFrame) -> DataFrame:
    """Estimated distinct full addresses per address system.

    A HyperLogLog++ sketch per system combines map-side; systems whose
    estimate is small are recounted exactly, so small counts are exact.
    """
    ap = address_points.select("add_system", "full_add")
    est = ap.groupBy("add_system").agg(F.approx_count_distinct("full_add", SKETCH_RSD).alias("approx"))
    small = est.where(F.col("approx") < EXACT_BELOW).select("add_system")
    exact = (
        ap.join(small, ap["add_system"].eqNullSafe(small["add_system"]), "left_semi")
        .groupBy("add_system")
        .agg(F.count_distinct("full_add").alias("exact"))
    )
    joined = est.join(exact, est["add_system"].eqNullSafe(exact["add_system"]), "left").select(
        est["add_system"], F.coalesce(exact["exact"], est["approx"]).alias("approx_addresses")
    )
    return joined


def _near(address_points: DataFrame, boundaries: DataFrame, layer: str, name: str) -> DataFrame:
    spec = NearestSpec(name, boundary_layer(boundaries, layer), POINT_TOLERANCE_M, BOUNDARY_CELL_M,
                       ["boundary_id"], ["name", "group_name"])
    return nearest_by_layer(address_points, "addr_id", [spec])


def address_points_by_zone_group(address_points: DataFrame, boundaries: DataFrame) -> DataFrame:
    near = _near(address_points.select("addr_id", "point"), boundaries, "zone", "_zone")
    group = F.when(F.col("_zone").isNotNull(), F.col("_zone.group_name")).otherwise(F.lit(""))
    return near.select(group.alias("comp_group")).groupBy("comp_group").agg(F.count("*").alias("points"))


def addresses_outside_counties(address_points: DataFrame, boundaries: DataFrame) -> DataFrame:
    near = _near(address_points.select("addr_id", "add_system", "point"), boundaries, "county", "_county")
    outside = near.where(F.col("point").isNotNull() & F.col("_county").isNull())
    return outside.groupBy("add_system").agg(F.count("*").alias("outside"))


def address_system_mismatch(address_points: DataFrame, boundaries: DataFrame) -> DataFrame:
    near = _near(address_points.select("addr_id", "add_system", "point"), boundaries, "address_grid", "_grid")
    stated = text.strip_parenthetical(F.col("add_system"))
    return near.where(F.col("_grid").isNotNull()).select(
        "addr_id", stated.alias("stated"), F.col("_grid.name").alias("grid")
    ).where(~F.col("stated").eqNullSafe(F.col("grid")))


def flagged_addresses_by_system(flagged_points: DataFrame) -> DataFrame:
    return flagged_points.groupBy("add_system").agg(
        F.count("*").alias("points"), F.count_if(F.col("flag") == "yes").alias("flagged")
    )


# Check SQL (DuckDB) ----------------------------------------------------------

_SYSTEM_CITY = strip_sql(r"regexp_replace(add_system, '\([^(]*$', '')")

LAYER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{name}' AS layer, count(*) AS rows FROM {name}" for name in LAYERS)

ADDRESS_POINTS_BY_ZONE_GROUP_SQL = f"""
WITH pts AS ({points_sql('address_points', 'addr_id')}), {nearest_boundary_sql('zone', 'pts', 'addr_id', 'zone')}
SELECT CASE WHEN z.boundary_id IS NULL THEN '' ELSE z.b_group END AS comp_group, count(*) AS points
FROM address_points a LEFT JOIN zone z ON z.addr_id = a.addr_id GROUP BY 1
"""

ADDRESSES_OUTSIDE_COUNTIES_SQL = f"""
WITH pts AS ({points_sql('address_points', 'addr_id', 'add_system')}),
{nearest_boundary_sql('county', 'pts', 'addr_id', 'county')}
SELECT p.add_system, count(*) AS outside FROM pts p
WHERE NOT EXISTS (SELECT 1 FROM county c WHERE c.addr_id = p.addr_id)
GROUP BY p.add_system
"""

ADDRESS_SYSTEM_MISMATCH_SQL = f"""
WITH pts AS ({points_sql('address_points', 'addr_id', f'{_SYSTEM_CITY} AS stated')}),
{nearest_boundary_sql('grid', 'pts', 'addr_id', 'address_grid')}
SELECT p.addr_id, p.stated, g.b_name AS grid FROM pts p JOIN grid g ON g.addr_id = p.addr_id
WHERE p.stated IS DISTINCT FROM g.b_name
"""
