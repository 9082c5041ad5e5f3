"""License enrichment and license-layer reports.

Enrichment decodes the two-letter license type, converts the point to WGS84
degrees, and assigns the compliance zone and group, the county and the
nearest protected-site category. All three spatial searches share one
shuffle (:func:`premises.operators.spatial_join.nearest_by_layer`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.functions import text
from premises.functions.geometry_sql import point_polygon_distance_sql, strip_sql, utm_inverse_sql
from premises.functions.projection import to_lon_lat
from premises.operators.spatial_join import (
    NearestSpec,
    nearest_by_layer,
    nearest_unbounded,
    points_within,
    prepare_polygons,
    sized_broadcast,
)
from premises.plans import flags
from premises.plans.layers import (
    BOUNDARY_CELL_M,
    POINT_TOLERANCE_M,
    SITE_CELL_M,
    boundary_geometry_sql,
    boundary_layer,
    nearest_boundary_sql,
    points_sql,
)

# License-type dimension rows above this count are not broadcast.
CODE_TABLE_BROADCAST_ROWS = 100_000

DECODE_COLUMNS = ("lic_descr", "lic_group", "renew_date", "comp_needed")
ENRICHED_COLUMNS = (
    "lic_id", "lic_type", "lic_descr", "lic_group", "renew_date", "comp_needed",
    "longitude", "latitude", "comp_zone", "comp_group", "county", "flag",
)


def license_type(lic_number) -> F.Column:
    """Upper-cased first two characters of the stripped license number."""
    return text.code_prefix(lic_number, 2)


def _code_table(license_types: DataFrame) -> DataFrame:
    dim = license_types.select(
        F.col("type_code"),
        F.col("description").alias("lic_descr"),
        F.col("license_group").alias("lic_group"),
        F.col("renew_on").alias("renew_date"),
        F.col("compliance_needed").alias("comp_needed"),
    )
    return sized_broadcast(dim, CODE_TABLE_BROADCAST_ROWS)


def decode_license_types(licenses: DataFrame, license_types: DataFrame) -> DataFrame:
    """Add lic_type and its decoded description, group, renewal day and
    compliance need; all NULL for an unknown code or a NULL number."""
    # A table enriched by an earlier run already holds these columns; they are replaced.
    typed = licenses.drop("lic_type", *DECODE_COLUMNS).withColumn("lic_type", license_type(F.col("lic_number")))
    dim = _code_table(license_types)
    return typed.join(dim, typed["lic_type"] == dim["type_code"], "left").drop("type_code")


def unknown_license_codes(licenses: DataFrame, license_types: DataFrame) -> DataFrame:
    """License rows that cannot be decoded: reason 'no_number' or 'unknown_code'."""
    typed = licenses.withColumn("lic_type", license_type(F.col("lic_number")))
    codes = license_types.select(F.col("type_code").alias("lic_type"))
    no_number = typed.where(F.col("lic_number").isNull()).select(
        "lic_id", "lic_number", F.lit(None).cast("string").alias("lic_type"), F.lit("no_number").alias("reason")
    )
    unknown = (
        typed.where(F.col("lic_number").isNotNull())
        .join(sized_broadcast(codes, CODE_TABLE_BROADCAST_ROWS), "lic_type", "left_anti")
        .select("lic_id", "lic_number", "lic_type", F.lit("unknown_code").alias("reason"))
    )
    return no_number.unionByName(unknown)


def require_known_codes(licenses: DataFrame, license_types: DataFrame) -> None:
    """Fail before any enrichment is written if a license cannot be decoded."""
    bad = unknown_license_codes(licenses, license_types).limit(1).collect()
    if bad:
        raise ValueError(f"license cannot be decoded: {bad[0].asDict()}")


def flag_polygons(areas: DataFrame) -> DataFrame:
    """Distinct (category, shape) flag polygons for nearest-category searches."""
    src = F.when(F.col("parcel_id").isNull(), F.lit("park")).otherwise(F.lit("parcel"))
    ref = F.coalesce(F.col("parcel_id"), F.col("site_id"))
    shapes = areas.select(
        F.col("site_kind").alias("category"), src.alias("area_src"), ref.alias("area_ref"), "rings"
    ).dropDuplicates(["category", "area_src", "area_ref"])
    return prepare_polygons(shapes)


def _flag_spec(areas: DataFrame) -> NearestSpec:
    return NearestSpec("_flag", flag_polygons(areas), flags.POINT_FLAG_REACH_M, SITE_CELL_M, ["category"], [],
                       broadcast_polygons=False)


def _boundary_spec(name: str, boundaries: DataFrame, layer: str) -> NearestSpec:
    return NearestSpec(name, boundary_layer(boundaries, layer), POINT_TOLERANCE_M, BOUNDARY_CELL_M,
                       ["boundary_id"], ["name", "group_name"])


def enrich_licenses(licenses: DataFrame, license_types: DataFrame, boundaries: DataFrame, areas: DataFrame,
                    flag_as_yes_no: bool = False) -> DataFrame:
    """Every license row with the enrichment columns written onto it.

    ``flag`` is the category of the nearest flag area within reach, or ``''``;
    with ``flag_as_yes_no`` it is ``'yes'``/``'no'`` instead.
    """
    decoded = decode_license_types(licenses, license_types)
    ll = to_lon_lat(F.col("point.x"), F.col("point.y"))
    decoded = decoded.withColumn("longitude", ll["lon"]).withColumn("latitude", ll["lat"])
    specs = [
        _boundary_spec("_zone", boundaries, "zone"),
        _boundary_spec("_county", boundaries, "county"),
        _flag_spec(areas),
    ]
    near = nearest_by_layer(decoded, "lic_id", specs)
    zone_hit = F.col("_zone").isNotNull()
    if flag_as_yes_no:
        flag = F.when(F.col("_flag").isNotNull(), F.lit("yes")).otherwise(F.lit("no"))
    else:
        flag = F.when(F.col("_flag").isNotNull(), F.col("_flag.category")).otherwise(F.lit(""))
    return (
        near.withColumn("comp_zone", F.when(zone_hit, F.col("_zone.name")).otherwise(F.lit("")))
        .withColumn("comp_group", F.when(zone_hit, F.col("_zone.group_name")).otherwise(F.lit("")))
        .withColumn("county", F.when(F.col("_county").isNotNull(), F.col("_county.name")).otherwise(F.lit("")))
        .withColumn("flag", flag)
        .drop("_zone", "_county", "_flag")
    )


def pending_predicate() -> F.Column:
    """A license is pending enrichment while its county is blank."""
    return text.is_blank(F.col("county"), text.BLANK_BASIC)


def enrich_pending_licenses(licenses: DataFrame, license_types: DataFrame, boundaries: DataFrame,
                            areas: DataFrame) -> DataFrame:
    """Enriched rows for the pending licenses only (flag as yes/no).

    The pending test is evaluated once, on the input, so a row whose county
    is written during the run is still treated as pending in it.
    """
    pending = licenses.where(pending_predicate())
    return enrich_licenses(pending, license_types, boundaries, areas, flag_as_yes_no=True)


def merge_pending(licenses: DataFrame, enriched_pending: DataFrame) -> DataFrame:
    """The whole license table with pending rows replaced by their enrichment.

    Rows that are not pending pass through untouched; enrichment columns the
    layer lacks are added as NULL on them.
    """
    keep = licenses.where(~pending_predicate())
    return keep.unionByName(enriched_pending.select(*enriched_pending.columns), allowMissingColumns=True)


def duplicate_license_numbers(licenses: DataFrame) -> DataFrame:
    """License numbers (stripped, upper-cased) held by two or more rows."""
    keyed = licenses.where(F.col("lic_number").isNotNull()).select(
        text.upper_strip(F.col("lic_number")).alias("lic_key"), "lic_id"
    )
    counts = keyed.groupBy("lic_key").agg(F.count("*").alias("rows")).where(F.col("rows") >= 2)
    dup = keyed.join(counts, "lic_key", "left_semi")
    return dup.groupBy("lic_key").agg(
        F.count("*").alias("rows"), F.array_sort(F.collect_list("lic_id")).alias("lic_ids")
    )


def zone_license_summary(licenses: DataFrame, boundaries: DataFrame, license_types: DataFrame) -> DataFrame:
    decoded = decode_license_types(licenses.select("lic_id", "lic_number", "point"), license_types)
    near = nearest_by_layer(decoded.select("lic_id", "point", "comp_needed"), "lic_id",
                            [_boundary_spec("_zone", boundaries, "zone")])
    hit = F.col("_zone").isNotNull()
    keyed = near.select(
        F.when(hit, F.col("_zone.name")).otherwise(F.lit("")).alias("comp_zone"),
        F.when(hit, F.col("_zone.group_name")).otherwise(F.lit("")).alias("comp_group"),
        "comp_needed",
    )
    return keyed.groupBy("comp_zone", "comp_group").agg(
        F.count("*").alias("licenses"), F.count_if(F.col("comp_needed") == "yes").alias("needing_compliance")
    )


def county_license_summary(licenses: DataFrame, boundaries: DataFrame, license_types: DataFrame) -> DataFrame:
    decoded = decode_license_types(licenses.select("lic_id", "lic_number", "point"), license_types)
    near = nearest_by_layer(decoded.select("lic_id", "point", "lic_group"), "lic_id",
                            [_boundary_spec("_county", boundaries, "county")])
    county = F.when(F.col("_county").isNotNull(), F.col("_county.name")).otherwise(F.lit(""))
    return near.select(county.alias("county"), "lic_group").groupBy("county", "lic_group").agg(
        F.count("*").alias("licenses")
    )


def renewal_calendar(licenses: DataFrame, license_types: DataFrame) -> DataFrame:
    decoded = decode_license_types(licenses.select("lic_id", "lic_number"), license_types)
    return decoded.groupBy("renew_date", "lic_group").agg(
        F.count("*").alias("licenses"), F.count_distinct("lic_number").alias("distinct_numbers")
    )


def pending_license_backlog(licenses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Pending licenses, ``stuck`` when no county is within reach of the point."""
    pending = licenses.where(pending_predicate()).select("lic_id", "point")
    near = nearest_by_layer(pending, "lic_id", [_boundary_spec("_county", boundaries, "county")])
    return near.select("lic_id", F.col("_county").isNull().alias("stuck"))


def licenses_on_zone_edges(licenses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Licenses within 1 m of two or more zones, with the zone the tie rule picks."""
    zones = boundary_layer(boundaries, "zone")
    pairs = points_within(licenses.select("lic_id", "point"), zones.select("boundary_id", "name", "_edges", "min_x", "min_y", "max_x", "max_y"),
                          POINT_TOLERANCE_M, BOUNDARY_CELL_M)
    agg = pairs.groupBy("lic_id").agg(
        F.count("*").alias("zones"), F.min(F.struct("distance_m", "boundary_id", "name")).alias("_best")
    )
    return agg.where(F.col("zones") >= 2).select("lic_id", "zones", F.col("_best.name").alias("chosen"))


def licenses_outside_zones(licenses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Licenses farther than 1 m from every zone, with the nearest zone."""
    zones = boundary_layer(boundaries, "zone")
    nearest = nearest_unbounded(licenses.select("lic_id", "point"), "lic_id", zones, ["boundary_id"], ["name"],
                                POINT_TOLERANCE_M, BOUNDARY_CELL_M)
    return nearest.where(F.col("nearest.distance_m") > POINT_TOLERANCE_M).select(
        "lic_id", F.col("nearest.name").alias("nearest_zone"), F.col("nearest.distance_m").alias("nearest_m")
    )


def licenses_near_sites(licenses: DataFrame, areas: DataFrame) -> DataFrame:
    """For each license, the nearest flag area within reach (ties by kind, id, parcel)."""
    polys = prepare_polygons(areas.select("site_kind", "site_id", "parcel_id", "rings"))
    spec = NearestSpec("_near", polys, flags.POINT_FLAG_REACH_M, SITE_CELL_M, ["site_kind", "site_id", "parcel_id"],
                       broadcast_polygons=False)
    near = nearest_by_layer(licenses.select("lic_id", "point"), "lic_id", [spec])
    return near.where(F.col("_near").isNotNull()).select(
        "lic_id",
        F.col("_near.site_kind").alias("site_kind"),
        F.col("_near.site_id").alias("site_id"),
        F.col("_near.parcel_id").alias("parcel_id"),
        F.col("_near.distance_m").alias("distance_m"),
    )


def licenses_per_protected_site(licenses: DataFrame, areas: DataFrame) -> DataFrame:
    """Flag areas with the number of licenses within their reach."""
    polys = prepare_polygons(areas.select("site_kind", "site_id", "parcel_id", "rings"))
    pairs = points_within(licenses.select("lic_id", "point"), polys.drop("rings"), flags.POINT_FLAG_REACH_M,
                          SITE_CELL_M, broadcast_polygons=False)
    return pairs.groupBy("site_kind", "site_id", "parcel_id").agg(F.count("*").alias("licenses"))


def compliance_review_queue(licenses: DataFrame, license_types: DataFrame, areas: DataFrame) -> DataFrame:
    """Licenses that need compliance review and lie near a protected site."""
    decoded = decode_license_types(licenses.select("lic_id", "lic_number", "point"), license_types)
    needing = decoded.where(F.col("comp_needed") == "yes").select("lic_id", "lic_number", "point")
    near = nearest_by_layer(needing, "lic_id", [_flag_spec(areas)])
    return near.where(F.col("_flag").isNotNull()).select("lic_id", "lic_number", F.col("_flag.category").alias("flag"))


def license_address_geocode_check(licenses: DataFrame, address_points: DataFrame, far_m: float = 50.0) -> DataFrame:
    """Licenses whose point is more than ``far_m`` from every address point
    with the same address text."""
    lic = licenses.where(F.col("point").isNotNull()).select(
        "lic_id",
        text.upper_strip(text.license_address_key(F.col("address"))).alias("key"),
        F.col("point.x").alias("lx"),
        F.col("point.y").alias("ly"),
    ).where(F.col("key").isNotNull())
    # Many units share one point: collapse to distinct (key, location) first.
    addr = (
        address_points.where(F.col("point").isNotNull())
        .select(
            text.upper_strip(text.remove_apostrophes(F.col("full_add"))).alias("key"),
            F.col("point.x").alias("ax"),
            F.col("point.y").alias("ay"),
        )
        .distinct()
    )
    joined = lic.join(addr, "key")
    d = F.sqrt((F.col("lx") - F.col("ax")) ** 2 + (F.col("ly") - F.col("ay")) ** 2)
    nearest = joined.groupBy("lic_id").agg(F.min(d).alias("nearest_m"))
    return nearest.where(F.col("nearest_m") > far_m)


# Check SQL (DuckDB) ----------------------------------------------------------

_LIC_TYPE = f"upper(substr({strip_sql('lic_number')}, 1, 2))"
_LIC_POINTS = points_sql("licenses", "lic_id")
_LON, _LAT = utm_inverse_sql("point.x", "point.y")

_DECODED_CTE = f"""decoded AS (
  SELECT l.*, t.description AS lic_descr, t.license_group AS lic_group, t.renew_on AS renew_date,
    t.compliance_needed AS comp_needed
  FROM (SELECT *, {_LIC_TYPE} AS lic_type FROM licenses) l LEFT JOIN license_types t ON t.type_code = l.lic_type
)"""

LICENSE_TYPE_DECODE_SQL = f"""
WITH {_DECODED_CTE}
SELECT lic_id, lic_type, lic_descr, lic_group, renew_date, comp_needed FROM decoded
"""

UNKNOWN_LICENSE_CODES_SQL = f"""
WITH typed AS (SELECT lic_id, lic_number, {_LIC_TYPE} AS lic_type FROM licenses)
SELECT lic_id, lic_number, CAST(NULL AS VARCHAR) AS lic_type, 'no_number' AS reason FROM typed WHERE lic_number IS NULL
UNION ALL
SELECT lic_id, lic_number, lic_type, 'unknown_code' FROM typed
WHERE lic_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM license_types t WHERE t.type_code = typed.lic_type)
"""

DUPLICATE_LICENSE_NUMBERS_SQL = f"""
SELECT upper({strip_sql('lic_number')}) AS lic_key, count(*) AS rows, list_sort(list(lic_id)) AS lic_ids
FROM licenses WHERE lic_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

RENEWAL_CALENDAR_SQL = f"""
WITH {_DECODED_CTE}
SELECT renew_date, lic_group, count(*) AS licenses, count(DISTINCT lic_number) AS distinct_numbers
FROM decoded GROUP BY renew_date, lic_group
"""

_ZONE_CTES = f"pts AS ({_LIC_POINTS}),\n{nearest_boundary_sql('zone', 'pts', 'lic_id', 'zone')}"
_COUNTY_CTES = nearest_boundary_sql("county", "pts", "lic_id", "county")

ASSIGN_ZONES_SQL = f"""
WITH {_ZONE_CTES}
SELECT l.lic_id,
  CASE WHEN z.boundary_id IS NULL THEN '' ELSE z.b_name END AS comp_zone,
  CASE WHEN z.boundary_id IS NULL THEN '' ELSE z.b_group END AS comp_group
FROM licenses l LEFT JOIN zone z ON z.lic_id = l.lic_id
"""

ASSIGN_ADDRESS_SYSTEMS_SQL = f"""
WITH pts AS ({_LIC_POINTS}),
{nearest_boundary_sql('grid', 'pts', 'lic_id', 'address_grid')}
SELECT l.lic_id, CASE WHEN g.boundary_id IS NULL THEN '' ELSE g.b_name END AS city
FROM licenses l LEFT JOIN grid g ON g.lic_id = l.lic_id
"""

ZONE_LICENSE_SUMMARY_SQL = f"""
WITH {_ZONE_CTES}, {_DECODED_CTE}
SELECT CASE WHEN z.boundary_id IS NULL THEN '' ELSE z.b_name END AS comp_zone,
  CASE WHEN z.boundary_id IS NULL THEN '' ELSE z.b_group END AS comp_group,
  count(*) AS licenses, count(*) FILTER (WHERE d.comp_needed = 'yes') AS needing_compliance
FROM decoded d LEFT JOIN zone z ON z.lic_id = d.lic_id
GROUP BY 1, 2
"""

COUNTY_LICENSE_SUMMARY_SQL = f"""
WITH pts AS ({_LIC_POINTS}), {_COUNTY_CTES}, {_DECODED_CTE}
SELECT CASE WHEN c.boundary_id IS NULL THEN '' ELSE c.b_name END AS county, d.lic_group, count(*) AS licenses
FROM decoded d LEFT JOIN county c ON c.lic_id = d.lic_id
GROUP BY 1, 2
"""

PENDING_LICENSE_BACKLOG_SQL = f"""
WITH pts AS ({_LIC_POINTS}), {_COUNTY_CTES}
SELECT l.lic_id, c.boundary_id IS NULL AS stuck
FROM licenses l LEFT JOIN county c ON c.lic_id = l.lic_id
WHERE l.county IS NULL OR l.county IN ('', ' ')
"""

_ZONE_ALL = f"""zones AS ({boundary_geometry_sql('zone')}),
zone_dist AS (
  SELECT p.lic_id, z.boundary_id, z.name, {point_polygon_distance_sql('z.e', 'p.px', 'p.py')} AS d
  FROM pts p CROSS JOIN zones z
)"""

LICENSES_OUTSIDE_ZONES_SQL = f"""
WITH pts AS ({_LIC_POINTS}), {_ZONE_ALL}
SELECT lic_id, name AS nearest_zone, d AS nearest_m FROM (
  SELECT *, row_number() OVER (PARTITION BY lic_id ORDER BY d, boundary_id) AS rn FROM zone_dist
) WHERE rn = 1 AND d > {POINT_TOLERANCE_M}
"""

LICENSES_ON_ZONE_EDGES_SQL = f"""
WITH pts AS ({_LIC_POINTS}), {_ZONE_ALL}
SELECT lic_id, count(*) AS zones, arg_min(name, (d, boundary_id)) AS chosen
FROM zone_dist WHERE d <= {POINT_TOLERANCE_M}
GROUP BY lic_id HAVING count(*) >= 2
"""

_AREA_CTES = f"""{flags.FLAG_AREAS_SQL_CTES},
pts AS ({_LIC_POINTS}),
{flags.area_distances_sql('near_areas', 'pts', 'lic_id')},
flag_pick AS (
  SELECT lic_id, site_kind AS category FROM (
    SELECT *, row_number() OVER (PARTITION BY lic_id ORDER BY d, site_kind) AS rn FROM near_areas
  ) WHERE rn = 1
)"""

LICENSES_NEAR_SITES_SQL = f"""
WITH {_AREA_CTES}
SELECT lic_id, site_kind, site_id, parcel_id, d AS distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY lic_id ORDER BY d, site_kind, site_id, parcel_id NULLS FIRST) AS rn
  FROM near_areas
) WHERE rn = 1
"""

LICENSES_PER_PROTECTED_SITE_SQL = f"""
WITH {_AREA_CTES}
SELECT site_kind, site_id, parcel_id, count(*) AS licenses FROM near_areas GROUP BY 1, 2, 3
"""

COMPLIANCE_REVIEW_QUEUE_SQL = f"""
WITH {_AREA_CTES}, {_DECODED_CTE}
SELECT d.lic_id, d.lic_number, f.category AS flag
FROM decoded d JOIN flag_pick f ON f.lic_id = d.lic_id
WHERE d.comp_needed = 'yes'
"""


def _enriched_sql(flag: str, where: str) -> str:
    return f"""
WITH {_AREA_CTES}, {_DECODED_CTE},
{nearest_boundary_sql('zone', 'pts', 'lic_id', 'zone')},
{_COUNTY_CTES}
SELECT d.lic_id, d.lic_type, d.lic_descr, d.lic_group, d.renew_date, d.comp_needed,
  {_LON} AS longitude, {_LAT} AS latitude,
  CASE WHEN z.boundary_id IS NULL THEN '' ELSE z.b_name END AS comp_zone,
  CASE WHEN z.boundary_id IS NULL THEN '' ELSE z.b_group END AS comp_group,
  CASE WHEN c.boundary_id IS NULL THEN '' ELSE c.b_name END AS county,
  {flag} AS flag
FROM decoded d
LEFT JOIN zone z ON z.lic_id = d.lic_id
LEFT JOIN county c ON c.lic_id = d.lic_id
LEFT JOIN flag_pick f ON f.lic_id = d.lic_id
{where}
"""


ENRICH_LICENSES_SQL = _enriched_sql("coalesce(f.category, '')", "")
ENRICH_PENDING_LICENSES_SQL = _enriched_sql(
    "CASE WHEN f.category IS NULL THEN 'no' ELSE 'yes' END", "WHERE d.county IS NULL OR d.county IN ('', ' ')"
)

LICENSE_ADDRESS_GEOCODE_CHECK_SQL = f"""
WITH lic AS (
  SELECT lic_id, upper({strip_sql("replace(trim(address, '(''\\,)\"'), '''', '')")}) AS k, point.x AS lx, point.y AS ly
  FROM licenses WHERE point IS NOT NULL
),
addr AS (
  SELECT DISTINCT upper({strip_sql("replace(full_add, '''', '')")}) AS k, point.x AS ax, point.y AS ay
  FROM address_points WHERE point IS NOT NULL
)
SELECT lic_id, min(sqrt((lx - ax) * (lx - ax) + (ly - ay) * (ly - ay))) AS nearest_m
FROM lic JOIN addr USING (k) WHERE k IS NOT NULL
GROUP BY lic_id HAVING min(sqrt((lx - ax) * (lx - ax) + (ly - ay) * (ly - ay))) > 50
"""


def stale_license_counties(licenses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Licenses whose stored county disagrees with the county they lie in.

    Only licenses with a stored (non-blank) county are checked; the county
    they lie in follows the enrichment rule ('' when no county is within
    1 m or the point is NULL). Such rows were enriched by an earlier run
    against other boundaries or another point and are not pending, so the
    incremental enrichment would never revisit them.
    """
    stored = licenses.where(~pending_predicate()).select("lic_id", "county", "point")
    near = nearest_by_layer(stored, "lic_id", [_boundary_spec("_county", boundaries, "county")])
    actual = F.when(F.col("_county").isNotNull(), F.col("_county.name")).otherwise(F.lit(""))
    return near.select("lic_id", F.col("county").alias("stored_county"), actual.alias("county")).where(
        F.col("stored_county") != F.col("county")
    )


STALE_LICENSE_COUNTIES_SQL = f"""
WITH pts AS ({_LIC_POINTS}), {_COUNTY_CTES}
SELECT l.lic_id, l.county AS stored_county, CASE WHEN c.boundary_id IS NULL THEN '' ELSE c.b_name END AS county
FROM licenses l LEFT JOIN county c ON c.lic_id = l.lic_id
WHERE NOT (l.county IS NULL OR l.county IN ('', ' '))
  AND l.county <> CASE WHEN c.boundary_id IS NULL THEN '' ELSE c.b_name END
"""
