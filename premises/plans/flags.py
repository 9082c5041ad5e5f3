"""Protected sites and their 200 ft flag areas.

Protected sites are churches (places of worship), libraries, schools, public
playgrounds and parks. A flag area is the ground around which licensed
premises are restricted: every park polygon, and every parcel lying within
10 m of one of the point sites. Each area reaches 200 ft (60.96 m) beyond its
polygon; the reach is carried as ``radius_m`` instead of tracing a buffered
outline, and the joins subtract it.

The four point sources are unioned first, so the parcels are searched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.functions import geometry as geo
from premises.functions.geometry_sql import bbox_sql, edges_sql, point_polygon_distance_sql, utm_forward_sql
from premises.functions.projection import from_lon_lat
from premises.operators.outlines import with_outlines
from premises.operators.spatial_join import points_within, polygon_pairs_within, prepare_polygons
from premises.plans.layers import PARCEL_CELL_M, SITE_CELL_M

# Reach of a flag area beyond its polygon: 200 international feet.
FLAG_RADIUS_M = 60.96
# Extra tolerance when a point is tested against a flag area.
POINT_TOLERANCE_M = 1.0
# A point is flagged within this distance of an area's polygon.
POINT_FLAG_REACH_M = FLAG_RADIUS_M + POINT_TOLERANCE_M
# Sites match parcels within this distance.
SITE_PARCEL_REACH_M = 10.0

# Place categories that count as churches: any category containing this word...
WORSHIP_CONTAINS = "christian"
# ...or exactly one of these.
WORSHIP_EXACT = ("jewish", "muslim", "buddhist", "hindu")
# Playground access values that make a playground non-public (exact case).
PRIVATE_ACCESS = ("residents", "private", "permit", "customers")
# Civic site kinds that are protected.
CIVIC_KINDS = ("library", "school")


def places_of_worship(places: DataFrame) -> DataFrame:
    """Places whose category makes them a church for protection purposes."""
    cat = F.lower(F.col("category"))
    return places.where(cat.contains(WORSHIP_CONTAINS) | cat.isin(*WORSHIP_EXACT))


def public_playgrounds(osm: DataFrame) -> DataFrame:
    """Public playground elements with flattened tags.

    Nodes use their own coordinates and ways their centre; relations are
    dropped. Elements whose access tag is private in any of the listed ways
    are dropped; a missing access tag is public. Repeated copies of an
    element (overlapping response pages) collapse to one row.
    """
    tags = F.col("tags")
    kept = osm.where(
        F.col("element_type").isin("node", "way") & (F.try_element_at(tags, F.lit("leisure")) == "playground")
    )
    flat = kept.select(
        "element_id",
        "element_type",
        F.try_element_at(tags, F.lit("name")).alias("name"),
        F.try_element_at(tags, F.lit("access")).alias("access"),
        F.when(F.col("element_type") == "node", F.col("lat")).otherwise(F.col("center.lat")).alias("lat"),
        F.when(F.col("element_type") == "node", F.col("lon")).otherwise(F.col("center.lon")).alias("lon"),
    )
    public = flat.where(F.col("access").isNull() | ~F.col("access").isin(*PRIVATE_ACCESS))
    return public.dropDuplicates(["element_id"])


def playground_points(osm: DataFrame) -> DataFrame:
    """Public playgrounds projected into the planar metre grid: element_id, x, y."""
    pg = public_playgrounds(osm)
    xy = from_lon_lat(F.col("lon"), F.col("lat"))
    return pg.select("element_id", "name", xy.alias("point"))


def protected_sites(places: DataFrame, civic_sites: DataFrame, osm: DataFrame) -> DataFrame:
    """All point sites: site_kind, site_id, site_name, point."""
    churches = places_of_worship(places).select(
        F.lit("church").alias("site_kind"), F.col("place_id").alias("site_id"), F.col("name").alias("site_name"), "point"
    )
    civic = civic_sites.where(F.col("kind").isin(*CIVIC_KINDS)).select(
        F.col("kind").alias("site_kind"), "site_id", "site_name", "point"
    )
    playgrounds = playground_points(osm).select(
        F.lit("playground").alias("site_kind"), F.col("element_id").alias("site_id"), F.col("name").alias("site_name"), "point"
    )
    return churches.unionByName(civic).unionByName(playgrounds)


def park_interior_points(parks: DataFrame) -> DataFrame:
    """One point strictly inside each park with a shape: park_id, x, y."""
    shaped = parks.where(F.col("rings").isNotNull())
    p = geo.interior_point(F.col("rings"))
    return shaped.select("park_id", "name", "county", p.alias("_p")).select(
        "park_id", "name", "county", F.col("_p.x").alias("x"), F.col("_p.y").alias("y")
    )


def flag_locations(parks: DataFrame, places: DataFrame, civic_sites: DataFrame, osm: DataFrame) -> DataFrame:
    """Every protected site as one point: category, site_id, name, x, y."""
    sites = protected_sites(places, civic_sites, osm).select(
        F.col("site_kind").alias("category"),
        "site_id",
        F.col("site_name").alias("name"),
        F.col("point.x").alias("x"),
        F.col("point.y").alias("y"),
    )
    park_pts = park_interior_points(parks).select(
        F.lit("park").alias("category"), F.col("park_id").alias("site_id"), "name", "x", "y"
    )
    return sites.unionByName(park_pts)


def parcel_polygons(parcels: DataFrame) -> DataFrame:
    """Parcels with a shape, prepared for spatial joins."""
    return prepare_polygons(parcels.select("parcel_id", "county_name", "rings"))


def site_parcel_matches(sites: DataFrame, parcels: DataFrame) -> DataFrame:
    """Every (site, parcel) pair within 10 m: site_kind, site_id, site_name,
    parcel_id, county_name, distance_m."""
    return points_within(
        sites, parcel_polygons(parcels).select("parcel_id", "county_name", "_edges", "min_x", "min_y", "max_x", "max_y"),
        SITE_PARCEL_REACH_M, SITE_CELL_M, broadcast_polygons=False, few_points=True,
    ).drop("point")


def flag_areas(parks: DataFrame, parcels: DataFrame, places: DataFrame, civic_sites: DataFrame, osm: DataFrame) -> DataFrame:
    """Flag areas with their polygons.

    Columns: site_kind, site_id, parcel_id, site_name, county, radius_m and
    ``rings`` (the park or parcel polygon). Parks never join to parcels.
    """
    sites = protected_sites(places, civic_sites, osm)
    matches = site_parcel_matches(sites, parcels)
    parcel_rings = parcels.where(F.col("rings").isNotNull()).select("parcel_id", "rings")
    parcel_areas = matches.join(parcel_rings, "parcel_id").select(
        "site_kind",
        "site_id",
        "parcel_id",
        "site_name",
        F.col("county_name").alias("county"),
        F.lit(FLAG_RADIUS_M).alias("radius_m"),
        "rings",
    )
    park_areas = parks.where(F.col("rings").isNotNull()).select(
        F.lit("park").alias("site_kind"),
        F.col("park_id").alias("site_id"),
        F.lit(None).cast("long").alias("parcel_id"),
        F.col("name").alias("site_name"),
        "county",
        F.lit(FLAG_RADIUS_M).alias("radius_m"),
        "rings",
    )
    return parcel_areas.unionByName(park_areas)


def flag_area_buffers(areas: DataFrame) -> DataFrame:
    """Bounding box of each flag area grown by its reach."""
    b = geo.bbox(F.col("rings"))
    r = F.col("radius_m")
    return areas.select(
        "site_kind",
        "site_id",
        "parcel_id",
        (b["min_x"] - r).alias("min_x"),
        (b["min_y"] - r).alias("min_y"),
        (b["max_x"] + r).alias("max_x"),
        (b["max_y"] + r).alias("max_y"),
    )


def flag_area_shapes(areas: DataFrame) -> DataFrame:
    """Each flag area with the outline of all ground within its reach, to be drawn on a map.

    A parcel matched by several sites is outlined once.
    """
    shapes = with_outlines(area_geometries(areas).repartition("area_src", "area_ref"), FLAG_RADIUS_M)
    keyed = areas.drop("rings").withColumn("area_src", F.when(F.col("parcel_id").isNull(), F.lit("park")).otherwise(F.lit("parcel")))
    keyed = keyed.withColumn("area_ref", F.coalesce("parcel_id", "site_id"))
    return keyed.join(shapes, ["area_src", "area_ref"]).select(
        "site_kind", "site_id", "parcel_id", "site_name", "county", "rings", geo.polygon_area(F.col("rings")).alias("area_m2")
    )


def area_geometries(areas: DataFrame) -> DataFrame:
    """Distinct flag-area polygons: a parcel matched by several sites is one
    shape. Columns: area_src ('park' or 'parcel'), area_ref (id), rings."""
    src = F.when(F.col("parcel_id").isNull(), F.lit("park")).otherwise(F.lit("parcel"))
    ref = F.coalesce(F.col("parcel_id"), F.col("site_id"))
    return areas.select(src.alias("area_src"), ref.alias("area_ref"), "rings").dropDuplicates(["area_src", "area_ref"])


def flag_parcels(parcels: DataFrame, areas: DataFrame, distance: float = FLAG_RADIUS_M) -> DataFrame:
    """Every parcel row with ``flagged``: its polygon lies within ``distance``
    of some flag area's polygon (touching and overlap count as 0). Parcels
    without a shape are not flagged. ``areas`` is read twice, so store it."""
    left = prepare_polygons(parcels.select("parcel_id", "rings"))
    right = prepare_polygons(area_geometries(areas))
    pairs = polygon_pairs_within(left, right, distance, PARCEL_CELL_M, few_right=True)
    hit = pairs.select(F.col("l_parcel_id").alias("parcel_id")).distinct().withColumn("_hit", F.lit(True))
    out = parcels.join(hit, "parcel_id", "left")
    return out.withColumn("flagged", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


# Check SQL (DuckDB) ----------------------------------------------------------

_PG_X, _PG_Y = utm_forward_sql("lon", "lat")
_WORSHIP_LIST = ", ".join(f"'{v}'" for v in WORSHIP_EXACT)
_PRIVATE_LIST = ", ".join(f"'{v}'" for v in PRIVATE_ACCESS)
_PARCEL_BOX = bbox_sql("rings")
_AREA_BOX = bbox_sql("rings")

# Public playground elements, one row per element, with planar coordinates.
PUBLIC_PLAYGROUNDS_SQL_CTE = f"""playgrounds AS (
  SELECT element_id, element_type, name, access, lat, lon, {_PG_X} AS x, {_PG_Y} AS y FROM (
    SELECT DISTINCT element_id, element_type, tags['name'] AS name, tags['access'] AS access,
      CASE WHEN element_type = 'node' THEN lat ELSE center.lat END AS lat,
      CASE WHEN element_type = 'node' THEN lon ELSE center.lon END AS lon
    FROM osm_elements
    WHERE element_type IN ('node', 'way') AND tags['leisure'] = 'playground'
      AND (tags['access'] IS NULL OR tags['access'] NOT IN ({_PRIVATE_LIST}))
  )
)"""

# Point sites (site_kind, site_id, site_name, px, py), parcels with edges,
# site-parcel pairs within 10 m and the flag areas with their rings.
FLAG_AREAS_SQL_CTES = f"""{PUBLIC_PLAYGROUNDS_SQL_CTE},
sites AS (
  SELECT 'church' AS site_kind, place_id AS site_id, name AS site_name, point.x AS px, point.y AS py FROM places
    WHERE lower(category) LIKE '%{WORSHIP_CONTAINS}%' OR lower(category) IN ({_WORSHIP_LIST})
  UNION ALL
  SELECT kind, site_id, site_name, point.x, point.y FROM civic_sites WHERE kind IN ('library', 'school')
  UNION ALL
  SELECT 'playground', element_id, name, x, y FROM playgrounds
),
parcel_geo AS (
  SELECT parcel_id, county_name, rings, {edges_sql('rings')} AS e,
    {_PARCEL_BOX['min_x']} AS min_x, {_PARCEL_BOX['min_y']} AS min_y, {_PARCEL_BOX['max_x']} AS max_x, {_PARCEL_BOX['max_y']} AS max_y
  FROM parcels WHERE rings IS NOT NULL AND len(flatten(rings)) > 0
),
site_parcels AS (
  SELECT * FROM (
    SELECT s.site_kind, s.site_id, s.site_name, p.parcel_id, p.county_name, p.rings,
      {point_polygon_distance_sql('p.e', 's.px', 's.py')} AS distance_m
    FROM sites s JOIN parcel_geo p
      ON s.px BETWEEN p.min_x - {SITE_PARCEL_REACH_M} AND p.max_x + {SITE_PARCEL_REACH_M}
     AND s.py BETWEEN p.min_y - {SITE_PARCEL_REACH_M} AND p.max_y + {SITE_PARCEL_REACH_M}
  ) WHERE distance_m <= {SITE_PARCEL_REACH_M}
),
areas AS (
  SELECT site_kind, site_id, parcel_id, site_name, county_name AS county, CAST({FLAG_RADIUS_M} AS DOUBLE) AS radius_m, rings FROM site_parcels
  UNION ALL
  SELECT 'park', park_id, CAST(NULL AS BIGINT), name, county, CAST({FLAG_RADIUS_M} AS DOUBLE), rings FROM parks
    WHERE rings IS NOT NULL AND len(flatten(rings)) > 0
),
area_geo AS (
  SELECT site_kind, site_id, parcel_id, {edges_sql('rings')} AS e,
    {_AREA_BOX['min_x']} AS min_x, {_AREA_BOX['min_y']} AS min_y, {_AREA_BOX['max_x']} AS max_x, {_AREA_BOX['max_y']} AS max_y
  FROM areas
)"""


def area_distances_sql(name: str, points: str, key: str, reach: float = POINT_FLAG_REACH_M) -> str:
    """CTE ``<name>`` (key, site_kind, site_id, parcel_id, d): every point of
    the ``points`` CTE (key, px, py) and flag area within ``reach``."""
    d = point_polygon_distance_sql("a.e", "p.px", "p.py")
    return f"""{name} AS (
  SELECT * FROM (
    SELECT p.{key}, a.site_kind, a.site_id, a.parcel_id, {d} AS d
    FROM {points} p JOIN area_geo a
      ON p.px BETWEEN a.min_x - {reach} AND a.max_x + {reach} AND p.py BETWEEN a.min_y - {reach} AND a.max_y + {reach}
  ) WHERE d <= {reach}
)"""


PLACES_OF_WORSHIP_SQL = f"""
SELECT place_id, name, category FROM places
WHERE lower(category) LIKE '%{WORSHIP_CONTAINS}%' OR lower(category) IN ({_WORSHIP_LIST})
"""

INGEST_OSM_PLAYGROUNDS_SQL = f"""
WITH {PUBLIC_PLAYGROUNDS_SQL_CTE}
SELECT element_id, element_type, name, access, lat, lon FROM playgrounds
"""

PLAYGROUND_PROJECTED_POINTS_SQL = f"""
WITH {PUBLIC_PLAYGROUNDS_SQL_CTE}
SELECT element_id, x, y FROM playgrounds
"""

SITE_PARCEL_MATCHES_SQL = f"""
WITH {FLAG_AREAS_SQL_CTES}
SELECT site_kind, site_id, parcel_id, distance_m FROM site_parcels
"""

BUILD_FLAG_AREAS_SQL = f"""
WITH {FLAG_AREAS_SQL_CTES}
SELECT site_kind, site_id, parcel_id, site_name, county, radius_m FROM areas
"""

FLAG_AREA_BUFFERS_SQL = f"""
WITH {FLAG_AREAS_SQL_CTES}
SELECT site_kind, site_id, parcel_id, min_x - {FLAG_RADIUS_M} AS min_x, min_y - {FLAG_RADIUS_M} AS min_y,
  max_x + {FLAG_RADIUS_M} AS max_x, max_y + {FLAG_RADIUS_M} AS max_y
FROM area_geo
"""


def flagged_parcel_count(flagged: DataFrame) -> DataFrame:
    """The run's report line: parcels and flagged parcels."""
    return flagged.agg(F.count("*").alias("parcels"), F.count_if(F.col("flagged")).alias("flagged"))
