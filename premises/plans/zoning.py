"""Give licenses their compliance zone, zone group and address system.

A license takes the attributes of the zone (or address grid) polygon nearest
to its point within a 1 m tolerance, 0 inside. Licenses with no polygon in
reach, or no point, get ``''``. Earlier zone plans can be replayed in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.functions.geometry_sql import bbox_sql, edges_sql, point_polygon_distance_sql
from premises.operators.assign import Assignment, assign_polygon_attributes
from premises.operators.spatial_join import points_within, prepare_polygons
from premises.plans.layers import BOUNDARY_CELL_M, POINT_TOLERANCE_M, boundary_layer, points_sql

# Zone plans follow the ground in thousands of vertices, so their grid is finer.
PLAN_CELL_M = 5_000.0


def zone_assignment(boundaries: DataFrame) -> Assignment:
    return Assignment(
        name="zone",
        polygons=boundary_layer(boundaries, "zone"),
        fields={"comp_zone": "name", "comp_group": "group_name"},
        order=["boundary_id"],
        reach=POINT_TOLERANCE_M,
        cell_size=BOUNDARY_CELL_M,
    )


def county_assignment(boundaries: DataFrame, out_col: str = "county") -> Assignment:
    return Assignment(
        name="county",
        polygons=boundary_layer(boundaries, "county"),
        fields={out_col: "name"},
        order=["boundary_id"],
        reach=POINT_TOLERANCE_M,
        cell_size=BOUNDARY_CELL_M,
    )


def grid_assignment(boundaries: DataFrame, out_col: str = "city") -> Assignment:
    return Assignment(
        name="grid",
        polygons=boundary_layer(boundaries, "address_grid"),
        fields={out_col: "name"},
        order=["boundary_id"],
        reach=POINT_TOLERANCE_M,
        cell_size=BOUNDARY_CELL_M,
    )


def assign_zones(licenses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Write ``comp_zone`` and ``comp_group`` onto every license row."""
    return assign_polygon_attributes(licenses, "lic_id", [zone_assignment(boundaries)])


def assign_address_systems(licenses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Overwrite every license's ``city`` with its address grid's name."""
    return assign_polygon_attributes(licenses, "lic_id", [grid_assignment(boundaries, "city")])


def replay_zone_changes(licenses: DataFrame, zone_editions: DataFrame) -> DataFrame:
    """Zone and group of every license through time: ``lic_id, comp_zone, comp_group, from_day, until_day``.

    On each day since the first plan a license has the zone :func:`assign_zones`
    would give it with the plans then in force. One row per longest run of days
    without a change; ``until_day`` is the first day after it, NULL for the last
    run. Each place is searched once, however many licenses share it, and brings
    together only the plans that ever covered it.
    """
    plans = zone_editions.where("valid_to is null or valid_to > valid_from")
    zones = prepare_polygons(plans.select("zone_row_id", "name", "group_name", "valid_from", "valid_to", "rings"))
    places = licenses.select("point").where("point is not null").distinct()
    plan = F.struct("valid_from", "valid_to", F.struct("distance_m", "zone_row_id", "name", "group_name").alias("zone"))
    covered = points_within(places, zones.drop("rings"), POINT_TOLERANCE_M, PLAN_CELL_M).groupBy("point").agg(F.collect_list(plan).alias("plans"))

    first_day = zone_editions.agg(F.min("valid_from").alias("first_day")).where("first_day is not null")
    placed = licenses.select("lic_id", "point").join(covered, "point", "left").crossJoin(F.broadcast(first_day))
    known = F.coalesce("plans", F.array().cast(covered.schema["plans"].dataType))
    days = F.array_compact(F.concat(F.array("first_day"), F.transform(known, lambda p: p["valid_from"]), F.transform(known, lambda p: p["valid_to"])))

    def on(day):
        """Start of a run, with the values that hold from then on."""
        in_force = F.filter("plans", lambda p: (p["valid_from"] <= day) & (p["valid_to"].isNull() | (p["valid_to"] > day)))
        zone = F.array_min(F.transform(in_force, lambda p: p["zone"]))
        value = F.when(zone.isNull(), F.struct(F.lit("").alias("name"), F.lit("").alias("group_name"))).otherwise(F.struct(zone["name"], zone["group_name"]))
        return F.struct(day.alias("day"), value.alias("value"))

    states = placed.select("lic_id", known.alias("plans"), F.array_sort(F.array_distinct(days)).alias("days")).select(
        "lic_id", F.transform("days", on).alias("states")
    )
    changes = F.filter("states", lambda s, i: (i == 0) | ~s["value"].eqNullSafe(F.get("states", i - 1)["value"]))
    runs = states.select("lic_id", changes.alias("runs")).select("lic_id", "runs", F.posexplode("runs").alias("i", "run"))
    return runs.select(
        "lic_id",
        F.col("run.value.name").alias("comp_zone"),
        F.col("run.value.group_name").alias("comp_group"),
        F.col("run.day").alias("from_day"),
        F.get("runs", F.col("i") + 1)["day"].alias("until_day"),
    )


# Check SQL (DuckDB) ----------------------------------------------------------

_PLAN_BOX = bbox_sql("rings")

# Every license on every day on which any plan begins or ends.
REPLAY_ZONE_CHANGES_SQL = f"""
WITH lic AS (SELECT row_number() OVER () AS n, lic_id, point FROM licenses),
days AS (
  SELECT DISTINCT day FROM (SELECT valid_from AS day FROM zone_editions UNION ALL SELECT valid_to FROM zone_editions)
  WHERE day >= (SELECT min(valid_from) FROM zone_editions)
),
near AS (
  SELECT p.n, z.*, {point_polygon_distance_sql('z.e', 'p.px', 'p.py')} AS d
  FROM ({points_sql('lic', 'n')}) p JOIN (
    SELECT zone_row_id, name, group_name, valid_from, valid_to, {edges_sql('rings')} AS e, {_PLAN_BOX['min_x']} AS min_x,
      {_PLAN_BOX['min_y']} AS min_y, {_PLAN_BOX['max_x']} AS max_x, {_PLAN_BOX['max_y']} AS max_y
    FROM zone_editions WHERE rings IS NOT NULL
  ) z ON p.px BETWEEN min_x - 1 AND max_x + 1 AND p.py BETWEEN min_y - 1 AND max_y + 1
),
held AS (
  SELECT n, day, name, group_name, row_number() OVER (PARTITION BY n, day ORDER BY d, zone_row_id) AS place
  FROM near JOIN days ON valid_from <= day AND (valid_to IS NULL OR valid_to > day) WHERE d <= {POINT_TOLERANCE_M}
),
daily AS (
  SELECT n, lic_id, day, CASE WHEN place IS NULL THEN '' ELSE name END AS z, CASE WHEN place IS NULL THEN '' ELSE group_name END AS g
  FROM lic CROSS JOIN days LEFT JOIN (SELECT * FROM held WHERE place = 1) USING (n, day)
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR z IS DISTINCT FROM lag(z) OVER w OR g IS DISTINCT FROM lag(g) OVER w AS starts
  FROM daily WINDOW w AS (PARTITION BY n ORDER BY day)
)
SELECT lic_id, z, g, day, lead(day) OVER (PARTITION BY n ORDER BY day) FROM marked WHERE starts
"""
