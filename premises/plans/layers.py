"""Polygon layers of the workload, prepared for the spatial joins.

Boundaries (zones, counties, address grids) are a small, fixed layer and are
broadcast after a size check; parcels and flag areas grow with the data and
are joined by shuffling on grid cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.functions.geometry_sql import bbox_sql, edges_sql, point_polygon_distance_sql
from premises.operators.spatial_join import prepare_polygons

# Grid cell sizes (metres) per layer: near the size of the layer's features.
BOUNDARY_CELL_M = 10_000.0
SITE_CELL_M = 250.0
PARCEL_CELL_M = 250.0

# Tolerance for assigning a point to a boundary polygon (metres).
POINT_TOLERANCE_M = 1.0


def boundary_layer(boundaries: DataFrame, layer: str) -> DataFrame:
    """One boundary layer ('zone', 'county' or 'address_grid'), ready to join."""
    picked = boundaries.where(F.col("layer") == layer).select("boundary_id", "name", "group_name", "rings")
    return prepare_polygons(picked)


# Check SQL (DuckDB) ----------------------------------------------------------

def boundary_geometry_sql(layer: str) -> str:
    """Select of one boundary layer with its edges and box, for check SQL."""
    box = bbox_sql("rings")
    return (
        f"SELECT boundary_id, name, group_name, {edges_sql('rings')} AS e, "
        f"{box['min_x']} AS min_x, {box['min_y']} AS min_y, {box['max_x']} AS max_x, {box['max_y']} AS max_y "
        f"FROM boundaries WHERE layer = '{layer}'"
    )


def nearest_boundary_sql(name: str, points: str, key: str, layer: str, reach: float = POINT_TOLERANCE_M) -> str:
    """CTEs ``<name>`` (key, boundary_id, b_name, b_group, d): for each point
    of the ``points`` CTE (key, px, py), the nearest boundary of ``layer``
    within ``reach``, ties to the lowest boundary_id; brute force."""
    d = point_polygon_distance_sql("b.e", "p.px", "p.py")
    return f"""{name}_all AS (
  SELECT p.{key}, b.boundary_id, b.name AS b_name, b.group_name AS b_group, {d} AS d
  FROM {points} p JOIN ({boundary_geometry_sql(layer)}) b
    ON p.px BETWEEN b.min_x - {reach} AND b.max_x + {reach} AND p.py BETWEEN b.min_y - {reach} AND b.max_y + {reach}
),
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY d, boundary_id) AS rn FROM {name}_all WHERE d <= {reach}
  ) WHERE rn = 1
)"""


def points_sql(table: str, key: str, extra: str = "") -> str:
    """Select of (key, px, py[, extra]) for rows with a full point."""
    more = f", {extra}" if extra else ""
    return (
        f"SELECT {key}, point.x AS px, point.y AS py{more} FROM {table} "
        "WHERE point IS NOT NULL AND point.x IS NOT NULL AND point.y IS NOT NULL"
    )
