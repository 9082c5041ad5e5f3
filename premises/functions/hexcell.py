"""Hexagonal address cells as column arithmetic.

Each address point is given the hexagon of a regular planar grid that holds
it. The grid lives in the projected metre CRS of the layers, with pointy-top
hexagons whose area matches the ~43.87 m² cells of a resolution-13
hierarchical hexagon index, so points closer than about 3 m usually share a
cell. The cell is written as a 15-character lower-case hexadecimal string:
``8d`` followed by the two offset axial coordinates in 26 bits each.

The grid origin, size and CRS are fixed: changing any of them changes every
address id built from the cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean cell area (m²) of the resolution-13 hexagons the ids are sized after.
CELL_AREA_M2 = 43.870
# Circumradius of a regular hexagon of that area.
CELL_RADIUS_M = math.sqrt(2 * CELL_AREA_M2 / (3 * math.sqrt(3)))
_AXIS_BITS = 26
_OFFSET = 1 << (_AXIS_BITS - 1)
_PREFIX = "8d"


def hex_axial(x: Column, y: Column, radius: float = CELL_RADIUS_M) -> Column:
    """``struct<q, r>``: axial coordinates of the pointy-top hexagon holding (x, y)."""
    fq = (F.lit(math.sqrt(3) / 3) * x - F.lit(1 / 3) * y) / F.lit(radius)
    fr = (F.lit(2 / 3) * y) / F.lit(radius)
    fs = -fq - fr
    rq, rr, rs = F.round(fq, 0), F.round(fr, 0), F.round(fs, 0)
    dq, dr, ds = F.abs(rq - fq), F.abs(rr - fr), F.abs(rs - fs)
    q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return F.struct(q.cast("long").alias("q"), r.cast("long").alias("r"))


def hex_center(q: Column, r: Column, radius: float = CELL_RADIUS_M) -> Column:
    """Planar centre ``struct<x, y>`` of an axial hexagon."""
    x = F.lit(radius * math.sqrt(3)) * (q + r / 2)
    y = F.lit(radius * 1.5) * r
    return F.struct(x.alias("x"), y.alias("y"))


def hex_cell(x: Column, y: Column, radius: float = CELL_RADIUS_M) -> Column:
    """The 15-character cell id of the point, NULL for a NULL point."""
    ax = hex_axial(x, y, radius)
    packed = F.shiftleft(ax["q"] + F.lit(_OFFSET), _AXIS_BITS) + (ax["r"] + F.lit(_OFFSET))
    # concat is NULL when any part is, so a NULL point gives a NULL cell.
    return F.concat(F.lit(_PREFIX), F.lpad(F.lower(F.hex(packed)), 13, "0"))
