"""Copy attributes of the nearest polygon onto points.

For each output column, the field of the polygon nearest the point within a
reach is written onto the point. A point with no polygon in reach (or no
point at all) gets ``''``, overwriting any old value; a matched polygon whose
field is NULL gives NULL. Ties in distance go to the lowest polygon key. The
row count never changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premises.operators.spatial_join import NearestSpec, nearest_by_layer


@dataclass
class Assignment:
    """Write ``fields`` (output column -> polygon column) from one layer."""

    name: str
    polygons: DataFrame
    fields: dict[str, str]
    order: list[str]
    reach: float
    cell_size: float
    broadcast_polygons: bool | None = None


def assign_polygon_attributes(points: DataFrame, key: str, assignments: list[Assignment], point: str = "point") -> DataFrame:
    """Apply every assignment with one shared spatial search per layer.

    Output columns already present on ``points`` are replaced in place.
    """
    specs = [
        NearestSpec(
            name=f"_near_{a.name}",
            polygons=a.polygons,
            reach=a.reach,
            cell_size=a.cell_size,
            order=a.order,
            values=sorted(set(a.fields.values()) - set(a.order)),
            broadcast_polygons=a.broadcast_polygons,
        )
        for a in assignments
    ]
    near = nearest_by_layer(points, key, specs, point)
    out = near
    for a, spec in zip(assignments, specs):
        for out_col, src in a.fields.items():
            matched = F.col(spec.name).isNotNull()
            out = out.withColumn(out_col, F.when(matched, F.col(f"{spec.name}.{src}")).otherwise(F.lit("")))
    return out.drop(*[s.name for s in specs])
