"""Radius-limited spatial joins as grid-partitioned equi-joins.

Spark plans a join on a distance predicate as a nested loop. These joins
instead follow the partition-based spatial join (Patel and DeWitt, SIGMOD
1996):

1. every polygon's bounding box, grown by the search reach, is exploded into
   the square grid cells it covers;
2. a point falls in exactly one cell;
3. points and polygon cells are equi-joined on the cell, so Spark hashes (or
   broadcasts) on an ordinary key and the work spreads over the cluster;
4. candidates are checked against the grown box, then refined with the exact
   geometry of :mod:`premises.functions.geometry`.

A point meets a polygon in exactly one cell, so point joins need no
de-duplication. Polygon pairs can meet in several cells; each pair is kept
only in the cell holding the lower-left corner of the overlap of their boxes
(Dittrich and Seeger, ICDE 2000), so each candidate pair is tested once.

The cell size is a per-layer choice: around the size of the larger features
(hundreds of metres for parcels, kilometres for zones and counties). It
changes only the work, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premises.functions import geometry as geo
from premises.session import shared_dir

# Layers at or under this many exploded cell rows are broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the
    join to a shuffle (which adaptive execution may still turn into a
    broadcast at run time)."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


# A polygon layer is broadcast only under both bounds, proven by a count.
# An edge is four doubles, so 2,000,000 edges is about 64 MB of coordinates.
BROADCAST_MAX_EDGES = 2_000_000


def _fits_broadcast(cells: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_edges: int = BROADCAST_MAX_EDGES) -> bool:
    """Count the polygon-cell rows and the edges they carry."""
    row = cells.agg(F.count("*").alias("rows"), F.sum(F.size("_edges")).alias("edges")).first()
    return row["rows"] <= max_rows and (row["edges"] or 0) <= max_edges


def prepare_polygons(df: DataFrame, rings: str = "rings") -> DataFrame:
    """Drop rows without a shape and add ``_edges`` and the bounding box."""
    shaped = df.where(F.col(rings).isNotNull() & (F.size(F.flatten(F.col(rings))) > 0))
    return shaped.withColumn("_edges", geo.ring_edges(F.col(rings))).withColumns(geo.bbox(F.col(rings)))


def _cell_of(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(float(size))).cast("long")


def _cells_covering(min_x: Column, min_y: Column, max_x: Column, max_y: Column, size: float) -> Column:
    """Array of ``struct<gx, gy>`` for every grid cell a box touches."""
    return F.flatten(
        F.transform(
            F.sequence(_cell_of(min_x, size), _cell_of(max_x, size)),
            lambda gx: F.transform(
                F.sequence(_cell_of(min_y, size), _cell_of(max_y, size)),
                lambda gy: F.struct(gx.alias("gx"), gy.alias("gy")),
            ),
        )
    )


# Polygons with more edges than this are cut up by grid cell for point searches.
WHOLE_EDGES = 64
# Where in a cell it is noted whether the polygon holds that place: off any round coordinate.
MARK_X, MARK_Y = 0.38196601, 0.61803399


def clipped_cells(polygons: DataFrame, reach: float, cell_size: float) -> DataFrame:
    """One row per (polygon, grid cell) for searches of the points in that cell.

    A polygon of many edges keeps only those within ``reach`` of the cell, and a
    ``_mark`` that tells for one place in the cell whether it is inside. Others
    keep all edges and have no mark. Polygons are cut into columns of cells
    first, so that a cell looks through its column's edges, not through all.
    """
    size, r = F.lit(float(cell_size)), F.lit(float(reach))
    left, low = F.col("gx") * size, F.col("gy") * size

    def near(e: Column, axis: str, start: Column) -> Column:
        a, b = e["a" + axis], e["b" + axis]
        return (F.greatest(a, b) >= start - r) & (F.least(a, b) <= start + size + r)

    def clipped(axis: str, start: Column) -> Column:
        return F.when(F.col("_many"), F.filter("_edges", lambda e: near(e, axis, start))).otherwise(F.col("_edges"))

    def spread(df: DataFrame, cell: str, axis: str) -> DataFrame:
        ends = (_cell_of(F.col(f"min_{axis}") - r, cell_size), _cell_of(F.col(f"max_{axis}") + r, cell_size))
        return df.withColumn(cell, F.explode(F.sequence(*ends)))

    columns = spread(polygons.withColumn("_many", F.size("_edges") > WHOLE_EDGES), "gx", "x").withColumn("_edges", clipped("x", left))
    x, y = left + size * MARK_X, low + size * MARK_Y
    mark = F.struct(x.alias("x"), y.alias("y"), geo.below_polygon_edges(F.col("_edges"), x, y).alias("inside"))
    cells = spread(columns, "gy", "y")
    return cells.withColumns({"_mark": F.when(F.col("_many"), mark), "_edges": clipped("y", low)}).drop("_many")


def _distance(edges: Column, mark: Column, px: Column, py: Column) -> Column:
    whole = geo.point_polygon_distance(edges, px, py)
    return F.when(mark.isNull(), whole).otherwise(geo.clipped_polygon_distance(edges, mark, px, py))


def _occupied(cells: DataFrame) -> DataFrame:
    """The distinct grid cells of a layer, broadcast if a count shows them few."""
    return sized_broadcast(cells.select("gx", "gy").distinct())


def polygon_cells(polygons: DataFrame, reach: float, cell_size: float) -> DataFrame:
    """One row per (polygon, grid cell) for the box grown by ``reach``."""
    r = F.lit(float(reach))
    cells = _cells_covering(
        F.col("min_x") - r, F.col("min_y") - r, F.col("max_x") + r, F.col("max_y") + r, cell_size
    )
    return (
        polygons.withColumn("_cell", F.explode(cells))
        .withColumn("gx", F.col("_cell.gx"))
        .withColumn("gy", F.col("_cell.gy"))
        .drop("_cell")
    )


def point_cells(points: DataFrame, point: str, cell_size: float) -> DataFrame:
    """Points with a shape, with ``_px``, ``_py`` and their grid cell."""
    return (
        points.where(F.col(point).isNotNull() & F.col(f"{point}.x").isNotNull() & F.col(f"{point}.y").isNotNull())
        .withColumn("_px", F.col(f"{point}.x"))
        .withColumn("_py", F.col(f"{point}.y"))
        .withColumn("gx", _cell_of(F.col("_px"), cell_size))
        .withColumn("gy", _cell_of(F.col("_py"), cell_size))
    )


def point_candidates(
    points: DataFrame,
    polygons: DataFrame,
    reach: float,
    cell_size: float,
    point: str = "point",
    broadcast_polygons: bool | None = None,
    few_points: bool = False,
) -> DataFrame:
    """Every (point, polygon) pair whose grown box holds the point, with
    ``distance_m``, the exact point-to-polygon distance if within ``reach``.

    ``polygons`` must come from :func:`prepare_polygons`. The caller decides
    what to keep: a filter ``distance_m <= reach`` for all pairs, or the least
    distance per point for the nearest polygon. ``broadcast_polygons`` forces
    or forbids a broadcast of the polygon cells; ``None`` counts them first.
    With ``few_points``, polygons in cells without a point are left out before
    anything is shuffled.
    """
    pts = point_cells(points, point, cell_size)
    cells = clipped_cells(polygons, reach, cell_size)
    if few_points:
        cells = cells.join(_occupied(pts), ["gx", "gy"], "left_semi")
    if broadcast_polygons is None:
        broadcast_polygons = _fits_broadcast(cells)
    if broadcast_polygons:
        cells = F.broadcast(cells)
    r = F.lit(float(reach))
    joined = pts.join(cells, ["gx", "gy"]).where(
        (F.col("_px") >= F.col("min_x") - r)
        & (F.col("_px") <= F.col("max_x") + r)
        & (F.col("_py") >= F.col("min_y") - r)
        & (F.col("_py") <= F.col("max_y") + r)
    )
    return joined.withColumn(
        "distance_m", _distance(F.col("_edges"), F.col("_mark"), F.col("_px"), F.col("_py"))
    ).drop("gx", "gy", "_edges", "_mark", "min_x", "min_y", "max_x", "max_y")


def points_within(
    points: DataFrame,
    polygons: DataFrame,
    reach: float,
    cell_size: float,
    point: str = "point",
    broadcast_polygons: bool | None = None,
    few_points: bool = False,
) -> DataFrame:
    """All (point, polygon) pairs at distance ``<= reach`` (inclusive)."""
    cands = point_candidates(points, polygons, reach, cell_size, point, broadcast_polygons, few_points)
    # The distance is computed once, inside the generator, and filtered on its
    # output, so the optimizer cannot copy the geometry loop into the filter.
    return (
        cands.withColumn("_d", F.explode(F.array(F.col("distance_m"))))
        .where(F.col("_d") <= F.lit(float(reach)))
        .drop("distance_m")
        .withColumnRenamed("_d", "distance_m")
        .drop("_px", "_py")
    )


@dataclass
class NearestSpec:
    """One polygon layer to search for each point's nearest polygon.

    ``order`` breaks ties after the distance (lowest first); ``values`` are the
    polygon columns copied onto the point. The result column ``name`` holds
    ``struct<distance_m, *order, *values>`` or NULL when nothing is in reach.
    """

    name: str
    polygons: DataFrame
    reach: float
    cell_size: float
    order: list[str]
    values: list[str] = field(default_factory=list)
    broadcast_polygons: bool | None = None


def _nearest_from_cell_arrays(points: DataFrame, spec: NearestSpec, cells: DataFrame, point: str) -> DataFrame:
    """Nearest polygon of a broadcast layer, picked inside each task.

    The layer is grouped into one array of polygons per grid cell (each
    polygon listed in every cell its grown box covers) and broadcast; each
    point joins the single row of its own cell, so the join keeps exactly
    the input rows, and the nearest polygon is picked from that short array.
    The points are never shuffled.
    """
    fields = [*spec.order, *spec.values]
    gx, gy, arr, best = (f"_{spec.name}_{s}" for s in ("gx", "gy", "polys", "best"))
    packed = F.struct(*fields, "_edges", "_mark", "min_x", "min_y", "max_x", "max_y")
    per_cell = cells.groupBy(F.col("gx").alias(gx), F.col("gy").alias(gy)).agg(F.collect_list(packed).alias(arr))
    px, py = F.col(point)["x"], F.col(point)["y"]
    tagged = points.withColumn(gx, _cell_of(px, spec.cell_size)).withColumn(gy, _cell_of(py, spec.cell_size))
    joined = tagged.join(F.broadcast(per_cell), [gx, gy], "left")
    r = F.lit(float(spec.reach))
    in_box = F.filter(
        F.col(arr),
        lambda p: (px >= p["min_x"] - r) & (px <= p["max_x"] + r) & (py >= p["min_y"] - r) & (py <= p["max_y"] + r),
    )
    scored = F.transform(
        in_box,
        lambda p: F.struct(_distance(p["_edges"], p["_mark"], px, py).alias("distance_m"), *[p[c].alias(c) for c in fields]),
    )
    # The pick is a column of its own, so the reach test and the value read
    # the same computed struct instead of evaluating the geometry twice.
    picked = joined.withColumn(best, F.array_min(scored))
    return picked.withColumn(spec.name, F.when(F.col(best)["distance_m"] <= r, F.col(best))).drop(gx, gy, arr, best)


def _nearest_from_candidates(points: DataFrame, key: str, specs: list[NearestSpec], point: str) -> DataFrame:
    """Nearest polygons of layers too large to broadcast.

    Candidate pairs come from a shuffled equi-join on grid cells (adaptive
    execution splits a crowded cell); the candidates of all these layers are
    reduced once per key and point with ``min`` over a struct, which combines
    map-side, and the result is left-joined back onto the points, so every
    point row is kept and the rows are spread by the key, not by the cell.
    Rows that share a key, or have none, are told apart by their point.
    """
    keyed = points.select(key, point)
    branches = []
    for spec in specs:
        cands = point_candidates(
            keyed,
            spec.polygons.select(*spec.order, *spec.values, "_edges", "min_x", "min_y", "max_x", "max_y"),
            spec.reach, spec.cell_size, point, broadcast_polygons=False,
        )
        best = F.struct(F.col("distance_m"), *[F.col(c) for c in spec.order], *[F.col(c) for c in spec.values])
        branch = cands.select(F.col(key).alias("_key"), "_px", "_py", best.alias(spec.name))
        for other in specs:
            if other.name != spec.name:
                branch = branch.withColumn(other.name, F.lit(None))
        branches.append(branch)
    union = branches[0]
    for b in branches[1:]:
        union = union.unionByName(b, allowMissingColumns=True)
    nearest = union.groupBy("_key", "_px", "_py").agg(*[F.min(spec.name).alias(spec.name) for spec in specs])
    within = nearest.select(
        "_key",
        "_px",
        "_py",
        *[
            F.when(F.col(f"{spec.name}.distance_m") <= F.lit(float(spec.reach)), F.col(spec.name)).alias(spec.name)
            for spec in specs
        ],
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col(point)["x"] == F.col("_px")) & (F.col(point)["y"] == F.col("_py"))
    return points.join(within, same, "left").drop("_key", "_px", "_py")


def nearest_by_layer(points: DataFrame, key: str, specs: list[NearestSpec], point: str = "point") -> DataFrame:
    """For every point row, the nearest polygon of each layer within its reach.

    Adds one column per layer, ``struct<distance_m, *order, *values>`` or
    NULL when no polygon is within that layer's reach (or the point is
    NULL). Ties in distance go to the least ``order`` values. Every input
    row is kept. Layers proven small by a count (or marked for broadcast)
    are searched inside each task with no shuffle of the points; the others
    share one candidate reduction by ``key``.
    """
    out = points
    large = []
    for spec in specs:
        polys = spec.polygons.select(*spec.order, *spec.values, "_edges", "min_x", "min_y", "max_x", "max_y")
        cells = clipped_cells(polys, spec.reach, spec.cell_size)
        small = spec.broadcast_polygons if spec.broadcast_polygons is not None else _fits_broadcast(cells)
        if small:
            out = _nearest_from_cell_arrays(out, spec, cells, point)
        else:
            large.append(spec)
    if large:
        out = _nearest_from_candidates(out, key, large, point)
    return out


def polygon_pairs_within(
    left: DataFrame,
    right: DataFrame,
    distance: float,
    cell_size: float,
    left_prefix: str = "l_",
    right_prefix: str = "r_",
    exclude_self: str | None = None,
    few_right: bool = False,
) -> DataFrame:
    """All (left, right) polygon pairs at planar distance ``<= distance``.

    Both inputs come from :func:`prepare_polygons`; their other columns are
    returned with the given prefixes, plus ``distance_m``. For a self-join
    pass the same frame twice and name its key in ``exclude_self``: only pairs
    with left key < right key are kept, so each unordered pair appears once.
    With ``few_right``, left polygons in cells without a right one are left out
    before anything is shuffled; ``right`` is read once more for that.
    """
    geom = {"rings", "_edges", "min_x", "min_y", "max_x", "max_y"}

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])

    lp, rp = left_prefix, right_prefix
    d = F.lit(float(distance))
    lcells, rcells = polygon_cells(left, distance, cell_size), polygon_cells(right, 0.0, cell_size)
    if few_right:
        lcells = lcells.join(_occupied(rcells), ["gx", "gy"], "left_semi")
    lcells, rcells = side(lcells, lp), side(rcells, rp)
    joined = lcells.join(
        rcells, (F.col(lp + "gx") == F.col(rp + "gx")) & (F.col(lp + "gy") == F.col(rp + "gy"))
    )
    lo_x = F.greatest(F.col(lp + "min_x") - d, F.col(rp + "min_x"))
    lo_y = F.greatest(F.col(lp + "min_y") - d, F.col(rp + "min_y"))
    hi_x = F.least(F.col(lp + "max_x") + d, F.col(rp + "max_x"))
    hi_y = F.least(F.col(lp + "max_y") + d, F.col(rp + "max_y"))
    cond = (
        (lo_x <= hi_x)
        & (lo_y <= hi_y)
        & (_cell_of(lo_x, cell_size) == F.col(lp + "gx"))
        & (_cell_of(lo_y, cell_size) == F.col(lp + "gy"))
    )
    if exclude_self is not None:
        cond = cond & (F.col(lp + exclude_self) < F.col(rp + exclude_self))
    cands = joined.where(cond)
    boxes_meet = reduce(
        and_,
        [F.col(f"{one}min_{axis}") <= F.col(f"{other}max_{axis}") for axis in "xy" for one, other in ((lp, rp), (rp, lp))],
    )
    dist = geo.polygon_distance(F.col(lp + "_edges"), F.col(lp + "rings"), F.col(rp + "_edges"), F.col(rp + "rings"), boxes_meet)
    keep = [lp + c for c in left.columns if c not in geom] + [rp + c for c in right.columns if c not in geom]
    return (
        cands.select(*keep, F.explode(F.array(dist)).alias("distance_m"))
        .where(F.col("distance_m") <= d)
    )


def overlapping_boxes(left: DataFrame, right: DataFrame, on: str, left_id: str, right_id: str, cell_size: float) -> DataFrame:
    """``on, left_id, right_id`` of all pairs with equal ``on`` whose bounding boxes share an area.

    Both sides have columns ``min_x, min_y, max_x, max_y``. Only ids and boxes
    are copied into grid cells, whatever the size of a shape.
    """
    box = ("min_x", "min_y", "max_x", "max_y")
    cells = polygon_cells(left.select(on, left_id, *box), 0.0, cell_size)
    others = polygon_cells(right.select(on, right_id, *[F.col(c).alias(f"_{c}") for c in box], *box), 0.0, cell_size).drop(*box)
    low = {a: F.greatest(f"min_{a}", f"_min_{a}") for a in "xy"}
    shared = [low[a] < F.least(f"max_{a}", f"_max_{a}") for a in "xy"]
    first = [_cell_of(low[a], cell_size) == F.col(f"g{a}") for a in "xy"]
    return cells.join(others, [on, "gx", "gy"]).where(shared[0] & shared[1] & first[0] & first[1]).select(on, left_id, right_id)


def nearest_unbounded(
    points: DataFrame,
    key: str,
    polygons: DataFrame,
    order: list[str],
    values: list[str],
    start_reach: float,
    cell_size: float,
    point: str = "point",
    growth: float = 10.0,
) -> DataFrame:
    """Nearest polygon at any distance, by an expanding search.

    Round ``k`` searches the points still unresolved within ``start_reach *
    growth**k``, with a cell size no smaller than that reach so each polygon
    covers a bounded number of cells. A nearest polygon found within the
    round's reach is the true nearest, since every closer polygon is also in
    reach. The last round reaches across the extents of both layers, so it
    resolves every point. Returns ``key`` and ``nearest`` (``struct<distance_m,
    *order, *values>``) for every point with finite coordinates, and nothing
    if there are no polygons.
    """
    shared_dir(points.sparkSession)
    px, py = F.col(point)["x"], F.col(point)["y"]
    finite = [(c > float("-inf")) & (c < float("inf")) for c in (px, py)]  # NaN counts as larger than any number
    pending = points.select(key, point).where(finite[0] & finite[1])
    found: DataFrame | None = None
    reach = float(start_reach)
    if polygons.limit(1).count() == 0:
        fields = F.struct(F.lit(0.0).alias("distance_m"), *order, *values).alias("nearest")
        return pending.select(key).join(polygons.select(fields), F.lit(False))
    boxes = polygons.agg(F.min("min_x"), F.max("max_x"), F.min("min_y"), F.max("max_y")).first()
    places = pending.agg(F.min(px), F.max(px), F.min(py), F.max(py)).first()
    if places[0] is None:
        places = boxes
    wide, high = (max(boxes[i + 1], places[i + 1]) - min(boxes[i], places[i]) for i in (0, 2))
    farthest = max(reach, 1.01 * (wide + high))
    while True:
        spec = NearestSpec("nearest", polygons, reach, max(cell_size, reach), order, values)
        near = nearest_by_layer(pending, key, [spec], point)
        near = near.checkpoint(eager=True)
        hit = near.where(F.col("nearest").isNotNull()).select(key, "nearest")
        found = hit if found is None else found.unionByName(hit)
        pending = near.where(F.col("nearest").isNull()).select(key, point)
        if pending.limit(1).count() == 0:
            return found
        if reach >= farthest:
            raise RuntimeError("points remain without a nearest polygon")
        reach = min(reach * growth, farthest)
