"""Planar geometry as Spark column expressions.

Geometry is kept in plain nested columns so that every test runs inside the
JVM, in whole-stage code generation, with no GIS library:

* a point is ``struct<x: double, y: double>``;
* a polygon is ``rings: array<array<point>>``: one or more rings combined by
  the even-odd rule, so holes and multi-part shapes are simply extra rings;
* ``edges`` is the flat ``array<struct<ax, ay, bx, by>>`` of every ring
  segment, derived once per polygon with :func:`ring_edges`.

Every function returns a :class:`~pyspark.sql.Column` built from Spark's
higher-order array functions (``transform``, ``aggregate``, ``exists``), so
the cost is one loop step per edge and nothing leaves the executor.
Distances are in the units of the coordinates (metres for projected layers).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSIDE_TOLERANCE = 0.0


def ring_edges(rings: Column) -> Column:
    """Flatten every ring into its segments ``struct<ax, ay, bx, by>``.

    Each vertex is paired with the next one, and the last with the first, so
    an unclosed ring is closed implicitly and a closed ring only adds one
    zero-length segment, which changes neither crossings nor distances.
    """

    def ring_to_edges(ring: Column) -> Column:
        following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
        return F.zip_with(
            ring,
            following,
            lambda a, b: F.struct(
                a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
            ),
        )

    return F.flatten(F.transform(rings, ring_to_edges))


def bbox(rings: Column) -> dict[str, Column]:
    """Least and greatest vertex coordinates over all rings."""
    verts = F.flatten(rings)
    xs = F.transform(verts, lambda p: p["x"])
    ys = F.transform(verts, lambda p: p["y"])
    return {
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }


def _crosses(e: Column, px: Column, py: Column) -> Column:
    """Does the edge cross the ray from (px, py) towards +x? (half-open in y)."""
    straddles = (e["ay"] > py) != (e["by"] > py)
    # The division only runs when the edge straddles the ray, so ay != by.
    x_at = e["ax"] + (py - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])
    return F.when(straddles, px < x_at).otherwise(F.lit(False))


def crossing_count(edges: Column, px: Column, py: Column) -> Column:
    return F.aggregate(
        edges, F.lit(0), lambda acc, e: acc + F.when(_crosses(e, px, py), 1).otherwise(0)
    )


def point_in_polygon(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment of a point in the polygon whose edges are given."""
    return crossing_count(edges, px, py) % 2 == 1


def _seg_dist2(e: Column, px: Column, py: Column) -> Column:
    """Squared distance from a point to a segment; zero-length segments are points."""
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - e["ax"]) * dx + (py - e["ay"]) * dy) / len2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    cx = e["ax"] + t * dx - px
    cy = e["ay"] + t * dy - py
    return cx * cx + cy * cy


def edge_distance(edges: Column, px: Column, py: Column) -> Column:
    """Least distance from a point to any edge (the boundary)."""
    d2 = F.aggregate(
        edges, F.lit(float("inf")).cast("double"), lambda acc, e: F.least(acc, _seg_dist2(e, px, py))
    )
    return F.sqrt(d2)


def point_polygon_distance(edges: Column, px: Column, py: Column) -> Column:
    """Distance from a point to a polygon: 0 inside (even-odd), else to the boundary."""
    return F.when(point_in_polygon(edges, px, py), F.lit(0.0)).otherwise(edge_distance(edges, px, py))


def _crosses_up(e: Column, px: Column, py: Column) -> Column:
    """Does the edge cross the ray from (px, py) towards +y? (half-open in x)."""
    straddles = (e["ax"] > px) != (e["bx"] > px)
    y_at = e["ay"] + (px - e["ax"]) * (e["by"] - e["ay"]) / (e["bx"] - e["ax"])
    return F.when(straddles, py < y_at).otherwise(F.lit(False))


def below_polygon_edges(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment of a point, of which only the edges straight above and below it need be given."""
    return F.aggregate(edges, F.lit(0), lambda n, e: n + F.when(_crosses_up(e, px, py), 1).otherwise(0)) % 2 == 1


def clipped_polygon_distance(edges: Column, mark: Column, px: Column, py: Column) -> Column:
    """Distance from a point to a polygon of which only the edges near the point are given.

    ``mark`` is ``struct<x, y, inside>``, a place near the point and whether the
    polygon holds it. Each edge between the point and that place, first along x
    and then along y, changes sides. Edges farther away than the point's grid
    cell and reach are missing, so a distance beyond the reach may come out
    greater than it is.
    """
    mx, my = mark["x"], mark["y"]
    changes = F.aggregate(
        edges,
        F.lit(0),
        lambda n, e: n
        + F.when(_crosses(e, px, py) != _crosses(e, mx, py), 1).otherwise(0)
        + F.when(_crosses_up(e, mx, py) != _crosses_up(e, mx, my), 1).otherwise(0),
    )
    return F.when((changes % 2 == 1) != mark["inside"], F.lit(0.0)).otherwise(edge_distance(edges, px, py))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_segment(ax, ay, bx, by, cx, cy) -> Column:
    """Collinear point c lies within the box of segment ab."""
    return (
        (F.least(ax, bx) <= cx)
        & (cx <= F.greatest(ax, bx))
        & (F.least(ay, by) <= cy)
        & (cy <= F.greatest(ay, by))
    )


def segments_touch(e: Column, f: Column) -> Column:
    """Segments share at least one point: proper crossings, touching ends and overlaps."""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["ax"], f["ay"])
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["bx"], f["by"])
    o3 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["ax"], e["ay"])
    o4 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["bx"], e["by"])
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    return (
        proper
        | ((o1 == 0) & _on_segment(e["ax"], e["ay"], e["bx"], e["by"], f["ax"], f["ay"]))
        | ((o2 == 0) & _on_segment(e["ax"], e["ay"], e["bx"], e["by"], f["bx"], f["by"]))
        | ((o3 == 0) & _on_segment(f["ax"], f["ay"], f["bx"], f["by"], e["ax"], e["ay"]))
        | ((o4 == 0) & _on_segment(f["ax"], f["ay"], f["bx"], f["by"], e["bx"], e["by"]))
    )


def _ring_starts(rings: Column) -> Column:
    """First vertex of every ring: with no boundary contact, each ring lies
    wholly on one side of the other polygon, so one vertex per ring decides."""
    return F.transform(F.filter(rings, lambda r: F.size(r) > 0), lambda r: F.get(r, 0))


def polygons_meet(edges_a: Column, rings_a: Column, edges_b: Column, rings_b: Column) -> Column:
    """True when two polygons touch, overlap or one contains the other."""
    boundary = F.exists(edges_a, lambda e: F.exists(edges_b, lambda f: segments_touch(e, f)))
    a_in_b = F.exists(_ring_starts(rings_a), lambda p: point_in_polygon(edges_b, p["x"], p["y"]))
    b_in_a = F.exists(_ring_starts(rings_b), lambda p: point_in_polygon(edges_a, p["x"], p["y"]))
    return boundary | a_in_b | b_in_a


def _vertex_edge_dist2(edges_from: Column, edges_to: Column) -> Column:
    return F.aggregate(
        edges_from,
        F.lit(float("inf")).cast("double"),
        lambda acc, e: F.least(
            acc,
            F.aggregate(
                edges_to,
                F.lit(float("inf")).cast("double"),
                lambda acc2, f: F.least(acc2, _seg_dist2(f, e["ax"], e["ay"])),
            ),
        ),
    )


def polygon_distance(edges_a: Column, rings_a: Column, edges_b: Column, rings_b: Column, boxes_meet: Column | None = None) -> Column:
    """Planar distance between two polygons; 0 when they meet.

    Two polygons that do not meet are nearest at a vertex of one and an edge
    of the other, so the least vertex-to-edge distance in both directions is
    exact. Polygons whose bounding boxes are apart share no point, so with
    ``boxes_meet`` given, none is looked for where it is false.
    """
    apart = F.least(_vertex_edge_dist2(edges_a, edges_b), _vertex_edge_dist2(edges_b, edges_a))
    meet = polygons_meet(edges_a, rings_a, edges_b, rings_b)
    return F.when(meet if boxes_meet is None else boxes_meet & meet, F.lit(0.0)).otherwise(F.sqrt(apart))


def _bound(value: Column, then) -> Column:
    """``then(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def _crossing_height(e: Column, f: Column) -> Column:
    """The y at which two edges cross between their ends, else NULL."""
    ex, ey, fx, fy = e["bx"] - e["ax"], e["by"] - e["ay"], f["bx"] - f["ax"], f["by"] - f["ay"]
    gx, gy = f["ax"] - e["ax"], f["ay"] - e["ay"]
    det = ex * fy - ey * fx
    t, s = (gx * fy - gy * fx) / det, (gx * ey - gy * ex) / det
    return F.when(det != 0, F.when((t > 0) & (t < 1) & (s > 0) & (s < 1), e["ay"] + t * ey))


def _spans(edges: Column, y: Column) -> Column:
    """The parts of a horizontal line that an even-odd polygon holds, as ``struct<a, b>``."""
    straddling = F.filter(edges, lambda e: (e["ay"] > y) != (e["by"] > y))
    xs = F.array_sort(F.transform(straddling, lambda e: e["ax"] + (y - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])))
    return _bound(xs, lambda v: F.filter(F.transform(v, lambda x, i: F.struct(x.alias("a"), F.get(v, i + 1).alias("b"), i.alias("i"))), lambda p: p["i"] % 2 == 0))


def overlap_area(edges_a: Column, edges_b: Column) -> Column:
    """Area that two even-odd polygons share; with the same polygon twice, its own area.

    Horizontal lines through all vertices and crossings cut both polygons into
    trapezoids, whose width half-way up times their height is their exact area.
    Shared and touching edges need no special treatment.
    """
    heights = lambda edges: F.flatten(F.transform(edges, lambda e: F.array(e["ay"], e["by"])))
    low = F.greatest(F.array_min(heights(edges_a)), F.array_min(heights(edges_b)))
    high = F.least(F.array_max(heights(edges_a)), F.array_max(heights(edges_b)))

    def between(edges: Column, r: Column) -> Column:
        return F.filter(edges, lambda e: (F.greatest(e["ay"], e["by"]) >= r["low"]) & (F.least(e["ay"], e["by"]) <= r["high"]))

    def width(a: Column, b: Column) -> Column:
        shared = lambda p, q: F.greatest(F.least(p["b"], q["b"]) - F.greatest(p["a"], q["a"]), F.lit(0.0))
        return F.aggregate(a, F.lit(0.0), lambda n, p: n + F.aggregate(b, F.lit(0.0), lambda m, q: m + shared(p, q)))

    def area(s: Column) -> Column:
        crossings = F.flatten(F.transform(s["all"], lambda e: F.transform(s["all"], lambda f: _crossing_height(e, f))))
        cuts = F.array_sort(F.array_distinct(F.filter(F.concat(heights(s["all"]), crossings), lambda y: (y >= s["low"]) & (y <= s["high"]))))
        slabs = lambda ys: F.transform(ys, lambda y, i: F.struct(y.alias("y"), F.get(ys, i + 1).alias("top")))
        part = lambda t: (t["top"] - t["y"]) * _bound(
            (t["y"] + t["top"]) / 2, lambda y: _bound(_spans(s["b"], y), lambda b: width(_spans(s["a"], y), b))
        )
        return F.aggregate(_bound(cuts, slabs), F.lit(0.0), lambda n, t: n + F.coalesce(part(t), F.lit(0.0)))

    reach = F.struct(low.alias("low"), high.alias("high"))
    cut = lambda r: F.struct(between(edges_a, r).alias("a"), between(edges_b, r).alias("b"), r["low"].alias("low"), r["high"].alias("high"))
    joined = lambda c: F.struct(c["a"].alias("a"), c["b"].alias("b"), F.concat(c["a"], c["b"]).alias("all"), c["low"].alias("low"), c["high"].alias("high"))
    return F.coalesce(_bound(_bound(_bound(reach, cut), joined), area), F.lit(0.0))


def _ring_signed_terms(ring: Column) -> Column:
    """Shoelace terms of one ring: struct(a2 = twice the signed area, cx6, cy6)."""
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    terms = F.zip_with(
        ring,
        following,
        lambda p, q: F.struct(
            (p["x"] * q["y"] - q["x"] * p["y"]).alias("c"),
            (p["x"] + q["x"]).alias("sx"),
            (p["y"] + q["y"]).alias("sy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))
    return F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["a2"] + t["c"]).alias("a2"),
            (acc["cx6"] + t["sx"] * t["c"]).alias("cx6"),
            (acc["cy6"] + t["sy"] * t["c"]).alias("cy6"),
        ),
    )


def _ring_parity(rings: Column) -> Column:
    """+1 for rings nested in an even number of other rings, -1 for odd (holes).

    A ring lies in a larger one if a point strictly inside it does; its
    vertices may touch the other ring and decide nothing.
    """
    indexed = F.transform(
        rings,
        lambda r, i: F.struct(r.alias("ring"), i.alias("i"), F.abs(_ring_signed_terms(r)["a2"]).alias("area"), interior_point(F.array(r)).alias("at")),
    )

    def depth(item: Column) -> Column:
        larger = lambda other: (other["area"] > item["area"]) | ((other["area"] == item["area"]) & (other["i"] < item["i"]))
        return F.size(
            F.filter(
                indexed,
                lambda other: larger(other) & point_in_polygon(ring_edges(F.array(other["ring"])), item["at"]["x"], item["at"]["y"]),
            )
        )

    # A single ring, the usual case, needs no search.
    nested = F.transform(indexed, lambda item: F.when(depth(item) % 2 == 0, 1.0).otherwise(-1.0))
    return F.when(F.size(rings) == 1, F.array(F.lit(1.0))).otherwise(nested)


def _weighted_terms(rings: Column) -> Column:
    """Per-ring struct(w = signed-by-nesting area, cx, cy ring centroid)."""
    terms = F.transform(rings, _ring_signed_terms)
    parity = _ring_parity(rings)
    return F.zip_with(
        terms,
        parity,
        lambda t, s: F.struct(
            (s * F.abs(t["a2"]) / 2).alias("w"),
            F.when(t["a2"] != 0, t["cx6"] / (3 * t["a2"])).alias("cx"),
            F.when(t["a2"] != 0, t["cy6"] / (3 * t["a2"])).alias("cy"),
        ),
    )


def polygon_area(rings: Column) -> Column:
    """Absolute even-odd area: outer rings add, holes (odd nesting) subtract."""
    return F.abs(F.aggregate(_weighted_terms(rings), F.lit(0.0), lambda acc, t: acc + t["w"]))


def polygon_centroid(rings: Column) -> Column:
    """Area-weighted centre ``struct<x, y>`` of an even-odd polygon."""
    terms = F.filter(_weighted_terms(rings), lambda t: t["cx"].isNotNull())
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    total = F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["w"] + t["w"]).alias("w"),
            (acc["x"] + t["w"] * t["cx"]).alias("x"),
            (acc["y"] + t["w"] * t["cy"]).alias("y"),
        ),
    )
    return F.when(
        total["w"] != 0,
        F.struct((total["x"] / total["w"]).alias("x"), (total["y"] / total["w"]).alias("y")),
    )


def interior_point(rings: Column) -> Column:
    """A point strictly inside an even-odd polygon, which a centroid need not be.

    Scan lines run half-way between consecutive distinct vertex heights, so
    they never pass through a vertex. On each line the crossings, sorted,
    pair up into inside spans; the widest span over all lines wins and its
    midpoint is returned. Holes, gaps of U shapes and separate parts are all
    handled by the crossing rule.
    """
    edges = ring_edges(rings)
    ys = F.array_sort(F.array_distinct(F.transform(F.flatten(rings), lambda p: p["y"])))
    lines = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(ys) - 2, F.lit(0))),
        lambda i: (F.get(ys, i) + F.get(ys, i + 1)) / 2,
    )

    def best_span(y0: Column) -> Column:
        xs = F.array_sort(
            F.transform(
                F.filter(edges, lambda e: (e["ay"] > y0) != (e["by"] > y0)),
                lambda e: e["ax"] + (y0 - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"]),
            )
        )
        spans = F.transform(
            F.sequence(F.lit(0), F.greatest(F.floor(F.size(xs) / 2).cast("int") - 1, F.lit(0))),
            lambda k: F.struct(
                (F.get(xs, 2 * k + 1) - F.get(xs, 2 * k)).alias("width"),
                ((F.get(xs, 2 * k + 1) + F.get(xs, 2 * k)) / 2).alias("x"),
                y0.alias("y"),
            ),
        )
        return F.when(F.size(xs) >= 2, F.array_max(spans))

    best = F.array_max(F.filter(F.transform(lines, best_span), lambda s: s.isNotNull()))
    return F.when(best.isNotNull(), F.struct(best["x"].alias("x"), best["y"].alias("y")))
