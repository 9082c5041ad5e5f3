"""DuckDB SQL text for the planar geometry used by the check queries.

The check SQL of the spatial jobs restates their results with no grid
and no partitioning: every point is compared with every polygon by brute
force, using DuckDB list lambdas over the same ``rings`` layout. These
helpers return SQL expression text to splice into those statements.
"""

from __future__ import annotations

from premises.functions.projection import DEFAULT_PROJECTION, TransverseMercator

# Unicode white space as a regular-expression class (DuckDB / RE2).
WHITE_SPACE_CLASS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"


def strip_sql(expr: str) -> str:
    """Remove leading and trailing Unicode white space."""
    return f"regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def edges_sql(rings: str) -> str:
    """Every ring segment as a list of ``{ax, ay, bx, by}``; the last vertex
    of a ring is joined to its first."""
    return (
        f"flatten(list_transform({rings}, lambda r: list_transform(range(1, len(r) + 1), lambda i: "
        "{'ax': r[i].x, 'ay': r[i].y, 'bx': r[(i % len(r)) + 1].x, 'by': r[(i % len(r)) + 1].y})))"
    )


def inside_sql(edges: str, px: str, py: str) -> str:
    """Even-odd containment by counting crossings of the ray towards +x."""
    return (
        f"(len(list_filter({edges}, lambda seg: ((seg.ay > {py}) != (seg.by > {py})) "
        f"AND ({px} < seg.ax + ({py} - seg.ay) * (seg.bx - seg.ax) / (seg.by - seg.ay)))) % 2 = 1)"
    )


def edge_distance_sql(edges: str, px: str, py: str) -> str:
    """Least distance from a point to any segment."""
    t = (
        f"least(greatest(CASE WHEN (seg.bx - seg.ax) * (seg.bx - seg.ax) + (seg.by - seg.ay) * (seg.by - seg.ay) > 0 "
        f"THEN (({px} - seg.ax) * (seg.bx - seg.ax) + ({py} - seg.ay) * (seg.by - seg.ay)) "
        f"/ ((seg.bx - seg.ax) * (seg.bx - seg.ax) + (seg.by - seg.ay) * (seg.by - seg.ay)) ELSE 0.0 END, 0.0), 1.0)"
    )
    dx = f"(seg.ax + {t} * (seg.bx - seg.ax) - {px})"
    dy = f"(seg.ay + {t} * (seg.by - seg.ay) - {py})"
    return f"sqrt(list_min(list_transform({edges}, lambda seg: {dx} * {dx} + {dy} * {dy})))"


def point_polygon_distance_sql(edges: str, px: str, py: str) -> str:
    """0 inside the polygon, else the distance to its boundary."""
    return f"(CASE WHEN {inside_sql(edges, px, py)} THEN 0.0 ELSE {edge_distance_sql(edges, px, py)} END)"


def bbox_sql(rings: str) -> dict[str, str]:
    pts = f"flatten({rings})"
    return {
        "min_x": f"list_min(list_transform({pts}, lambda p: p.x))",
        "min_y": f"list_min(list_transform({pts}, lambda p: p.y))",
        "max_x": f"list_max(list_transform({pts}, lambda p: p.x))",
        "max_y": f"list_max(list_transform({pts}, lambda p: p.y))",
    }


def utm_forward_sql(lon: str, lat: str, proj: TransverseMercator = DEFAULT_PROJECTION) -> tuple[str, str]:
    """Planar (x, y) SQL of WGS84 degrees, by the same series as the jobs."""
    import math

    n = proj.n
    c = 2 * math.sqrt(n) / (1 + n)
    phi = f"radians({lat})"
    lam = f"radians({lon} - ({proj.central_meridian_deg}))"
    t = f"sinh(atanh(sin({phi})) - {c!r} * atanh({c!r} * sin({phi})))"
    xi_p = f"atan2({t}, cos({lam}))"
    eta_p = f"atanh(sin({lam}) / sqrt(1 + {t} * {t}))"
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(proj.alpha, start=1):
        xi += f" + {a!r} * sin({2 * j} * {xi_p}) * cosh({2 * j} * {eta_p})"
        eta += f" + {a!r} * cos({2 * j} * {xi_p}) * sinh({2 * j} * {eta_p})"
    scale = proj.k0 * proj.rectifying_radius
    return (f"({proj.false_easting!r} + {scale!r} * ({eta}))", f"({proj.false_northing!r} + {scale!r} * ({xi}))")


def utm_inverse_sql(x: str, y: str, proj: TransverseMercator = DEFAULT_PROJECTION) -> tuple[str, str]:
    """WGS84 (lon, lat) SQL of planar metres, by the same series as the jobs."""
    scale = proj.k0 * proj.rectifying_radius
    xi = f"(({y}) - {proj.false_northing!r}) / {scale!r}"
    eta = f"(({x}) - {proj.false_easting!r}) / {scale!r}"
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(proj.beta, start=1):
        xi_p += f" - {b!r} * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})"
        eta_p += f" - {b!r} * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})"
    chi = f"asin(sin({xi_p}) / cosh({eta_p}))"
    phi = chi
    for j, d in enumerate(proj.delta, start=1):
        phi += f" + {d!r} * sin({2 * j} * {chi})"
    lon = f"(degrees(atan2(sinh({eta_p}), cos({xi_p}))) + ({proj.central_meridian_deg}))"
    lat = f"degrees({phi})"
    return lon, lat
