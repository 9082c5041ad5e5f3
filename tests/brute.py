"""Plain-Python planar geometry, written independently of the Spark
expressions, for brute-force checks on small inputs."""

from __future__ import annotations

import math


def edges(rings):
    for ring in rings:
        pts = [(p["x"], p["y"]) if isinstance(p, dict) else (p.x, p.y) for p in ring]
        for i in range(len(pts)):
            yield pts[i], pts[(i + 1) % len(pts)]


def inside(rings, x, y) -> bool:
    hits = 0
    for (ax, ay), (bx, by) in edges(rings):
        if (ay > y) != (by > y):
            if x < ax + (y - ay) * (bx - ax) / (by - ay):
                hits += 1
    return hits % 2 == 1


def seg_dist(px, py, a, b) -> float:
    (ax, ay), (bx, by) = a, b
    dx, dy = bx - ax, by - ay
    n = dx * dx + dy * dy
    t = 0.0 if n == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / n))
    return math.hypot(ax + t * dx - px, ay + t * dy - py)


def point_distance(rings, x, y) -> float:
    if inside(rings, x, y):
        return 0.0
    return min(seg_dist(x, y, a, b) for a, b in edges(rings))


def _orient(a, b, c):
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (v > 0) - (v < 0)


def _on(a, b, c):
    return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])


def segments_meet(a, b, c, d) -> bool:
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return (
        (o1 == 0 and _on(a, b, c)) or (o2 == 0 and _on(a, b, d)) or (o3 == 0 and _on(c, d, a)) or (o4 == 0 and _on(c, d, b))
    )


def vertices(rings):
    for ring in rings:
        for p in ring:
            yield (p["x"], p["y"]) if isinstance(p, dict) else (p.x, p.y)


def polygon_distance(ra, rb) -> float:
    ea, eb = list(edges(ra)), list(edges(rb))
    if any(segments_meet(a, b, c, d) for a, b in ea for c, d in eb):
        return 0.0
    if any(inside(rb, x, y) for x, y in vertices(ra)) or any(inside(ra, x, y) for x, y in vertices(rb)):
        return 0.0
    best = min(seg_dist(x, y, c, d) for x, y in vertices(ra) for c, d in eb)
    return min(best, min(seg_dist(x, y, a, b) for x, y in vertices(rb) for a, b in ea))


def components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}
