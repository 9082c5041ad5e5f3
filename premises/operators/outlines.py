"""Outlines of all ground within a distance of a polygon, round at corners.

Every point of such an outline lies exactly that far from some edge or vertex.
So the candidates are the edges moved outwards on both sides and a circle
around each vertex. They are cut where they meet, the pieces with nothing of
the polygon nearer than the distance are kept, and linked end to start they
form the outline: rings around the ground within reach, and rings around
enclosed ground out of reach.

The cost grows with the square of a polygon's vertices. Polygons are spread
over the tasks like any rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How far a drawn arc may lie inside the true one (metres).
ARC_TOLERANCE = 0.05
# Places closer than this are one, and pieces shorter than this are left out.
SAME_PLACE = 1e-3
RINGS = "array<array<struct<x:double,y:double>>>"


def _distances(places: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance from each place to the polygon with edges from ``a`` to ``b``: 0 inside (even-odd)."""
    least = np.empty(len(places))
    for n, p in enumerate(places):
        along = np.clip(((p - a) * (b - a).conj()).real / np.abs(b - a) ** 2, 0, 1)
        rising = (a.imag > p.imag) != (b.imag > p.imag)
        x_at = a.real[rising] + (p.imag - a.imag[rising]) * (b - a).real[rising] / (b - a).imag[rising]
        inside = np.count_nonzero(p.real < x_at) % 2
        least[n] = 0 if inside else np.abs(a + along * (b - a) - p).min()
    return least


def _cut(places: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of a line of some length that is cut at places along it."""
    places = np.sort(np.concatenate(([0.0, length], places[(places > 0) & (places < length)])))
    places = places[np.diff(places, prepend=-1.0) > SAME_PLACE]
    return places[:-1], places[1:]


def _candidates(a: np.ndarray, b: np.ndarray, distance: float) -> Iterator[np.ndarray]:
    """Pieces of the moved edges and circles as rows of points, with the polygon's side on the left."""
    start, end = np.concatenate((a, b)), np.concatenate((b, a))  # each edge both ways, moved to its right
    length = np.abs(end - start)
    way = (end - start) / length
    start = start - 1j * distance * way
    centres = np.unique(np.concatenate((a, b)))

    def on_lines(centre: complex) -> tuple[np.ndarray, np.ndarray]:
        """Where a circle meets the moved edges: the edges and how far along them."""
        seen = (centre - start) / way  # the edge runs along the real axis from 0
        half = np.sqrt(np.maximum(distance**2 - seen.imag**2, 0))
        along = np.concatenate((seen.real - half, seen.real + half))
        line = np.tile(np.arange(len(start)), 2)
        met = (np.abs(seen.imag[line]) <= distance + SAME_PLACE**2) & (along >= -SAME_PLACE) & (along <= length[line] + SAME_PLACE)
        return line[met], along[met]

    cuts: list[list[np.ndarray]] = [[] for _ in start]
    for centre in centres:
        line, along = on_lines(centre)
        for n in np.unique(line):
            cuts[n].append(along[line == n])
        apart = centres - centre
        apart = apart[(np.abs(apart) > 0) & (np.abs(apart) < 2 * distance)]
        half = np.arccos(np.abs(apart) / (2 * distance))
        angles = np.concatenate((np.angle(start[line] + along * way[line] - centre), np.angle(apart) - half, np.angle(apart) + half))
        # The circle is opened at one of its cuts, so that no piece runs over its end.
        first = angles[0] if len(angles) else 0.0
        for begin, stop in zip(*_cut((angles - first) % (2 * math.pi) * distance, 2 * math.pi * distance)):
            steps = math.ceil((stop - begin) / distance / (2 * math.acos(1 - ARC_TOLERANCE / distance)))
            steps += steps % 2  # the middle of the piece is one of its points
            yield centre + distance * np.exp(1j * (first + np.linspace(begin, stop, max(steps, 2) + 1) / distance))
    for n in range(len(start)):
        turned, other = (start - start[n]) / way[n], way / way[n]
        level = np.abs(other.imag) < 1e-12
        along = np.where(level, -1.0, -turned.imag / np.where(level, 1.0, other.imag))
        met = (along >= -SAME_PLACE) & (along <= length + SAME_PLACE)
        places = np.concatenate([*cuts[n], (turned.real + along * other.real)[met]])
        for begin, stop in zip(*_cut(places, length[n])):
            yield start[n] + way[n] * np.array([begin, (begin + stop) / 2, stop])


def outline(rings: list[list[dict[str, float]]], distance: float) -> list[list[tuple[float, float]]]:
    """Closed rings around all ground within ``distance`` of a polygon; none for a polygon without edges."""
    corners = [np.array([complex(p["x"], p["y"]) for p in ring]) for ring in rings if ring]
    if not corners:
        return []
    origin = corners[0][0]
    a = np.concatenate([c - origin for c in corners])
    b = np.concatenate([np.roll(c, -1) - origin for c in corners])
    a, b = a[a != b], b[a != b]
    if not len(a):
        return []
    pieces = list(_candidates(a, b, distance))
    middles = np.array([p[len(p) // 2] for p in pieces])
    pieces = [p for p, d in zip(pieces, _distances(middles, a, b)) if d >= distance - SAME_PLACE**2]
    starts, free, found = np.array([p[0] for p in pieces]), np.ones(len(pieces), bool), []
    while free.any():
        first = piece = int(free.argmax())
        ring = []
        while True:
            ring.append(pieces[piece][:-1])
            gaps = np.where(free, np.abs(starts - pieces[piece][-1]), np.inf)
            piece = int(gaps.argmin())
            free[piece] = False
            if piece == first or not np.isfinite(gaps[piece]):
                break
        points = np.concatenate(ring)
        if abs((points.conj() * np.roll(points, -1)).imag.sum()) > SAME_PLACE:  # twice the area
            points = np.append(points, points[0]) + origin
            found.append(list(zip(points.real.tolist(), points.imag.tolist())))
    return found


def with_outlines(polygons: DataFrame, distance: float) -> DataFrame:
    """The same rows with ``rings`` replaced by the outline of all ground within ``distance``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("rings")
            kind = batch.schema.field(at).type
            drawn = [None if r is None else [[{"x": x, "y": y} for x, y in ring] for ring in outline(r, distance)] for r in batch.column(at).to_pylist()]
            yield batch.set_column(at, "rings", pa.array(drawn, kind))

    return polygons.mapInArrow(run, polygons.schema)
