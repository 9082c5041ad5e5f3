"""Transverse Mercator projection between UTM coordinates and WGS84 degrees.

Implemented as column arithmetic with Krüger's series to fourth order in the
third flattening ``n`` (Karney, "Transverse Mercator with an accuracy of a few
nanometers", J. Geodesy 2011), which is far below a millimetre inside a UTM
zone. Every layer of this package is stored in one planar CRS; these
functions convert at the edges (WGS84 inputs, longitude/latitude outputs).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# GRS 1980, the ellipsoid of NAD83.
GRS80_F = 1 / 298.257222101
# UTM: scale on the central meridian, false easting and northing (m).
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_NORTH = 0.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


@dataclass(frozen=True)
class TransverseMercator:
    """Parameters of one transverse Mercator projection on an ellipsoid."""

    central_meridian_deg: float
    k0: float = UTM_K0
    false_easting: float = UTM_FALSE_EASTING
    false_northing: float = UTM_FALSE_NORTHING_NORTH
    a: float = WGS84_A
    f: float = WGS84_F

    @property
    def n(self) -> float:
        return self.f / (2 - self.f)

    @property
    def rectifying_radius(self) -> float:
        n = self.n
        return self.a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    @property
    def alpha(self) -> tuple[float, ...]:
        n = self.n
        return (
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        )

    @property
    def beta(self) -> tuple[float, ...]:
        n = self.n
        return (
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
            17 * n**3 / 480 - 37 * n**4 / 840,
            4397 * n**4 / 161280,
        )

    @property
    def delta(self) -> tuple[float, ...]:
        n = self.n
        return (
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
            56 * n**3 / 15 - 136 * n**4 / 35,
            4279 * n**4 / 630,
        )


@dataclass(frozen=True)
class DatumShift:
    """Seven parameters that turn earth-centred coordinates of one datum into those of another.

    Translations in metres, rotations of the coordinate frame in arc seconds,
    scale in parts per million.
    """

    translation: tuple[float, float, float]
    rotation: tuple[float, float, float]
    scale: float

    def apply(self, p: Column) -> Column:
        (tx, ty, tz), (rx, ry, rz) = self.translation, (math.radians(r / 3600) for r in self.rotation)
        m, x, y, z = 1 + self.scale * 1e-6, p["x"], p["y"], p["z"]
        return F.struct(
            (tx + m * (x + rz * y - ry * z)).alias("x"), (ty + m * (y - rz * x + rx * z)).alias("y"), (tz + m * (z + ry * x - rx * y)).alias("z")
        )

    def reversed(self) -> DatumShift:
        """The way back; what is left out is far below a thousandth of a millimetre."""
        return DatumShift(tuple(-t for t in self.translation), tuple(-r for r in self.rotation), -self.scale)


# From WGS84 (ITRF00) to NAD83.
WGS84_TO_NAD83 = DatumShift((0.9956, -1.9013, -0.5215), (0.025915, 0.009426, 0.011599), 0.00062)


def utm_zone(zone: int, north: bool = True, f: float = WGS84_F) -> TransverseMercator:
    """The projection of a UTM zone, on WGS84 unless another flattening is given."""
    return TransverseMercator(
        f=f,
        central_meridian_deg=zone * 6 - 183,
        false_northing=UTM_FALSE_NORTHING_NORTH if north else UTM_FALSE_NORTHING_SOUTH,
    )


# The planar CRS every layer of this package is stored in.
DEFAULT_PROJECTION = utm_zone(12, north=True)


def to_lon_lat(x: Column, y: Column, proj: TransverseMercator = DEFAULT_PROJECTION) -> Column:
    """Inverse projection: planar easting/northing to ``struct<lon, lat>`` in
    degrees; NULL coordinates give NULL fields."""
    scale = proj.k0 * proj.rectifying_radius
    xi = (y - F.lit(proj.false_northing)) / scale
    eta = (x - F.lit(proj.false_easting)) / scale
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(proj.beta, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(proj.delta, start=1):
        phi = phi + d * F.sin(2 * j * chi)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    lon = F.degrees(lam) + F.lit(proj.central_meridian_deg)
    lat = F.degrees(phi)
    # No CASE around the series: NULL inputs already give NULL fields, and an
    # unconditional expression lets code generation compute each shared term once.
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def from_lon_lat(lon: Column, lat: Column, proj: TransverseMercator = DEFAULT_PROJECTION) -> Column:
    """Forward projection: degrees to planar ``struct<x, y>`` in metres; NULL
    degrees give NULL fields."""
    n = proj.n
    c = 2 * math.sqrt(n) / (1 + n)
    phi = F.radians(lat)
    lam = F.radians(lon - F.lit(proj.central_meridian_deg))
    t = F.sinh(F.atanh(F.sin(phi)) - c * F.atanh(c * F.sin(phi)))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(1 + t * t))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(proj.alpha, start=1):
        xi = xi + a * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + a * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    scale = proj.k0 * proj.rectifying_radius
    x = F.lit(proj.false_easting) + scale * eta
    y = F.lit(proj.false_northing) + scale * xi
    return F.struct(x.alias("x"), y.alias("y"))


def _to_earth_centred(p: Column, proj: TransverseMercator) -> Column:
    """Degrees at height 0 to ``struct<x, y, z>`` in metres from the earth's centre."""
    e2 = proj.f * (2 - proj.f)
    phi, lam = F.radians(p["lat"]), F.radians(p["lon"])
    normal = proj.a / F.sqrt(1 - e2 * F.sin(phi) * F.sin(phi))
    return F.struct(
        (normal * F.cos(phi) * F.cos(lam)).alias("x"), (normal * F.cos(phi) * F.sin(lam)).alias("y"), (normal * (1 - e2) * F.sin(phi)).alias("z")
    )


def _from_earth_centred(p: Column, proj: TransverseMercator) -> Column:
    """The degrees under a place near the ground (Bowring's formula)."""
    b, e2 = proj.a * (1 - proj.f), proj.f * (2 - proj.f)
    across = F.sqrt(p["x"] * p["x"] + p["y"] * p["y"])
    theta = F.atan2(p["z"] * proj.a, across * b)
    up, out = p["z"] + e2 / (1 - e2) * b * F.pow(F.sin(theta), 3), across - e2 * proj.a * F.pow(F.cos(theta), 3)
    return F.struct(F.degrees(F.atan2(p["y"], p["x"])).alias("lon"), F.degrees(F.atan2(up, out)).alias("lat"))


def reproject_rings(
    rings: Column, source: TransverseMercator, target: TransverseMercator, shift: DatumShift | None = None
) -> Column:
    """Rings of one projection in another; all rings and vertices keep their order.

    ``shift`` leads from the datum of ``source`` to that of ``target``; without
    it both count as the same. NULL rings stay NULL.
    """
    steps = [lambda p: to_lon_lat(p["x"], p["y"], source)]
    if shift is not None:
        steps += [lambda p: _to_earth_centred(p, source), shift.apply, lambda p: _from_earth_centred(p, target)]
    steps.append(lambda p: from_lon_lat(p["lon"], p["lat"], target))

    def moved(ring: Column) -> Column:
        for step in steps:  # one pass each, so that no step is worked out again inside the next
            ring = F.transform(ring, step)
        return ring

    return F.transform(rings, moved)
