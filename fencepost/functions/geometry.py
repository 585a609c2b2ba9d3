"""Geometry as plain Column expressions.

A geometry is ``struct<lat double, lon double, semi_lat double, semi_lon double>``
in degrees: a point has zero semi-axes, a circular footprint has the semi-axes
of a circle of a given diameter on the ground.  Everything here is built-in
Spark arithmetic, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per degree of latitude, and the Earth's equatorial circumference in
# metres; a footprint's semi-axes in degrees follow from these two constants.
METRES_PER_DEGREE_LAT = 111320.0
EQUATOR_METRES = 40075000.0

# The fixed geofence of the live job: centre and diameter in metres.
FENCE_LAT = 41.788979
FENCE_LON = -87.597995
FENCE_DIAMETER_M = 20000.0

# Footprint diameter given to every event by the footprint-overlap job.
FOOTPRINT_DIAMETER_M = 20000.0

# Spark type of a geometry column, for declared schemas.
GEOM_DDL = "struct<lat:double,lon:double,semi_lat:double,semi_lon:double>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def semi_lat_deg(diameter_m) -> Column:
    """Half the diameter, as degrees of latitude."""
    return (_col(diameter_m) / F.lit(2.0)) / F.lit(METRES_PER_DEGREE_LAT)


def semi_lon_deg(lat, diameter_m) -> Column:
    """Half the diameter, as degrees of longitude at latitude ``lat``."""
    return (_col(diameter_m) / F.lit(2.0)) / (
        F.lit(EQUATOR_METRES) * F.cos(F.radians(_col(lat))) / F.lit(360.0)
    )


def geom(lat, lon, semi_lat, semi_lon) -> Column:
    return F.struct(
        _col(lat).cast("double").alias("lat"),
        _col(lon).cast("double").alias("lon"),
        _col(semi_lat).cast("double").alias("semi_lat"),
        _col(semi_lon).cast("double").alias("semi_lon"),
    )


def point(lat="lat", lon="lon") -> Column:
    """A point geometry; null when either coordinate is null."""
    return F.when(_col(lat).isNotNull() & _col(lon).isNotNull(), geom(lat, lon, F.lit(0.0), F.lit(0.0)))


def circle(lat="lat", lon="lon", diameter_m=FOOTPRINT_DIAMETER_M) -> Column:
    """A circular footprint of ``diameter_m`` metres centred on (lat, lon)."""
    d = diameter_m if isinstance(diameter_m, Column) else F.lit(float(diameter_m))
    return F.when(
        _col(lat).isNotNull() & _col(lon).isNotNull(),
        geom(lat, lon, semi_lat_deg(d), semi_lon_deg(lat, d)),
    )


def _axis_term(delta: Column, extent: Column) -> Column:
    # (delta / extent)^2, with a zero extent meaning "only an exact match fits".
    ratio = delta / extent
    return F.when(extent > 0, ratio * ratio).when(delta == 0, F.lit(0.0)).otherwise(F.lit(float("inf")))


def intersects(p: Column, q: Column) -> Column:
    """True when geometries ``p`` and ``q`` touch or overlap.

    Planar test in degrees, boundary included:
    ((dlat / (a1 + a2))^2 + (dlon / (b1 + b2))^2) <= 1.  Exact for a point
    against an ellipse and for circles of equal aspect ratio; two points
    intersect only when equal.  Null when either side is null.
    """
    t_lat = _axis_term(p["lat"] - q["lat"], p["semi_lat"] + q["semi_lat"])
    t_lon = _axis_term(p["lon"] - q["lon"], p["semi_lon"] + q["semi_lon"])
    return F.when(p.isNotNull() & q.isNotNull(), (t_lat + t_lon) <= F.lit(1.0))


def circles_intersect(lat1, lon1, lat2, lon2, diameter_m: float) -> Column:
    """True when circles of ``diameter_m`` metres at two points touch or overlap.

    The same test as ``intersects`` on two ``circle`` footprints, written on
    the coordinates directly so the plan evaluates plain arithmetic instead of
    building and taking apart structs.  Null when a coordinate is null.
    """
    half = F.lit(diameter_m / 2.0)
    s_lat = half / F.lit(METRES_PER_DEGREE_LAT)
    per_lon = F.lit(EQUATOR_METRES) / F.lit(360.0)
    s_lon1 = half / (per_lon * F.cos(F.radians(_col(lat1))))
    s_lon2 = half / (per_lon * F.cos(F.radians(_col(lat2))))
    t_lat = (_col(lat1) - _col(lat2)) / (s_lat + s_lat)
    t_lon = (_col(lon1) - _col(lon2)) / (s_lon1 + s_lon2)
    return (t_lat * t_lat + t_lon * t_lon) <= F.lit(1.0)


@dataclass(frozen=True)
class Fence:
    """A constant elliptical fence: centre and semi-axes in degrees."""

    lat: float
    lon: float
    semi_lat: float
    semi_lon: float

    @staticmethod
    def circle(lat: float, lon: float, diameter_m: float) -> "Fence":
        import math

        half = diameter_m / 2.0
        return Fence(
            lat,
            lon,
            half / METRES_PER_DEGREE_LAT,
            half / (EQUATOR_METRES * math.cos(math.radians(lat)) / 360.0),
        )

    def swapped(self) -> "Fence":
        """The same fence with its latitude and longitude semi-axes exchanged."""
        return Fence(self.lat, self.lon, self.semi_lon, self.semi_lat)

    def column(self) -> Column:
        return geom(F.lit(self.lat), F.lit(self.lon), F.lit(self.semi_lat), F.lit(self.semi_lon))


LIVE_FENCE = Fence.circle(FENCE_LAT, FENCE_LON, FENCE_DIAMETER_M)


def inside_fence(fence: Fence, lat="lat", lon="lon") -> Column:
    """True when the point (lat, lon) lies in ``fence``, boundary included.

    A bounding-box test comes first: on stored coordinates it reaches the
    Parquet scan as a range filter, which the quadratic test cannot.  The box
    is widened by a hair so that rounding can never make it stricter than the
    exact test.  Null coordinates are never inside.
    """
    la, lo = _col(lat), _col(lon)
    pad_lat = fence.semi_lat * (1 + 1e-9)
    pad_lon = fence.semi_lon * (1 + 1e-9)
    dlat = (la - F.lit(fence.lat)) / F.lit(fence.semi_lat)
    dlon = (lo - F.lit(fence.lon)) / F.lit(fence.semi_lon)
    box = la.between(fence.lat - pad_lat, fence.lat + pad_lat) & lo.between(fence.lon - pad_lon, fence.lon + pad_lon)
    # A plain conjunction: never null (false AND null is false), and its range
    # parts can be pushed to the scan, where a coalesce would hide them.
    return la.isNotNull() & lo.isNotNull() & box & ((dlat * dlat + dlon * dlon) <= F.lit(1.0))


# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle (haversine) distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
