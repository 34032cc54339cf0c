"""Great-circle distance and a 3-D grid for spatial band joins.

Points are mapped onto a sphere and bucketed into cubes in 3-D space. Two
points whose great-circle distance is at most ``d`` km have a chord of at most
``d`` km, so with cubes of side ``d`` they lie in the same or in adjacent cubes.
That turns a distance join into an equi-join on cube keys with no special
cases at the poles or the antimeridian.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean Earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def unit_xyz(lat: Column, lon: Column, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in km of a point on the sphere."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return (
        F.lit(radius_km) * F.cos(phi) * F.cos(lmb),
        F.lit(radius_km) * F.cos(phi) * F.sin(lmb),
        F.lit(radius_km) * F.sin(phi),
    )


def cube_key(lat: Column, lon: Column, side_km: float) -> Column:
    """Struct ``(cx, cy, cz)`` of the cube of side ``side_km`` holding the point."""
    x, y, z = unit_xyz(lat, lon)
    return F.struct(
        F.floor(x / side_km).cast("int").alias("cx"),
        F.floor(y / side_km).cast("int").alias("cy"),
        F.floor(z / side_km).cast("int").alias("cz"),
    )


def neighbour_offsets(reach: int = 1) -> Column:
    """Array of every ``(dx, dy, dz)`` offset with components in ``[-reach, reach]``."""
    rng = range(-reach, reach + 1)
    return F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx, dy, dz in itertools.product(rng, rng, rng)
    ])
