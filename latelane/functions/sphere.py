"""Spherical geometry helpers.

Locations are represented as `x`, `y`, `z` points on the unit sphere. This avoids special cases at the
date line and the poles, and Euclidean distance increases monotonically with great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def unit_vector(lat: Column | str, lon: Column | str) -> Column:
    """Convert latitude and longitude in degrees to a unit vector, as a struct with the fields in `AXES`."""
    phi, theta = F.radians(lat), F.radians(lon)
    return F.struct(
        (F.cos(phi) * F.cos(theta)).alias("x"),
        (F.cos(phi) * F.sin(theta)).alias("y"),
        F.sin(phi).alias("z"),
    )


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the 3D grid cell, with edge length `cell_size`, that contains a point on the unit sphere."""
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def to_degrees(x: float, y: float, z: float) -> tuple[float, float]:
    """Convert a Cartesian vector to latitude and longitude in degrees."""
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(x * x + y * y + z * z)


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance in km between coordinates given in degrees; exactly 0 if they are equal."""
    lat_term = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    haversine = (
        lat_term + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))
