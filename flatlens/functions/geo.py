"""Great-circle distances and coordinate conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def haversine_to_point(
    latitude: Column, longitude: Column, point: tuple[float | Column, float | Column]
) -> Column:
    """Return the haversine of the central angle between each row's coordinates and ``point``."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(latitude)) * cos(radians(lit(point[0])))
    return haversine(latitude - point[0]) + cos_lat_product * haversine(
        longitude - point[1]
    )


def to_cartesian_metres(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, which are continuous at the poles and the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    radius = EARTH_RADIUS_KM * 1_000
    return (
        radius * cos(lat_rad) * cos(lon_rad),
        radius * cos(lat_rad) * sin(lon_rad),
        radius * sin(lat_rad),
    )


def haversine_to_km(haversine: Column) -> Column:
    """Convert a haversine to a great-circle distance, tolerating floating-point error just outside [0, 1]."""
    return atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_KM
    )
