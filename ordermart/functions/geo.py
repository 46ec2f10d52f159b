"""Distance calculations on a spherical Earth. Latitudes and longitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lng_term = (
        cos(radians(lat_a)) * cos(radians(lat_b)) * sin(radians(lng_b - lng_a) / 2) ** 2
    )
    return chord_to_arc_km(2 * EARTH_RADIUS_KM * sqrt(lat_term + lng_term))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance."""
    sin_half_angle = chord_km / (2 * EARTH_RADIUS_KM)
    return (
        2
        * EARTH_RADIUS_KM
        * asin(when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle))
    )


def to_cartesian(lat: str, lng: str) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in km, which have no discontinuity at the poles or the antimeridian."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    return {
        "x": EARTH_RADIUS_KM * cos(lat_rad) * cos(lng_rad),
        "y": EARTH_RADIUS_KM * cos(lat_rad) * sin(lng_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }
