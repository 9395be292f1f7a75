"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000


def has_valid_position() -> Column:
    """Check that `latitude` and `longitude` are in range and not the placeholder (0, 0)."""
    return expr(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
        " AND (latitude != 0 OR longitude != 0)"
    )


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance between two latitude/longitude structs, to the nearest metre."""
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(
        least(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon,
            lit(1.0),
        )
    )
    return floor(2 * EARTH_RADIUS_M * asin(half_chord) + 0.5)


def to_cartesian() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to Earth-centred Cartesian coordinates in metres.

    A grid over these has no discontinuity at the antimeridian and no singularity at the poles.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_M * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_M * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }
