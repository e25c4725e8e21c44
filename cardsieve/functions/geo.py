"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, long: Column) -> Column:
    """Check that latitude and longitude are in range. Null and NaN values do not pass."""
    return lat.between(-90, 90) & long.between(-180, 180)


def great_circle_km(
    lat_a: Column, long_a: Column, lat_b: Column, long_b: Column
) -> Column:
    """Return the haversine distance in km between two points, or null if either has invalid coordinates."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_b - lat_a) + cos_lat_product * haversine(long_b - long_a)
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
    return F.when(
        is_valid_coordinate(lat_a, long_a) & is_valid_coordinate(lat_b, long_b),
        distance,
    )


def distance_from_home_km() -> Column:
    """Return the distance in km between the cardholder's home and the merchant."""
    return great_circle_km(
        F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long")
    )
