"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.names import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = map(F.radians, (lat_a, lng_a, lat_b, lng_b))
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lng_b - lng_a) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
