"""Geospatial expressions using a spherical Earth model. Input coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

from tallyflow.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_position(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return true for in-range coordinates other than (0, 0), which devices report when they have no GPS fix."""
    lat, lon = as_column(lat), as_column(lon)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlon = sin(radians(as_column(lon2) - as_column(lon1)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, which need no special handling at the poles or date line."""
    lat, lon = radians(lat), radians(lon)
    axis_distance = EARTH_RADIUS_KM * cos(lat)
    return (
        axis_distance * cos(lon),
        axis_distance * sin(lon),
        EARTH_RADIUS_KM * sin(lat),
    )
