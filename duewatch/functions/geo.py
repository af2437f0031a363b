"""Distances between two points, each specified by the names of its latitude and longitude columns (in degrees)."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6_371

CoordinateColumns = tuple[str, str]


def euclidean_distance(start: CoordinateColumns, end: CoordinateColumns) -> Column:
    """Return the planar Euclidean distance in degrees, or null if any coordinate is null."""
    delta_lat, delta_lng = (
        f"({end_col} - {start_col})" for start_col, end_col in zip(start, end)
    )
    return expr(f"sqrt({delta_lat} * {delta_lat} + {delta_lng} * {delta_lng})")


def great_circle_km(start: CoordinateColumns, end: CoordinateColumns) -> Column:
    """Return the haversine distance in kilometers, or null if any coordinate is null or out of range."""
    (lat1, lng1), (lat2, lng2) = start, end
    in_range = " AND ".join(
        f"abs({lat}) <= 90 AND abs({lng}) <= 180" for lat, lng in (start, end)
    )
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    return expr(
        f"CASE WHEN {in_range} THEN {2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1))) END"
    )
