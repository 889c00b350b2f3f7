"""Geospatial expressions: coordinate validation, grid cells and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    concat,
    cos,
    length,
    lit,
    radians,
    rpad,
    rtrim,
    sin,
    sqrt,
    substr,
    substring_index,
)

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_M = 1000 * EARTH_RADIUS_KM

# A map cell is 0.01 degrees on each side, roughly 1 km.
MAP_CELL = ("cell_lat", "cell_lon")

# Plain decimals within +/-90 and +/-180. String matching keeps the bounds exact at any precision.
_LATITUDE = r"\A-?0*(90(\.0+)?|[1-8]?[0-9](\.[0-9]+)?)\z"
_LONGITUDE = r"\A-?0*(180(\.0+)?|(1[0-7]|[1-9])?[0-9](\.[0-9]+)?)\z"


def has_valid_position() -> Column:
    """Return whether both coordinates are plain decimals in range. (0, 0) means no GPS fix."""
    is_well_formed = col("latitude").rlike(_LATITUDE) & col("longitude").rlike(
        _LONGITUDE
    )
    has_fix = concat("latitude", "longitude").rlike("[1-9]")
    return coalesce(is_well_formed & has_fix, lit(False))


def parse_coordinates() -> list[Column]:
    """Cast the coordinates to the double columns ``lat`` and ``lon``."""
    return [
        col("latitude").try_cast("double").alias("lat"),
        col("longitude").try_cast("double").alias("lon"),
    ]


def map_cell() -> list[Column]:
    """Return the `MAP_CELL` columns for a valid position."""
    return [
        scaled_floor("latitude", 2).alias("cell_lat"),
        scaled_floor("longitude", 2).alias("cell_lon"),
    ]


def scaled_floor(coordinate: str, scale: int) -> Column:
    """Compute floor(10^scale * coordinate) from the string's digits.

    This avoids floating-point error: in binary, 100 * 0.29 is slightly less than 29.
    """
    int_part = substring_index(coordinate, ".", 1)
    frac_part = substr(coordinate, length(int_part) + 2)
    truncated = concat(int_part, rpad(frac_part, scale, "0")).try_cast("int")
    was_rounded_up = int_part.startswith("-") & (
        length(rtrim(frac_part, lit("0"))) > scale
    )
    return truncated - was_rounded_up.cast("int")


def distance_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with ``lat`` and ``lon`` fields."""
    sin_half_dlat = sin(radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = sin(radians(end["lon"] - start["lon"]) / 2)
    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    haversine = sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
