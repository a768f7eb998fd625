"""Geospatial column expressions using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_location(lat: Column, lon: Column) -> Column:
    """Return whether coordinates are in range and aren't the (0, 0) placeholder that feeds use for "unknown"."""
    is_valid = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    return F.coalesce(is_valid, F.lit(False))


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance with the haversine formula, rounded to whole metres."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)
    distance_m = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.floor(distance_m + 0.5).cast("int")


def to_cartesian_m(lat: Column, lon: Column) -> list[Column]:
    """Convert to non-negative x, y and z in metres, measured from a corner of the Earth's bounding box.

    A grid over these coordinates has no discontinuity at the antimeridian and no singularity at the poles.
    """
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = [
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    ]
    return [(coord + 1) * EARTH_RADIUS_M for coord in unit_vector]


def grid_cell(
    lat: Column, lon: Column, cell_size_m: float, shift_m: float = 0
) -> Column:
    """Return the x, y and z indexes of the 3D grid cell that contains a location."""
    return F.array(
        *(
            F.floor((coord + shift_m) / cell_size_m)
            for coord in to_cartesian_m(lat, lon)
        )
    )


def map_tile(lat: Column, lon: Column, zoom: int) -> tuple[Column, Column]:
    """Return the x and y indexes of the Web Mercator tile that contains a location."""
    tiles_per_axis = 2**zoom
    x = F.least(F.floor(tiles_per_axis * (lon + 180) / 360), F.lit(tiles_per_axis - 1))
    y = F.floor(tiles_per_axis * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2)
    return x.cast("int"), y.cast("int")
