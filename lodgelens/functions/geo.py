"""Geospatial expressions using a spherical Earth model.

Proximity searches index points by their 3D Cartesian coordinates in metres. A cubic grid in that
space has no discontinuity at the antimeridian and no distortion near the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat,
    cos,
    flatten,
    floor,
    format_string,
    isnotnull,
    lit,
    radians,
    regexp_replace,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
COORDINATE_DECIMALS = 6


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that the coordinates are in range and not (0, 0), the placeholder for 'unknown'."""
    return (
        col(latitude).between(-90, 90)
        & col(longitude).between(-180, 180)
        & ((col(latitude) != 0) | (col(longitude) != 0))
    )


def point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert latitude and longitude to an Earth-centred (x, y, z) struct in metres."""
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(
        *(
            (coord * EARTH_RADIUS_M).alias(axis)
            for axis, coord in zip(AXES, unit_vector)
        )
    )


def norm(x: Column, y: Column, z: Column) -> Column:
    return sqrt(x * x + y * y + z * z)


def chord_distance_m(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points, which preserves great-circle ordering."""
    return norm(*(a[axis] - b[axis] for axis in AXES))


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def distance_m(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Return the great-circle distance between two pairs of (latitude, longitude) columns."""
    sin_lat, sin_lon = (
        sin(radians(col(end) - col(start)) / 2) for start, end in zip(a, b)
    )
    haversine = (
        sin_lat * sin_lat + cos(radians(a[0])) * cos(radians(b[0])) * sin_lon * sin_lon
    )
    return asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_M
    )


def bounding_box_aggs(point_col: str) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of the points' bounding box."""
    return [
        struct(*(agg_fn(f"{point_col}.{axis}").alias(axis) for axis in AXES)).alias(
            corner
        )
        for corner, agg_fn in (("low", F.min), ("high", F.max))
    ]


def grid_cell(location: Column, cell_size: Column | float) -> Column:
    """Return the grid cell containing a point, for cubic cells with edge length ``cell_size``."""
    return struct(*(floor(location[axis] / cell_size).alias(axis) for axis in AXES))


def grid_cells_near(
    location: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return all candidate cells for a radius search: eight if ``cell_size`` is ``2 * radius``."""
    xs, ys, zs = (
        sequence(
            *(
                floor((location[axis] + delta) / cell_size)
                for delta in (-radius, radius)
            )
        )
        for axis in AXES
    )

    def z_cells(x: Column, y: Column) -> Column:
        return transform(zs, lambda z: struct(x.alias("x"), y.alias("y"), z.alias("z")))

    return flatten(
        transform(xs, lambda x: flatten(transform(ys, lambda y: z_cells(x, y))))
    )


def lat_long(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Format coordinates for a map widget, such as '16,108.25'; null if either is null."""

    def format_coordinate(degrees: str) -> Column:
        digits = format_string(
            f"%.{COORDINATE_DECIMALS}f", F.round(degrees, COORDINATE_DECIMALS)
        )
        return when(isnotnull(degrees), regexp_replace(digits, r"\.?0+$", ""))

    return concat(format_coordinate(latitude), lit(","), format_coordinate(longitude))
