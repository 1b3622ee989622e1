"""Geospatial expressions on a spherical Earth.

Positions are Earth-centred Cartesian points (x, y, z) in kilometres, so the poles and
the antimeridian need no special handling.
"""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Difference between the ids of adjacent grid cells along each axis.
_GRID_STRIDES = {"x": 1 << 42, "y": 1 << 21, "z": 1}


def has_valid_coordinates() -> Column:
    """Check that the row's `latitude` and `longitude` are within their valid ranges."""
    return F.expr("abs(latitude) <= 90 AND abs(longitude) <= 180")


def to_point(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert a latitude and longitude in degrees to a Cartesian point."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def euclidean_distance_km(left_col: str, right_col: str) -> Column:
    """Return the straight-line (chord) distance between two point columns."""
    return F.expr(
        f"sqrt({' + '.join(f'pow({left_col}.{axis} - {right_col}.{axis}, 2)' for axis in AXES)})"
    )


def great_circle_distance_km(left_col: str, right_col: str) -> Column:
    """Return the great-circle distance between two point columns."""
    diameter = 2 * EARTH_RADIUS_KM
    return (
        F.asin(
            F.least(euclidean_distance_km(left_col, right_col) / diameter, F.lit(1.0))
        )
        * diameter
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(arc_km / diameter)


def grid_cell_id(point_col: str, cell_size_km: float) -> Column:
    """Return the id of the cubic grid cell that contains a point. The cell size must be at least ten metres."""
    axis_terms = (
        f"floor({point_col}.{axis} / {cell_size_km}D) * {stride}"
        for axis, stride in _GRID_STRIDES.items()
    )
    return F.expr(" + ".join(axis_terms))


def neighbour_cell_ids(cell_id_col: str) -> Column:
    """Return the ids of a grid cell and its 26 neighbours."""
    offsets = itertools.product(
        *((-stride, 0, stride) for stride in _GRID_STRIDES.values())
    )
    return F.expr(
        f"array({', '.join(f'{cell_id_col} + {sum(offset)}' for offset in offsets)})"
    )
