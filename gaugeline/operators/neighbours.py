"""Fixed-radius neighbour search for stations, using a spatial grid instead of pairwise comparisons.

A grid cell is a small cube with a bounded number of neighbouring cells, regardless of station density. A link
between two cells is either `whole`, meaning every pair of their stations is within the radius, or partial, in which
case distances must be checked per pair of stations.

Data too large to replicate per link is partitioned into blocks instead: large cubes, each with a one-radius margin.
"""

import itertools
import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.geo import (
    AXES,
    neighbour_cell_ids,
    arc_to_chord_km,
    grid_cell_id,
    has_valid_coordinates,
    euclidean_distance_km,
    to_point,
)
from gaugeline.operators.lookup import LookupTable
from gaugeline.workspace import checkpoint

# At this grid resolution, a cell has at most about 200 links.
_CELLS_PER_RADIUS = 5

# At this block size, a station is replicated to two blocks on average and eight at most.
_RADII_PER_BLOCK = 8

# Stops rounding errors from dropping a link or marking it `whole`. Borderline links are checked per station.
_TOLERANCE_KM = 1e-6


def geolocated_stations(stations: DataFrame) -> DataFrame:
    """Filter to stations with valid coordinates and add their `point`."""
    return stations.filter(has_valid_coordinates()).withColumn(
        "point", to_point("latitude", "longitude")
    )


class Neighbourhoods:
    """A spatial grid index of stations, with links between the cells within a great-circle radius of each other."""

    def __init__(self, stations: DataFrame, radius_km: float):
        self._reach = arc_to_chord_km(radius_km)
        self._side = radius_km / _CELLS_PER_RADIUS
        self._block_side = radius_km * _RADII_PER_BLOCK
        members = geolocated_stations(stations).select(
            "location", "point", grid_cell_id("point", self._side).alias("cell")
        )
        self._members = LookupTable(members, ["location"])

    def place(self, rows: DataFrame) -> DataFrame:
        """Add `point` and `cell` by joining on `location`, dropping rows without a geolocated station."""
        return self._members.join(rows)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Replicate each row per link of its `cell`, including the self-link, and add `other_cell` and `whole`."""
        return self._links.join(rows).select(*rows.columns, F.inline("links"))

    def spread_to_blocks(self, rows: DataFrame) -> DataFrame:
        """Replicate each row from `place` to every `block` that may hold neighbours. `inside` marks its own block."""

        def block_id_at(offsets: tuple[float, ...]) -> Column:
            corner = (
                f"point.{axis} + {offset}D AS {axis}"
                for axis, offset in zip(AXES, offsets, strict=True)
            )
            return grid_cell_id(f"struct({', '.join(corner)})", self._block_side)

        margin = self._reach + _TOLERANCE_KM
        block_ids = F.array(
            *map(block_id_at, itertools.product((-margin, margin), repeat=len(AXES)))
        )
        replicated = rows.withColumn("block", F.explode(F.array_distinct(block_ids)))
        return replicated.withColumn(
            "inside", F.col("block") == grid_cell_id("point", self._block_side)
        )

    def in_reach(self, point: str, other_point: str) -> Column:
        return euclidean_distance_km(point, other_point) <= self._reach

    @cached_property
    def _links(self) -> LookupTable:
        return LookupTable(checkpoint(self._link_cells(self._members.table)), ["cell"])

    def _link_cells(self, members: DataFrame) -> DataFrame:
        """Compute each cell's `links` from the distances between the bounding boxes of the cells' stations."""

        def box_corner(agg_func: str) -> Column:
            return F.struct(
                *(
                    F.call_function(agg_func, f"point.{axis}").alias(axis)
                    for axis in AXES
                )
            )

        def box_distance(gap_template: str) -> Column:
            return F.expr(
                f"sqrt({' + '.join(f'pow({gap_template.format(axis)}, 2)' for axis in AXES)})"
            )

        boxes = members.groupBy("cell").agg(
            box_corner("min").alias("low"), box_corner("max").alias("high")
        )
        boxes = boxes.withColumn(
            "cube", grid_cell_id("low", math.ceil(self._reach + self._side))
        )
        other_boxes = boxes.toDF("other_cell", "other_low", "other_high", "cube")
        min_distance = box_distance(
            "greatest(low.{0} - other_high.{0}, other_low.{0} - high.{0}, 0)"
        )
        max_distance = box_distance(
            "greatest(high.{0} - other_low.{0}, other_high.{0} - low.{0})"
        )
        link = F.struct(
            "other_cell", (max_distance <= self._reach - _TOLERANCE_KM).alias("whole")
        )
        return (
            boxes.withColumn("cube", F.explode(neighbour_cell_ids("cube")))
            .join(other_boxes, "cube")
            .filter(min_distance <= self._reach + _TOLERANCE_KM)
            .groupBy("cell")
            .agg(F.collect_list(link).alias("links"))
        )


class SpatialBlock:
    """A task-local view of one block from `spread_to_blocks`. Stations are identified by row index."""

    def __init__(self, rows: pa.Table, radius_km: float):
        self._reach = arc_to_chord_km(radius_km)
        self._points = np.stack(
            [pc.struct_field(rows["point"], axis).to_numpy() for axis in AXES]
        )
        self._inside = np.flatnonzero(rows["inside"].to_numpy())
        self._cells = rows["cell"].to_numpy()[self._inside]

    def cells(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (members, common neighbours, boundary candidates) for each cell inside the block.

        Common neighbours are within the radius of every member and include the members themselves.
        Boundary candidates still need a per-station distance check.
        """
        for cell in np.unique(self._cells):
            members = self._inside[self._cells == cell]
            points = self._points[:, members]
            below = points.min(axis=1)[:, None] - self._points
            above = self._points - points.max(axis=1)[:, None]
            nearby = np.flatnonzero(
                _l2_norms(np.maximum(np.maximum(below, above), 0))
                <= self._reach + _TOLERANCE_KM
            )
            is_common = (
                _l2_norms(np.minimum(below[:, nearby], above[:, nearby]))
                <= self._reach - _TOLERANCE_KM
            )
            yield members, nearby[is_common], nearby[~is_common]

    def in_reach(self, station: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` within the radius of `station`."""
        return candidates[
            _l2_norms(self._points[:, candidates] - self._points[:, station, None])
            <= self._reach
        ]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(axis=0))
