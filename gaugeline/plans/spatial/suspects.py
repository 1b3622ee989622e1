"""Detect spatial outliers: day-over-day temperature changes that differ from those of nearby stations.

Each station's changes are packed into one row per period and replicated to its own spatial block and to every block
whose margin contains it. Shuffle size therefore scales with the number of readings, not the number of neighbours.
Within a block, the changes around each cell give lower and upper bounds on the neighbour median of its stations. The
exact median is computed only for days that these bounds cannot rule out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.operators.neighbours import SpatialBlock, Neighbourhoods
from gaugeline.operators.numbering import LocationIndex
from gaugeline.operators.series import value_at_day_offset, plausible_days
from gaugeline.shipping import ship_library
from gaugeline.sources.datasets import read_archive, read_dataset
from gaugeline.workspace import ScratchSpace, materialize

RADIUS_KM = 50.0
MIN_NEIGHBOURS = 2
# Halfway between two 0.1-degree steps, so that floating-point rounding cannot affect the comparison.
TOLERANCE = 6.05

# Number of days of a block's data that a task holds in memory at once.
_PERIOD_DAYS = 256

_SUSPECT_COLUMNS = "day date, change double, neighbours bigint, neighbour_change double"


def find_suspect_changes(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = RADIUS_KM,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Find days where a location's `max_temp` change is more than `tolerance` from its neighbours' lower median."""
    neighbourhoods = Neighbourhoods(stations, radius_km)
    with ScratchSpace() as scratch:
        location_index = LocationIndex(stations)
        scratch.hold(location_index.table)
        days = plausible_days(location_index.encode(readings), ["max_temp"])
        changes = days.withColumn(
            "change", F.col("max_temp") - value_at_day_offset("max_temp", -1)
        ).where("change IS NOT NULL")
        periods = neighbourhoods.spread_to_blocks(
            neighbourhoods.place(location_index.decode(_group_by_period(changes)))
        )
        return materialize(
            _find_block_suspects(periods, radius_km, tolerance), "suspects"
        )


def _group_by_period(changes: DataFrame) -> DataFrame:
    """Return one row per location and period, with arrays of `changes` and their day `offsets` from `start`."""
    offset = F.pmod(F.unix_date("day"), F.lit(_PERIOD_DAYS))
    return (
        changes.groupBy("location", (F.unix_date("day") - offset).alias("start"))
        .agg(
            F.collect_list(
                F.struct(offset.cast("short").alias("offset"), "change")
            ).alias("days")
        )
        .selectExpr(
            "location", "start", "days.offset AS offsets", "days.change AS changes"
        )
    )


def _find_block_suspects(
    periods: DataFrame, radius_km: float, tolerance: float
) -> DataFrame:
    """Run outlier detection on each spatial block and period."""
    ship_library(periods.sparkSession)
    schema = StructType(
        [periods.schema["location"], *StructType.fromDDL(_SUSPECT_COLUMNS)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def detect_outliers(group: pa.Table) -> pa.Table:
        offsets, values = (
            pc.list_flatten(group[name]).to_numpy() for name in ("offsets", "changes")
        )
        changes = np.full((len(group), _PERIOD_DAYS), np.nan)
        # Adding zero normalises -0.0 to 0.0.
        changes[pc.list_parent_indices(group["offsets"]).to_numpy(), offsets] = (
            values + 0.0
        )
        locations = group["location"].to_pylist()
        start = group["start"][0].as_py()
        outliers = _find_median_outliers(
            changes, SpatialBlock(group, radius_km), tolerance
        )
        suspects = [
            (locations[station], start + int(day), *stats)
            for station, day, *stats in outliers
        ]
        return pa.Table.from_struct_array(pa.array(suspects, row_type))

    return periods.groupBy("block", "start").applyInArrow(detect_outliers, schema)


def _find_median_outliers(
    changes: np.ndarray, block: SpatialBlock, tolerance: float
) -> Iterator[tuple]:
    """Yield (station, day, change, neighbour count, median) for each outlier.

    `changes` has shape (stations, days), with NaN for missing values.
    """
    for cell_stations, interior, boundary in block.cells():
        if len(interior) + len(boundary) <= MIN_NEIGHBOURS:
            continue
        sorted_interior = np.sort(changes[interior], axis=0)
        n_interior = _count_finite(sorted_interior)
        lower, upper = _median_bounds(sorted_interior, n_interior, changes[boundary])
        is_candidate = (
            np.maximum(changes[cell_stations] - lower, upper - changes[cell_stations])
            > tolerance
        )
        for row_idx in np.flatnonzero(is_candidate.any(axis=1)):
            station = cell_stations[row_idx]
            days = np.flatnonzero(is_candidate[row_idx])
            change = changes[station, days]
            boundary_changes = changes[block.in_reach(station, boundary)[:, None], days]
            n_neighbours = n_interior[days] + _count_finite(boundary_changes) - 1
            # The values include the station's own change. To exclude it, use the next rank unless it is above `middle`.
            middle, next_value = _select_order_statistics(
                sorted_interior, days, boundary_changes, (n_neighbours - 1) // 2
            )
            median = np.where(change > middle, middle, next_value)
            for idx in np.flatnonzero(
                (n_neighbours >= MIN_NEIGHBOURS) & (np.abs(change - median) > tolerance)
            ):
                yield station, days[idx], change[idx], n_neighbours[idx], median[idx]


def _median_bounds(
    interior: np.ndarray, n_interior: np.ndarray, boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return daily lower and upper bounds on the neighbour median in a cell, or NaN if there are too few neighbours.

    A station's neighbours include every `interior` station except itself, and half lie on each side of the median.
    """
    candidates = (
        np.sort(np.concatenate([interior, boundary]), axis=0)
        if len(boundary)
        else interior
    )
    n_candidates = n_interior + _count_finite(boundary)
    days = np.arange(len(n_interior))
    min_count = np.maximum(n_interior - 1, MIN_NEIGHBOURS)
    ranks = (min_count - 1) // 2, n_candidates - 1 - min_count // 2
    return tuple(
        np.where(n_candidates > MIN_NEIGHBOURS, candidates[rank, days], np.nan)
        for rank in ranks
    )


def _select_order_statistics(
    presorted: np.ndarray, days: np.ndarray, extra: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the values at zero-based `ranks` and `ranks + 1` across `presorted` and `extra` for the given `days`.

    Only the presorted values that `extra` could shift into those ranks are read, so the cost scales with the number
    of boundary stations.
    """
    start_rows = np.maximum(ranks - len(extra), 0)
    rows = start_rows + np.arange(len(extra) + 2)[:, None]
    candidates = np.where(
        rows < len(presorted), presorted[rows % len(presorted), days], np.nan
    )
    merged = np.sort(np.concatenate([candidates, extra]), axis=0)
    return merged[ranks - start_rows + np.arange(2)[:, None], np.arange(len(days))]


def _count_finite(changes: np.ndarray) -> np.ndarray:
    return np.isfinite(changes).sum(axis=0)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days where a location's change in maximum temperature is an outlier among stations within 50 km.

    Comparing day-over-day changes rather than temperatures removes the effect of station altitude.
    A reading is flagged if it has at least two neighbours and differs from their median by more than six degrees.
    """
    return find_suspect_changes(
        read_archive(spark, data_dir), read_dataset(spark, data_dir, "stations")
    )
