"""Detect and remove step changes caused by instrument moves in temperature series.

Weather affects a whole region, while a move affects one station. Each station's monthly anomalies are therefore
compared with the mean of its neighbours, and the differences are tested for a step in minimum and maximum temperature
jointly. A step also spills over to the neighbours, so a small step near a large one is deferred to a later iteration.

Each iteration adjusts all series for the known moves, refits their seasonal cycles and tests the full series. New
steps are dated to the day, all shifts are re-estimated, and moves below the threshold are dropped. The loop ends when
there is nothing to add or drop. Termination is guaranteed because a station may propose each month at most twice.

Regional means are computed from sums per grid cell (`cube`), which avoids a pairwise join of stations. An iteration
shuffles one row per station and month, and the calendar bounds the size of each station's arrays. Daily values are
shuffled once to pack them by month, and are unpacked only around the steps that need dating.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.functions.geo import neighbour_cell_ids, grid_cell_id
from gaugeline.functions.metrics import null_if_implausible
from gaugeline.operators.batches import (
    serialize_rows,
    to_list_array,
    lists_to_matrix,
    deserialize_rows,
    rebatch_by_key,
)
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.neighbours import geolocated_stations
from gaugeline.operators.numbering import LocationIndex
from gaugeline.operators.series import daily_series
from gaugeline.plans.spatial.steps import (
    SENTINEL_DAY,
    Months,
    Moves,
    StepSearchConfig,
    find_asof_indices,
)
from gaugeline.schemas import TEMPERATURES
from gaugeline.shipping import ship_library
from gaugeline.sources.datasets import read_archive, read_dataset
from gaugeline.workspace import ScratchSpace, materialize, release

DEFAULT_SEARCH = StepSearchConfig()

# Columns of a station's row. Arrays are flat, and value arrays interleave minimum and maximum temperature.
_STATION_COLUMNS = ("location", "cube", "months", "means", "days")
_SEARCH_STATE_COLUMNS = ("move_days", "shifts", "tried")

# Approximate number of station-months that a task processes at a time.
_SLICE_MONTHS = 1 << 14

_TRIES_PER_MONTH = 2

# A step's spillover is its size divided by the number of neighbours. This factor adds a margin for noise.
_SPILLOVER_MARGIN = 1.5

# A step is dated within this many days of the month in which it was detected.
_DATING_WINDOW_DAYS = 75

_MONTH_DAYS = 31


def get_daily_temperatures(readings: DataFrame) -> DataFrame:
    """Return the days with at least one plausible temperature, with implausible values set to null."""
    daily_df = daily_series(readings, TEMPERATURES).withColumns(
        {metric: null_if_implausible(metric) for metric in TEMPERATURES}
    )
    return daily_df.where("min_temp IS NOT NULL OR max_temp IS NOT NULL")


def detect_station_moves(
    daily_df: DataFrame, stations: DataFrame, search: StepSearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Return each geolocated `location`'s `moves`, and whether its adjusted series was `tested` and passed."""
    with ScratchSpace() as scratch:
        regions = _Regions(stations, search, scratch)
        monthly_df = scratch.materialize(
            _aggregate_station_months(regions.cubes.join(daily_df), search)
        )
        series_df = scratch.materialize(_build_monthly_series(monthly_df))
        while True:
            tested_df = scratch.hold(_test_series(series_df, regions, search))
            if not tested_df.where("step IS NOT NULL OR has_weak_move").count():
                moves = F.transform("move_days", _build_move_struct).alias("moves")
                return materialize(
                    tested_df.select("location", moves, "tested"), "moves"
                )
            release(series_df)
            series_df = scratch.hold(
                _revise_series(tested_df, monthly_df, regions, search)
            )
            release(tested_df)


def find_steps(
    daily_df: DataFrame, stations: DataFrame, search: StepSearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Return one row per move: its `location`, the first `day` at the new level, and each metric's shift in degrees."""
    shift_exprs = (
        f"shifts[{i}] AS {metric}_shift" for i, metric in enumerate(TEMPERATURES)
    )
    moves_df = detect_station_moves(daily_df, stations, search).select(
        "location", F.inline("moves")
    )
    return moves_df.selectExpr(
        "location", "date_from_unix_date(day) AS day", *shift_exprs
    )


def remove_steps(daily_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Add `tested` and `adjusted_<metric>`: each value plus all later shifts, matching the current instrument."""

    def sum_later_shifts(at: int) -> Column:
        later_moves = F.filter("moves", lambda move: F.unix_date("day") < move["day"])
        return F.zeroifnull(
            F.aggregate(
                later_moves, F.lit(0.0), lambda acc, move: acc + move["shifts"][at]
            )
        )

    adjusted_cols = (
        (F.col(metric) + sum_later_shifts(i)).alias(f"adjusted_{metric}")
        for i, metric in enumerate(TEMPERATURES)
    )
    tested_col = F.coalesce("tested", F.lit(False)).alias("tested")
    return (
        LookupTable(moves_df, ["location"])
        .join(daily_df, "left")
        .select(*daily_df.columns, *adjusted_cols, tested_col)
    )


class _Regions:
    """Lookup tables from station to grid cell (`cubes`) and from cell to its region's occupied cells (`around`)."""

    def __init__(
        self, stations: DataFrame, search: StepSearchConfig, scratch: ScratchSpace
    ):
        cells_df = geolocated_stations(stations).select(
            "location", grid_cell_id("point", search.cube_km).alias("cube")
        )
        occupied_df = cells_df.select("cube").distinct()
        pairs_df = occupied_df.withColumn(
            "other", F.explode(neighbour_cell_ids("cube"))
        ).join(occupied_df.toDF("other"), "other")
        neighbours_df = pairs_df.groupBy("cube").agg(
            F.collect_list("other").alias("around")
        )
        self.cubes = LookupTable(cells_df, ["location"])
        self.around = LookupTable(scratch.materialize(neighbours_df), ["cube"])

    def sums(self, df: DataFrame) -> DataFrame:
        """Return each cell's `region_months`, with the `region_sums` and `region_counts` of both metrics."""
        agg_exprs = [
            F.expr(f"{func}({metric}) AS {func}_{metric}")
            for metric in TEMPERATURES
            for func in ("sum", "count")
        ]
        cell_totals_df = df.groupBy("cube", "month").agg(*agg_exprs)
        # The global grid bounds the cells per month. Partition by month so that the exploded rows need no shuffle.
        region_totals_df = (
            self.around.join(cell_totals_df.repartition("month"))
            .withColumn("cube", F.explode("around"))
            .groupBy("cube", "month")
            .agg(*(F.sum(name).alias(name) for name in cell_totals_df.columns[2:]))
            .select(
                "cube",
                F.col("month").alias("region_months"),
                F.array(*(f"sum_{metric}" for metric in TEMPERATURES)).alias(
                    "region_sums"
                ),
                F.array(
                    *(F.col(f"count_{metric}").cast("int") for metric in TEMPERATURES)
                ).alias("region_counts"),
            )
        )
        return _collect_sorted_lists(region_totals_df, "cube")


def _collect_sorted_lists(df: DataFrame, *keys: str) -> DataFrame:
    """Per key, collect the first non-key column into a sorted array and concatenate the other arrays in that order."""
    sort_col, *array_cols = df.drop(*keys).columns
    collected_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(sort_col, *array_cols))).alias("each")
    )
    return collected_df.select(
        *keys,
        f"each.{sort_col}",
        *(F.flatten(f"each.{name}").alias(name) for name in array_cols),
    )


def _build_move_struct(day: Column, at: Column) -> Column:
    return F.struct(
        day.alias("day"),
        F.slice("shifts", at * len(TEMPERATURES) + 1, len(TEMPERATURES)).alias(
            "shifts"
        ),
    )


def _aggregate_station_months(
    daily_df: DataFrame, search: StepSearchConfig
) -> DataFrame:
    """Return one row per station and month with both metrics' `means`, `days` bitmasks and `daily` values."""
    ship_library(daily_df.sparkSession)
    added_fields = StructType.fromDDL(
        "month int, means array<double>, days array<int>, daily binary"
    )
    schema = StructType(
        [daily_df.schema["location"], daily_df.schema["cube"], *added_fields]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "location"):
            yield _pack_months(batch, search)

    # Partition by cell and month so that the task that later reads the daily values can also sum them locally.
    partitioned_df = daily_df.select(
        "location", "cube", "day", *TEMPERATURES
    ).repartition("cube", F.trunc("day", "month"))
    return (
        partitioned_df.sortWithinPartitions("location")
        .mapInArrow(pack_partition, schema)
        .sortWithinPartitions("cube", "month")
    )


def _build_monthly_series(monthly_df: DataFrame) -> DataFrame:
    """Return one row per station with its `months` and an empty search state (no moves, no `tried` months)."""
    series_df = _collect_sorted_lists(
        monthly_df.withColumnRenamed("month", "months").select(*_STATION_COLUMNS),
        "location",
        "cube",
    )
    empty_days = F.array().cast("array<int>")
    return series_df.withColumns(
        {
            "move_days": empty_days,
            "shifts": F.array().cast("array<double>"),
            "tried": empty_days,
        }
    )


def _test_series(
    series_df: DataFrame, regions: _Regions, search: StepSearchConfig
) -> DataFrame:
    """Add each adjusted series' monthly `differences` from its region and its step test results, and materialize."""
    result_ddl = (
        "anomalies array<struct<month: int, min_temp: double, max_temp: double>>"
    )
    anomalies_df = _map_station_batches(
        series_df, partial(_compute_anomalies, search=search), ["cube"], result_ddl
    )
    region_totals_df = regions.sums(anomalies_df.select("cube", F.inline("anomalies")))
    result_ddl = (
        "differences array<double>, others double, step struct<month: int, size: double>, "
        "has_weak_move boolean, tested boolean"
    )
    with ScratchSpace() as scratch:
        joined_df = LookupTable(scratch.materialize(region_totals_df), ["cube"]).join(
            series_df
        )
        return materialize(
            _map_station_batches(
                joined_df,
                partial(_detect_candidate_steps, search=search),
                _STATION_COLUMNS + _SEARCH_STATE_COLUMNS,
                result_ddl,
            ),
            "tests",
        )


def _revise_series(
    tested_df: DataFrame,
    monthly_df: DataFrame,
    regions: _Regions,
    search: StepSearchConfig,
) -> DataFrame:
    """Add accepted steps to each series' moves, drop moves below the threshold, and materialize the result."""
    needs_refit = F.expr("step IS NOT NULL OR size(move_days) > 0")
    with ScratchSpace() as scratch:
        requested_months = LookupTable(
            scratch.materialize(
                _find_months_around_steps(_select_accepted_steps(tested_df), regions)
            ),
            ["cube", "month"],
        )
        to_refit_df = tested_df.where(needs_refit).join(
            _compute_daily_totals(requested_months.join(monthly_df)), "location", "left"
        )
        result_ddl = "move_days array<int>, shifts array<double>, tried array<int>"
        refitted_df = _map_station_batches(
            to_refit_df,
            partial(_refit_moves, search=search),
            _STATION_COLUMNS,
            result_ddl,
        )
        series_df = refitted_df.union(
            tested_df.where(~needs_refit).select(refitted_df.columns)
        )
        # Rebalance, or file sizes would become more skewed with every iteration.
        return materialize(series_df.hint("rebalance", "cube"), "series")


def _select_accepted_steps(tested_df: DataFrame) -> DataFrame:
    """Return the `month` of each step that is the largest in its region or too large to be spillover from the rest."""
    steps_df = tested_df.where("step IS NOT NULL").select(
        "location", "cube", "others", "step.*"
    )
    exploded_df = steps_df.withColumn("cube", F.explode(neighbour_cell_ids("cube")))
    region_stats_df = exploded_df.groupBy("cube").agg(
        F.max("size").alias("largest"), F.sum("size").alias("total")
    )
    is_accepted = (
        f"size = largest OR size * others > {_SPILLOVER_MARGIN} * (total - size)"
    )
    return (
        steps_df.join(region_stats_df, "cube")
        .where(is_accepted)
        .select("location", "cube", "month")
    )


def _find_months_around_steps(accepted_df: DataFrame, regions: _Regions) -> DataFrame:
    """Return each `cube` and `month` needed to date a step, with the requesting stations in `asking`."""
    first_month, last_month = (
        F.trunc(
            F.date_from_unix_date(F.col("month") + sign * _DATING_WINDOW_DAYS), "month"
        )
        for sign in (-1, 1)
    )
    offsets_df = accepted_df.withColumn(
        "later",
        F.explode(
            F.sequence(F.lit(0), F.months_between(last_month, first_month).cast("int"))
        ),
    )
    window_months_df = regions.around.join(
        offsets_df.withColumn("month", F.unix_date(F.add_months(first_month, "later")))
    )
    requests_df = window_months_df.withColumn("cube", F.explode("around"))
    return requests_df.groupBy("cube", "month").agg(
        F.collect_list("location").alias("asking")
    )


def _compute_daily_totals(requested_df: DataFrame) -> DataFrame:
    """Collect each requesting station's own and regional `_sum_daily_deviations` results into `parts`."""
    schema = StructType(
        [
            requested_df.schema["asking"],
            *StructType.fromDDL("month int, is_own boolean, totals binary"),
        ]
    )
    monthly_df = requested_df.selectExpr(
        "location",
        "cube",
        "month",
        "daily",
        "asking",
        "array_contains(asking, location) asks",
    )
    partial_sums_df = monthly_df.mapInArrow(
        lambda batches: (
            part for batch in batches for part in _sum_daily_deviations(batch)
        ),
        schema,
    )
    exploded_df = partial_sums_df.withColumn("location", F.explode("asking"))
    return exploded_df.groupBy("location").agg(
        F.collect_list(F.struct("month", "is_own", "totals")).alias("parts")
    )


def _map_station_batches(
    series_df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    passthrough_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to batches of station rows, returning `passthrough_cols` and the computed columns."""
    ship_library(series_df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_months, n_moves = (
                pc.list_value_length(batch[name]).to_numpy()
                for name in ("months", "move_days")
            )
            # Batch stations with similar move and month counts together to minimise padding.
            order = np.lexsort((n_months, n_moves))
            slice_size = 1 + _SLICE_MONTHS // n_months.max(initial=1)
            for start in range(0, len(order), slice_size):
                stations = batch.take(order[start : start + slice_size])
                results = pa.record_batch(func(stations)).cast(arrow_schema)
                yield pa.record_batch(
                    stations.select(passthrough_cols).columns + results.columns,
                    [*passthrough_cols, *result_schema.names],
                )

    return series_df.mapInArrow(
        process_partition,
        StructType(
            [*(series_df.schema[name] for name in passthrough_cols), *result_schema]
        ),
    )


def _lists_to_day_matrix(lists: pa.Array) -> np.ndarray:
    return lists_to_matrix(lists, SENTINEL_DAY)


def _day_matrix_to_lists(days: np.ndarray) -> pa.Array:
    return to_list_array(
        pa.array(days[days != SENTINEL_DAY]), (days != SENTINEL_DAY).sum(axis=1)
    )


def _lists_to_value_array(lists: pa.Array, fill_value: float = np.nan) -> np.ndarray:
    matrix = lists_to_matrix(lists, fill_value)
    return np.stack(
        [matrix[:, i :: len(TEMPERATURES)] for i in range(len(TEMPERATURES))], axis=1
    )


def _value_array_to_lists(values: np.ndarray, days: np.ndarray) -> pa.Array:
    flat_values = pa.array(
        values.swapaxes(1, 2)[days != SENTINEL_DAY].ravel(), from_pandas=True
    )
    return to_list_array(
        flat_values, (days != SENTINEL_DAY).sum(axis=1) * len(TEMPERATURES)
    )


def _pack_months(batch: pa.RecordBatch, search: StepSearchConfig) -> pa.RecordBatch:
    dates = batch["day"].to_numpy(zero_copy_only=False)
    month_starts = dates.astype("datetime64[M]").astype(dates.dtype).astype(np.int32)
    station_idx = (
        pc.dictionary_encode(batch["location"]).indices.to_numpy().astype(np.int64)
    )
    _, first_rows, group_idx = np.unique(
        station_idx * SENTINEL_DAY + month_starts,
        return_index=True,
        return_inverse=True,
    )
    daily = np.full((len(first_rows), _MONTH_DAYS, len(TEMPERATURES)), np.nan)
    daily[group_idx, dates.astype(np.int32) - month_starts] = np.stack(
        [batch[metric] for metric in TEMPERATURES], axis=1
    )
    present = np.isfinite(daily)
    month = month_starts[first_rows]
    means = np.where(
        present.sum(axis=1) >= max(search.min_days_in_month, 1),
        _month_means(daily),
        np.nan,
    )
    masks = ((1 << np.arange(_MONTH_DAYS)) @ present).astype(np.int32)
    lists = (
        _value_array_to_lists(values[..., None], month[:, None])
        for values in (means, masks)
    )
    columns = [
        *batch.select(["location", "cube"]).take(first_rows).columns,
        pa.array(month),
        *lists,
        serialize_rows(daily),
    ]
    return pa.record_batch(
        columns, ["location", "cube", "month", "means", "days", "daily"]
    )


def _month_means(daily: np.ndarray) -> np.ndarray:
    return np.nansum(daily, axis=1) / np.isfinite(daily).sum(axis=1).clip(min=1)


def _sum_daily_deviations(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield daily sums and counts of deviations from the monthly mean, per cell and per requesting station."""
    daily = deserialize_rows(batch["daily"], _MONTH_DAYS, len(TEMPERATURES))
    totals = np.stack(
        [np.nan_to_num(daily - _month_means(daily)[:, None]), np.isfinite(daily)],
        axis=3,
    )
    cell, month, is_requester = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("cube", "month", "asks")
    )
    group_starts = np.flatnonzero(np.append(True, np.diff(cell) | np.diff(month)))
    own_locations = to_list_array(
        batch["location"].filter(is_requester), np.ones(is_requester.sum(), int)
    ).cast(batch["asking"].type)
    for requesters, rows, is_own, group_totals in (
        (
            batch["asking"].take(group_starts),
            group_starts,
            False,
            np.add.reduceat(totals, group_starts),
        ),
        (own_locations, is_requester, True, totals[is_requester]),
    ):
        columns = [
            requesters,
            pa.array(month[rows]),
            pa.repeat(is_own, len(requesters)),
            serialize_rows(group_totals),
        ]
        yield pa.record_batch(columns, ["asking", "month", "is_own", "totals"])


def _compute_daily_differences(
    partial_sums: pa.Array, month: np.ndarray, search: StepSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each station's days around `month`, and its deviations from the monthly mean minus its neighbours'."""
    station_idx = pc.list_parent_indices(partial_sums).to_numpy()
    month_starts, is_own, totals = map(
        pc.list_flatten(partial_sums).field, ("month", "is_own", "totals")
    )
    days = month[:, None] + np.arange(-_DATING_WINDOW_DAYS, _DATING_WINDOW_DAYS + 1)
    offsets = (month_starts.to_numpy() - days[station_idx, 0])[:, None] + np.arange(
        _MONTH_DAYS
    )
    part_idx, day_idx = np.nonzero((offsets >= 0) & (offsets < days.shape[1]))
    window_totals = np.zeros((2, *days.shape, len(TEMPERATURES), 2))
    target_idx = (
        is_own.cast(pa.int8()).to_numpy()[part_idx],
        station_idx[part_idx],
        offsets[part_idx, day_idx],
    )
    np.add.at(
        window_totals,
        target_idx,
        deserialize_rows(totals, _MONTH_DAYS, len(TEMPERATURES), 2)[part_idx, day_idx],
    )
    (sums, counts), (own_deviations, present) = window_totals.transpose(0, 4, 1, 3, 2)
    differences = _subtract_neighbour_mean(
        np.where(present, own_deviations, np.nan), sums, counts - 1, search
    )
    return np.where(present.any(axis=1), days, SENTINEL_DAY), differences


def _subtract_neighbour_mean(
    values: np.ndarray,
    region_sums: np.ndarray,
    n_neighbours: np.ndarray,
    search: StepSearchConfig,
) -> np.ndarray:
    """Subtract the mean of the region's other stations, returning NaN where too few of them report."""
    return np.where(
        n_neighbours >= search.min_neighbours,
        values - (region_sums - values) / n_neighbours.clip(min=1),
        np.nan,
    )


def _unpack_stations(
    stations: pa.RecordBatch, search: StepSearchConfig
) -> tuple[Months, Moves]:
    months = Months(
        _lists_to_day_matrix(stations["months"]),
        _lists_to_value_array(stations["means"]),
        _lists_to_value_array(stations["days"], 0),
        search,
    )
    return months, Moves(
        _lists_to_day_matrix(stations["move_days"]),
        _lists_to_value_array(stations["shifts"], 0.0),
    )


def _compute_anomalies(stations: pa.RecordBatch, search: StepSearchConfig) -> dict:
    months, moves = _unpack_stations(stations, search)
    is_valid = months.firsts != SENTINEL_DAY
    values = (
        pa.array(metric[is_valid], from_pandas=True)
        for metric in months.anomalies(moves).swapaxes(0, 1)
    )
    entries = pa.StructArray.from_arrays(
        [months.firsts[is_valid], *values], ["month", *TEMPERATURES]
    )
    return {"anomalies": to_list_array(entries, is_valid.sum(axis=1))}


def _compare_with_region(
    stations: pa.RecordBatch, months: Months, moves: Moves
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anomalies minus the neighbour mean, and the average number of reporting neighbours."""
    month_idx = find_asof_indices(
        _lists_to_day_matrix(stations["region_months"]), months.firsts
    )[:, None]
    region_sums = np.take_along_axis(
        _lists_to_value_array(stations["region_sums"]), month_idx, axis=2
    )
    n_neighbours = (
        np.take_along_axis(
            _lists_to_value_array(stations["region_counts"], 0), month_idx, axis=2
        )
        - 1
    )
    differences = _subtract_neighbour_mean(
        months.anomalies(moves), region_sums, n_neighbours, months.search
    )
    return differences, n_neighbours.max(axis=1).mean(
        axis=1, where=months.firsts != SENTINEL_DAY
    )


def _detect_candidate_steps(stations: pa.RecordBatch, search: StepSearchConfig) -> dict:
    """Search for a step while controlling for known moves, falling back to testing the adjusted series on its own."""
    months, moves = _unpack_stations(stations, search)
    differences, avg_neighbours = _compare_with_region(stations, months, moves)
    excluded = (
        months.firsts[..., None] == _lists_to_day_matrix(stations["tried"])[:, None]
    ).sum(axis=2) >= _TRIES_PER_MONTH
    scores, sizes = months.test_steps(differences, moves.days[:, :0])
    month, size = months.clearest_step(scores, sizes, excluded)
    if moves.days.size:
        conditional_month, conditional_size = months.clearest_step(
            *months.test_steps(differences, moves.days), excluded
        )
        month = np.where(conditional_month == SENTINEL_DAY, month, conditional_month)
        size = np.where(conditional_month == SENTINEL_DAY, size, conditional_size)
    is_homogeneous = (month == SENTINEL_DAY) & (scores.max(axis=1) < search.min_score)
    return {
        "differences": _value_array_to_lists(differences, months.firsts),
        "others": avg_neighbours,
        "step": pa.StructArray.from_arrays(
            [month, size], ["month", "size"], mask=pa.array(month == SENTINEL_DAY)
        ),
        "has_weak_move": months.measure(differences, moves, moves.days).counts()
        < moves.counts(),
        "tested": months.is_testable(differences).any(axis=1) & is_homogeneous,
    }


def _refit_moves(stations: pa.RecordBatch, search: StepSearchConfig) -> dict:
    """Date each station's step if it was accepted, and re-estimate all of its moves."""
    months, moves = _unpack_stations(stations, search)
    differences = _lists_to_value_array(stations["differences"])
    month = (
        pc.struct_field(stations["step"], "month").fill_null(SENTINEL_DAY).to_numpy()
    )
    day = months.date_step(
        differences, *_compute_daily_differences(stations["parts"], month, search)
    )
    refitted = months.measure(differences, moves, np.column_stack([moves.days, day]))
    return {
        "move_days": _day_matrix_to_lists(refitted.days),
        "shifts": _value_array_to_lists(refitted.shifts, refitted.days),
        "tried": _day_matrix_to_lists(
            np.column_stack(
                [
                    _lists_to_day_matrix(stations["tried"]),
                    np.where(day == SENTINEL_DAY, SENTINEL_DAY, month),
                ]
            )
        ),
    }


def homogenise_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures, both as measured and adjusted for instrument moves.

    Historical values are adjusted to the current instrument's level, so new readings need no adjustment. `tested` is
    false if a station has too few months or neighbours (its values are unchanged) or a step that no move explains.
    """
    readings = read_archive(spark, data_dir)
    stations = read_dataset(spark, data_dir, "stations")
    location_index = LocationIndex(readings)
    daily_df = materialize(
        get_daily_temperatures(location_index.encode(readings)), "temperatures"
    )
    return location_index.decode(
        remove_steps(
            daily_df, detect_station_moves(daily_df, location_index.encode(stations))
        )
    )


def instrument_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps that homogenisation removes, for checking against station maintenance records.

    `day` is the first day at the new level. A shift is the metric's increase in degrees, or 0 if not significant.
    """
    readings = read_archive(spark, data_dir)
    stations = read_dataset(spark, data_dir, "stations")
    location_index = LocationIndex(stations)
    with ScratchSpace() as scratch:
        daily_df = scratch.materialize(
            get_daily_temperatures(location_index.encode(readings))
        )
        return location_index.decode(
            find_steps(daily_df, location_index.encode(stations))
        )
