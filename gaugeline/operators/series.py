"""Daily time series: one row per location and calendar day.

All gauges in a city report under one name, so raw readings can be heavily skewed by location.
After deduplicating to one row per day, a location's row count is bounded by the date range, which
makes it safe to partition a window by location.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeline.functions.days import real_day, utc_day
from gaugeline.functions.metrics import is_plausible
from gaugeline.operators.columns import with_pushdown_barrier
from gaugeline.operators.latest import latest_per_key
from gaugeline.schemas import METRICS, READING_ORDER


def with_day(readings: DataFrame) -> DataFrame:
    """Add `day`: `d` parsed as a date, or null if it is invalid."""
    return with_pushdown_barrier(readings, day=real_day(F.col("d")))


def dated_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a location and a valid `day`, including duplicates and corrections."""
    return with_day(readings).filter("location IS NOT NULL AND day IS NOT NULL")


def drop_future_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid date on or before the UTC date they were received."""
    return readings.filter(real_day(F.col("d")) <= utc_day("received_at"))


def daily_series(readings: DataFrame, columns: Sequence[str] = METRICS) -> DataFrame:
    """Select `columns` from the latest reading per location and day, without validating their values.

    The latest reading is the one received last, with ties broken by the highest id. A correction
    therefore replaces the entire reading, even if it contains nulls.
    """
    dated = dated_readings(readings).select(
        "day", "location", *dict.fromkeys([*READING_ORDER, *columns])
    )
    # Sorting by day first avoids most string comparisons on location.
    return latest_per_key(dated, ["day", "location"], READING_ORDER).select(
        "location", "day", *columns
    )


def plausible_days(readings: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return the rows of `daily_series` where all `metrics` are plausible."""
    return daily_series(readings, metrics).filter(is_plausible(*metrics))


def location_day_window() -> WindowSpec:
    """Return a window partitioned by location and ordered by day."""
    return Window.partitionBy("location").orderBy("day")


def aggregate_over_days(
    agg_expr: str, start_offset: int | None, end_offset: int
) -> Column:
    """Apply a SQL aggregate over a range of day offsets from the current row. A start of None is unbounded."""

    def format_bound(offset: int | None) -> str:
        if offset is None:
            return "UNBOUNDED PRECEDING"
        return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"

    frame = f"RANGE BETWEEN {format_bound(start_offset)} AND {format_bound(end_offset)}"
    return F.expr(f"{agg_expr} OVER (PARTITION BY location ORDER BY day {frame})")


def value_at_day_offset(column: str, offset: int) -> Column:
    """Return the value `offset` calendar days later (earlier if negative), or null if that day is missing."""
    return aggregate_over_days(f"max({column})", offset, offset)


def trailing_total(agg_expr: str, days: int) -> Column:
    """Apply a SQL sum or count over the last `days` calendar days, including the current day.

    Spark recomputes a sliding frame for every row. Subtracting two running totals instead makes the
    cost independent of the window size.
    """
    return aggregate_over_days(agg_expr, None, 0) - F.zeroifnull(
        aggregate_over_days(agg_expr, None, -days)
    )


def trailing_mean(column: str, days: int) -> Column:
    """Return the mean over the last `days` calendar days, including the current day."""
    return F.try_divide(
        trailing_total(f"sum({column})", days), trailing_total(f"count({column})", days)
    )


def find_consecutive_day_runs(
    daily_df: DataFrame, min_days: int, *aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive days at a location, with its bounds and length."""
    run_id = F.unix_date("day") - F.row_number().over(location_day_window())
    run_aggs = [
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("days"),
    ]
    return (
        daily_df.withColumn("run", run_id)
        .groupBy("location", "run")
        .agg(*run_aggs, *aggregates)
        .filter(F.col("days") >= min_days)
        .drop("run")
    )
