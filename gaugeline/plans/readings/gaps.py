"""Detect gaps in the daily series and interpolate the short ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.metrics import null_if_implausible, is_complete, is_plausible
from gaugeline.operators.columns import unpivot_metrics
from gaugeline.operators.series import location_day_window, daily_series, dated_readings
from gaugeline.schemas import TEMPERATURES
from gaugeline.sources.datasets import read_archive

MAX_INTERPOLATION_DAYS = 7


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of days with no complete reading, bounded on both sides by days that have one.

    No date spine is generated: days with only incomplete readings are counted from the difference in
    row numbers between consecutive covered days.
    """
    daily_coverage = (
        dated_readings(readings)
        .groupBy("location", "day")
        .agg(F.bool_or(is_complete()).alias("covered"))
    )
    covered_days = daily_coverage.withColumn(
        "place", F.row_number().over(location_day_window())
    ).filter("covered")
    return (
        covered_days.withColumn(
            "previous", F.lag(F.struct("day", "place")).over(location_day_window())
        )
        .filter("datediff(day, previous.day) > 1")
        .selectExpr(
            "location",
            "date_add(previous.day, 1) AS first_day",
            "date_sub(day, 1) AS last_day",
            "datediff(day, previous.day) - 1L AS days",
            "place - previous.place - 1L AS incomplete_days",
        )
    )


def interpolate_gaps(
    readings: DataFrame, max_gap_days: int = MAX_INTERPOLATION_DAYS
) -> DataFrame:
    """Linearly interpolate temperatures across gaps of up to `max_gap_days` between two plausible values."""
    preceding_window = location_day_window().rowsBetween(Window.unboundedPreceding, -1)
    gap_bounds = [
        F.struct(
            F.max(F.when(is_plausible(metric), F.col("day")))
            .over(preceding_window)
            .alias("start_day"),
            F.last(null_if_implausible(metric), ignorenulls=True)
            .over(preceding_window)
            .alias("start_value"),
            null_if_implausible(metric).alias("end_value"),
        ).alias(metric)
        for metric in TEMPERATURES
    ]
    return (
        unpivot_metrics(
            daily_series(readings, TEMPERATURES).select("location", "day", *gap_bounds),
            TEMPERATURES,
        )
        .withColumn("gap_days", F.datediff("day", "start_day") - 1)
        .filter(F.isnotnull("end_value") & F.col("gap_days").between(1, max_gap_days))
        .withColumn("step", F.expr("explode(sequence(1, gap_days))"))
        .selectExpr(
            "location",
            "metric",
            "date_add(start_day, step) AS day",
            "start_value + (end_value - start_value) * step / (gap_days + 1) AS value",
            "gap_days",
        )
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a location contributed no readings to the means.

    `incomplete_days` distinguishes a faulty instrument, which still sends readings, from an offline station.
    """
    return find_reporting_gaps(read_archive(spark, data_dir))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for gaps of up to a week in each location's series.

    Missing and implausible values both count as gaps. Longer gaps and those at either end of a series are not filled.
    """
    return interpolate_gaps(read_archive(spark, data_dir))
