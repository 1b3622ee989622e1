"""Dry spell and heatwave detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.metrics import RAIN_DAY_MM
from gaugeline.operators.series import (
    value_at_day_offset,
    plausible_days,
    find_consecutive_day_runs,
)
from gaugeline.sources.datasets import read_archive


def find_dry_spells(readings: DataFrame, min_days: int = 10) -> DataFrame:
    """Find runs of days with rainfall below `RAIN_DAY_MM`. A missing or implausible day also ends a run."""
    rains_next_day = F.coalesce(
        value_at_day_offset("rainfall", 1) >= RAIN_DAY_MM, F.lit(False)
    )
    daily_df = plausible_days(readings, ["rainfall"]).withColumn(
        "rain_next", rains_next_day
    )
    dry_days = daily_df.filter(F.col("rainfall") < RAIN_DAY_MM)
    return find_consecutive_day_runs(
        dry_days, min_days, F.bool_or("rain_next").alias("ended_by_rain")
    )


def find_heatwaves(
    readings: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of days where `max_temp` exceeds the location's exact `percentile` of daily maxima."""
    rank_window = Window.partitionBy("location").orderBy("max_temp")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = plausible_days(readings, ["max_temp"]).withColumn(
        "at_or_above",
        F.row_number().over(rank_window) * 100
        >= F.count("*").over(full_window) * percentile,
    )
    threshold = F.expr("min(if(at_or_above, max_temp, NULL))").over(full_window)
    hot_days = ranked.withColumn("threshold", threshold).filter("max_temp > threshold")
    return find_consecutive_day_runs(
        hot_days,
        min_days,
        F.max("threshold").alias("threshold"),
        F.max("max_temp").alias("peak_temp"),
    )


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's runs of ten or more days with less than 1 mm of rain per day.

    If `ended_by_rain` is false, the run ended at a gap in the data and the dry spell may have lasted longer.
    """
    return find_dry_spells(read_archive(spark, data_dir))


def heatwaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of three or more days above the location's 90th percentile of `max_temp`.

    `threshold` is computed per location, so heatwaves are also detected at cold sites such as mountain stations.
    """
    return find_heatwaves(read_archive(spark, data_dir))
