"""Rollups of the typed archive. Duplicate and corrected readings are all included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.days import period_keys
from gaugeline.functions.metrics import all_finite, is_complete
from gaugeline.functions.text import year_prefix
from gaugeline.operators.columns import unpivot_metrics
from gaugeline.operators.means import (
    SUM_COLUMN_NAMES,
    mean_by_year_and_location,
    means_from_sums,
    metric_sums,
)
from gaugeline.operators.series import dated_readings
from gaugeline.schemas import METRICS
from gaugeline.sources.datasets import read_archive


def measure_complete_case_bias(readings: DataFrame) -> DataFrame:
    """Compute each metric's mean over its non-null values and over complete rows, per year and location."""
    metric_aggs = [
        F.struct(
            F.count("*").alias("readings"),
            F.count(metric).alias("present"),
            F.count_if("whole").alias("complete"),
            F.avg(metric).alias("avg_present"),
            F.avg(F.when(F.col("whole"), F.col(metric))).alias("avg_complete"),
        ).alias(metric)
        for metric in METRICS
    ]
    yearly_stats = (
        readings.filter("d IS NOT NULL AND location IS NOT NULL")
        .withColumn("whole", is_complete())
        .groupBy(year_prefix("d").alias("year"), "location")
        .agg(*metric_aggs)
    )
    return unpivot_metrics(yearly_stats, METRICS)


def compute_rollup_means(readings: DataFrame) -> DataFrame:
    """Average finite readings by month, year and all time, per location and overall (null location).

    Readings are pre-aggregated once by location and month; the five coarser levels roll up those sums.
    """
    monthly_sums = (
        dated_readings(readings)
        .filter(all_finite())
        .groupBy("location", F.trunc("day", "month").alias("month"))
        .agg(F.count("*").alias("readings"), *metric_sums())
    )
    return (
        monthly_sums.withColumn("period", F.explode(period_keys("month")))
        .groupingSets([["period", "location"], ["period"]], "period", "location")
        .agg(
            *(F.sum(column).alias(column) for column in ("readings", *SUM_COLUMN_NAMES))
        )
        .select("period", "location", "readings", *means_from_sums("readings"))
    )


def yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the archive's complete readings per year and location.

    The year is the first four characters of `d`, which is not validated. No cleaning is applied, so the
    result is comparable with what the nightly job publishes from text files.
    """
    return mean_by_year_and_location(read_archive(spark, data_dir))


def complete_case_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data is lost by dropping incomplete rows, and how that biases each yearly mean.

    For example, a summer-long rain gauge outage also drops that location's summer temperatures, which appears
    as a difference between `avg_present` and `avg_complete`.
    """
    return measure_complete_case_bias(read_archive(spark, data_dir))


def means_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return means for drill-down: by month, year and all time, per location and across all locations.

    `period` is `yyyy-MM`, `yyyy` or `all`, and a null location means all locations. Every level
    averages the underlying readings, never the means of the level below.
    """
    return compute_rollup_means(read_archive(spark, data_dir))
