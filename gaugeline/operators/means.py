"""Means of the three metrics, computed directly or from mergeable partial sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.metrics import is_complete, is_plausible
from gaugeline.functions.text import year_prefix
from gaugeline.operators.series import dated_readings
from gaugeline.schemas import METRICS

SUM_COLUMN_NAMES = tuple(f"sum_{metric}" for metric in METRICS)
SUMS_SCHEMA = ", ".join(f"{name} double" for name in SUM_COLUMN_NAMES)


def metric_means() -> list[Column]:
    """Return the aggregate expressions `avg_min_temp`, `avg_max_temp` and `avg_rainfall`."""
    return [F.avg(metric).alias(f"avg_{metric}") for metric in METRICS]


def metric_sums() -> list[Column]:
    """Return the aggregate expressions `sum_min_temp`, `sum_max_temp` and `sum_rainfall`."""
    return [F.sum(metric).alias(f"sum_{metric}") for metric in METRICS]


def means_from_sums(count: str) -> list[Column]:
    """Return expressions for the three means, computed from the `metric_sums` columns and the `count` column."""
    return [
        F.try_divide(f"sum_{metric}", count).alias(f"avg_{metric}")
        for metric in METRICS
    ]


def mean_by_year_and_location(
    df: DataFrame, date: str = "d", count: str = "readings"
) -> DataFrame:
    """Count and average the complete rows per year and location.

    Rows missing any metric are excluded, so the three means cover the same days. The year
    is a prefix of the `date` string. NaN and infinities propagate; null keys form their own groups.
    """
    return (
        df.filter(is_complete())
        .groupBy(year_prefix(date).alias("year"), "location")
        .agg(F.count("*").alias(count), *metric_means())
    )


def plausible_yearly_means(readings: DataFrame) -> DataFrame:
    """Count and average the readings with a valid date and three plausible metrics, per year and location."""
    return (
        dated_readings(readings.filter(is_plausible()))
        .groupBy(F.year("day").alias("year"), "location")
        .agg(F.count("*").alias("readings"), *metric_means())
    )
