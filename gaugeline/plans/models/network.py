"""Network-wide yearly temperature series, adjusted for station turnover."""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.series import plausible_days
from gaugeline.plans.climate.summaries import FULL_YEAR_DAYS
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import checkpoint, create_small_dataframe

NUM_ITERATIONS = 20


def adjust_for_turnover(
    location_years: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Adjust the yearly means by decomposing each location-year value (`cell`) into location and year effects.

    Each iteration sets the location effects to the mean residual after subtracting the year effects, then
    vice versa. The update is linear in the year effects and identical for locations with the same set of
    years. Spark therefore aggregates the data once into a year-by-year matrix, whose size depends only on
    the number of years, and the iterations run on the driver without another pass over the data.
    """
    location_years = checkpoint(location_years)
    yearly_stats = location_years.groupBy("year").agg(
        F.count("*").alias("locations"), F.avg("cell").alias("raw_mean")
    )
    raw_means = {row.year: row.raw_mean for row in yearly_stats.collect()}
    adjusted_means = (
        _fit_year_effects(
            raw_means, _compute_year_overlaps(location_years).collect(), num_iterations
        )
        if raw_means
        else {}
    )
    return yearly_stats.join(
        create_small_dataframe(
            location_years.sparkSession,
            list(adjusted_means.items()),
            "year int, adjusted_mean double",
        ),
        "year",
    )


def _compute_year_overlaps(location_years: DataFrame) -> DataFrame:
    """For each pair of years, sum 1/k and mean/k over the locations in both, where k is a location's year count."""
    return (
        location_years.groupBy("location")
        .agg(
            F.sort_array(F.collect_list("year")).alias("years"),
            F.avg("cell").alias("mean"),
        )
        .groupBy("years")
        .agg(F.count("*").alias("locations"), F.sum("mean").alias("means"))
        .selectExpr(
            "years", "locations / size(years) AS share", "means / size(years) AS means"
        )
        .withColumn("year", F.explode("years"))
        .withColumn("other_year", F.explode("years"))
        .groupBy("year", "other_year")
        .agg(F.sum("share").alias("share"), F.sum("means").alias("means"))
    )


def _fit_year_effects(
    raw_means: dict[int, float], overlaps: list[Row], num_iterations: int
) -> dict[int, float]:
    """Return each year's fitted effect plus the mean of the fitted location effects."""
    year_index = {year: idx for idx, year in enumerate(raw_means)}
    weights, weighted_sums = np.zeros((2, len(year_index), len(year_index)))
    for overlap in overlaps:
        idx = year_index[overlap.year], year_index[overlap.other_year]
        weights[idx], weighted_sums[idx] = overlap.share, overlap.means

    raw_values = np.array(list(raw_means.values()))
    effects = previous_effects = np.zeros(len(year_index))
    for _ in range(num_iterations):
        previous_effects = effects
        effects = raw_values - (
            weighted_sums.sum(axis=1) - weights @ previous_effects
        ) / weights.sum(axis=1)
    # A location adds 1/k to the diagonal entry of each of its k years, so the trace counts it exactly once.
    mean_location_effect = (
        weighted_sums.trace() - weights.diagonal() @ previous_effects
    ) / weights.trace()
    return dict(zip(year_index, (effects + mean_location_effect).tolist(), strict=True))


def compute_yearly_mean_maxima(
    readings: DataFrame, min_days: int = FULL_YEAR_DAYS
) -> DataFrame:
    """Compute the mean maximum, as `cell`, for each location and year with at least `min_days` plausible days."""
    return (
        plausible_days(readings, ["max_temp"])
        .groupBy("location", F.year("day").alias("year"))
        .agg(F.count("*").alias("days"), F.avg("max_temp").alias("cell"))
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def network_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's yearly mean maximum, adjusted for warm or cold locations joining and leaving.

    A new desert station raises `raw_mean`, which looks like warming. `adjusted_mean` removes that bias.
    """
    return adjust_for_turnover(
        compute_yearly_mean_maxima(read_archive(spark, data_dir))
    )
