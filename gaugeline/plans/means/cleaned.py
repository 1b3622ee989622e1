"""Publishable yearly means, computed after fixing the issues found by the archive's data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import is_complete
from gaugeline.operators.means import metric_means
from gaugeline.operators.series import daily_series, drop_future_readings
from gaugeline.plans.readings.repairs import repair_readings, with_baseline_temperature
from gaugeline.plans.readings.spelling import (
    count_spellings,
    build_misspelling_lookup,
    apply_standard_spellings,
)
from gaugeline.schemas import METRICS
from gaugeline.sources.datasets import read_archive

# With fewer days, a yearly mean is dominated by seasonal bias from the missing data.
FULL_YEAR_DAYS = 300


def clean_and_average(readings: DataFrame) -> DataFrame:
    """Standardize location names, repair each day's latest reading, and average per year and location."""
    with_baseline = with_baseline_temperature(drop_future_readings(readings), readings)
    standardized = apply_standard_spellings(
        with_baseline, build_misspelling_lookup(count_spellings(readings))
    )
    daily_df = repair_readings(
        daily_series(standardized, [*METRICS, "usual_temp", "respelled"])
    )
    return (
        daily_df.filter(is_complete())
        .groupBy(F.year("day").alias("year"), "location")
        .agg(
            F.count("*").alias("days"),
            (F.count("*") >= FULL_YEAR_DAYS).alias("full_year"),
            F.count("repairs").alias("repaired_days"),
            F.count_if("respelled").alias("respelled_days"),
            *metric_means(),
        )
    )


def yearly_means_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly means with spellings standardized, corrections applied, errors repaired and days deduplicated.

    In `yearly_means`, one -999 sentinel distorts a year, duplicates count twice, and a misspelled location forms
    its own group. `repaired_days` and `respelled_days` count the days affected by cleaning. Readings dated after
    they were received are excluded. Only `full_year` rows (300 days or more) should be published.
    """
    return clean_and_average(read_archive(spark, data_dir))
