"""Histograms, quantiles and coverage of the archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.days import period_keys
from gaugeline.functions.metrics import null_if_implausible, is_finite
from gaugeline.operators.columns import unpivot_metrics
from gaugeline.operators.series import dated_readings, with_day
from gaugeline.schemas import METRICS, TEMPERATURES
from gaugeline.sources.datasets import read_archive

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def bin_temperatures(readings: DataFrame) -> DataFrame:
    """Count plausible temperatures per year in one-degree bins. Duplicate loads of a reading count once."""
    bins = [
        F.floor(null_if_implausible(metric)).cast("int").alias(metric)
        for metric in TEMPERATURES
    ]
    histogram = (
        with_day(readings)
        .filter("day IS NOT NULL")
        .select("reading_id", F.year("day").alias("year"), *bins)
        .distinct()
        .unpivot("year", list(TEMPERATURES), "metric", "bin")
        .filter("bin IS NOT NULL")
        .groupBy("year", "metric", "bin")
        .agg(F.count("*").alias("readings"))
    )
    window = Window.partitionBy("year", "metric")
    cumulative_share = F.sum("readings").over(window.orderBy("bin")) / F.sum(
        "readings"
    ).over(window)
    return histogram.withColumn("cumulative_share", cumulative_share)


def estimate_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of each metric's finite values per year and location, using mergeable sketches."""
    finite_columns = {
        metric: F.when(is_finite(metric), F.col(metric)) for metric in METRICS
    }
    sketches = [
        F.struct(
            F.count(metric).alias("readings"),
            F.percentile_approx(
                metric, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        ).alias(metric)
        for metric in METRICS
    ]
    finite_readings = dated_readings(readings).withColumns(finite_columns)
    yearly_stats = finite_readings.groupBy("location", F.year("day").alias("year")).agg(
        *sketches
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    non_empty_stats = unpivot_metrics(yearly_stats, METRICS).filter("readings > 0")
    return non_empty_stats.select("year", "location", "metric", "readings", *quantiles)


def estimate_coverage(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct locations and location-days per month, per year and overall.

    Only one pair of sketches per month is shuffled; yearly and overall estimates merge the monthly sketches.
    """
    key_hashes = {
        "locations": F.xxhash64("location"),
        "location_days": F.xxhash64("location", "day"),
    }
    sketches = [
        F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in key_hashes.items()
    ]
    monthly_sketches = (
        dated_readings(readings)
        .groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.count("*").alias("readings"), *sketches)
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in key_hashes
    ]
    with_period = monthly_sketches.withColumn("period", F.explode(period_keys("month")))
    return with_period.groupBy("period").agg(
        F.sum("readings").alias("readings"), *estimates
    )


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of daily temperatures per year, in one-degree bins.

    Bins are labeled by their lower bound. `cumulative_share` includes the current bin and all lower bins.
    """
    return bin_temperatures(read_archive(spark, data_dir))


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p05, p50 and p95 per year and location, which are more robust to outliers than means.

    Each estimate is an actual value from its group, with a relative rank error of at most 0.2%.
    """
    return estimate_quantiles(read_archive(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's distinct locations and location-days per month, per year and overall.

    `readings` is exact. The two estimates have a standard error below 1%.
    """
    return estimate_coverage(read_archive(spark, data_dir))
