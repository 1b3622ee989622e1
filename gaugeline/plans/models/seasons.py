"""Per-location seasonal cycles, used to estimate warming trends and as a baseline for predictive models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.regression import (
    fit_least_squares,
    annual_harmonics,
    years_since_origin,
)
from gaugeline.operators.series import plausible_days
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import checkpoint

# The predictive models are trained on the days before this date and tested from it onwards.
TEST_PERIOD_START = "2024-01-01"

MIN_DAYS_FOR_TREND = 730
MIN_DAYS_FOR_CYCLE = 300


def fit_trends(readings: DataFrame, min_days: int = MIN_DAYS_FOR_TREND) -> DataFrame:
    """Regress each location's maxima on an intercept, a linear trend in degrees per year, and annual harmonics."""
    daily_maxima = plausible_days(readings, ["max_temp"]).withColumns(
        {"trend": years_since_origin("day"), **annual_harmonics()}
    )
    fits = fit_least_squares(
        daily_maxima, ["location"], "max_temp", ["trend", "sine", "cosine"]
    )
    return fits.filter(F.col("count") >= min_days).selectExpr(
        "location",
        "count AS days",
        "intercept AS level",
        "trend",
        "sine",
        "cosine",
        "rmse",
    )


def with_seasonal_cycle(
    daily_df: DataFrame, train_df: DataFrame, value_col: str
) -> DataFrame:
    """Add `cycle`, the location's seasonal coefficients for `value_col` fitted on `train_df`.

    A location with too few training days falls back to the network's average harmonics, and one with none
    also uses the network's average level. See `evaluate_seasonal_cycle`.
    """
    fits = checkpoint(
        fit_least_squares(
            train_df.withColumns(annual_harmonics()),
            ["location"],
            value_col,
            ["sine", "cosine"],
        )
    )
    harmonic_coefs = {
        name: F.when(F.col("count") >= MIN_DAYS_FOR_CYCLE, F.col(name))
        for name in ("sine", "cosine")
    }
    location_coefs = {"level": F.col(f"mean_{value_col}"), **harmonic_coefs}
    network_coefs = (
        fits.agg(
            *(
                F.zeroifnull(F.avg(coef)).alias(name)
                for name, coef in location_coefs.items()
            )
        )
        .first()
        .asDict()
    )

    cycles = (
        fits.withColumns(
            {
                name: F.coalesce(coef, F.lit(network_coefs[name]))
                for name, coef in harmonic_coefs.items()
            }
        )
        .withColumn(
            "level",
            F.expr(f"mean_{value_col} - sine * mean_sine - cosine * mean_cosine"),
        )
        .select("location", F.struct(*network_coefs).alias("cycle"))
    )
    fallback_cycle = F.struct(
        *(F.lit(coef).alias(name) for name, coef in network_coefs.items())
    )
    return daily_df.join(cycles, "location", "left").withColumn(
        "cycle", F.coalesce("cycle", fallback_cycle)
    )


def evaluate_seasonal_cycle(day: Column | str) -> Column:
    """Return the seasonal baseline for `day` from the row's `cycle` coefficients."""
    harmonics = annual_harmonics(day)
    return (
        F.col("cycle.level")
        + F.col("cycle.sine") * harmonics["sine"]
        + F.col("cycle.cosine") * harmonics["cosine"]
    )


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal cycle and warming trend for each location.

    `level` is the seasonally adjusted maximum temperature at the start of 2020, and `trend` is in degrees
    per year. A location needs two years of data to separate seasonality from trend.
    """
    return fit_trends(read_archive(spark, data_dir))
