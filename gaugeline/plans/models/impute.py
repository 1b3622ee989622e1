"""Impute missing minimum temperatures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import null_if_implausible, is_plausible
from gaugeline.operators.regression import fit_linear_predictor
from gaugeline.operators.series import daily_series, value_at_day_offset, trailing_mean
from gaugeline.plans.models.seasons import (
    TEST_PERIOD_START,
    evaluate_seasonal_cycle,
    with_seasonal_cycle,
)
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import materialize

_RECENT_DAYS = 21


def impute_min_temperatures(
    readings: DataFrame, test_start: str = TEST_PERIOD_START
) -> DataFrame:
    """Return an `estimate` for each day with no `actual` minimum and, for evaluation, every day from `test_start`.

    The model predicts the daily temperature range: the location's seasonal baseline, narrowed by rain and
    widened by unusual warmth. Observed minima are used only for training, on the days before `test_start`.
    """
    features = _build_weather_features()
    daily_df = (
        daily_series(readings)
        .filter(is_plausible("max_temp"))
        .withColumns({"actual": null_if_implausible("min_temp"), **features})
        .select("location", "day", "max_temp", "actual", *features)
    )
    daily_df = materialize(daily_df, "ranges").withColumn(
        "span", F.col("max_temp") - F.col("actual")
    )

    is_training = F.col("actual").isNotNull() & (
        F.col("day") < F.lit(test_start).cast("date")
    )
    daily_df = with_seasonal_cycle(
        daily_df, daily_df.filter(is_training), "span"
    ).withColumn("usual", evaluate_seasonal_cycle("day"))
    train_df = daily_df.filter(is_training).withColumn(
        "widening", F.col("span") - F.col("usual")
    )
    predicted_range = F.greatest(
        F.col("usual") + fit_linear_predictor(train_df, "widening", list(features)),
        F.lit(0.0),
    )
    estimate = (F.col("max_temp") - predicted_range).alias("estimate")
    return daily_df.filter(~is_training).select(
        "location", "day", "max_temp", estimate, "actual"
    )


def _build_weather_features() -> dict[str, Column]:
    """Build predictors of the daily range from maximum temperature and rainfall. Nulls are filled with zero."""
    max_temp = F.col("max_temp")
    rainfall = null_if_implausible("rainfall")
    features = {
        "above_recent": max_temp - trailing_mean("max_temp", _RECENT_DAYS),
        "above_yesterday": max_temp - value_at_day_offset("max_temp", -1),
        "any_rain": F.signum(rainfall),
        "much_rain": F.log1p(rainfall),
        "rain_unknown": rainfall.isNull().cast("double"),
    }
    return {name: F.zeroifnull(value) for name, value in features.items()}


def impute_missing_min_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing minimum temperatures so that those days can be included in the means.

    Days from 2024 onwards are estimated even where the minimum is known, so the error can be measured.
    """
    return impute_min_temperatures(read_archive(spark, data_dir))
