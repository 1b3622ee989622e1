"""Forecast the daily maximum temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.regression import fit_linear_predictor
from gaugeline.operators.series import (
    value_at_day_offset,
    plausible_days,
    trailing_mean,
)
from gaugeline.plans.models.seasons import (
    TEST_PERIOD_START,
    evaluate_seasonal_cycle,
    with_seasonal_cycle,
)
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import materialize

# Trailing windows for the mean anomaly: a month captures recent weather, a year captures instrument bias.
_LOOKBACK_DAYS = (30, 365)


def forecast_maxima(
    readings: DataFrame, test_start: str = TEST_PERIOD_START, horizon_days: int = 7
) -> DataFrame:
    """Return the `forecast` and `actual` maximum `horizon_days` ahead, for each day from `test_start` onwards.

    The forecast is the location's seasonal baseline for the target day, plus an anomaly predicted by linear
    regression on the current and trailing mean anomalies. Both are fitted on the days before `test_start`.
    """
    daily_maxima = materialize(plausible_days(readings, ["max_temp"]), "maxima")
    first_test_day = F.lit(test_start).cast("date")
    is_training = F.col("day") < first_test_day
    anomalies = with_seasonal_cycle(
        daily_maxima, daily_maxima.filter(is_training), "max_temp"
    ).select(
        *daily_maxima.columns,
        (F.col("max_temp") - evaluate_seasonal_cycle("day")).alias("anomaly"),
        evaluate_seasonal_cycle(F.date_add("day", horizon_days)).alias("usual"),
    )
    trailing_features = {
        f"anomaly_{lookback}": trailing_mean("anomaly", lookback)
        for lookback in _LOOKBACK_DAYS
    }

    def with_features_and_actual(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                **trailing_features,
                "actual": value_at_day_offset("max_temp", horizon_days),
            }
        )

    train_df = with_features_and_actual(anomalies.filter(is_training)).filter(
        "actual IS NOT NULL"
    )
    train_df = train_df.withColumn("later_anomaly", F.col("actual") - F.col("usual"))
    predicted_anomaly = fit_linear_predictor(
        train_df, "later_anomaly", ["anomaly", *trailing_features]
    )

    test_with_lookback = anomalies.filter(
        F.col("day") > F.date_sub(first_test_day, max(_LOOKBACK_DAYS))
    )
    return (
        with_features_and_actual(test_with_lookback)
        .filter(~is_training)
        .select(
            "location",
            "day",
            "max_temp",
            (F.col("usual") + predicted_anomaly).alias("forecast"),
            "actual",
        )
    )


def max_temp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's maximum temperature a week ahead and return it with the observed value.

    The model is fitted on the days before 2024 and scored from 2024 onwards, so the errors are out-of-sample.
    """
    return forecast_maxima(read_archive(spark, data_dir))
