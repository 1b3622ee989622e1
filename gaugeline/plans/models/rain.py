"""Predict the probability of next-day rain."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import RAIN_DAY_MM, is_plausible
from gaugeline.operators.fitting import fit_to_convergence
from gaugeline.operators.series import daily_series, value_at_day_offset, trailing_mean
from gaugeline.plans.models.seasons import TEST_PERIOD_START
from gaugeline.schemas import TEMPERATURES
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import checkpoint, materialize

# Features are coarsely binned so that the training set aggregates to a table of counts.
_BINNED_COLUMNS = ("amount", "rain_yesterday", "season_share", "year_share", "month")
_FEATURES = (
    "amount",
    "sign(amount)",
    "rain_yesterday",
    "season_share",
    "year_share",
    "year_share * sign(amount)",
    "sin(pi() * month / 6)",
    "cos(pi() * month / 6)",
)


def predict_rain(readings: DataFrame, test_start: str = TEST_PERIOD_START) -> DataFrame:
    """Return the next-day rain `probability` and the `rained` label for each day from `test_start` onwards.

    The model is a logistic regression on today's and yesterday's rain, the location's recent fraction of rain
    days and the month. It is fitted on the days whose label was known before `test_start`. Training
    iterates over aggregated counts rather than individual days.
    """
    daily_features = materialize(_build_daily_features(readings), "rain")
    first_test_day = F.lit(test_start).cast("date")
    train_df = daily_features.filter(
        F.col("rained").isNotNull() & (F.col("day") < F.date_sub(first_test_day, 1))
    )
    probability = _fit_rain_model(
        checkpoint(train_df.groupBy(*_BINNED_COLUMNS, "rained").count())
    )
    test_df = daily_features.filter(F.col("day") >= first_test_day)
    return test_df.select("location", "day", probability.alias("probability"), "rained")


def _build_daily_features(readings: DataFrame) -> DataFrame:
    """Build binned features, without lookahead, and the next-day `rained` label for each plausible day."""
    valid_rainfall = daily_series(readings).filter(is_plausible("rainfall"))
    return (
        valid_rainfall.withColumn("wet", (F.col("rainfall") >= RAIN_DAY_MM).cast("int"))
        .withColumns(
            {
                "amount": F.ceil(F.log1p("rainfall")),
                "rain_yesterday": F.coalesce(value_at_day_offset("wet", -1), "wet"),
                "season_share": F.rint(trailing_mean("wet", 60) * 10),
                "year_share": F.rint(trailing_mean("wet", 730) * 25),
                "month": F.month("day"),
                "rained": value_at_day_offset("wet", 1) == 1,
            }
        )
        .filter(is_plausible(*TEMPERATURES))
        .select("location", "day", *_BINNED_COLUMNS, "rained")
    )


def _fit_rain_model(counts: DataFrame) -> Column:
    """Fit the model and return the probability as a column expression, or a constant if either class is absent."""
    rain_count, total_count = counts.selectExpr(
        "zeroifnull(sum(if(rained, count, 0)))", "zeroifnull(sum(count))"
    ).first()
    if rain_count in (0, total_count):
        return F.lit((rain_count + 1) / (total_count + 2))
    features = [F.expr(feature).cast("double") for feature in _FEATURES]
    train_df = counts.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("rained").cast("double").alias("label"),
        "count",
    )
    model = fit_to_convergence(
        LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-4), train_df
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))


def rain_tomorrow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-day rain model and score the days after the training period.

    A rain day has at least 1 mm of rainfall. `rained` is null where the next day's rainfall is unknown.
    """
    return predict_rain(read_archive(spark, data_dir))
