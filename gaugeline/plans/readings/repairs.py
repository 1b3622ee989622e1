"""Repair common station errors so that the affected readings do not have to be dropped."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import null_if_implausible, is_plausible
from gaugeline.operators.columns import with_pushdown_barrier
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.series import plausible_days, with_day
from gaugeline.schemas import METRICS, TEMPERATURES
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import checkpoint

# Temperatures in the range (low, high] are too hot to be Celsius, but plausible as Fahrenheit.
FAHRENHEIT_RANGE = (60, 140)

# Maximum deviation, in degrees, of a daily mean from the baseline for its location and month. The extra 0.01 avoids
# rounding errors at the threshold. The baseline is a median over at least MIN_BASELINE_DAYS days.
WEATHER_RANGE = 18.01
MIN_BASELINE_DAYS = 5

# Maximum negative drift, in millimetres, that evaporation can cause in a dry gauge.
GAUGE_DRIFT_MM = 0.5


class RepairRule(NamedTuple):
    """A rule that replaces the metrics in `values` on rows where the `needed` condition is true."""

    name: str
    needed: Column
    values: dict[str, Column]


def with_baseline_temperature(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Add `usual_temp`: the archive's median daily mean for the location and calendar month, or null if unavailable."""
    baselines = (
        plausible_days(archive, TEMPERATURES)
        .groupBy("location", F.month("day").alias("month"))
        .agg(
            F.expr("median((min_temp + max_temp) / 2) AS usual_temp"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= MIN_BASELINE_DAYS)
    )
    readings_with_month = with_day(readings).withColumn("month", F.month("day"))
    joined = LookupTable(checkpoint(baselines), ["location", "month"]).join(
        readings_with_month, "left"
    )
    return joined.select(*readings.columns, "usual_temp")


def repair_readings(readings: DataFrame) -> DataFrame:
    """Repair the metrics and add `repairs`, the comma-separated names of the rules applied, or null if none.

    In the result every metric is plausible or null, and no minimum exceeds its maximum. Low Fahrenheit values
    are detected only in readings that have a `usual_temp`.
    """
    baseline_temp = (
        F.col("usual_temp") if "usual_temp" in readings.columns else F.lit(None)
    )
    readings = readings.withColumn("repairs", F.lit(None).cast("string"))
    for name, condition, replacements in _build_repair_rules(baseline_temp):
        updates = {**replacements, "repairs": F.concat_ws(",", "repairs", F.lit(name))}
        repaired = {
            column: F.when(condition, value).otherwise(F.col(column))
            for column, value in updates.items()
        }
        readings = with_pushdown_barrier(readings, **repaired)
    return readings


def list_repairs(readings: DataFrame) -> DataFrame:
    """Return the distinct readings that need a repair, with both their repaired and original metrics."""
    original_metrics = {f"sent_{metric}": F.col(metric) for metric in METRICS}
    is_faulty = (
        ~is_plausible()
        | F.expr("min_temp > max_temp")
        | _is_fahrenheit(F.col("usual_temp"))
    )
    faulty = (
        with_baseline_temperature(readings, readings)
        .filter(is_faulty)
        .distinct()
        .withColumns(original_metrics)
    )
    return repair_readings(faulty).select(
        "reading_id", "d", "location", *METRICS, *original_metrics, "repairs"
    )


def _is_fahrenheit(baseline_temp: Column) -> Column:
    """Flag temperatures too high for Celsius, outright or relative to the baseline, but plausible as Fahrenheit."""
    low, high = FAHRENHEIT_RANGE
    in_fahrenheit_range = F.expr(
        " OR ".join(f"({name} > {low} AND {name} <= {high})" for name in TEMPERATURES)
    )
    mean = F.when(is_plausible(*TEMPERATURES), F.expr("(min_temp + max_temp) / 2"))
    return in_fahrenheit_range | (
        (mean - baseline_temp > WEATHER_RANGE)
        & (F.abs((mean - 32) / 1.8 - baseline_temp) < WEATHER_RANGE)
    )


def _build_repair_rules(baseline_temp: Column) -> list[RepairRule]:
    min_temp, max_temp, rainfall = map(F.col, METRICS)
    return [
        RepairRule(
            "fahrenheit",
            _is_fahrenheit(baseline_temp),
            {name: (F.col(name) - 32) / 1.8 for name in TEMPERATURES},
        ),
        RepairRule(
            "gauge_drift",
            (rainfall >= -GAUGE_DRIFT_MM) & (rainfall < 0),
            {"rainfall": F.lit(0.0)},
        ),
        RepairRule(
            "blanked",
            ~is_plausible(),
            {name: null_if_implausible(name) for name in METRICS},
        ),
        RepairRule(
            "swapped", min_temp > max_temp, {"min_temp": max_temp, "max_temp": min_temp}
        ),
    ]


def reading_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings with invalid metrics, with their original and repaired values.

    The rules convert to Celsius (`fahrenheit`), clamp slightly negative rainfall to zero (`gauge_drift`), null out
    remaining implausible values such as -999 (`blanked`), and fix a reversed minimum and maximum (`swapped`).
    Fahrenheit values below 60 are also plausible as Celsius, so they are detected using the location's monthly median.
    """
    return list_repairs(read_archive(spark, data_dir))
