"""Sigma-clipped temperature means, robust to sentinel values and unit errors."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import is_finite
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.series import dated_readings
from gaugeline.schemas import TEMPERATURES
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import ScratchSpace, checkpoint

CLIP_STDDEVS = 3
MAX_CLIP_ITERATIONS = 5

# Widens the clipping bounds so floating-point error never removes a value from a group of identical values.
_EPSILON = 1e-9
_GROUP_KEYS = ["year", "location", "metric"]


def compute_sigma_clipped_means(
    readings: DataFrame,
    num_stddevs: float = CLIP_STDDEVS,
    max_clips: int = MAX_CLIP_ITERATIONS,
) -> DataFrame:
    """Average each temperature metric per year and location after iteratively removing outliers.

    A group's min and max show whether it still has outliers. Only groups that do continue to the next
    iteration, so each iteration processes less data than the previous one.
    """
    values = _unpivot_finite_temperatures(readings)
    iteration_stats = [_compute_clip_stats(values, num_stddevs)]
    with ScratchSpace() as scratch:
        for _ in range(max_clips):
            unconverged = LookupTable(
                iteration_stats[-1]
                .filter("farthest > reach")
                .select(*_GROUP_KEYS, "mean", "reach"),
                _GROUP_KEYS,
            )
            if unconverged.is_empty:
                break
            inliers = unconverged.join(values).filter("abs(value - mean) <= reach")
            values = scratch.materialize(
                inliers.select(*_GROUP_KEYS, "value"), replacing=values
            )
            iteration_stats.append(_compute_clip_stats(values, num_stddevs))

    return (
        reduce(DataFrame.union, iteration_stats)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.min("count").alias("kept"),
            (F.max("count") - F.min("count")).alias("removed"),
            (F.count("*") - 1).cast("int").alias("rounds"),
            F.min_by("mean", "count").alias("avg_value"),
        )
    )


def _unpivot_finite_temperatures(readings: DataFrame) -> DataFrame:
    with_year = dated_readings(readings).withColumn("year", F.year("day"))
    return with_year.unpivot(
        ["year", "location"], list(TEMPERATURES), "metric", "value"
    ).filter(is_finite("value"))


def _compute_clip_stats(values: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each group's `count`, `mean`, allowed deviation (`reach`) and largest actual deviation (`farthest`)."""
    return checkpoint(
        values.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("count"),
            F.avg("value").alias("mean"),
            (num_stddevs * F.stddev_pop("value") + _EPSILON).alias("reach"),
            F.expr("greatest(max(value) - avg(value), avg(value) - min(value))").alias(
                "farthest"
            ),
        )
    )


def clipped_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly temperature means per location after up to five iterations of three-sigma clipping.

    Clipping is iterative because a -999 sentinel distorts the mean and masks smaller outliers, such as a
    Fahrenheit reading, until it is removed. `rounds` counts the iterations that removed at least one value.
    """
    return compute_sigma_clipped_means(read_archive(spark, data_dir))
