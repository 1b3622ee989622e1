"""Restate the means of closed years after late-arriving and corrected readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.days import utc_day
from gaugeline.functions.metrics import all_finite
from gaugeline.operators.series import dated_readings
from gaugeline.schemas import METRICS, READING_ORDER
from gaugeline.sources.datasets import read_archive

# Months from the start of a year until its means are published, on 1 February of the following year.
MONTHS_UNTIL_CLOSE = 13

_VIEWS = ("published", "final")


def restate_closed_years(readings: DataFrame) -> DataFrame:
    """Return published and final means for each year and location with readings received after the year closed.

    Each view uses the latest reading available to it per day, and includes the day only if that reading's
    metrics are all finite. Both views are computed in the same aggregation.
    """
    is_on_time = utc_day("received_at") < F.add_months(
        F.trunc("day", "year"), MONTHS_UNTIL_CLOSE
    )
    reading = F.struct(*READING_ORDER, *METRICS)
    daily_readings = (
        dated_readings(readings)
        .groupBy("day", "location")
        .agg(
            F.max(F.when(is_on_time, reading)).alias("published"),
            F.max(reading).alias("final"),
        )
        .withColumn(
            "late", F.expr("final.received_at IS DISTINCT FROM published.received_at")
        )
        .withColumns({view: F.when(all_finite(view), F.col(view)) for view in _VIEWS})
    )
    return (
        daily_readings.groupBy(F.year("day").alias("year"), "location")
        .agg(
            F.bool_or("late").alias("touched"),
            *(F.count(view).alias(f"{view}_days") for view in _VIEWS),
            *(
                F.avg(f"{view}.{metric}").alias(f"{view}_{metric}")
                for view in _VIEWS
                for metric in METRICS
            ),
        )
        .filter("touched")
        .drop("touched")
    )


def yearly_means_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published and final means for each closed year and location affected by late-arriving readings.

    A year closes on 1 February of the following year. The result shows downstream consumers whether the
    published means need correcting, and by how much.
    """
    return restate_closed_years(read_archive(spark, data_dir))
