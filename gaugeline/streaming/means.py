"""Running means, computed by stateful aggregation and upserted as they change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import all_finite
from gaugeline.operators.means import mean_by_year_and_location
from gaugeline.operators.parsing import records
from gaugeline.operators.series import dated_readings
from gaugeline.schemas import MEAN_COLUMNS, METRICS, READING_ORDER
from gaugeline.sources.datasets import stream_dataset
from gaugeline.sources.topics import open_log_topic
from gaugeline.stores.table import TableSpec
from gaugeline.streaming.runner import TableJob
from gaugeline.workspace import new_output_path


class YearlyMeans(TableJob):
    """Maintains means per year and location over all records in a message stream."""

    layout = TableSpec(
        f"year string, location string, records bigint, {MEAN_COLUMNS}",
        keys=["year", "location"],
    )

    def changes(self, stream: DataFrame) -> DataFrame:
        return mean_by_year_and_location(records(stream), date="date", count="records")


class CorrectedMonthlyMeans(TableJob):
    """Maintains monthly means over a stream of readings, where a correction supersedes the earlier reading.

    The state for a month holds the latest reading for each day, so it has a fixed size and is independent of
    arrival order. Means are recomputed from this state instead of by subtracting old values.
    """

    layout = TableSpec(
        f"location string, month date, days bigint, {MEAN_COLUMNS}",
        keys=["month", "location"],
        deleted_when="days = 0",
    )

    def changes(self, stream: DataFrame) -> DataFrame:
        readings = dated_readings(stream).select(
            F.trunc("day", "month").alias("month"),
            "location",
            F.dayofmonth("day").alias("date"),
            F.struct(*READING_ORDER, *METRICS, all_finite().alias("counts")).alias(
                "reading"
            ),
        )
        latest_per_day_sql = ", ".join(
            f"max(reading) FILTER (WHERE date = {day})" for day in range(1, 32)
        )
        return readings.groupBy("month", "location").agg(
            F.expr(f"array({latest_per_day_sql})").alias("latest")
        )

    def table_rows(self, changes: DataFrame) -> DataFrame:
        mean_exprs = [
            f"try_divide(aggregate(counted, 0D, (total, day) -> total + day.{metric}), size(counted)) AS avg_{metric}"
            for metric in METRICS
        ]
        with_valid_days = changes.withColumn(
            "counted", F.expr("filter(latest, day -> day.counts)")
        )
        return with_valid_days.selectExpr(
            "location", "month", "size(counted) AS days", *mean_exprs
        )


def stream_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the keyed table of yearly means directly from the topic.

    Late records are always included, and each batch upserts only the groups that it changed.
    """
    return YearlyMeans(spark, new_output_path(spark, "yearly-means")).catch_up(
        open_log_topic(spark, data_dir).stream()
    )


def stream_corrected_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running monthly means of each location's latest reading per day.

    A day is included only if its latest reading has three finite metrics. A month is deleted from the
    table when corrections leave it with no valid days.
    """
    job = CorrectedMonthlyMeans(spark, new_output_path(spark, "monthly-means"))
    return job.catch_up(stream_dataset(spark, data_dir, "weather_readings"))
