"""Sliding-window rainfall aggregates per district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import is_plausible
from gaugeline.operators.latest import merge_per_key
from gaugeline.operators.series import dated_readings
from gaugeline.sources.datasets import read_dataset, stream_dataset
from gaugeline.stores.table import TableSpec
from gaugeline.streaming.first_seen import deduplicate_stream
from gaugeline.streaming.runner import TableJob
from gaugeline.workspace import new_output_path

WINDOW_WEEKS = 4

_RAIN_AGGREGATES = {"readings": "sum", "sum_rainfall": "sum", "max_rainfall": "max"}


class DistrictRain(TableJob):
    """Aggregates deduplicated rainfall readings per district over four-week windows starting every Monday.

    Readings are aggregated by week, and weeks are combined into windows on read. Each batch is pre-aggregated
    by location before joining the stations table, so a city with many gauges contributes one row per week.
    """

    layout = TableSpec(
        "district string, week date, readings bigint, sum_rainfall double, max_rainfall double",
        keys=["week", "district"],
        combine=_RAIN_AGGREGATES,
    )

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame):
        super().__init__(spark, folder)
        self.districts = stations.select("location", "district").filter(
            "district IS NOT NULL"
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        valid_readings = dated_readings(
            stream.filter(is_plausible("rainfall"))
        ).withColumn("week", F.trunc("day", "week"))
        return deduplicate_stream(
            valid_readings.select("reading_id", "location", "week", "rainfall"),
            "reading_id",
        )

    def table_rows(self, changes: DataFrame) -> DataFrame:
        aggregate_inputs = changes.selectExpr(
            "*", "1 AS readings", "rainfall AS sum_rainfall", "rainfall AS max_rainfall"
        )
        by_location = merge_per_key(
            aggregate_inputs, ["location", "week"], _RAIN_AGGREGATES
        )
        return self.table.merge(by_location.join(self.districts, "location"))

    def read(self) -> DataFrame:
        window_starts = F.array(
            *(
                F.date_sub("week", 7 * week_offset)
                for week_offset in range(WINDOW_WEEKS)
            )
        )
        windowed_weeks = self.table.read().withColumn(
            "window_start", F.explode(window_starts)
        )
        return merge_per_key(
            windowed_weeks, ["district", "window_start"], _RAIN_AGGREGATES
        ).selectExpr(
            "district",
            "window_start",
            "readings",
            "sum_rainfall / readings AS avg_rainfall",
            "max_rainfall",
        )


def stream_district_rain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed rainfall readings per district over sliding four-week windows.

    A window starts every Monday. Open windows are included, so ongoing wet periods appear in the results.
    """
    job = DistrictRain(
        spark, new_output_path(spark, "rain"), read_dataset(spark, data_dir, "stations")
    )
    return job.catch_up(stream_dataset(spark, data_dir, "weather_readings"))
