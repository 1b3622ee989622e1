"""Feed monitoring: daily data quality counts and reporting sessions per location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.days import utc_day
from gaugeline.operators.latest import merge_per_key
from gaugeline.operators.parsing import parse_lines
from gaugeline.sources.datasets import stream_dataset
from gaugeline.stores.table import TableSpec
from gaugeline.streaming.runner import TableJob
from gaugeline.workspace import new_output_path

# An inactivity gap longer than this ends a session.
SESSION_GAP_HOURS = 48

_GAP_MICROS = SESSION_GAP_HOURS * 3_600_000_000
_HEALTH_COUNTS = ("messages", "records", "missing", "malformed")
_SESSION_AGGREGATES = {"first_at": "min", "last_at": "max", "deliveries": "sum"}


class DailyHealth(TableJob):
    """Counts valid, incomplete and malformed messages per topic and UTC day.

    Streaming aggregations do not support distinct counts, so counts are stored per partition and summed on read.
    """

    layout = TableSpec(
        "topic string, day date, msg_partition bigint, "
        "messages bigint, records bigint, missing bigint, malformed bigint",
        keys=["day", "topic", "msg_partition"],
    )

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            parse_lines(stream)
            .groupBy(utc_day("msg_time").alias("day"), "topic", "msg_partition")
            .agg(
                F.count("*").alias("messages"),
                F.expr("count_if(status = 'record') AS records"),
                F.expr("count_if(status = 'missing') AS missing"),
                F.expr("count_if(status NOT IN ('record', 'missing')) AS malformed"),
            )
        )

    def read(self) -> DataFrame:
        totals = [F.sum(column).alias(column) for column in _HEALTH_COUNTS]
        return (
            self.table.read()
            .groupBy("topic", "day")
            .agg(*totals, F.count("*").alias("partitions"))
        )


class ReportingSessions(TableJob):
    """Sessionizes each location's readings, which may arrive out of order.

    A time bucket as wide as the session gap cannot span two sessions, so each batch is aggregated to the first and
    last delivery per bucket. The table merges these aggregates, so the query is stateless. Buckets are combined
    into sessions on read, so a late row can merge two sessions.
    """

    layout = TableSpec(
        "location string, slot bigint, first_at timestamp, last_at timestamp, deliveries bigint",
        keys=["slot", "location"],
        combine=_SESSION_AGGREGATES,
    )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.filter("location IS NOT NULL").selectExpr(
            "location",
            f"floor(unix_seconds(received_at) / {SESSION_GAP_HOURS * 3600}) AS slot",
            "received_at AS first_at",
            "received_at AS last_at",
            "1 AS deliveries",
        )

    def table_rows(self, changes: DataFrame) -> DataFrame:
        return self.table.merge(changes)

    def read(self) -> DataFrame:
        location_window = Window.partitionBy("location").orderBy("slot")
        gap_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(location_window)
        )
        buckets = self.table.read().withColumn("after_break", gap_micros > _GAP_MICROS)
        sessionized = buckets.withColumn(
            "session", F.count_if("after_break").over(location_window)
        )
        return merge_per_key(
            sessionized, ["location", "session"], _SESSION_AGGREGATES
        ).drop("session")


def stream_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per day that are valid, missing a metric or malformed.

    Messages are grouped by UTC send date. Fewer `partitions` than usual suggests that a producer has stopped.
    """
    job = DailyHealth(spark, new_output_path(spark, "health"))
    return job.catch_up(stream_dataset(spark, data_dir, "weather_messages"))


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's reporting sessions. Gaps between sessions indicate outages.

    More than 48 hours of inactivity ends a session. Any delivery counts as activity, regardless of its content.
    """
    job = ReportingSessions(spark, new_output_path(spark, "sessions"))
    return job.catch_up(stream_dataset(spark, data_dir, "weather_readings"))
