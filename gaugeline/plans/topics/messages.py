"""Reports on parsed messages: parse status, arrival delay and records overwritten when keying by date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.days import utc_day
from gaugeline.operators.parsing import parse_dated_records, parse_lines, records
from gaugeline.schemas import MESSAGE_ID, MESSAGE_ORDER, RECORD_FIELDS
from gaugeline.sources.datasets import read_dataset
from gaugeline.sources.topics import open_log_topic

# An observation is due the day after its observation date.
DUE_DAYS = 1


def classify_messages(messages: DataFrame) -> DataFrame:
    """Return each message's parse `status`, plus its five fields if it is a valid record."""
    field_exprs = [
        f"if(status = 'record', {field}, NULL) AS {field}" for field in RECORD_FIELDS
    ]
    return parse_lines(messages).selectExpr(
        "topic", *MESSAGE_ID, "status", *field_exprs
    )


def measure_delays(messages: DataFrame) -> DataFrame:
    """Summarise the delay in days from observation to publishing, by topic and publish month.

    Delays are whole days, so exact quantiles can be computed from a histogram without sorting the records.
    """
    histogram = (
        parse_dated_records(messages)
        .withColumn("sent", utc_day("msg_time"))
        .groupBy(
            "topic",
            F.trunc("sent", "month").alias("month"),
            F.datediff("sent", "day").alias("delay"),
        )
        .count()
    )
    month_window = Window.partitionBy("topic", "month")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(month_window.orderBy("delay")),
            "total": F.sum("count").over(month_window),
        }
    )
    return cumulative.groupBy("topic", "month").agg(
        F.sum("count").alias("records"),
        F.expr(f"sum(if(delay > {DUE_DAYS}, count, 0)) AS late_records"),
        *(
            F.expr(f"min(if(100 * so_far >= {p} * total, delay, NULL)) AS p{p}_days")
            for p in (50, 99)
        ),
        F.max("delay").alias("max_days"),
    )


def count_overwrites(messages: DataFrame) -> DataFrame:
    """For each date, return the location a date-keyed table retains and the number of records overwritten."""
    per_location = (
        records(messages)
        .groupBy("date", "location")
        .agg(F.count("*").alias("sent"), F.max(F.struct(*MESSAGE_ORDER)).alias("last"))
    )
    return (
        per_location.groupBy("date")
        .agg(
            F.sum("sent").alias("records"),
            F.count("*").alias("locations"),
            F.max(F.struct("last", "location", "sent")).alias("survivor"),
        )
        .selectExpr(
            "date",
            "records",
            "locations",
            "survivor.location AS surviving_location",
            "records - survivor.sent AS lost_records",
            "survivor.sent - 1 AS superseded_records",
        )
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message strictly and classify it as valid, incomplete or malformed.

    `status` is `record`, `missing` (a metric is NA), `null_value`, `short` or `bad_number`. This is a dry run:
    it shows how ingestion would handle each message, without writing anything.
    """
    return classify_messages(read_dataset(spark, data_dir, "weather_messages"))


def topic_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly arrival delays, to help decide when a period's means are reliable.

    A record is late if it is published more than a day after its observation date. The quantiles are exact.
    """
    return measure_delays(read_dataset(spark, data_dir, "weather_messages"))


def date_key_overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations lost in date-keyed ingestion because all locations share a row key.

    `lost_records` counts records from locations other than the retained one. `superseded_records` counts the
    retained location's earlier records, which would be overwritten under any key.
    """
    return count_overwrites(open_log_topic(spark, data_dir).read())
