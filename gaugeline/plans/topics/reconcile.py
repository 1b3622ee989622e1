"""Reconcile the text folder with the topic. The two feeds are unioned and aggregated to avoid a join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.latest import latest_per_key
from gaugeline.operators.means import metric_means
from gaugeline.operators.parsing import parse_dated_records, records
from gaugeline.schemas import METRICS
from gaugeline.sources.datasets import read_dataset
from gaugeline.sources.topics import open_log_topic

_PRECEDENCE = ("from_topic", "major", "minor")


def find_feed_mismatches(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the (date, location) pairs whose sets of metric values differ between the two feeds."""
    value_counts = (
        records(_union_feeds(lines, messages), "text")
        .groupBy("date", "location", *METRICS)
        .agg(
            F.count_if(~F.col("from_topic")).alias("in_files"),
            F.count_if("from_topic").alias("in_topic"),
        )
    )
    per_key = value_counts.groupBy("date", "location").agg(
        F.sum("in_files").alias("file_records"),
        F.sum("in_topic").alias("topic_records"),
        F.expr("bool_or(in_files = 0 OR in_topic = 0)").alias("one_sided"),
    )
    status = (
        F.when(F.col("topic_records") == 0, "files_only")
        .when(F.col("file_records") == 0, "topic_only")
        .otherwise("different")
    )
    return per_key.filter("one_sided").select(
        "date", "location", status.alias("status"), "file_records", "topic_records"
    )


def mean_over_both_feeds(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute yearly means after deduplicating by location and day, keeping the last message or else the last line."""
    candidates = parse_dated_records(_union_feeds(lines, messages), "text").drop("date")
    return (
        latest_per_key(candidates, ["day", "location"], _PRECEDENCE)
        .groupBy(F.year("day").alias("year"), "location")
        .agg(
            F.count("*").alias("days"),
            F.count_if("from_topic").alias("days_from_topic"),
            *metric_means()
        )
    )


def _union_feeds(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Union lines and messages as `text`, with `major` and `minor` as the sort keys within each feed."""
    from_files = lines.select(F.lit(False), "file_id", "line_no", "line_text")
    from_topic = messages.select(
        F.lit(True), "msg_offset", "msg_partition", "msg_value"
    )
    return from_files.union(from_topic).toDF(*_PRECEDENCE, "text")


def files_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observations that differ between the text folder and the topic.

    Values are compared numerically and as sets, so formatting differences and duplicate records are
    ignored. Dates and locations where the feeds match are omitted.
    """
    return find_feed_mismatches(
        read_dataset(spark, data_dir, "weather_lines"),
        open_log_topic(spark, data_dir).read(),
    )


def yearly_means_files_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly means across the text folder and the topic, deduplicated by location and day.

    The topic is the more current feed, so it takes precedence when both have a record for the same key.
    """
    return mean_over_both_feeds(
        read_dataset(spark, data_dir, "weather_lines"),
        open_log_topic(spark, data_dir).read(),
    )
