"""Inspect topic contents: export messages as text, count them and find offset gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.operators.sliced_window import SlicedWindow
from gaugeline.schemas import MESSAGE_ID
from gaugeline.sources.datasets import read_dataset
from gaugeline.sources.topics import RAW_TOPIC, Topic, open_log_topic
from gaugeline.workspace import checkpoint, new_output_path

# Text representation of a null message value.
NULL_VALUE_TEXT = "null"


def export_topic(topic: Topic, output_dir: str) -> DataFrame:
    """Export a topic as text to a new directory, and return each line with its position in its topic partition.

    Each topic partition gets a subdirectory in which file name order matches offset order. A single shuffle
    range-partitions the lines, and each range is numbered from the cumulative count of the preceding ranges.
    """
    lines = topic.read().select(
        *MESSAGE_ID, F.coalesce("msg_value", F.lit(NULL_VALUE_TEXT)).alias("line")
    )
    ordered = lines.repartitionByRange(*MESSAGE_ID).sortWithinPartitions(*MESSAGE_ID)
    with_ids = checkpoint(
        ordered.withColumns(
            {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    with_ids.select("msg_partition", "line").write.partitionBy("msg_partition").text(
        output_dir
    )

    # Ranges start only at Spark or topic partition boundaries, so the partition counts bound the broadcast size.
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("msg_partition").orderBy("part")
    )
    ranges = with_ids.groupBy("msg_partition", "part").agg(
        (running_count - F.max("id")).alias("to_position")
    )
    numbered = with_ids.join(F.broadcast(ranges), ["msg_partition", "part"])
    return numbered.selectExpr(*MESSAGE_ID, "id + to_position AS position", "line")


def count_messages(messages: DataFrame) -> DataFrame:
    """Return the offset range and message count for each partition, along with the topic total."""
    return (
        messages.groupBy("topic", "msg_partition")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.count("*").alias("messages"),
        )
        .withColumn(
            "topic_messages", F.sum("messages").over(Window.partitionBy("topic"))
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets in a partition, with the timestamps of the messages on either side."""
    offset_window = SlicedWindow(keys=["topic", "msg_partition"], order=["msg_offset"])
    offsets = offset_window.slice(messages.select("topic", *MESSAGE_ID, "msg_time"))
    return (
        offset_window.lag(offsets, ["msg_offset", "msg_time"], "previous")
        .filter("previous.msg_offset + 1 < msg_offset")
        .selectExpr(
            "topic",
            "msg_partition",
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous.msg_offset - 1 AS missing",
            "previous.msg_time AS time_before",
            "msg_time AS time_after",
        )
    )


def topic_read_from_beginning(
    spark: SparkSession, data_dir: str, topic: str = RAW_TOPIC
) -> DataFrame:
    """Export a topic as text from its earliest offsets, without committing offsets.

    Values are not parsed, and null values are written as `null`. `position` is the 1-based row number within
    a partition, regardless of offset gaps.
    """
    return export_topic(
        open_log_topic(spark, data_dir, topic), new_output_path(spark, "export")
    )


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range and message count of every topic partition, to verify a publish.

    `end_offset` is the offset that the next message will get. Messages are counted rather than inferred from
    the range, since offsets can have gaps.
    """
    return count_messages(read_dataset(spark, data_dir, "weather_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets in each topic partition, to diagnose a lower-than-expected message count."""
    return find_offset_gaps(read_dataset(spark, data_dir, "weather_messages"))
