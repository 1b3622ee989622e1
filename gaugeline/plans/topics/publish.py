"""Publish lines from input files to a topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.text import split_fields, trim_blanks
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.sliced_window import SlicedWindow
from gaugeline.schemas import LINE_ORDER, MESSAGE_ID, RECORD_FIELDS
from gaugeline.sources.datasets import read_dataset
from gaugeline.sources.topics import RAW_TOPIC, FolderTopic, Topic
from gaugeline.streaming.ingest import Ingest
from gaugeline.streaming.runner import AVAILABLE_NOW
from gaugeline.workspace import checkpoint, new_output_path, temporary_folder

KEYED_PARTITIONS = 16

_PARTITION_LINES_WINDOW = SlicedWindow(keys=["msg_partition"], order=LINE_ORDER)


class MessageCountMismatchError(RuntimeError):
    """Raised when a new topic's message count differs from the number of lines published to it."""


def publish_lines(
    lines: DataFrame, topic: Topic, num_partitions: int = 1, key: Column | None = None
) -> None:
    """Publish lines unchanged in `file_id` and `line_no` order, skipping the first line of each file.

    Lines with the same `key` go to the same partition, preserving their order. Unkeyed lines are distributed evenly.
    """
    headers = LookupTable(
        checkpoint(lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))),
        ["file_id"],
    )
    keyed = lines.withColumn(
        "msg_key", F.lit(None).cast("string") if key is None else key
    )
    key_hash = F.when(F.isnull("msg_key"), F.xxhash64(*LINE_ORDER)).otherwise(
        F.xxhash64("msg_key")
    )
    partitioned = _PARTITION_LINES_WINDOW.slice(
        keyed.withColumn("msg_partition", F.pmod(key_hash, F.lit(num_partitions)))
    )
    numbered = _PARTITION_LINES_WINDOW.row_number(
        headers.join(partitioned).filter("line_no > header_no"), "place"
    )
    messages = numbered.withColumns(
        {"msg_offset": F.col("place") - 1, "msg_value": F.col("line_text")}
    )
    topic.send(messages.select(*MESSAGE_ID, "msg_key", "msg_value", *LINE_ORDER))


def location_key() -> Column:
    """Return a line's trimmed second field (the location), or null if it is missing or empty."""
    return F.nullif(trim_blanks(F.get(split_fields("line_text", 2), 1)), F.lit(""))


def publish_and_ingest(lines: DataFrame, topic: Topic, output_dir: str) -> Ingest:
    """Publish lines to a new topic, verify the message count, and stream it into a freshly reset date-keyed table."""
    publish_lines(lines, topic)
    expected = lines.agg(F.count("*") - F.count_distinct("file_id")).first()[0]
    actual = topic.read().count()
    if actual != expected:
        raise MessageCountMismatchError(
            f"{expected} lines were published, but topic {topic.name} holds {actual} messages"
        )
    ingest = Ingest(lines.sparkSession, output_dir)
    ingest.replay(topic.stream(), AVAILABLE_NOW).awaitTermination()
    return ingest


def publish_files_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files to a new single-partition topic, skipping the first line of each.

    The first line is assumed to be a header, and all other lines are published unchanged. Offsets start at 0
    and follow file order, but are assigned in parallel rather than by a single task.
    """
    topic = FolderTopic(spark, new_output_path(spark, "topic"), RAW_TOPIC)
    publish_lines(read_dataset(spark, data_dir, "weather_lines"), topic)
    return topic.read().select(*MESSAGE_ID, "msg_key", "msg_value")


def publish_keyed_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files to a new 16-partition topic, keyed by location to preserve per-location ordering.

    Consumers can then work in parallel and still see a correction after the line that it corrects. Each
    message includes its source file ID and line number.
    """
    topic = FolderTopic(spark, new_output_path(spark, "topic"), RAW_TOPIC)
    publish_lines(
        read_dataset(spark, data_dir, "weather_lines"),
        topic,
        KEYED_PARTITIONS,
        location_key(),
    )
    return topic.read("file_id bigint, line_no bigint").select(
        *LINE_ORDER, "msg_key", "msg_value", *MESSAGE_ID
    )


def files_to_topic_to_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: publish the files, verify the message count, and ingest the topic by date.

    The resulting table contains the last record for each date, in file order.
    """
    lines = read_dataset(spark, data_dir, "weather_lines")
    with temporary_folder(spark) as tmp_dir:
        ingest = publish_and_ingest(
            lines,
            FolderTopic(spark, f"{tmp_dir}/log", RAW_TOPIC),
            new_output_path(spark, "ingest"),
        )
    return ingest.table.read().select(*RECORD_FIELDS, "msg_offset")
