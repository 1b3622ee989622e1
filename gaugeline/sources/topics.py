"""Topics: ordered, partitioned logs of text messages, backed by Kafka or by a folder.

Both implementations return messages with `schemas.MESSAGE_SCHEMA`, so jobs are independent of the backend.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gaugeline.files import FileSystem
from gaugeline.operators.lookup import LookupTable
from gaugeline.schemas import MESSAGE_SCHEMA, MESSAGE_ID
from gaugeline.sources.datasets import (
    dataset_path,
    default_batch_bytes,
    is_partitioned,
    read_parquet,
    stream_parquet,
)
from gaugeline.workspace import checkpoint, temporary_folder

# The topic that stations publish to.
RAW_TOPIC = "test2"

_BATCH_MESSAGES_PER_CORE = 2_000_000


class Topic(Protocol):
    """Interface for reading from and writing to a topic."""

    name: str

    def read(self) -> DataFrame:
        """Read all messages currently in the topic without committing offsets."""

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset in bounded micro-batches."""

    def deliveries(self) -> DataFrame | None:
        """Return the topic's append history: `msg_partition`, `arrived_at`, `messages` and `end_offset`.

        Return None if Spark reports the topic's end offsets with every micro-batch.
        """

    def send(self, messages: DataFrame) -> None:
        """Append messages to their `msg_partition`. Input `msg_offset` values are relative and start at 0."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a message log of Parquet files under `path`, which several topics may share.

    A read-only log may be partitioned by any columns. `options` are passed to Spark's reader and writer.
    """

    spark: SparkSession
    path: str
    name: str
    batch_bytes: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, extra_columns: str | None = None) -> DataFrame:
        """Read all messages, optionally including extra columns added by the producer."""
        schema = (
            f"{MESSAGE_SCHEMA}, {extra_columns}" if extra_columns else MESSAGE_SCHEMA
        )
        return self._own(read_parquet(self.spark, self.path, schema, self.options))

    def stream(self) -> DataFrame:
        max_bytes = self.batch_bytes or default_batch_bytes(self.spark)
        return self._own(
            stream_parquet(
                self.spark, self.path, MESSAGE_SCHEMA, max_bytes, self.options
            )
        )

    def deliveries(self) -> DataFrame:
        arrived_at = F.col("_metadata.file_modification_time").alias("arrived_at")
        return (
            self.read()
            .groupBy("msg_partition", arrived_at)
            .agg(
                F.count("*").alias("messages"),
                (F.max("msg_offset") + 1).alias("end_offset"),
            )
        )

    @contextmanager
    def in_batches(self, num_batches: int) -> Iterator["FolderTopic"]:
        """Yield a copy of this topic that streams its backlog in roughly `num_batches` or more micro-batches.

        A folder is read in place. A stream cannot split a file across micro-batches, so a single-file log is
        first split into temporary files.
        """
        fs = FileSystem(self.spark, self.path)
        if not fs.is_file(self.path):
            target_bytes = max(math.ceil(fs.size(self.path) / num_batches), 1)
            yield replace(
                self,
                batch_bytes=min(
                    target_bytes, self.batch_bytes or default_batch_bytes(self.spark)
                ),
            )
            return
        with temporary_folder(self.spark) as temp_folder:
            df = self.read()
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(f"{temp_folder}/log")
            with replace(self, path=f"{temp_folder}/log").in_batches(
                num_batches
            ) as batched_topic:
                yield batched_topic

    def send(self, messages: DataFrame) -> None:
        if FileSystem(self.spark, self.path).exists(self.path):
            end_offsets = (
                self.read()
                .groupBy("msg_partition")
                .agg((F.max("msg_offset") + 1).alias("end_offset"))
            )
            joined = LookupTable(checkpoint(end_offsets), ["msg_partition"]).join(
                messages, how="left"
            )
            messages = joined.withColumn(
                "msg_offset", F.expr("msg_offset + zeroifnull(end_offset)")
            ).drop("end_offset")
        self.add_segment(messages.withColumn("msg_time", F.current_timestamp()))

    def add_segment(self, messages: DataFrame, segment: str | None = None) -> None:
        """Atomically append messages as one segment, preserving their offsets and timestamps."""
        if is_partitioned(self.spark, self.path):
            raise ValueError(
                f"{self.path} was partitioned by another writer, and readers would not see a segment"
            )
        # The leading underscore hides the staging folder from readers.
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        messages.withColumn("topic", F.lit(self.name)).write.options(
            **self.options
        ).parquet(staging_path)
        FileSystem(self.spark, self.path).rename(
            staging_path, self._segment_path(segment or uuid.uuid4().hex)
        )

    def has_segment(self, segment: str) -> bool:
        """Return whether the segment exists, so a retried batch can detect that it was already written."""
        return FileSystem(self.spark, self.path).exists(self._segment_path(segment))

    def _segment_path(self, segment: str) -> str:
        return f"{self.path}/segment-{segment}"

    def _own(self, log_df: DataFrame) -> DataFrame:
        """This topic's messages. One without a topic means that the layout was misread, which must not pass."""
        error = F.raise_error(
            f"{self.path} has messages without a topic; are its partition folders at the top?"
        )
        topic_df = log_df.filter((F.col("topic") == self.name) | F.isnull("topic"))
        return topic_df.filter(F.when(F.isnull("topic"), error).otherwise(True))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the cluster's classpath.

    `options`, such as `kafka.security.protocol`, are passed to the connector. Delivery is at-least-once: a retried
    task produces duplicates, which show up in message counts. Tasks write concurrently, so the broker interleaves
    their messages. With `ordered`, a single task writes each partition, preserving order at the cost of throughput.
    """

    spark: SparkSession
    servers: str
    name: str
    batch_messages: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    ordered: bool = False

    data_source: ClassVar[str] = "kafka"

    def read(self) -> DataFrame:
        return self._load(self.spark.read.option("endingOffsets", "latest"))

    def stream(self) -> DataFrame:
        max_offsets = (
            self.batch_messages
            or self.spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
        )
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        )

    def deliveries(self) -> None:
        return None

    def send(self, messages: DataFrame) -> None:
        if self.ordered:
            messages = messages.repartition("msg_partition").sortWithinPartitions(
                *MESSAGE_ID
            )
        records = messages.selectExpr(
            "int(msg_partition) AS partition", "msg_key AS key", "msg_value AS value"
        )
        records.write.format(self.data_source).options(
            **self._connection(), topic=self.name
        ).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.format(self.data_source).options(**self._connection())
        return reader.load(subscribe=self.name, startingOffsets="earliest").selectExpr(
            "topic",
            "bigint(partition) AS msg_partition",
            "offset AS msg_offset",
            "string(key) AS msg_key",
            "string(value) AS msg_value",
            "timestamp AS msg_time",
        )


def open_log_topic(
    spark: SparkSession, data_dir: str, name: str = RAW_TOPIC
) -> FolderTopic:
    """Open a topic in the message log under `data_dir`."""
    return FolderTopic(spark, dataset_path(data_dir, "weather_messages"), name)
