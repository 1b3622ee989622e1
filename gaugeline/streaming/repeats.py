"""Content-based deduplication of streamed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.text import trim_blanks
from gaugeline.operators.columns import with_pushdown_barrier
from gaugeline.schemas import MESSAGE_ID
from gaugeline.sources.topics import FolderTopic, open_log_topic
from gaugeline.stores.table import BatchId
from gaugeline.streaming.first_seen import deduplicate_stream
from gaugeline.streaming.runner import (
    EVERY_TWO_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    drain_batch,
    start_foreach_batch,
)
from gaugeline.workspace import new_output_path

DISTINCT_TOPIC = "distinct"


class RepeatFilter:
    """Deduplicates trimmed, non-empty lines and forwards them to the topic in `<folder>/log`.

    Forwarded messages retain their partition, offset, key and timestamp, so the output topic has offset gaps.
    The state store holds only the SHA-256 digest of each distinct line.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str = DISTINCT_TOPIC):
        self.folder = folder
        self.topic = FolderTopic(spark, f"{folder}/log", topic)

    def start(
        self, messages: DataFrame, trigger: Trigger = EVERY_TWO_SECONDS
    ) -> StreamingQuery:
        """Start the query, or resume it with its checkpointed deduplication state."""
        lines = with_pushdown_barrier(messages, line=trim_blanks("msg_value")).filter(
            "line != ''"
        )
        hashed_lines = lines.selectExpr(
            "unhex(sha2(line, 256)) AS digest",
            "line",
            *MESSAGE_ID,
            "msg_key",
            "msg_time",
        )
        distinct_lines = deduplicate_stream(hashed_lines, "digest").drop("digest")
        return start_foreach_batch(
            distinct_lines, self._forward, f"{self.folder}/checkpoint", trigger
        )

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Deduplicate all available messages and return the full contents of the output topic."""
        self.start(messages, AVAILABLE_NOW).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return all forwarded messages."""
        return self.topic.read().select(F.col("msg_value").alias("line"), *MESSAGE_ID)

    def _forward(self, distinct_lines: DataFrame, batch_id: BatchId) -> None:
        segment = f"{batch_id.writer}-{batch_id.number}"
        if self.topic.has_segment(segment):
            drain_batch(distinct_lines)
        else:
            self.topic.add_segment(
                distinct_lines.withColumnRenamed("line", "msg_value"), segment
            )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward each distinct message once, dropping duplicates from producer retries and republished files.

    Messages are duplicates if their trimmed values match, regardless of how far apart they arrive.
    """
    return RepeatFilter(spark, new_output_path(spark, "distinct")).catch_up(
        open_log_topic(spark, data_dir).stream()
    )
