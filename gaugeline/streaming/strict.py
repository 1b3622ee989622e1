"""Fail-fast ingest that stops at the first malformed message."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.parsing import with_rejection_reason
from gaugeline.schemas import MESSAGE_ORDER
from gaugeline.sources.datasets import read_dataset
from gaugeline.sources.topics import Topic, open_log_topic
from gaugeline.stores.table import BatchId
from gaugeline.streaming.ingest import Ingest
from gaugeline.streaming.runner import EVERY_TWO_SECONDS, AVAILABLE_NOW, Trigger
from gaugeline.workspace import new_output_path, create_small_dataframe

OUTCOME_SCHEMA = "topic string, outcome string, bad_partition bigint, bad_offset bigint, records bigint, stored_rows bigint"

_MAX_CONCURRENT_TOPICS = 4
_MALFORMED_BATCH_ERROR = "the batch holds a malformed message"


class MalformedMessage(RuntimeError):
    """Identifies the malformed message that stops a strict ingest."""

    def __init__(self, topic: str, partition: int, offset: int, reason: str):
        super().__init__(
            f"topic {topic}, partition {partition}, offset {offset}: {reason}"
        )
        self.partition, self.offset = partition, offset

    def follows(self) -> Column:
        """Return a predicate matching rows that precede this message, ordered by offset and then partition."""
        offset, partition = map(F.col, MESSAGE_ORDER)
        return (offset < self.offset) | (
            (offset == self.offset) & (partition < self.partition)
        )


def find_first_malformed_messages(
    messages: DataFrame,
) -> dict[str, MalformedMessage | None]:
    """Find each topic's first malformed message, by offset and then partition, in a single aggregation."""
    malformed_message = F.when(
        F.isnotnull("reason"), F.struct(*MESSAGE_ORDER, "reason")
    )
    return {
        topic: first
        and MalformedMessage(topic, first.msg_partition, first.msg_offset, first.reason)
        for topic, first in with_rejection_reason(messages)
        .groupBy("topic")
        .agg(F.min(malformed_message))
        .collect()
    }


class StrictIngest(Ingest):
    """Writes all records before the first malformed message, by offset and then partition, and none after it.

    A size-limited batch could get ahead of a malformed message with a lower offset, so the backlog is validated
    first and then written in batches up to that message. Messages that arrive later are validated on write.
    """

    _stops_at: MalformedMessage | None = None

    def run(self, topic: Topic, trigger: Trigger = EVERY_TWO_SECONDS) -> None:
        """Reset the table and replay a topic until the query terminates or `MalformedMessage` is raised."""
        self.run_up_to(
            find_first_malformed_messages(topic.read()).get(topic.name), topic, trigger
        )

    def run_up_to(
        self, first_error: MalformedMessage | None, topic: Topic, trigger: Trigger
    ) -> None:
        """Like `run`, but for a topic whose backlog has already been validated."""
        self._stops_at = None
        if first_error:
            query = self.replay(
                topic.stream().filter(first_error.follows()), AVAILABLE_NOW
            )
        else:
            query = self.replay(topic.stream(), trigger)
        try:
            self.wait(query)
        except StreamingQueryException:
            if self._stops_at is None:
                raise
        if self._stops_at or first_error:
            raise self._stops_at or first_error

    def store_batch(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Validate and write a batch in one pass. Search for a malformed message only after it fails the write."""
        validation_check = F.when(F.isnull("reason"), True).otherwise(
            F.raise_error(_MALFORMED_BATCH_ERROR)
        )
        try:
            self.store_records(
                with_rejection_reason(messages).filter(validation_check), batch_id
            )
        except Exception as error:
            if _MALFORMED_BATCH_ERROR not in str(error):
                raise
            (first_error,) = find_first_malformed_messages(messages).values()
            self.store_records(messages.filter(first_error.follows()), batch_id)
            self._stops_at = first_error
            raise first_error from None


def run_strict_ingests(
    spark: SparkSession,
    topics: list[Topic],
    first_errors: Mapping[str, MalformedMessage | None],
    folder: str,
) -> DataFrame:
    """Ingest each validated topic into its own table and report the outcomes. A failed run does not stop the others."""

    def ingest_topic(index: int, topic: Topic) -> tuple:
        ingest = StrictIngest(spark, f"{folder}/{index}")
        try:
            ingest.run_up_to(first_errors[topic.name], topic, AVAILABLE_NOW)
            outcome = ("finished", None, None)
        except MalformedMessage as error:
            outcome = ("failed", error.partition, error.offset)
        record_count, row_count = (
            ingest.table.read().agg(F.zeroifnull(F.sum("writes")), F.count("*")).first()
        )
        return topic.name, *outcome, record_count, row_count

    with ThreadPoolExecutor(_MAX_CONCURRENT_TOPICS) as pool:
        return create_small_dataframe(
            spark,
            list(pool.map(ingest_topic, range(len(topics)), topics)),
            OUTCOME_SCHEMA,
        )


def stream_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict ingest on every topic in the log and report where each run stopped.

    Use this for feeds that are expected to be clean, where a malformed message needs manual intervention.
    Messages that are only missing a metric are skipped.
    """
    first_errors = find_first_malformed_messages(
        read_dataset(spark, data_dir, "weather_messages")
    )
    topics = [open_log_topic(spark, data_dir, name) for name in sorted(first_errors)]
    return run_strict_ingests(
        spark, topics, first_errors, new_output_path(spark, "strict")
    )
