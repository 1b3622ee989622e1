"""Streaming ingest that parses a topic's lines and upserts them into a keyed table of observations."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.operators.parsing import records, rejected_messages
from gaugeline.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ID,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER,
    RECORD_COLUMNS,
    RECORD_FIELDS,
)
from gaugeline.sources.topics import RAW_TOPIC, open_log_topic
from gaugeline.stores.connector import OutsideTable, with_row_key
from gaugeline.stores.table import BatchId, TableSpec, Table
from gaugeline.streaming.progress import ProgressLog, summarise_batch
from gaugeline.streaming.runner import (
    COMPACT_ABOVE_PARTS,
    EVERY_TWO_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    start_foreach_batch,
)
from gaugeline.workspace import ScratchSpace, new_output_path

_STORED_COLUMNS = f"{RECORD_COLUMNS}, {MESSAGE_ID_COLUMNS}, writes bigint"
_WRITE_COUNT_AGGREGATES = {"writes": "sum"}

# When keyed by date alone, all locations share one row per day and only the latest record is retained.
BY_DATE = TableSpec(
    f"row_key string, {_STORED_COLUMNS}",
    keys=["row_key"],
    order=MESSAGE_ORDER,
    combine=_WRITE_COUNT_AGGREGATES,
)
BY_DATE_AND_LOCATION = TableSpec(
    _STORED_COLUMNS,
    keys=["date", "location"],
    order=MESSAGE_ORDER,
    combine=_WRITE_COUNT_AGGREGATES,
)
QUARANTINE = TableSpec(f"{MESSAGE_SCHEMA}, reason string")


class IngestPaused(Exception):
    """Raised to stop a run at a batch boundary."""


class Ingest:
    """Upserts valid records into `<folder>/weather` and appends malformed messages to `<folder>/quarantine`.

    Each key retains the record with the highest offset, regardless of processing order, so the result
    does not depend on batch boundaries. Messages with a missing metric are dropped.

    `mirror` is an optional external replica. After each batch, including retries, it receives the table's current
    rows for the keys in that batch. If `monitored` is set, batch metrics are recorded in the `progress` log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_spec: TableSpec = BY_DATE,
        mirror: OutsideTable | None = None,
        monitored: bool = False,
    ):
        self.folder = folder
        self.table = Table(spark, f"{folder}/weather", table_spec)
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE)
        self.mirror = mirror
        self.progress = ProgressLog(spark, folder) if monitored else None

    def resume(
        self, messages: DataFrame, trigger: Trigger = EVERY_TWO_SECONDS
    ) -> StreamingQuery:
        """Resume from the checkpoint, preserving the existing tables."""
        return start_foreach_batch(
            messages, self.store_batch, self._checkpoint(), trigger
        )

    def replay(
        self, messages: DataFrame, trigger: Trigger = EVERY_TWO_SECONDS
    ) -> StreamingQuery:
        """Reset the tables and reprocess the topic from the beginning with a new checkpoint."""
        self.reset()
        return self.resume(messages, trigger)

    def wait(self, query: StreamingQuery) -> None:
        """Wait for the query to terminate, logging Spark's progress reports if monitoring is enabled."""
        if self.progress:
            self.progress.watch(query)
        else:
            query.awaitTermination()

    def advance(self, messages: DataFrame, batches: int) -> None:
        """Resume from the checkpoint and stop after at most `batches` batches."""
        batches_started = 0

        def store_or_pause(batch_df: DataFrame, batch_id: BatchId) -> None:
            nonlocal batches_started
            batches_started += 1
            if batches_started > batches:
                raise IngestPaused(f"stopped as asked, before batch {batch_id.number}")
            self.store_batch(batch_df, batch_id)

        try:
            self.wait(
                start_foreach_batch(
                    messages, store_or_pause, self._checkpoint(), AVAILABLE_NOW
                )
            )
        except StreamingQueryException:
            if batches_started <= batches:
                raise

    def reset(self) -> None:
        """Clear all tables, starting with the mirror. The next run uses a new checkpoint."""
        for store in (self.mirror, self.progress, self.quarantine, self.table):
            if store:
                store.reset()

    def store_batch(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Write one batch. Each table skips committed batches, so a retry completes only the remaining writes.

        The batch is read separately for each table, which is cheaper than caching it.
        """
        rejected = rejected_messages(messages)
        if not rejected.isEmpty():
            self.quarantine.append(rejected, batch_id)
            self.quarantine.compact(COMPACT_ABOVE_PARTS)
        self.store_records(messages, batch_id)

    def store_records(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Upsert the valid records, scanning `messages` once. Each record increments its key's `writes` count."""
        with ScratchSpace() as scratch:
            if self.progress:
                summary = scratch.materialize(
                    summarise_batch(messages, self.table.layout.keys)
                )
                upserts = self.table.merge(
                    summary.filter("writes > 0").select("latest.*", "writes")
                )
            else:
                upserts = self.table.merge(
                    records(messages).selectExpr("*", "date AS row_key", "1 AS writes")
                )
            if self.mirror:
                upserts = scratch.materialize(upserts)

            self.table.append(upserts, batch_id)
            if self.mirror:
                keys = self.table.layout.keys
                affected_rows = self.table.read(among=upserts.select(*keys))
                self.mirror.append(
                    with_row_key(affected_rows, keys).select("row_key", *RECORD_FIELDS)
                )
            if self.progress:
                self.progress.add_counts(summary, upserts, batch_id)
        self.table.compact(COMPACT_ABOVE_PARTS)

    def _checkpoint(self) -> str:
        return f"{self.folder}/checkpoint-{self.table.generation()}"


def stream_ingest_by_date(
    spark: SparkSession, data_dir: str, topic: str = RAW_TOPIC
) -> DataFrame:
    """Stream a topic into an empty table keyed by date alone.

    Every run replays the topic from the beginning. Each date retains only the record with the highest offset,
    regardless of location; `date_key_overwrite_loss` measures the resulting data loss.
    """
    ingest = Ingest(spark, new_output_path(spark, "ingest"))
    ingest.replay(
        open_log_topic(spark, data_dir, topic).stream(), AVAILABLE_NOW
    ).awaitTermination()
    return ingest.table.read().select("row_key", *RECORD_FIELDS)


def stream_ingest_resumable(
    spark: SparkSession, data_dir: str, topic: str = RAW_TOPIC, batches: int = 3
) -> DataFrame:
    """Ingest by date and location in several batches, stopping after the first and resuming from the checkpoint.

    Locations do not overwrite each other, and restarts do not reprocess messages: `writes` counts each key's
    records exactly once.
    """
    folder = new_output_path(spark, "ingest")
    with open_log_topic(spark, data_dir, topic).in_batches(batches) as batched_topic:
        Ingest(spark, folder, BY_DATE_AND_LOCATION).advance(
            batched_topic.stream(), batches=1
        )
        resumed_ingest = Ingest(spark, folder, BY_DATE_AND_LOCATION)
        resumed_ingest.resume(batched_topic.stream(), AVAILABLE_NOW).awaitTermination()
    return resumed_ingest.table.read().select(*RECORD_FIELDS, *MESSAGE_ID, "writes")


def stream_ingest_progress(
    spark: SparkSession, data_dir: str, topic: str = RAW_TOPIC, batches: int = 3
) -> DataFrame:
    """Process a topic's backlog in batches, recording offsets, row counts, duration and lag for each.

    Returns one row per batch and partition. If `lag_messages` does not decrease, the ingest
    cannot keep up with that partition.
    """
    source = open_log_topic(spark, data_dir, topic)
    ingest = Ingest(spark, new_output_path(spark, "ingest"), monitored=True)
    with source.in_batches(batches) as batched_topic:
        ingest.wait(ingest.resume(batched_topic.stream(), AVAILABLE_NOW))
    return ingest.progress.report(source)
