"""Helpers for running streaming queries with exactly-once batch writes."""

from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.session import default_settings
from gaugeline.stores.table import BatchId, TableSpec, Table

Trigger = Mapping[str, str | bool]

EVERY_TWO_SECONDS: Trigger = {"processingTime": "2 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Each batch adds a part to its table. As the only writer, the query compacts the table above this many parts.
COMPACT_ABOVE_PARTS = 500

# There is no watermark, so state grows without bound and is stored on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], None],
    checkpoint_path: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that passes each batch of new or updated rows to `batch_handler`. Retries reuse the `BatchId`."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint, so it has the same lifetime as the batch numbers.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, BatchId(query_id, batch_number))

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session's settings when it starts.
    with default_settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint_path).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def drain_batch(batch_df: DataFrame) -> None:
    """Run an already written batch through the noop sink. Spark commits state only if the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


class TableJob:
    """Base class for streaming jobs that maintain `<folder>/table`. Subclasses define the transformations."""

    layout: ClassVar[TableSpec]

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = Table(spark, f"{folder}/table", self.layout)

    def changes(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        raise NotImplementedError

    def table_rows(self, changes: DataFrame) -> DataFrame:
        """Convert one batch of `changes` to table rows, one per key."""
        return changes

    def store(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Write a batch that has not yet been committed to the table."""
        self.table.append(self.table_rows(changes), batch_id)

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(
        self, stream: DataFrame, trigger: Trigger = EVERY_TWO_SECONDS
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        return start_foreach_batch(
            self.changes(stream), self._store_once, f"{self.folder}/checkpoint", trigger
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream, AVAILABLE_NOW).awaitTermination()
        return self.read()

    def _store_once(self, changes: DataFrame, batch_id: BatchId) -> None:
        if self.table.has(batch_id):
            drain_batch(changes)
        else:
            self.store(changes, batch_id)
            self.table.compact(COMPACT_ABOVE_PARTS)
