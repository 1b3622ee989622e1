"""Per-batch ingest metrics: messages read, rows written, duration and consumer lag.

Counts come from the same aggregation that deduplicates the batch. Durations and broker offsets come from
Spark's progress reports. This avoids rescanning batches or querying the topic while the ingest runs.
"""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.operators.parsing import is_valid_record, parse_lines, rejection_reason
from gaugeline.schemas import MESSAGE_ORDER, RECORD_FIELDS
from gaugeline.sources.topics import Topic
from gaugeline.stores.table import BatchId, TableSpec, Table
from gaugeline.streaming.runner import COMPACT_ABOVE_PARTS
from gaugeline.workspace import create_small_dataframe

_COUNT_COLUMNS = ("messages", "records", "rows_written", "quarantined")
_BATCH_PARTITION_KEYS = ["batch_id", "msg_partition"]

BATCH_COUNTS = TableSpec(
    ", ".join(
        f"{name} bigint"
        for name in (
            *_BATCH_PARTITION_KEYS,
            "first_offset",
            "last_offset",
            *_COUNT_COLUMNS,
        )
    )
)
BATCH_REPORTS = TableSpec(
    "batch_id bigint, finished_at timestamp, duration_ms bigint, "
    "ends array<struct<msg_partition: bigint, end_offset: bigint, lag_messages: bigint>>"
)

# Spark retains a query's last 100 progress reports, so this interval misses none with a two-second trigger.
_POLL_SECONDS = 10


def summarise_batch(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `latest` record and counts per partition and key. Messages without a valid record have a null key."""
    record = F.when(
        is_valid_record(), F.struct(*MESSAGE_ORDER, "row_key", *RECORD_FIELDS)
    )
    return (
        parse_lines(messages)
        .withColumn("row_key", F.col("date"))
        .groupBy(
            "msg_partition", F.when(is_valid_record(), F.struct(*keys)).alias("key")
        )
        .agg(
            F.max(record).alias("latest"),
            F.count(record).alias("writes"),
            F.count("*").alias("messages"),
            F.count(rejection_reason()).alias("quarantined"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def describe_report(report: dict) -> tuple:
    """Convert a Spark progress report to a `BATCH_REPORTS` row.

    Broker offsets are keyed by topic and partition; file sources have no `latestOffset`.
    """
    source = report["sources"][0]
    duration_ms = report["durationMs"]["triggerExecution"]
    partition_lags = [
        (
            int(partition),
            latest_offset,
            latest_offset - source["endOffset"][topic].get(partition, 0),
        )
        for topic, partition_offsets in (source.get("latestOffset") or {}).items()
        for partition, latest_offset in partition_offsets.items()
    ]
    finished_at = datetime.fromisoformat(report["timestamp"]) + timedelta(
        milliseconds=duration_ms
    )
    return report["batchId"], finished_at, duration_ms, partition_lags


class ProgressLog:
    """Manages the tables in `<folder>/progress`. The query writes `counts`; the thread awaiting it writes `reports`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = Table(spark, f"{folder}/progress/counts", BATCH_COUNTS)
        self.reports = Table(spark, f"{folder}/progress/reports", BATCH_REPORTS)

    def reset(self) -> None:
        self.counts.reset()
        self.reports.reset()

    def add_counts(
        self, summary: DataFrame, upserts: DataFrame, batch_id: BatchId
    ) -> None:
        """Log a batch's counts per partition. Each upserted row is attributed to the partition of its latest record."""
        combined = summary.unionByName(
            upserts.selectExpr("msg_partition", "true AS written"),
            allowMissingColumns=True,
        )
        partition_counts = combined.groupBy("msg_partition").agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("messages").alias("messages"),
            F.sum("writes").alias("records"),
            F.count("written").alias("rows_written"),
            F.sum("quarantined").alias("quarantined"),
        )
        self.counts.append(
            partition_counts.withColumn("batch_id", F.lit(batch_id.number)), batch_id
        )
        self.counts.compact(COMPACT_ABOVE_PARTS)

    def watch(self, query: StreamingQuery) -> None:
        """Poll and log Spark's progress reports until the query terminates, including on failure."""
        terminated = False
        while not terminated:
            try:
                terminated = query.awaitTermination(_POLL_SECONDS)
            finally:
                self._add_reports(query)

    def report(self, topic: Topic) -> DataFrame:
        """Return one row per batch and partition. `lag_messages` counts the partition's unread messages after the batch.

        `records` counts valid messages, and `rows_written` counts the rows left after deduplication. Durations
        and lags are null for the last batches of a run that was killed.
        """
        counts = self.counts.read()
        reports = self.reports.read()
        deliveries = topic.deliveries()
        if deliveries is None:
            partition_lags = reports.select("batch_id", F.inline("ends"))
        else:
            partition_lags = _compute_partition_lag(deliveries, counts, reports)
        return (
            counts.join(partition_lags, _BATCH_PARTITION_KEYS, "full")
            .fillna(0, _COUNT_COLUMNS)
            .join(reports.select("batch_id", "duration_ms"), "batch_id", "left")
        )

    def _add_reports(self, query: StreamingQuery) -> None:
        reports = [json.loads(progress.json) for progress in query.recentProgress]
        batch_reports = [
            report for report in reports if "addBatch" in report["durationMs"]
        ]
        new_reports = [
            report
            for report in batch_reports
            if not self.reports.has(BatchId(query.id, report["batchId"]))
        ]
        if new_reports:
            reports_df = create_small_dataframe(
                self.reports.spark,
                list(map(describe_report, new_reports)),
                BATCH_REPORTS.columns,
            )
            self.reports.append(
                reports_df.coalesce(1), BatchId(query.id, new_reports[-1]["batchId"])
            )
            self.reports.compact(COMPACT_ABOVE_PARTS)


def _compute_partition_lag(
    deliveries: DataFrame, counts: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute each partition's end offset and lag after each batch, from running totals of deliveries and reads."""
    partitions = deliveries.agg(F.collect_set("msg_partition")).scalar()
    batch_partitions = reports.select(
        "batch_id", "finished_at", F.explode(partitions).alias("msg_partition")
    )
    reads = batch_partitions.join(counts, _BATCH_PARTITION_KEYS, "left").selectExpr(
        *_BATCH_PARTITION_KEYS, "finished_at AS at", "-messages AS messages"
    )
    events = reads.unionByName(
        deliveries.withColumnRenamed("arrived_at", "at"), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("msg_partition").orderBy("at", "batch_id")
    end_offset = F.max("end_offset").over(cumulative_window)
    lag = F.sum("messages").over(cumulative_window)
    running_totals = events.select(
        *_BATCH_PARTITION_KEYS,
        end_offset.alias("end_offset"),
        lag.alias("lag_messages"),
    )
    return running_totals.filter("batch_id IS NOT NULL AND end_offset IS NOT NULL")
