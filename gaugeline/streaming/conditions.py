"""Streaming jobs for current weather conditions and record temperature alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.days import utc_day
from gaugeline.functions.metrics import null_if_implausible
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.parsing import parse_dated_records
from gaugeline.operators.series import dated_readings
from gaugeline.schemas import (
    MESSAGE_ID,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER,
    METRIC_COLUMNS,
    METRICS,
    TEMPERATURES,
)
from gaugeline.sources.datasets import read_archive
from gaugeline.sources.topics import open_log_topic
from gaugeline.stores.table import BatchId, TableSpec
from gaugeline.streaming.runner import TableJob
from gaugeline.workspace import ScratchSpace, materialize, new_output_path


class CurrentConditions(TableJob):
    """Maintains each location's record for the latest day. Earlier or future-dated records do not overwrite it."""

    layout = TableSpec(
        f"location string, day date, {METRIC_COLUMNS}, msg_time timestamp, {MESSAGE_ID_COLUMNS}",
        keys=["location"],
        order=["day", *MESSAGE_ORDER],
    )

    def changes(self, stream: DataFrame) -> DataFrame:
        return parse_dated_records(stream).filter(F.col("day") <= utc_day("msg_time"))

    def table_rows(self, changes: DataFrame) -> DataFrame:
        return self.table.merge(changes)

    def read(self) -> DataFrame:
        return self.table.read().select("location", "day", *METRICS, "msg_time")


class RecordAlerts(TableJob):
    """Emits an alert for each temperature that breaks the archive's high or low for its location and month.

    The extremes are computed and materialized when the job is initialized, so batches never scan the archive
    and streamed data never changes the thresholds.
    """

    layout = TableSpec(
        f"{MESSAGE_ID_COLUMNS}, kind string, location string, day date, value double, archive_value double"
    )

    def __init__(self, spark: SparkSession, folder: str, archive: DataFrame):
        super().__init__(spark, folder)
        extremes = (
            dated_readings(archive)
            .groupBy("location", F.month("day").alias("month"))
            .agg(
                F.max(null_if_implausible("max_temp")).alias("highest"),
                F.min(null_if_implausible("min_temp")).alias("lowest"),
            )
        )
        self.extremes = LookupTable(
            materialize(extremes, "extremes"), ["location", "month"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return parse_dated_records(stream).selectExpr(
            *MESSAGE_ID, "location", "day", "month(day) AS month", *TEMPERATURES
        )

    def store(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Append alerts. Extremes too large to broadcast are first filtered to the batch's keys to avoid a shuffle."""
        if self.extremes.fits_broadcast:
            self.table.append(_detect_alerts(changes, self.extremes), batch_id)
            return
        join_keys = self.extremes.keys
        with ScratchSpace() as scratch:
            observations = scratch.materialize(changes)
            batch_extremes = LookupTable(
                observations.select(*join_keys).distinct(), join_keys
            ).join(self.extremes.table, "semi")
            self.table.append(
                _detect_alerts(
                    observations,
                    LookupTable(scratch.materialize(batch_extremes), join_keys),
                ),
                batch_id,
            )


def _detect_alerts(observations: DataFrame, extremes: LookupTable) -> DataFrame:
    unpivot_expr = "stack(2, 'high', max_temp, highest, 'low', min_temp, lowest) AS (kind, value, archive_value)"
    # Spark orders NaN above every number, so exclude it to avoid false record highs.
    breaks_record = "NOT isnan(value) AND if(kind = 'high', value > archive_value, value < archive_value)"
    return (
        extremes.join(observations)
        .selectExpr(*MESSAGE_ID, "location", "day", unpivot_expr)
        .filter(breaks_record)
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each location's most recent observation.

    Records are ordered by observation date, not arrival time. A record dated after it was sent is ignored,
    because it would block updates for its location until that date.
    """
    job = CurrentConditions(spark, new_output_path(spark, "conditions"))
    return job.catch_up(open_log_topic(spark, data_dir).stream())


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a streamed temperature breaks the archive's record for its location and month.

    `kind` is `high` for a maximum and `low` for a minimum. Each alert is emitted once, even across restarts.
    """
    job = RecordAlerts(
        spark, new_output_path(spark, "alerts"), read_archive(spark, data_dir)
    )
    return job.catch_up(open_log_topic(spark, data_dir).stream())
