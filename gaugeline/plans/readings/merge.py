"""Upsert new, late-arriving and corrected readings into the keyed observation table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import is_complete
from gaugeline.operators.latest import latest_per_key
from gaugeline.schemas import METRIC_COLUMNS, METRICS, READING_ORDER
from gaugeline.sources.datasets import read_archive
from gaugeline.stores.table import BatchId, TableSpec, Table
from gaugeline.workspace import new_output_path

_MERGE_KEYS = ["d", "location"]
_MERGES = "merges"

OBSERVATIONS = TableSpec(
    f"d string, location string, reading_id bigint, {METRIC_COLUMNS}, action string, merge int",
    keys=_MERGE_KEYS,
    order=["merge"],
)

# Readings received before this timestamp form the initial load; the rest form the incremental batch.
BATCH_STARTS_AT = datetime(2024, 1, 1, tzinfo=UTC)


class ObservationTable:
    """Table with one complete reading per date string and location, and the action taken by the latest merge."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, OBSERVATIONS)

    def merge(self, readings: DataFrame) -> None:
        """Upsert the latest complete reading for each key in a single commit.

        Only the days present in the incoming readings are read from the table.
        """
        merge_number = self._merges() + 1
        valid_readings = readings.filter(
            "d IS NOT NULL AND location IS NOT NULL"
        ).filter(is_complete())
        existing = self.table.read(among=valid_readings.select("d")).select(
            *_MERGE_KEYS, F.struct(*METRICS).alias("stored")
        )
        action = (
            F.when(F.isnull("stored"), "inserted")
            .when(F.col("stored") == F.struct(*METRICS), "confirmed")
            .otherwise("updated")
        )
        changes = latest_per_key(valid_readings, _MERGE_KEYS, READING_ORDER).join(
            existing, _MERGE_KEYS, "left"
        )
        self.table.append(
            changes.withColumns({"action": action, "merge": F.lit(merge_number)}),
            BatchId(_MERGES, merge_number),
        )

    def read(self) -> DataFrame:
        """Read the table. `action` is `kept` for rows that were not part of the latest merge."""
        action = F.when(F.col("merge") == self._merges(), F.col("action")).otherwise(
            "kept"
        )
        return self.table.read().withColumn("action", action).drop("merge")

    def _merges(self) -> int:
        return self.table.last_batch(_MERGES) or 0


def readings_merge(
    spark: SparkSession, data_dir: str, batch_starts_at: datetime = BATCH_STARTS_AT
) -> DataFrame:
    """Load the readings received before `batch_starts_at`, upsert the rest, and return each row with its action.

    `action` is `kept`, `inserted`, `updated`, or `confirmed` if the incoming metrics match the stored ones.
    """
    readings = read_archive(spark, data_dir)
    is_initial_load = F.col("received_at") < batch_starts_at
    observations = ObservationTable(spark, new_output_path(spark, "observations"))
    observations.merge(readings.filter(is_initial_load))
    observations.merge(readings.filter(~is_initial_load))
    return observations.read()
