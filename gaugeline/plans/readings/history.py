"""Version history (SCD Type 2) of the readings for each day and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.sliced_window import SlicedWindow
from gaugeline.schemas import METRICS, READING_ORDER
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import materialize

_ARRIVAL_ORDER_WINDOW = SlicedWindow(keys=["d", "location"], order=READING_ORDER)


def build_version_history(readings: DataFrame) -> DataFrame:
    """Return the readings that changed their day's metrics, each with a version number and validity interval.

    All gauges in a city share the same day and location key, so even a single key is sliced to handle skew.
    Duplicates of a reading cannot be split across slices, so they are dropped first.
    """
    deduplicated = _ARRIVAL_ORDER_WINDOW.slice(
        readings.filter("d IS NOT NULL AND location IS NOT NULL")
    ).distinct()
    with_previous = _ARRIVAL_ORDER_WINDOW.lag(deduplicated, METRICS, "previous")
    changes = materialize(
        with_previous.filter(~F.col("previous").eqNullSafe(F.struct(*METRICS))).drop(
            "previous"
        ),
        "changes",
    )
    versions = _ARRIVAL_ORDER_WINDOW.row_number_and_lead(
        changes, "version", ["received_at"], "next"
    )
    return versions.selectExpr(
        "d",
        "location",
        "version",
        "reading_id",
        *METRICS,
        "received_at AS valid_from",
        "next.received_at AS valid_to"
    )


def reading_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the reading for each day and location, with its validity interval.

    A reading with unchanged metrics does not create a version. The current version has a null `valid_to`.
    This supports point-in-time queries, which a keyed table cannot answer because it overwrites old values.
    """
    return build_version_history(read_archive(spark, data_dir))
