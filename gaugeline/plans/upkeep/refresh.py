"""Refresh all external stores in a single run."""

from pyspark.sql import SparkSession

from gaugeline.plans.means.publish import (
    MEANS_INDEX,
    STATS_TABLE,
    append_documents,
    rebuild_keyed_table,
    get_rejected_groups_table,
)
from gaugeline.sources.topics import Topic
from gaugeline.stores.connector import OutsideTable, Sink
from gaugeline.streaming.ingest import Ingest
from gaugeline.streaming.runner import AVAILABLE_NOW


def refresh_stores(
    spark: SparkSession,
    input_folder: str,
    topic: Topic,
    work_folder: str,
    observations: OutsideTable,
    means: OutsideTable,
    index: Sink,
) -> None:
    """Replay a topic into `observations`, rebuild `means` from a text folder, and append those means to `index`.

    Both tables are truncated, while the index keeps its existing documents. Nothing is written unless both
    tables pass the reset check. The jobs store their internal tables and rejected records in `work_folder`.
    """
    observations.check_reset()
    means.check_reset()
    Ingest(spark, f"{work_folder}/ingest", mirror=observations).replay(
        topic.stream(), AVAILABLE_NOW
    ).awaitTermination()
    rebuild_keyed_table(spark, input_folder, f"{work_folder}/{STATS_TABLE}", means)
    append_documents(
        spark,
        input_folder,
        index,
        get_rejected_groups_table(spark, f"{work_folder}/{MEANS_INDEX}"),
    )
