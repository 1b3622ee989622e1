"""Compute split points for pre-splitting a keyed table into balanced regions before a bulk load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.metrics import is_complete
from gaugeline.operators.sliced_window import SlicedWindow
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import ScratchSpace, checkpoint

NUM_REGIONS = 16

_ROW_KEY_WINDOW = SlicedWindow(keys=["table"], order=["row_key"])


def compute_split_points(df: DataFrame, num_regions: int = NUM_REGIONS) -> DataFrame:
    """Split the distinct `row_key` values into ranges whose sizes differ by at most one.

    With fewer keys than regions, each key gets its own region. A region covers `[start_key, end_key)`. The first
    starts at the empty key and the last is unbounded, so every future key maps to a region. Ranking is
    distributed, so no task ranks more than a slice of the keys.
    """
    with ScratchSpace() as scratch:
        keys_df = scratch.materialize(
            df.selectExpr("0 AS table", "row_key")
            .filter("row_key IS NOT NULL")
            .distinct()
        )
        key_count = max(keys_df.count(), 1)
        ranked_df = _ROW_KEY_WINDOW.row_number(_ROW_KEY_WINDOW.slice(keys_df), "place")
        region = F.expr(
            f"int((place - 1) * {min(num_regions, key_count)} div {key_count}) AS region"
        )
        agg_exprs = F.min("row_key").alias("least"), F.count("*").alias("row_keys")
        ranges_df = checkpoint(ranked_df.groupBy("table", region).agg(*agg_exprs))
    return ranges_df.select(
        "region",
        F.expr("if(region = 0, '', least) AS start_key"),
        F.lead("least")
        .over(Window.partitionBy("table").orderBy("region"))
        .alias("end_key"),
        "row_keys",
    )


def store_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row keys that split a table of the archive's complete readings into 16 equally sized regions.

    The row key is `<d>-<location>`, so a correction has the same key as the original reading. Pre-splitting
    a store at these keys distributes a bulk load across all its servers.
    """
    complete_readings = read_archive(spark, data_dir).filter(is_complete())
    return compute_split_points(
        complete_readings.selectExpr("concat(d, '-', location) AS row_key")
    )
