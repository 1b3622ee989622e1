"""Detect storms: heavy rain at nearby stations on the same or consecutive days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import is_plausible
from gaugeline.operators.components import connected_components
from gaugeline.operators.neighbours import Neighbourhoods
from gaugeline.operators.series import daily_series
from gaugeline.sources.datasets import read_archive, read_dataset
from gaugeline.workspace import ScratchSpace, materialize

HEAVY_RAIN_MM = 10
RADIUS_KM = 50.0
MIN_LOCATIONS = 3


def find_rain_events(
    readings: DataFrame,
    stations: DataFrame,
    threshold_mm: float = HEAVY_RAIN_MM,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Return one row per connected component of heavy rain readings with at least `MIN_LOCATIONS` locations.

    Readings are connected if they are at most one day and `radius_km` apart. All readings in the same cell and day
    are connected, so they form a single node, which avoids pairwise comparisons in dense areas.
    """
    neighbourhoods = Neighbourhoods(stations, radius_km)
    daily_df = daily_series(readings, ["rainfall", "reading_id"]).filter(
        is_plausible("rainfall")
    )
    with ScratchSpace() as scratch:
        heavy_rain_df = scratch.materialize(
            neighbourhoods.place(daily_df.filter(F.col("rainfall") >= threshold_mm))
        )
        nodes_df = heavy_rain_df.withColumn("node", _build_node_struct("cell", "day"))
        events_df = (
            nodes_df.join(
                scratch.hold(
                    connected_components(_links(heavy_rain_df, neighbourhoods))
                ),
                "node",
                "left",
            )
            .groupBy(F.coalesce("component", "node").alias("event"))
            .agg(
                F.min("reading_id").alias("event_id"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
                F.count_distinct("location").alias("locations"),
                F.count("*").alias("location_days"),
                F.max("rainfall").alias("peak_rainfall"),
            )
        )
        return materialize(
            events_df.filter(F.col("locations") >= MIN_LOCATIONS).drop("event"),
            "storms",
        )


def _build_node_struct(cell_col: str, day_col: str) -> Column:
    return F.struct(F.col(cell_col).alias("cell"), F.col(day_col).alias("day"))


def _links(heavy_rain_df: DataFrame, neighbourhoods: Neighbourhoods) -> DataFrame:
    """Return the edges between nodes. For cells only partly in range, a semi join stops at each point's first match."""
    same_and_next_day = F.explode(F.array("day", F.date_add("day", 1)))
    nodes_df = heavy_rain_df.select("cell", "day").distinct()
    points_df = heavy_rain_df.select("cell", "day", "point").distinct()
    other_node_cols = ["other_cell", "other_day"]

    interior_df = (
        neighbourhoods.spread(nodes_df)
        .filter("whole")
        .withColumn("other_day", same_and_next_day)
    )
    boundary_df = (
        neighbourhoods.spread(points_df)
        .filter("NOT whole")
        .withColumn("other_day", same_and_next_day)
    )
    join_condition = F.expr(
        "other_cell = wet_cell AND other_day = wet_day"
    ) & neighbourhoods.in_reach("point", "wet_point")
    edges_df = interior_df.join(
        nodes_df.toDF(*other_node_cols), other_node_cols, "semi"
    ).unionByName(
        boundary_df.join(
            points_df.toDF("wet_cell", "wet_day", "wet_point"), join_condition, "semi"
        ).drop("point")
    )
    return edges_df.select(
        _build_node_struct("cell", "day").alias("a"),
        _build_node_struct(*other_node_cols).alias("b"),
    ).distinct()


def regional_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storms that affected three or more locations, with their duration, extent and peak rainfall.

    Readings of 10 mm or more belong to the same storm if they are at most one day and 50 km apart. Grouping is
    transitive, so a storm can span any distance. Its `event_id` is the lowest `reading_id` among its readings.
    """
    return find_rain_events(
        read_archive(spark, data_dir), read_dataset(spark, data_dir, "stations")
    )
