"""Interpolate yearly means onto a grid and publish them as map documents."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.geo import EARTH_RADIUS_KM, great_circle_distance_km, to_point
from gaugeline.operators.columns import with_pushdown_barrier
from gaugeline.operators.means import plausible_yearly_means
from gaugeline.operators.neighbours import geolocated_stations
from gaugeline.schemas import MEAN_COLUMNS, MEANS
from gaugeline.sources.datasets import read_archive, read_dataset
from gaugeline.stores.table import TableSpec, Table
from gaugeline.workspace import new_output_path

NODES_PER_DEGREE = 2
RADIUS_KM = 75.0

# Distances are clamped to this minimum, which caps the weight of stations very close to a node.
_MIN_DISTANCE_KM = 1.0

MAP_DOCUMENTS = TableSpec(
    f"year int, position struct<lat: double, lon: double>, locations bigint, {MEAN_COLUMNS}",
    file_format="json",
)


def find_nodes_within_radius(
    stations: DataFrame,
    radius_km: float = RADIUS_KM,
    nodes_per_degree: int = NODES_PER_DEGREE,
) -> DataFrame:
    """Return the grid nodes near each station, with `latitude`, `longitude` and `km`. The poles are excluded.

    Candidate nodes are generated from each station's bounding box, so the full grid is never built.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM
    max_row = 90 * nodes_per_degree - 1
    n_columns = 360 * nodes_per_degree
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    south = F.floor((latitude - math.degrees(angular_radius)) * nodes_per_degree)
    north = F.ceil((latitude + math.degrees(angular_radius)) * nodes_per_degree)

    # A circle that covers a pole spans every longitude.
    sin_half_width = math.sin(angular_radius) / F.cos(F.radians(latitude))
    half_width = F.when(
        sin_half_width < 1, F.degrees(F.asin(sin_half_width))
    ).otherwise(180.0)
    west = F.floor((longitude - half_width) * nodes_per_degree)
    east = F.least(
        F.ceil((longitude + half_width) * nodes_per_degree), west + (n_columns - 1)
    )

    nodes_df = (
        geolocated_stations(stations)
        .withColumn("row", F.explode(F.sequence(south, north)))
        .filter(F.abs("row") <= max_row)
        .withColumn("column", F.explode(F.sequence(west, east)))
        .select(
            "location",
            "point",
            (F.col("row") / nodes_per_degree).alias("latitude"),
            (
                F.pmod(F.col("column") + n_columns // 2, n_columns) / nodes_per_degree
                - 180
            ).alias("longitude"),
        )
    )
    nodes_df = with_pushdown_barrier(nodes_df, node=to_point("latitude", "longitude"))
    return (
        nodes_df.withColumn("km", great_circle_distance_km("point", "node"))
        .filter(F.col("km") <= radius_km)
        .drop("point", "node")
    )


def interpolate_to_grid(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Average the nearby locations' means per year and node, weighted by inverse squared distance."""
    weighted_means = [
        F.expr(f"sum({mean} * weight) / sum(weight)").alias(mean) for mean in MEANS
    ]
    return (
        plausible_yearly_means(readings)
        .join(find_nodes_within_radius(stations), "location")
        .withColumn("weight", F.pow(F.greatest("km", F.lit(_MIN_DISTANCE_KM)), -2.0))
        .groupBy("year", "latitude", "longitude")
        .agg(F.count("*").alias("locations"), *weighted_means)
    )


def publish_map(readings: DataFrame, stations: DataFrame, index_path: str) -> Table:
    """Overwrite the index with the interpolated grid. `position` is formatted as a geo point."""
    position = F.expr("struct(latitude AS lat, longitude AS lon)")
    index = Table(readings.sparkSession, index_path, MAP_DOCUMENTS)
    index.replace(
        interpolate_to_grid(readings, stations).withColumn("position", position)
    )
    return index


def map_grid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stations' yearly means on a half-degree grid, one document per year and node.

    Each node is interpolated from the stations within 75 km by inverse distance weighting. Nodes with no station in
    range are omitted, so areas without measurements stay blank on the map.
    """
    stations = read_dataset(spark, data_dir, "stations")
    index = publish_map(
        read_archive(spark, data_dir), stations, new_output_path(spark, "map")
    )
    return index.read().selectExpr(
        "year",
        "position.lat AS latitude",
        "position.lon AS longitude",
        "locations",
        *MEANS,
    )
