"""Audit the station register against the reported readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.geo import has_valid_coordinates
from gaugeline.operators.lookup import LookupTable
from gaugeline.sources.datasets import read_archive, read_dataset

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def audit_register(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per location and `problem`, with its number of `readings` and when the last was received.

    Readings are aggregated before the join, and duplicate coordinates are found by counting rather than pairwise.
    """
    reading_stats_df = (
        readings.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(
            F.count("*").alias("readings"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    geolocated_df = stations.filter(has_valid_coordinates()).select(
        "location", *_COORDINATE_COLUMNS
    )
    duplicate_coordinates = LookupTable(
        geolocated_df.groupBy(*_COORDINATE_COLUMNS).count().filter("count > 1"),
        _COORDINATE_COLUMNS,
    )
    colocated_df = duplicate_coordinates.join(geolocated_df).select(
        "location", F.lit(True).alias("shares_spot")
    )

    registered_df = stations.select(
        "location",
        "district",
        F.coalesce(has_valid_coordinates(), F.lit(False)).alias("placed"),
    )
    problem_conditions = {
        "unlisted": F.isnull("placed"),
        "silent": F.isnull("readings"),
        "no_position": ~F.col("placed"),
        "no_district": F.isnotnull("placed") & F.isnull("district"),
        "shared_position": F.col("shares_spot"),
    }
    problems = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    return (
        registered_df.join(colocated_df, "location", "left")
        .join(reading_stats_df, "location", "full")
        .withColumn("problem", F.explode(problems))
        .select(
            "location",
            "problem",
            F.zeroifnull("readings").alias("readings"),
            "last_received_at",
        )
    )


def station_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality problems in the station register and the number of readings each affects.

    The map, district and neighbour jobs silently drop readings that the register cannot locate. A location is
    flagged as `unlisted`, `silent` (no readings), `no_position`, `no_district` or `shared_position`.
    """
    return audit_register(
        read_dataset(spark, data_dir, "stations"), read_archive(spark, data_dir)
    )
