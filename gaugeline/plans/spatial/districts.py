"""Yearly means by district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.means import plausible_yearly_means
from gaugeline.schemas import MEANS
from gaugeline.sources.datasets import read_archive, read_dataset

UNKNOWN_DISTRICT = "unknown"


def mean_by_district(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Average the locations' yearly means by district, weighting locations equally regardless of reading count."""
    unweighted_means = [F.avg(name).alias(name) for name in MEANS]
    return (
        plausible_yearly_means(readings)
        .join(stations.select("location", "district"), "location", "left")
        .groupBy(
            "year", F.coalesce("district", F.lit(UNKNOWN_DISTRICT)).alias("district")
        )
        .agg(
            F.count("*").alias("locations"),
            F.sum("readings").alias("readings"),
            *unweighted_means
        )
    )


def district_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly means per district, with equal weight for each location.

    Equal weighting stops a city with many gauges from dominating its district. Locations with no district
    in the stations table are assigned to `unknown`.
    """
    return mean_by_district(
        read_archive(spark, data_dir), read_dataset(spark, data_dir, "stations")
    )
