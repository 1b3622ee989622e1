"""Cluster locations into climate types with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import is_plausible
from gaugeline.operators.fitting import fit_to_convergence
from gaugeline.operators.means import metric_means
from gaugeline.schemas import MEANS
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import checkpoint

CLIMATE_TYPES = 5
MIN_READINGS = 300

# A standard deviation below this is floating-point error in a constant feature.
_ZERO_SPREAD_THRESHOLD = 1e-12


def compute_long_term_means(
    readings: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Compute the metric means of each location with at least `min_readings` plausible readings."""
    return (
        readings.filter("location IS NOT NULL")
        .filter(is_plausible())
        .groupBy("location")
        .agg(F.count("*").alias("readings"), *metric_means())
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_locations(
    means: DataFrame, num_clusters: int = CLIMATE_TYPES, seed: int = 0
) -> DataFrame:
    """Add a `cluster` column by running k-means to convergence on the standardised means."""
    means = checkpoint(means)
    count, *stats = means.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in MEANS)
    ).first()
    if not count:
        return means.withColumn("cluster", F.lit(0))
    standardised = [
        (F.col(name) - mean) / stddev if stddev > _ZERO_SPREAD_THRESHOLD else F.lit(0.0)
        for name, (mean, stddev) in zip(MEANS, stats, strict=True)
    ]
    features_df = means.withColumn("features", array_to_vector(F.array(*standardised)))
    model = fit_to_convergence(
        KMeans(
            k=num_clusters, seed=seed, initSteps=4, tol=1e-3, predictionCol="cluster"
        ),
        features_df,
    )
    return model.transform(features_df).drop("features")


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the locations into five climate types by their three long-term means.

    The means are standardised first so that rainfall and temperature are on the same scale. A location needs
    at least 300 plausible readings. Cluster IDs are arbitrary.
    """
    return cluster_locations(compute_long_term_means(read_archive(spark, data_dir)))
