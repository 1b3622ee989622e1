"""Default Spark session settings. They do not affect results, and cluster configuration takes precedence."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already configured, and unset them on exit."""
    current_conf = spark.conf.getAll
    missing_settings = {
        key: value for key, value in settings.items() if key not in current_conf
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


@contextmanager
def job_session(app_name: str) -> Iterator[SparkSession]:
    """Yield the session for a command-line job. The master and resources are configured through `spark-submit`."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    with default_settings(spark, DEFAULT_SETTINGS):
        yield spark
