"""Validate readings and quarantine those that fail a rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.days import utc_day
from gaugeline.functions.metrics import is_complete, is_plausible
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.series import with_day
from gaugeline.schemas import READING_SCHEMA, TEMPERATURES
from gaugeline.sources.datasets import read_archive, read_dataset
from gaugeline.stores.table import TableSpec, Table
from gaugeline.workspace import new_output_path

VALIDATED = TableSpec(
    f"{READING_SCHEMA}, broken_rules array<string>, outcome string",
    partition_by="outcome",
)


def apply_validation_rules(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Deduplicate the readings and add `broken_rules`, the names of the rules each one fails."""
    rules = {
        "bad_day": F.isnull("day"),
        "future_day": F.col("day") > utc_day("received_at"),
        "unknown_location": F.isnull("registered"),
        "missing_metric": ~is_complete(),
        "out_of_range": ~is_plausible(),
        "min_above_max": is_plausible(*TEMPERATURES) & F.expr("min_temp > max_temp"),
    }
    failed_rules = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    station_lookup = LookupTable(
        stations.select("location", F.lit(True).alias("registered")), ["location"]
    )
    joined = station_lookup.join(readings.distinct(), how="left")
    return with_day(joined).select(
        *readings.columns,
        F.array_remove(F.split(failed_rules, ","), "").alias("broken_rules"),
    )


def validate(
    readings: DataFrame, stations: DataFrame, target_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the validated readings to `target_path` and return the clean and quarantined rows.

    They are the `clean` and `quarantine` partitions of one table, written in one pass and one commit,
    so together they always contain each reading exactly once.
    """
    outcome = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantine")
    table = Table(readings.sparkSession, target_path, VALIDATED)
    table.replace(
        apply_validation_rules(readings, stations).withColumn("outcome", outcome)
    )
    validated = table.read()
    clean = validated.filter("outcome = 'clean'").drop("outcome", "broken_rules")
    quarantined = validated.filter("outcome = 'quarantine'").drop("outcome")
    return clean, quarantined


def reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive and return one row per reading and failed rule.

    A valid reading has a parseable date no later than its arrival, a registered location, and three
    plausible metrics with the minimum not exceeding the maximum.
    """
    stations = read_dataset(spark, data_dir, "stations")
    _, quarantined = validate(
        read_archive(spark, data_dir), stations, new_output_path(spark, "validated")
    )
    return quarantined.select("reading_id", F.explode("broken_rules").alias("rule"))
