"""Detect and standardise spelling variants that split one location into several groups."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.text import trim_blanks
from gaugeline.operators.lookup import LookupTable
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import checkpoint


def normalise_spelling(location: Column | str) -> Column:
    """Trim a location name, normalise it to Unicode NFC and convert it to lower case."""

    # Spark has no Unicode normalisation. The UDF is nested so that executors do not need this package installed.
    @F.pandas_udf("string")
    def normalise_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name).lower(), na_action="ignore"
        )

    return normalise_names(trim_blanks(location))


def count_spellings(readings: DataFrame) -> DataFrame:
    """Count the distinct readings for each non-null `location` spelling."""
    readings_with_location = readings.where("location IS NOT NULL")
    return readings_with_location.groupBy("location").agg(
        F.count_distinct("reading_id").alias("readings")
    )


def build_spelling_map(spelling_counts: DataFrame) -> DataFrame:
    """Map each spelling that has variants to the variant with the most readings."""
    spellings = checkpoint(
        spelling_counts.withColumn("folded", normalise_spelling("location"))
    ).where("folded != ''")
    variant_groups = spellings.groupBy("folded").agg(
        F.count("*").alias("variants"),
        F.min_by("location", F.struct(-F.col("readings"), "location")).alias(
            "standard_location"
        ),
    )
    return spellings.join(variant_groups.where("variants > 1"), "folded").select(
        "location", "standard_location", "readings"
    )


def build_misspelling_lookup(spelling_counts: DataFrame) -> LookupTable:
    """Build a lookup table from each non-standard spelling to its `standard_location`."""
    variants = (
        build_spelling_map(spelling_counts)
        .where("location != standard_location")
        .drop("readings")
    )
    return LookupTable(checkpoint(variants), ["location"])


def apply_standard_spellings(df: DataFrame, spelling_lookup: LookupTable) -> DataFrame:
    """Replace each `location` with its standard spelling and add a `respelled` flag."""
    joined = spelling_lookup.join(df, how="left")
    updates = {
        "location": F.coalesce("standard_location", "location"),
        "respelled": F.isnotnull("standard_location"),
    }
    return joined.withColumns(updates).drop("standard_location")


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spellings that differ only in padding, case or Unicode form, each with its standard spelling.

    The rollups group by the exact location string, so each variant splits readings off into a separate group.
    """
    return build_spelling_map(count_spellings(read_archive(spark, data_dir)))
