"""A single time series of yearly means, merged from three historical sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.days import real_day, utc_day
from gaugeline.functions.metrics import is_plausible
from gaugeline.operators.latest import latest_per_key
from gaugeline.operators.means import metric_means
from gaugeline.operators.series import drop_future_readings, plausible_days
from gaugeline.plans.means.cleaned import FULL_YEAR_DAYS
from gaugeline.plans.readings.spelling import (
    build_misspelling_lookup,
    apply_standard_spellings,
)
from gaugeline.plans.upkeep.cells import group_into_writes, select_complete_writes
from gaugeline.plans.upkeep.deduplicate import DOCUMENT_ORDER, parse_documents
from gaugeline.schemas import MEANS, METRICS
from gaugeline.sources.datasets import read_archive, read_dataset
from gaugeline.workspace import ScratchSpace, materialize

# Ordered from least to most trusted.
SOURCES = ["index", "store", "archive"]

# Years with fewer days than this are assumed to consist of misdated readings.
MIN_YEAR_DAYS = 30


def merge_yearly_sources(
    documents: DataFrame, cells: DataFrame, readings: DataFrame
) -> DataFrame:
    """Select the `source` with the best coverage per year and location, preferring the most trusted on ties.

    Coverage is capped at a full year, and a published mean counts as one. The sources are unioned, not joined.
    """
    with ScratchSpace() as scratch:
        index_df, store_df = map(
            scratch.materialize,
            (_filter_valid_documents(documents), _filter_valid_writes(cells)),
        )
        archive_df = drop_future_readings(readings)
        locations = (
            index_df.select("location")
            .union(store_df.select("location"))
            .union(archive_df.select("location"))
        )
        misspellings = build_misspelling_lookup(
            locations.groupBy("location").agg(F.count("*").alias("readings"))
        )

        latest_docs = latest_per_key(
            apply_standard_spellings(index_df, misspellings),
            ["year", "location"],
            DOCUMENT_ORDER,
        )
        store_daily = latest_per_key(
            apply_standard_spellings(store_df, misspellings),
            ["day", "location"],
            ["put_id"],
        ).filter(is_plausible())
        candidates = (
            _aggregate_yearly_means(
                plausible_days(apply_standard_spellings(archive_df, misspellings)),
                "archive",
            )
            .unionByName(_aggregate_yearly_means(store_daily, "store"))
            .unionByName(
                latest_docs.withColumn("source", F.lit("index")),
                allowMissingColumns=True,
            )
            .withColumn("coverage", F.least("days", F.lit(FULL_YEAR_DAYS)))
            .withColumn("trust", F.array_position(F.lit(SOURCES), F.col("source")))
            .filter(F.col("coverage") >= MIN_YEAR_DAYS)
        )
        selected = latest_per_key(
            candidates, ["year", "location"], ["coverage", "trust"]
        )
        is_full_year = (F.col("coverage") == FULL_YEAR_DAYS).alias("full_year")
        return materialize(
            selected.select("year", "location", "source", "days", is_full_year, *MEANS),
            "eras",
        )


def _filter_valid_documents(documents: DataFrame) -> DataFrame:
    """Keep documents with a location, three plausible means, and a valid year no later than the year indexed."""
    year_start = real_day(F.concat("year", F.lit("-01-01")))
    metric_columns = [
        F.col(mean).alias(metric) for metric, mean in zip(METRICS, MEANS, strict=True)
    ]
    return (
        parse_documents(documents)
        .filter((year_start <= utc_day("indexed_at")) & F.isnotnull("location"))
        .select(
            F.year(year_start).alias("year"),
            "location",
            *metric_columns,
            *DOCUMENT_ORDER
        )
        .filter(is_plausible())
        .withColumnsRenamed(dict(zip(METRICS, MEANS, strict=True)))
    )


def _filter_valid_writes(cells: DataFrame) -> DataFrame:
    """Keep complete writes with a valid `day` on or before the UTC date they were written."""
    writes = select_complete_writes(
        group_into_writes(cells, F.max("written_at").alias("written_at")), "written_at"
    )
    return writes.withColumn("day", real_day(F.col("date"))).filter(
        F.col("day") <= utc_day("written_at")
    )


def _aggregate_yearly_means(daily_df: DataFrame, source: str) -> DataFrame:
    grouped = daily_df.groupBy(
        F.year("day").alias("year"), "location", F.lit(source).alias("source")
    )
    return grouped.agg(F.count("*").alias("days"), *metric_means())


def yearly_means_all_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's full history of yearly means from the index, the legacy store and the archive.

    The oldest years exist only as published means, and the next only as overwritten cell versions, so no single
    source can show a trend. `days` is null for the index, whose raw observations no longer exist. Spellings are
    standardized across sources. Years with fewer than 30 days are excluded, and `full_year` requires at least 300.
    """
    documents = read_dataset(spark, data_dir, "index_documents")
    return merge_yearly_sources(
        documents,
        read_dataset(spark, data_dir, "store_cells"),
        read_archive(spark, data_dir),
    )
