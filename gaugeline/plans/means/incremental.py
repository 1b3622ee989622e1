"""Incremental yearly means: ingest new files without reprocessing old ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.days import utc_day
from gaugeline.functions.metrics import is_complete
from gaugeline.functions.text import year_prefix
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.means import (
    SUMS_SCHEMA,
    SUM_COLUMN_NAMES,
    means_from_sums,
    metric_sums,
)
from gaugeline.operators.parsing import parse_lines_lenient
from gaugeline.sources.datasets import read_dataset
from gaugeline.sources.text_folder import list_files, read_listed_files
from gaugeline.stores.table import BatchId, TableSpec, Table
from gaugeline.workspace import checkpoint, new_output_path

RUNNING_SUMS = TableSpec(
    f"year string, location string, lines bigint, {SUMS_SCHEMA}, last_run int",
    keys=["year", "location"],
    combine={**dict.fromkeys(["lines", *SUM_COLUMN_NAMES], "sum"), "last_run": "max"},
)

_LOADS = "loads"


class IncrementalMeans:
    """Running sums per year and location, with a ledger of ingested files.

    A load has two steps that share a batch id: `claim` records its files in the ledger, and `settle` commits
    the load by upserting their sums. If the job fails in between, the next run commits the pending load
    first, so every file is counted exactly once. Files are identified by the `key` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str = "file_name",
        key_type: str = "string",
    ):
        self.key = key
        self.sums = Table(spark, f"{folder}/sums", RUNNING_SUMS)
        ledger_spec = TableSpec(f"{key} {key_type}, arrived_at timestamp, load bigint")
        self.ledger = Table(spark, f"{folder}/loaded_files", ledger_spec)

    def unclaimed(self, listing: DataFrame) -> DataFrame:
        """Return the files in `listing` that are not yet in the ledger."""
        return listing.join(self.ledger.read(), self.key, "anti")

    def claim(self, files: DataFrame) -> None:
        """Start a load by recording `files`, which must be `unclaimed`, in the ledger."""
        if self.has_open_claim():
            raise RuntimeError("the last load must be settled before another begins")
        batch_id = BatchId(_LOADS, self._last_load().number + 1)
        self.ledger.append(files.withColumn("load", F.lit(batch_id.number)), batch_id)

    def has_open_claim(self) -> bool:
        batch_id = self._last_load()
        return batch_id.number > 0 and not self.sums.has(batch_id)

    def claimed_files(self) -> DataFrame:
        """Return the files claimed by the latest load, with their `arrived_at`."""
        return (
            self.ledger.read()
            .filter(F.col("load") == self._last_load().number)
            .drop("load")
        )

    def settle(self, sums: DataFrame) -> None:
        """Commit the load by upserting the `aggregate_lines` output for the claimed files."""
        self.sums.upsert(sums, self._last_load())

    def read(self) -> DataFrame:
        """Return the current means. `last_run` is the latest arrival year that contributed to a group."""
        return self.sums.read().select(
            "year", "location", "lines", *means_from_sums("lines"), "last_run"
        )

    def _last_load(self) -> BatchId:
        return BatchId(_LOADS, self.ledger.last_batch(_LOADS) or 0)


def aggregate_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` and sum the metrics per year, location and `last_run` (the UTC year of `arrived_at`)."""
    return (
        parse_lines_lenient(lines)
        .filter(is_complete())
        .filter("d IS NOT NULL AND location IS NOT NULL")
        .groupBy(
            year_prefix("d").alias("year"),
            "location",
            _arrival_year().alias("last_run"),
        )
        .agg(F.count("*").alias("lines"), *metric_sums())
    )


def load_new_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> IncrementalMeans:
    """Ingest new text files, identified by path, from a directory. Previously loaded files are not read."""
    means = IncrementalMeans(spark, output_dir)
    if means.has_open_claim():
        means.settle(
            aggregate_lines(read_listed_files(input_dir, means.claimed_files()))
        )
    means.claim(means.unclaimed(list_files(spark, input_dir)))
    means.settle(aggregate_lines(read_listed_files(input_dir, means.claimed_files())))
    return means


def load_year_by_year(
    listing: DataFrame, lines: DataFrame, output_dir: str
) -> IncrementalMeans:
    """Backfill from a table of lines, with one load per UTC arrival year, oldest first.

    The table cannot be read file by file, so all new lines are aggregated in one pass shared by every load.
    """
    means = IncrementalMeans(lines.sparkSession, output_dir, "file_id", "bigint")
    if means.has_open_claim():
        means.settle(
            aggregate_lines(_filter_lines_by_files(means.claimed_files(), lines))
        )

    new_files = checkpoint(means.unclaimed(listing).select("file_id", "arrived_at"))
    new_sums = checkpoint(aggregate_lines(_filter_lines_by_files(new_files, lines)))
    for (year,) in sorted(new_files.select(_arrival_year()).distinct().collect()):
        means.claim(new_files.filter(_arrival_year() == year))
        means.settle(new_sums.filter(F.col("last_run") == year))
    return means


def _arrival_year() -> Column:
    return F.year(utc_day("arrived_at"))


def _filter_lines_by_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    return LookupTable(files, ["file_id"]).join(lines)


def yearly_means_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly means incrementally in order of arrival, counting each file exactly once.

    The result matches a full recompute over all listed files, even after a restart. A redelivered file
    has a new id and is counted again.
    """
    listing = read_dataset(spark, data_dir, "input_files")
    lines = read_dataset(spark, data_dir, "weather_lines")
    return load_year_by_year(
        listing, lines, new_output_path(spark, "incremental")
    ).read()
