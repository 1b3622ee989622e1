"""Load document indexes by copying a full table or upserting means by deterministic document ID."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.means import mean_by_year_and_location
from gaugeline.schemas import MEAN_COLUMNS
from gaugeline.sources.datasets import dataset_path, read_archive
from gaugeline.stores.table import TableSpec, Table
from gaugeline.workspace import new_output_path

MEANS_BY_ID = TableSpec(
    f"doc_id string, year string, location string, {MEAN_COLUMNS}, revision int",
    keys=["doc_id"],
    combine={"revision": "sum"},
    file_format="json",
)

# Cutoff for the initial load of the means, which uses only readings received before this time.
FIRST_PUBLISHED_AT = datetime(2024, 1, 1, tzinfo=UTC)


def copy_to_index(source_df: DataFrame, index_path: str) -> Table:
    """Append one JSON document per row, with one field per column, creating the index if it does not exist."""
    schema_ddl = ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in source_df.dtypes
    )
    index = Table(
        source_df.sparkSession, index_path, TableSpec(schema_ddl, file_format="json")
    )
    index.append(source_df)
    return index


def document_id() -> Column:
    """Hash `year` and `location` into a fixed-length ID. The year is length-prefixed to keep the key unambiguous."""
    return F.sha2(F.concat_ws(":", F.length("year"), "year", "location"), 256)


def upsert_yearly_means(readings: DataFrame, index_path: str) -> Table:
    """Upsert yearly means by document ID, replacing existing documents and incrementing their `revision`."""
    means = mean_by_year_and_location(
        readings.filter("d IS NOT NULL AND location IS NOT NULL")
    )
    index = Table(readings.sparkSession, index_path, MEANS_BY_ID)
    index.append(means.withColumns({"doc_id": document_id(), "revision": F.lit(1)}))
    return index


def orders_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the relational orders table into a document index losslessly.

    The JSON round trip preserves nulls, 64-bit keys, NaN and microsecond precision.
    """
    return copy_to_index(
        spark.read.parquet(dataset_path(data_dir, "orders")),
        new_output_path(spark, "orders"),
    ).read()


def index_upsert_by_id(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_PUBLISHED_AT
) -> DataFrame:
    """Load the yearly means as of `first_run_at`, then upsert the current means by document ID.

    The ID is derived from the year and location, so the second run creates no duplicates. `revision` counts
    the runs that wrote a document.
    """
    readings = read_archive(spark, data_dir)
    index_path = new_output_path(spark, "index")
    upsert_yearly_means(
        readings.filter(F.col("received_at") < first_run_at), index_path
    )
    return upsert_yearly_means(readings, index_path).read()
