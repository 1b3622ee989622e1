"""Nightly batch jobs that publish a text folder's yearly means to a keyed table and a document index."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.operators.means import mean_by_year_and_location
from gaugeline.schemas import MEAN_COLUMNS, MEANS
from gaugeline.sources.datasets import read_dataset
from gaugeline.sources.text_folder import as_text_folder, external_table
from gaugeline.stores.connector import OutsideTable, Sink
from gaugeline.stores.table import TableSpec, Table
from gaugeline.workspace import checkpoint, new_output_path

GROUP_COLUMNS = f"year string, location string, {MEAN_COLUMNS}"
DOCUMENT_FIELDS = ("year", "location", *MEANS)

STATS = TableSpec(f"row_key string, {GROUP_COLUMNS}", keys=["row_key"])
MEAN_DOCUMENTS = TableSpec(GROUP_COLUMNS, file_format="json")
REJECTED_GROUPS = TableSpec(f"{GROUP_COLUMNS}, reason string")

# Default names of the keyed table and of the document index.
STATS_TABLE = "stats"
MEANS_INDEX = "test2"


class StoreMismatchError(RuntimeError):
    """Raised when a row in the keyed table has no matching document in the index."""


def rebuild_keyed_table(
    spark: SparkSession,
    input_folder: str,
    target_path: str,
    external_store: OutsideTable | None = None,
) -> Table:
    """Overwrite the keyed table at `target_path`, and `external_store` if given, with a folder's yearly means.

    Groups with a null or already taken row key are written to `<target_path>_rejected` with the reason.
    The external store is truncated only after the new rows have been computed.
    """
    if external_store:
        external_store.check_reset()
    means = _compute_keyed_means(spark, input_folder)
    if external_store:
        external_store.reset()
        external_store.append(
            means.filter("reason IS NULL").select("row_key", *DOCUMENT_FIELDS)
        )
    return _write_keyed_table(means, target_path)


def append_documents(
    spark: SparkSession, input_folder: str, index_sink: Sink, rejected_sink: Sink
) -> None:
    """Append a folder's yearly means to an index. Not idempotent: documents have no ID, so a rerun duplicates them."""
    means = checkpoint(
        _compute_folder_means(spark, input_folder).withColumn(
            "reason", _null_key_reason()
        )
    )
    rejected_sink.append(
        means.filter("reason IS NOT NULL").select(*DOCUMENT_FIELDS, "reason")
    )
    index_sink.append(means.filter("reason IS NULL").select(*DOCUMENT_FIELDS))


def publish_to_table_and_index(
    spark: SparkSession, input_folder: str, table_path: str, index_path: str
) -> DataFrame:
    """Publish the same rollup to both stores and return the result of `compare_stores`.

    Each write is a full overwrite, so a job that fails between the writes is safe to rerun.
    """
    means = _compute_keyed_means(spark, input_folder)
    table = _write_keyed_table(means, table_path)
    index = Table(spark, index_path, MEAN_DOCUMENTS)
    index.replace(means.filter("row_key IS NOT NULL"))
    return compare_stores(table.read(), index.read())


def compare_stores(table_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Left-join `row_key` onto the documents. Raise `StoreMismatchError` if a table row has no matching document."""
    unmatched_row = table_rows.join(documents, list(DOCUMENT_FIELDS), "anti").first()
    if unmatched_row:
        raise StoreMismatchError(
            f"no document equals the stored row {unmatched_row.row_key!r}"
        )
    return documents.join(
        table_rows.select("year", "location", "row_key"), ["year", "location"], "left"
    )


def get_rejected_groups_table(spark: SparkSession, target_path: str) -> Table:
    """Return the table of groups rejected from the store at `target_path`."""
    return Table(spark, f"{target_path.rstrip('/')}_rejected", REJECTED_GROUPS)


def _compute_folder_means(spark: SparkSession, input_folder: str) -> DataFrame:
    with external_table(spark, input_folder) as observations:
        return mean_by_year_and_location(observations).select(*DOCUMENT_FIELDS)


def _null_key_reason() -> Column:
    return F.when(F.isnull("year"), "null_year").when(
        F.isnull("location"), "null_location"
    )


def _compute_keyed_means(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute a folder's means with a `row_key`, plus a rejection `reason` for groups that cannot be stored.

    Row keys can collide: year `20` at `0-X` has the same key as year `20-0` at `X`. The longer year string
    takes precedence. A year has at most four characters, so each window partition holds only a few groups.
    """
    # Partition by year and location so that groups with a null row key do not all land in one window partition.
    row_key_window = Window.partitionBy(
        F.concat_ws("-", "year", "location"), F.isnull("row_key")
    )
    max_year_length = F.max(F.length("year")).over(row_key_window)
    return checkpoint(
        _compute_folder_means(spark, input_folder)
        .withColumn("row_key", F.concat("year", F.lit("-"), "location"))
        .withColumn(
            "reason",
            _null_key_reason().when(
                F.length("year") < max_year_length, "row_key_taken"
            ),
        )
    )


def _write_keyed_table(means: DataFrame, target_path: str) -> Table:
    spark = means.sparkSession
    get_rejected_groups_table(spark, target_path).replace(
        means.filter("reason IS NOT NULL")
    )
    table = Table(spark, target_path, STATS)
    table.replace(means.filter("reason IS NULL"))
    return table


def yearly_means_to_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the text folder per year and location, and rebuild the keyed table from the result.

    Only lines with three numeric metrics are included. The row key is `<year>-<location>`; groups with a null
    key component, or whose key is taken by another group, are written to the rejected table with the reason.
    """
    with as_text_folder(read_dataset(spark, data_dir, "weather_lines")) as folder:
        return rebuild_keyed_table(
            spark, folder, f"{new_output_path(spark, 'tables')}/{STATS_TABLE}"
        ).read()


def yearly_means_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the text folder per year and location, and append the result to a document index.

    Each group becomes a five-field JSON document for dashboards to search. Groups with a null year
    or location are written to the rejected table.
    """
    index = Table(
        spark, f"{new_output_path(spark, 'indexes')}/{MEANS_INDEX}", MEAN_DOCUMENTS
    )
    with as_text_folder(read_dataset(spark, data_dir, "weather_lines")) as folder:
        append_documents(
            spark, folder, index, get_rejected_groups_table(spark, index.path)
        )
    return index.read()


def yearly_means_to_both_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one rollup of the text folder to the keyed table and the index, and check their consistency.

    The folder is read only once. `row_key` is null for a document whose key is taken by another group.
    """
    output_dir = new_output_path(spark, "stores")
    with as_text_folder(read_dataset(spark, data_dir, "weather_lines")) as folder:
        return publish_to_table_and_index(
            spark, folder, f"{output_dir}/{STATS_TABLE}", f"{output_dir}/{MEANS_INDEX}"
        )
