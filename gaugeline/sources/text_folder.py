"""Read and write folders of text files containing observation lines."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.text import BYTE_ORDER_MARK
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.parsing import parse_lines_lenient
from gaugeline.operators.sliced_window import SlicedWindow
from gaugeline.workspace import checkpoint, materialize, temporary_folder

EXTERNAL_TABLE = "weather"

_ROW_IN_TASK_MASK = (1 << 33) - 1


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read every line of a folder or list of files into a `line_text` column."""
    return spark.read.text(paths).select(F.col("value").alias("line_text"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write `line_text` to a new folder, in no particular order and without a shuffle."""
    line = F.col("line_text")
    # Readers strip a byte order mark (BOM) at the start of a file, so add an extra if the first line starts with one.
    is_first_line = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) == 0
    escaped_line = F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    )
    lines.select(escaped_line.otherwise(line)).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)


@contextmanager
def as_text_folder(lines: DataFrame) -> Iterator[str]:
    """Write the lines to a temporary text folder and yield its path."""
    with temporary_folder(lines.sparkSession) as temp_folder:
        write_lines(lines, f"{temp_folder}/input")
        yield f"{temp_folder}/input"


def register_external_table(
    spark: SparkSession, folder: str, name: str = EXTERNAL_TABLE
) -> DataFrame:
    """Register a folder as the temporary view `name(d, location, min_temp, max_temp, rainfall)`.

    Any existing view with that name is replaced. Dropping the view does not affect the files.
    """
    parse_lines_lenient(read_lines(spark, folder)).drop(
        "line_text"
    ).createOrReplaceTempView(name)
    return spark.table(name)


@contextmanager
def external_table(
    spark: SparkSession, folder: str, name: str = EXTERNAL_TABLE
) -> Iterator[DataFrame]:
    """Register a folder as a temporary view, and drop the view on exit."""
    df = register_external_table(spark, folder, name)
    try:
        yield df
    finally:
        spark.catalog.dropTempView(name)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` (a URI) and `arrived_at` of a folder's non-empty files without opening them."""
    files = spark.read.format("binaryFile").load(folder)
    return files.selectExpr(
        "_metadata.file_path AS file_name", "modificationTime AS arrived_at"
    )


def read_listed_files(folder: str, listing: DataFrame) -> DataFrame:
    """Read `line_text` and `arrived_at` for a subset of the files returned by `list_files`.

    Files older than the earliest one in `listing` are not opened.
    """
    min_arrival_micros = listing.agg(F.min(F.unix_micros("arrived_at"))).first()[0]
    lines = listing.sparkSession.read.text(folder)
    recent_df = lines.filter(
        F.col("_metadata.file_modification_time")
        >= F.timestamp_micros(F.lit(min_arrival_micros))
    )
    lines_with_file = recent_df.selectExpr(
        "_metadata.file_path AS file_name", "value AS line_text"
    )
    return (
        LookupTable(listing, ["file_name"])
        .join(lines_with_file)
        .select("line_text", "arrived_at")
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's lines with a `file_id`, assigned in file name order, and a `line_no`.

    `line_no` increases within a file but has gaps, so the splits of a large file can be numbered independently.
    Each split counts up from twice its byte offset, which the previous split's numbers cannot reach.
    """
    file_name_window = SlicedWindow(keys=["scheme"], order=["file_name"])
    listing = list_files(spark, folder).withColumn(
        "scheme", F.substring_index("file_name", ":", 1)
    )
    file_ids = file_name_window.row_number(
        file_name_window.slice(listing), "file_id"
    ).select("file_name", "file_id")
    raw_lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(raw_lines, "lines")
    splits = lines.groupBy("file_name", "split_start").agg(
        F.min("row_id").alias("first_row_id")
    )
    return lines.join(
        checkpoint(splits.join(file_ids, "file_name")), ["file_name", "split_start"]
    ).selectExpr(
        "file_id", "2 * split_start + row_id - first_row_id + 1 AS line_no", "line_text"
    )
