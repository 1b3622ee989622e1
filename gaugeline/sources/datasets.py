"""Batch and streaming readers for the named Parquet datasets at `<data_dir>/<name>.parquet`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.files import FileSystem

SCHEMAS = {
    "weather_lines": schemas.LINE_SCHEMA,
    "input_files": schemas.INPUT_FILE_SCHEMA,
    "weather_messages": schemas.MESSAGE_SCHEMA,
    "weather_readings": schemas.READING_SCHEMA,
    "store_cells": schemas.STORE_CELL_SCHEMA,
    "index_documents": schemas.INDEX_DOCUMENT_SCHEMA,
    "stations": schemas.STATION_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 256 << 20

# By default, a file stream silently skips new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "100000d"


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, which avoids a schema inference job."""
    return read_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the long-term archive of readings, which is typed but not cleaned."""
    return read_dataset(spark, data_dir, "weather_readings")


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a file stream, including files that arrive later."""
    return stream_parquet(
        spark, dataset_path(data_dir, name), SCHEMAS[name], default_batch_bytes(spark)
    )


def default_batch_bytes(spark: SparkSession) -> int:
    """Return a micro-batch size that saturates the cluster while committing a large backlog incrementally."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read Parquet from a single file, a folder (recursively), or a Hive-style partitioned folder."""
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=not is_partitioned(spark, path), **(options or {})
    )
    return _select_declared_columns(reader.parquet(path), schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the same inputs as `read_parquet`, oldest file first.

    Each micro-batch is capped at `batch_bytes` but always includes at least one file.
    """
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )
    reader = reader.options(
        recursiveFileLookup=not is_partitioned(spark, path), **(options or {})
    )
    if FileSystem(spark, path).is_file(path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return _select_declared_columns(reader.parquet(path), schema)


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Check for `column=value` subfolders. Spark cannot combine partition discovery with recursive file lookup."""
    return FileSystem(spark, path).last_name(f"{path}/*=*") is not None


def _select_declared_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order, since Spark moves partition columns to the end and adds undeclared ones."""
    return df.selectExpr(*(column_ddl.split()[0] for column_ddl in schema.split(",")))
