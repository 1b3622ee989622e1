"""Intermediate storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Self
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NARROW_ROWS_PER_FILE = 250_000

# Maps each materialized DataFrame still in use to the FileSystem that created its folder and may delete it.
_owners: WeakKeyDictionary[DataFrame, FileSystem] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured unless Spark runs in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = _get_local_temp_folder().name
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the temporary folder used in local mode, which is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="gaugeline-", ignore_cleanup_errors=True)


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for output that must remain available to the caller."""
    return f"{get_checkpoint_folder(spark)}/gaugeline/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder and delete it when the context exits."""
    parent = f"{get_checkpoint_folder(spark)}/gaugeline"
    fs = FileSystem(spark, parent)
    try:
        yield fs.make_own_folder(parent)
    finally:
        fs.remove_own_folders()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to avoid recomputation and truncate its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Like `checkpoint`, but use Parquet for compression, column pruning and accurate size statistics.

    Use this in iterative algorithms. A checkpoint retains Spark's size estimate, which each iteration's joins
    multiply until the number is too large for the query planner to handle.
    """
    parent = f"{get_checkpoint_folder(df.sparkSession)}/gaugeline"
    fs = FileSystem(df.sparkSession, parent)
    folder = f"{fs.make_own_folder(parent)}/{label}"
    df.write.parquet(folder)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _owners[materialized_df] = fs
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if df in _owners:
            _owners.pop(df).remove_own_folders()


def reduce_partitions(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Coalesce narrow rows to the partition count needed for `estimated_rows`, or the default parallelism if greater.

    The shuffle partition count is tuned for a job's largest table. Writing small tables to that many files in
    every iteration would make file-open overhead dominate the runtime.
    """
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            estimated_rows // _NARROW_ROWS_PER_FILE,
        )
    )


class ScratchSpace:
    """Context manager for temporary Parquet-backed DataFrames. Any remaining files are deleted on exit.

    DataFrames used after the `with` block must not depend on these files, so materialize the result before exiting.
    """

    def __init__(self) -> None:
        self._copies: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        release(*self._copies)

    def hold(self, materialized_df: DataFrame) -> DataFrame:
        """Register an already materialized DataFrame for cleanup on exit."""
        self._copies.append(materialized_df)
        return materialized_df

    def materialize(
        self, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Write `df` to Parquet and read it back, then release `replacing` if this scratch space tracks it."""
        materialized_df = self.hold(materialize(df, "scratch"))
        release(*(tracked_df for tracked_df in self._copies if tracked_df is replacing))
        return materialized_df


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of job metadata, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
