"""A merge-on-read keyed table or document index backed by a folder of Spark output.

Every write adds and commits one part (a subfolder), and readers merge the parts by key. The cost of an upsert
therefore depends on the incoming rows, not on the table size. Resetting or replacing a table
only commits a shorter list of parts: no file is ever deleted or overwritten.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.files import FileSystem
from gaugeline.operators.latest import merge_per_key
from gaugeline.operators.lookup import LookupTable
from gaugeline.stores.commit_log import Commit, CommitLog

# The partition key in part folder names. Spark reads it as a column, so no table spec may use this column name.
PART = "gaugeline_part"

# Key lookups use predicate pushdown if the leading key column is within these cardinality and length limits.
_FILTER_VALUES = 4096
_FILTER_VALUE_CHARS = 64

# Preserve null fields and microsecond precision in JSON documents, and fail on malformed records.
_WRITE_OPTIONS = {
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
}
_READ_OPTIONS = {"json": {"mode": "FAILFAST"}}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, merge rules and storage format.

    Rows with the same `keys` are merged. Columns in `combine` are aggregated with `sum`, `min` or `max`. Other
    columns come from the latest row by `order`, or from the last write if `order` is empty. A merged row matching
    the SQL predicate `deleted_when` is a tombstone that deletes its key. A table without keys keeps every row.
    """

    columns: str
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    combine: Mapping[str, str] = field(default_factory=dict)
    deleted_when: str | None = None
    partition_by: str | None = None
    file_format: str = "parquet"


@dataclass(frozen=True)
class BatchId:
    """An idempotency key for a write. Batch numbers must be strictly increasing for each writer."""

    writer: str
    number: int


class Table:
    """A table stored at `path`. Reads return no rows until the first write creates it."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = spec
        self._schema = StructType.fromDDL(spec.columns)
        if PART in map(str.lower, self._schema.names):
            raise ValueError(f"the column name {PART} is reserved")
        self._files = FileSystem(spark, path)
        self._log = CommitLog(self._files, self.path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using the spec stored in its latest commit."""
        stored_spec = (
            CommitLog(FileSystem(spark, path), path.rstrip("/")).latest().layout
        )
        if stored_spec is None:
            raise FileNotFoundError(f"no table at {path}")
        return cls(spark, path, TableSpec(**stored_spec))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Filters on key and partition columns are pushed down to the file scan.

        `among` holds values for a subset of the key columns. Non-matching rows are dropped before parts are merged.
        """
        df = self._read(self._log.latest().parts, among)
        return (
            df.filter(f"NOT ({self.layout.deleted_when})")
            if self.layout.deleted_when
            else df
        )

    def last_batch(self, writer: str) -> int | None:
        """Return the number of the last batch committed by `writer`, if any."""
        return self._log.latest().last_batches.get(writer)

    def generation(self) -> int:
        """Return the number of times the table has been reset or replaced."""
        return self._log.latest().generation

    def has(self, batch: BatchId) -> bool:
        last_committed = self.last_batch(batch.writer)
        return last_committed is not None and batch.number <= last_committed

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows. For a keyed table, keys must be unique within `df`; use `upsert` to merge duplicates."""
        if batch and self.has(batch):
            return
        base_commit = self._base_for_adding()
        self._commit(
            base_commit, [*base_commit.parts, *self._write(df, base_commit)], batch
        )

    def upsert(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Merge rows into a keyed table."""
        self.append(self.merge(df), batch)

    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce `df` to one row per key using the spec's `order` and `combine` rules."""
        spec = self.layout
        return merge_per_key(
            df.select(*self._schema.names), spec.keys, spec.combine, spec.order
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`. Readers see the old rows until the write is committed."""
        base_commit = self._log.latest()
        self._commit(_truncate_commit(base_commit), self._write(df, base_commit))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        base_commit = self._base_for_adding()
        new_parts_by_partition = {
            part.partition("/")[2]: part for part in self._write(df, base_commit)
        }
        unchanged_parts = [
            part
            for part in base_commit.parts
            if part.partition("/")[2] not in new_parts_by_partition
        ]
        self._commit(base_commit, [*unchanged_parts, *new_parts_by_partition.values()])

    def reset(self) -> None:
        """Truncate the table and clear its committed batch IDs."""
        self._commit(_truncate_commit(self._log.latest()), [])

    def compact(self, above_parts: int = 0) -> None:
        """Compact the table into one part if it has more than `above_parts` parts, so reads need no shuffle."""
        base_commit = self._log.latest()
        if len(base_commit.parts) > above_parts:
            self._commit(
                base_commit, self._write(self._read(base_commit.parts), base_commit)
            )

    def superseded_paths(self) -> list[str]:
        """List unreferenced parts and old manifests, for a retention job to delete once no reader needs them."""
        latest_commit = self._log.latest()
        pattern = f"{self.path}/{PART}=*"
        part_folders = [
            name
            for name in self._files.names(pattern)
            if name < _part_prefix(latest_commit.number + 1)
        ]
        unreferenced_parts = {
            part for name in part_folders for part in self._parts_in(name)
        } - set(latest_commit.parts)
        return [
            f"{self.path}/{part}" for part in sorted(unreferenced_parts)
        ] + self._log.manifests_before(latest_commit)

    def _read(self, parts: Sequence[str], among: DataFrame | None = None) -> DataFrame:
        spec = self.layout
        if not parts:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self._schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        if not parts[0].startswith(PART):
            raise ValueError(
                f"{self.path} was written by an earlier version and must be rebuilt"
            )
        reader = self.spark.read.format(spec.file_format).options(
            **_READ_OPTIONS.get(spec.file_format, {})
        )
        df = reader.schema(f"{spec.columns}, {PART} string").load(
            [f"{self.path}/{part}" for part in parts], basePath=self.path
        )
        if among is not None:
            df = _filter_by_keys(df, among)
        if spec.keys and len(parts) > 1:
            if spec.order or {*spec.keys, *spec.combine} == set(self._schema.names):
                df = self.merge(df)
            else:
                versioned_df = df.withColumn(
                    PART, F.substring_index(PART, "-", 1).cast("long")
                )
                df = merge_per_key(versioned_df, spec.keys, spec.combine, order=[PART])
        return df.to(self._schema)

    def _write(self, df: DataFrame, base_commit: Commit) -> list[str]:
        """Write the data files for the commit after `base_commit`. Each attempt uses a unique folder."""
        spec = self.layout
        part_folder = f"{_part_prefix(base_commit.number + 1)}-{uuid.uuid4().hex}"
        df = df.to(self._schema)
        if spec.keys:
            df = df.sortWithinPartitions(*spec.keys)
        df.write.options(**_WRITE_OPTIONS.get(spec.file_format, {})).save(
            f"{self.path}/{part_folder}",
            spec.file_format,
            partitionBy=spec.partition_by,
        )
        return self._parts_in(part_folder)

    def _parts_in(self, folder: str) -> list[str]:
        column = self.layout.partition_by
        if not column:
            return [folder]
        return [
            f"{folder}/{partition}"
            for partition in self._files.names(f"{self.path}/{folder}/{column}=*")
        ]

    def _base_for_adding(self) -> Commit:
        base_commit = self._log.latest()
        if base_commit.parts and json.dumps(base_commit.layout) != json.dumps(
            asdict(self.layout)
        ):
            raise ValueError(
                f"{self.path} holds a table of another layout: {base_commit.layout}"
            )
        return base_commit

    def _commit(
        self, base_commit: Commit, parts: list[str], batch: BatchId | None = None
    ) -> None:
        last_batches = base_commit.last_batches | (
            {batch.writer: batch.number} if batch else {}
        )
        self._log.add(
            Commit(
                base_commit.number + 1,
                parts,
                last_batches,
                asdict(self.layout),
                base_commit.generation,
            )
        )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the keys in `keys_df`. Parts are sorted by key, so predicate pushdown skips most Parquet data."""
    leading_key, *other_keys = keys_df.columns
    short_key_or_null = F.when(
        F.length(leading_key) <= _FILTER_VALUE_CHARS, F.col(leading_key)
    )
    values = [
        value
        for (value,) in keys_df.select(short_key_or_null)
        .distinct()
        .limit(_FILTER_VALUES + 1)
        .collect()
    ]
    if len(values) <= _FILTER_VALUES and None not in values:
        df = df.filter(
            _build_in_predicate(
                leading_key, values, df.schema[leading_key].dataType.simpleString()
            )
        )
        if not other_keys:
            return df
    return LookupTable(keys_df.distinct(), keys_df.columns).join(df, how="semi")


def _build_in_predicate(column: str, values: list, data_type: str) -> Column:
    """Build the equivalent of `isin`, passing strings in a single JVM call instead of one per value.

    Strings are hex-encoded so they need no escaping.
    """
    if data_type != "string" or not values:
        return F.col(column).isin(values)
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"{column} IN ({literals})")


def _part_prefix(commit_number: int) -> str:
    return f"{PART}={commit_number:012d}"


def _truncate_commit(commit: Commit) -> Commit:
    return Commit(commit.number, generation=commit.generation + 1)
