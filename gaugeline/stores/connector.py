"""Write to external stores through the Spark connectors installed on the cluster."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class Sink(Protocol):
    """A destination that supports appending rows, such as a `Table`, `Connector` or `HBaseTable`."""

    def append(self, df: DataFrame) -> None: ...


class CannotReset(RuntimeError):
    """Raised when an external table cannot be truncated and would retain rows from previous runs."""


@dataclass(frozen=True)
class OutsideTable:
    """A keyed table in an external system, into which `sink` upserts rows by `row_key`.

    Connectors cannot truncate a table, so the caller supplies a `truncate` callback. If the callback is missing
    or fails, a full refresh aborts before writing, unless `keep_old_rows` is set.
    """

    sink: Sink
    truncate: Callable[[], object] | None = None
    keep_old_rows: bool = False

    def append(self, df: DataFrame) -> None:
        self.sink.append(df)

    def check_reset(self) -> None:
        """Fail fast if neither `truncate` nor `keep_old_rows` is set, since `reset` would fail."""
        if self.truncate is None and not self.keep_old_rows:
            raise CannotReset(
                "name a way to empty the outside table, or allow its old rows to stay"
            )

    def reset(self) -> None:
        self.check_reset()
        if self.truncate is None:
            return
        try:
            self.truncate()
        except Exception as error:
            if not self.keep_old_rows:
                raise CannotReset(
                    f"the outside table was not emptied: {error}"
                ) from error
            log.warning("the outside table keeps its old rows: %s", error)


def with_row_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `row_key` if missing by joining the key columns with commas, escaping commas and backslashes."""
    if "row_key" in df.columns or not keys:
        return df
    escaped_keys = [
        F.regexp_replace(F.col(key).cast("string"), r"[,\\]", r"\\$0") for key in keys
    ]
    return df.select(
        F.array_join(F.array(*escaped_keys), ",", r"\N").alias("row_key"), "*"
    )


@dataclass(frozen=True)
class Connector:
    """A Spark data source and its options."""

    data_source: str
    options: Mapping[str, str]

    def append(self, df: DataFrame) -> None:
        df.write.format(self.data_source).options(**self.options).mode("append").save()


def elasticsearch_index(
    nodes: str,
    index: str,
    id_column: str | None = None,
    options: Mapping[str, str] | None = None,
) -> Connector:
    """Build a connector for an Elasticsearch index that is created on first write.

    With an `id_column`, a rerun replaces existing documents. `options` are passed to the connector, for example
    credentials, or `es.nodes.wan.only` for a cluster behind a gateway.
    """
    id_options = {"es.mapping.id": id_column} if id_column else {}
    defaults = {
        "es.nodes": nodes,
        "es.resource": index,
        "es.index.auto.create": "true",
        **id_options,
    }
    return Connector("org.elasticsearch.spark.sql", {**defaults, **(options or {})})


@dataclass(frozen=True)
class HBaseTable:
    """An existing HBase table that uses `row_key` as its row key and stores other columns in column family `family`.

    Rows are upserted by key, so writes are idempotent. `options` are passed to the connector.
    """

    name: str
    family: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame) -> None:
        self.connector(dict(df.dtypes)).append(df)

    def connector(self, column_types: Mapping[str, str]) -> Connector:
        """Build a connector with the HBase column mapping for `column_types`."""
        if "row_key" not in column_types:
            raise ValueError(
                f"rows for the HBase table {self.name} need a column row_key"
            )
        hbase_columns = {
            name: ":key" if name == "row_key" else f"{self.family}:{name}"
            for name in column_types
        }
        mapping = ", ".join(
            f"{name} {column_types[name].upper()} {target}"
            for name, target in hbase_columns.items()
        )
        defaults = {
            "hbase.table": self.name,
            "hbase.columns.mapping": mapping,
            "hbase.spark.use.hbasecontext": "false",
        }
        return Connector("org.apache.hadoop.hbase.spark", {**defaults, **self.options})
