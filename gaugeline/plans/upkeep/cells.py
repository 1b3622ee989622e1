"""Convert between keyed tables and the versioned binary cells of a wide-column store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.binary import (
    decode_double,
    decode_text,
    encode_double,
    encode_text,
)
from gaugeline.operators.latest import latest_per_key
from gaugeline.operators.parsing import records
from gaugeline.plans.means.publish import yearly_means_to_keyed_table
from gaugeline.schemas import (
    MEANS,
    MESSAGE_ID,
    MESSAGE_ID_COLUMNS,
    METRICS,
    RECORD_COLUMNS,
    RECORD_FIELDS,
)
from gaugeline.sources.datasets import read_dataset
from gaugeline.sources.topics import open_log_topic
from gaugeline.stores.table import TableSpec, Table
from gaugeline.workspace import checkpoint, new_output_path

# Column families for the observations and means tables. Qualifiers are column names.
OBSERVATIONS_FAMILY = "info"
MEANS_FAMILY = "data"

CELLS = TableSpec(
    "row_key string, cell_family string, qualifier string, cell_value binary"
)
MESSAGE_CELLS = TableSpec(f"{MESSAGE_ID_COLUMNS}, {CELLS.columns}")
REKEYED = TableSpec(
    f"{RECORD_COLUMNS}, put_id bigint, versions bigint",
    keys=["date", "location"],
    order=["put_id"],
    combine={"versions": "sum"},
)
INVALID_WRITES = TableSpec(
    "put_id bigint, row_key string, location binary, min_temp binary, max_temp binary, rainfall binary"
)

# Cells that a write must contain to be a valid observation. The date comes from the row key.
_REQUIRED_FIELDS = ("location", *METRICS)
_ENCODERS = {"string": encode_text, "double": encode_double}


def rows_to_cells(df: DataFrame, family: str, origin: Sequence[str] = ()) -> DataFrame:
    """Unpivot non-key string and double columns into cells, sorted by row key and qualifier in each range partition.

    The `origin` columns distinguish rows that share a key. They are kept on each cell and allow a hot key to
    span several partitions. The shuffle happens before the unpivot.
    """
    id_columns = [*origin, "row_key", "cell_family"]
    encoded = {
        name: _ENCODERS[dtype](F.col(name))
        for name, dtype in df.dtypes
        if name not in id_columns
    }
    return (
        df.repartitionByRange("row_key", *origin)
        .withColumns({"cell_family": F.lit(family), **encoded})
        .unpivot(id_columns, list(encoded), "qualifier", "cell_value")
        .sortWithinPartitions("row_key", "qualifier")
    )


def encode_cells(parsed: DataFrame) -> DataFrame:
    """Encode each parsed topic record as five cells, using its date as the row key."""
    keyed = parsed.selectExpr(*MESSAGE_ID, "date AS row_key", *RECORD_FIELDS)
    return rows_to_cells(keyed, OBSERVATIONS_FAMILY, origin=MESSAGE_ID)


def get_latest_rows(cells: DataFrame) -> DataFrame:
    """Reconstruct each current row from the latest cell of each column. Values that fail to decode are null."""
    record_cells = cells.filter(
        (F.col("cell_family") == OBSERVATIONS_FAMILY)
        & F.col("qualifier").isin(*RECORD_FIELDS)
    )
    latest_cells = latest_per_key(
        record_cells, ["row_key", "qualifier"], ["written_at", "put_id"]
    )
    put_counts = record_cells.groupBy("row_key").agg(
        F.count_distinct("put_id").alias("puts")
    )
    return (
        latest_cells.groupBy("row_key")
        .agg(*map(_pivot_cell, RECORD_FIELDS))
        .join(put_counts, "row_key")
        .select("row_key", *map(_decode_field, RECORD_FIELDS), "puts")
    )


def rekey_by_date_and_location(cells: DataFrame, output_dir: str) -> Table:
    """Build `<output_dir>/observations` from all cell versions in a date-keyed table, including overwritten ones.

    Writes with a missing or undecodable location or metric are saved unchanged to `<output_dir>/broken_writes`.
    """
    writes = checkpoint(group_into_writes(cells))
    Table(cells.sparkSession, f"{output_dir}/broken_writes", INVALID_WRITES).replace(
        writes.filter("NOT whole")
    )
    table = Table(cells.sparkSession, f"{output_dir}/observations", REKEYED)
    table.replace(
        table.merge(select_complete_writes(writes).withColumn("versions", F.lit(1)))
    )
    return table


def group_into_writes(cells: DataFrame, *aggregates: Column) -> DataFrame:
    """Pivot cells into one row per `put_id` and row key, with any `aggregates` and a `whole` completeness flag."""
    is_complete = decode_text(F.col("location")).isNotNull()
    for metric in METRICS:
        is_complete &= F.length(metric).eqNullSafe(8)
    observation_cells = cells.filter(F.col("cell_family") == OBSERVATIONS_FAMILY)
    writes = observation_cells.groupBy("put_id", "row_key").agg(
        *map(_pivot_cell, _REQUIRED_FIELDS), *aggregates
    )
    return writes.withColumn("whole", is_complete)


def select_complete_writes(writes: DataFrame, *columns: str) -> DataFrame:
    """Decode the complete writes from `group_into_writes` into records, keeping `put_id` and any extra `columns`."""
    return writes.filter("whole").select(
        F.col("row_key").alias("date"),
        *map(_decode_field, _REQUIRED_FIELDS),
        "put_id",
        *columns,
    )


def _pivot_cell(field: str) -> Column:
    """Return an aggregate that selects the cell value for `field`, assuming at most one distinct value per group."""
    return F.max(F.when(F.col("qualifier") == field, F.col("cell_value"))).alias(field)


def _decode_field(field: str) -> Column:
    return (decode_double if field in METRICS else decode_text)(F.col(field)).alias(
        field
    )


def records_to_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode a topic's records as sorted binary cells for a bulk load, and return the values in hexadecimal.

    Each record produces five cells keyed by date, with text encoded as UTF-8 and metrics as big-endian doubles.
    """
    table = Table(spark, new_output_path(spark, "cells"), MESSAGE_CELLS)
    table.replace(encode_cells(records(open_log_topic(spark, data_dir).read())))
    return table.read().withColumn("cell_hex", F.hex("cell_value")).drop("cell_value")


def yearly_means_to_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the keyed table of yearly means as sorted binary cells for a bulk load, and return them decoded.

    The table is fully rebuilt every night, and bulk loading sorted files is much faster than writing row by row.
    Each written cell is decoded into `as_text` or `as_number`, as a client of the store would read it.
    """
    table = Table(spark, new_output_path(spark, "cells"), CELLS)
    table.replace(
        rows_to_cells(yearly_means_to_keyed_table(spark, data_dir), MEANS_FAMILY)
    )
    cell_value = F.col("cell_value")
    is_mean = F.col("qualifier").isin(*MEANS)
    decoded = {
        "bytes": F.length(cell_value),
        "as_text": F.when(~is_mean, decode_text(cell_value)),
        "as_number": F.when(is_mean, decode_double(cell_value)),
    }
    return table.read().withColumns(decoded).drop("cell_value")


def store_cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode an export of versioned binary cells into the table's current typed rows.

    The latest cell is selected per column, so a row can combine several writes. `puts` counts all writes to the row.
    """
    return get_latest_rows(read_dataset(spark, data_dir, "store_cells"))


def store_rekey_by_date_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the date-keyed table to a composite (date, location) key, recovering overwritten observations.

    Observations overwritten by another location exist only as older cell versions. Each date and location gets
    the metrics from its latest complete write, and `versions` counts its complete writes.
    """
    cells = read_dataset(spark, data_dir, "store_cells")
    return rekey_by_date_and_location(cells, new_output_path(spark, "rekeyed")).read()
