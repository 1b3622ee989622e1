"""Repair messages that fail to parse only because of their delimiter or quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.text import split_fields, to_number, trim_blanks
from gaugeline.operators.columns import with_pushdown_barrier
from gaugeline.operators.parsing import (
    METRIC_POSITIONS,
    parse_fields,
    rejected_messages,
)
from gaugeline.schemas import MESSAGE_ID, MESSAGE_ID_COLUMNS, RECORD_COLUMNS
from gaugeline.sources.topics import open_log_topic
from gaugeline.stores.table import TableSpec, Table
from gaugeline.streaming.ingest import QUARANTINE
from gaugeline.workspace import checkpoint, new_output_path

REPAIRED_RECORDS = TableSpec(f"{MESSAGE_ID_COLUMNS}, repair string, {RECORD_COLUMNS}")


def attempt_repairs(quarantined: DataFrame) -> DataFrame:
    """Add `repair` (the first strategy that yields a valid record) and the parsed fields, or nulls if all fail."""
    value = F.col("msg_value")
    strategies = {
        "semicolons": split_fields(F.translate(value, ",;", ".,")),
        "tabs": split_fields(F.translate(value, "\t", ",")),
        "quotes": _split_outside_quotes(value),
    }
    attempts = F.array(
        *(
            F.struct(F.lit(name).alias("name"), fields.alias("fields"))
            for name, fields in strategies.items()
        )
    )
    first_success = F.get(
        F.filter(attempts, lambda attempt: _is_valid_record(attempt["fields"])), 0
    )
    parsed = parse_fields(
        with_pushdown_barrier(quarantined, attempt=first_success),
        F.col("attempt.fields"),
    )
    return parsed.withColumn("repair", F.col("attempt.name")).drop("attempt", "status")


def repair_quarantine(quarantined: DataFrame, output_dir: str) -> tuple[Table, Table]:
    """Write repaired messages to `<output_dir>/repaired` for ingestion, and the rest to `<output_dir>/quarantine`."""
    spark = quarantined.sparkSession
    repair_results = checkpoint(attempt_repairs(quarantined))
    repaired = Table(spark, f"{output_dir}/repaired", REPAIRED_RECORDS)
    repaired.replace(repair_results.filter("repair IS NOT NULL"))
    remaining = Table(spark, f"{output_dir}/quarantine", QUARANTINE)
    remaining.replace(repair_results.filter("repair IS NULL"))
    return repaired, remaining


def _split_outside_quotes(text: Column) -> Column:
    """Split on commas outside double quotes, and strip the quotes.

    Once stripped from the text, the quote character can safely be reused as the field delimiter.
    """

    def mark_delimiters(segment: Column, quotes_before: Column) -> Column:
        return F.when(quotes_before % 2 == 0, F.translate(segment, ",", '"')).otherwise(
            segment
        )

    return F.split(
        F.array_join(F.transform(F.split(text, '"'), mark_delimiters), ""), '"'
    )


def _is_valid_record(fields: Column) -> Column:
    is_valid = trim_blanks(F.get(fields, 0)) != ""
    for position in METRIC_POSITIONS.values():
        is_valid &= to_number(F.get(fields, position)).isNotNull()
    return is_valid


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse each malformed message with alternative delimiters and quoting, and report which repair worked.

    The strategies, in order, are `semicolons` (with decimal commas), `tabs` and `quotes`. If none yields a
    valid record, `repair` is `none` and the message stays in quarantine unchanged.
    """
    quarantined = rejected_messages(open_log_topic(spark, data_dir).read())
    repaired, remaining = repair_quarantine(
        quarantined, new_output_path(spark, "repair")
    )
    unrepaired = remaining.read().select(*MESSAGE_ID, F.lit("none").alias("repair"))
    return repaired.read().unionByName(unrepaired, allowMissingColumns=True)
