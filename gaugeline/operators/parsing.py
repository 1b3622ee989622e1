"""Lenient and strict parsers for observation lines: `date,location,min_temp,max_temp,rainfall[,...]`.

The lenient parser reads a directory as a table: it does not trim fields, and invalid values become null.
The strict parser is for messages: it trims every field and distinguishes missing values from malformed ones.
Both support batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.days import real_day
from gaugeline.functions.text import (
    MISSING_MARKER,
    NULL_MARKER,
    split_fields,
    to_number,
    trim_blanks,
)
from gaugeline.operators.columns import with_pushdown_barrier
from gaugeline.schemas import METRICS, RECORD_FIELDS

FIELD_COUNT = len(RECORD_FIELDS)
METRIC_POSITIONS = {metric: RECORD_FIELDS.index(metric) for metric in METRICS}

# Fast path that matches nearly all records: a date starting with a digit, a location and three plain decimals.
_WELL_FORMED_RECORD_PATTERN = r"\A[0-9][^,]*+,[^,]*+(?:,-?[0-9]++\.?[0-9]*+){3}(?:,|\z)"


def parse_lines_lenient(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Parse lines leniently, adding `d`, `location` and the metrics. Never drops a line or fails on bad input."""
    return with_pushdown_barrier(
        lines.withColumn("fields", split_fields(column, FIELD_COUNT)),
        d=F.nullif(F.get("fields", 0), F.lit(NULL_MARKER)),
        location=F.nullif(F.get("fields", 1), F.lit(NULL_MARKER)),
        **{
            metric: to_number(F.get("fields", index))
            for metric, index in METRIC_POSITIONS.items()
        },
    ).drop("fields")


def parse_lines(lines: DataFrame, column: str = "msg_value") -> DataFrame:
    """Parse lines strictly, adding `status`, `date`, `location` and the metrics. See `parse_fields`."""
    return parse_fields(lines, split_fields(column, FIELD_COUNT))


def parse_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Parse an array of fields strictly. All five values are populated only if `status` is `record`.

    The other statuses, in order of precedence, are `null_value`, `missing` (at least one
    metric is NA, regardless of the other fields), `short` and `bad_number`.
    """
    raw_metrics = {
        metric: F.get("fields", index) for metric, index in METRIC_POSITIONS.items()
    }
    parsed_metrics = {
        f"parsed_{metric}": to_number(raw_value)
        for metric, raw_value in raw_metrics.items()
    }
    status = (
        F.when(
            F.expr(" AND ".join(f"{name} IS NOT NULL" for name in parsed_metrics)),
            "record",
        )
        .when(F.isnull("fields"), "null_value")
        .when(
            F.lit(MISSING_MARKER).isin(*map(trim_blanks, raw_metrics.values())),
            "missing",
        )
        .when(F.size("fields") < FIELD_COUNT, "short")
        .otherwise("bad_number")
    )
    return with_pushdown_barrier(
        df.withColumn("fields", fields).withColumns(parsed_metrics),
        status=status,
        date=trim_blanks(F.get("fields", 0)),
        location=trim_blanks(F.get("fields", 1)),
        **{metric: F.col(f"parsed_{metric}") for metric in METRICS},
    ).drop("fields", *parsed_metrics)


def is_valid_record() -> Column:
    """Return whether a strictly parsed line can be stored: it has three numeric metrics and a non-empty date key."""
    return F.expr("status = 'record' AND date != ''")


def rejection_reason() -> Column:
    """Return why a strictly parsed line is rejected, or null for valid records and lines with status `missing`."""
    return F.expr(
        "CASE WHEN status NOT IN ('record', 'missing') THEN status "
        "WHEN status = 'record' AND date = '' THEN 'empty_date' END"
    )


def records(lines: DataFrame, column: str = "msg_value") -> DataFrame:
    """Parse lines and keep the valid records. Dates are only checked to be non-empty."""
    return parse_lines(lines, column).filter(is_valid_record()).drop("status", column)


def parse_dated_records(lines: DataFrame, column: str = "msg_value") -> DataFrame:
    """Parse lines and keep the records with a valid calendar date, which is added as `day`."""
    return with_pushdown_barrier(
        records(lines, column), day=real_day(F.col("date"))
    ).filter("day IS NOT NULL")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, with a `reason` column. Messages matching the fast path skip parsing."""
    parsed = parse_lines(
        messages.filter(
            F.isnull("msg_value")
            | ~F.col("msg_value").rlike(_WELL_FORMED_RECORD_PATTERN)
        )
    )
    return parsed.select(*messages.columns, rejection_reason().alias("reason")).filter(
        "reason IS NOT NULL"
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add `reason` to every message, as in `rejected_messages`. It is null for messages that are not rejected."""
    flagged = with_pushdown_barrier(
        messages, is_plain=F.col("msg_value").rlike(_WELL_FORMED_RECORD_PATTERN)
    )
    parsed = parse_lines(
        flagged.withColumn("doubtful", F.expr("if(is_plain, NULL, msg_value)")),
        "doubtful",
    )
    reason = F.when(F.col("is_plain"), None).otherwise(rejection_reason())
    return parsed.select(*messages.columns, reason.alias("reason"))
