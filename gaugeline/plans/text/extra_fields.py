"""Compute means of the extra fields after the fifth, whose schema varies by file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.metrics import is_finite
from gaugeline.functions.text import split_fields, to_number, year_prefix
from gaugeline.operators.columns import with_pushdown_barrier
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.parsing import FIELD_COUNT
from gaugeline.sources.datasets import read_dataset
from gaugeline.workspace import checkpoint

# The first field of a header line.
HEADER_MARKER = "day"


def mean_extra_fields(lines: DataFrame) -> DataFrame:
    """Count and average finite values by year, location and field name from the file's header."""
    headers = LookupTable(checkpoint(_parse_headers(lines)), ["file_id"])
    extra_fields = (
        headers.join(lines)
        .filter("line_no > header_no")
        .withColumn("fields", split_fields("line_text"))
        .select(
            year_prefix(F.get("fields", 0)).alias("year"),
            F.get("fields", 1).alias("location"),
            "fields",
            F.posexplode("extra_names").alias("position", "field_name"),
        )
    )
    return (
        with_pushdown_barrier(
            extra_fields,
            value=to_number(F.get("fields", F.col("position") + FIELD_COUNT)),
        )
        .filter(is_finite("value"))
        .groupBy("year", "location", "field_name")
        .agg(F.count("*").alias("value_count"), F.avg("value").alias("avg_value"))
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the header line number and `extra_names` for each file whose header has more than five fields."""
    first_lines = lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    extra_text = F.get(split_fields("line_text", FIELD_COUNT), FIELD_COUNT)
    return (
        lines.filter(
            F.col("line_text").startswith(f"{HEADER_MARKER},") & extra_text.isNotNull()
        )
        .join(first_lines, ["file_id", "line_no"], "semi")
        .select(
            "file_id",
            F.col("line_no").alias("header_no"),
            split_fields(extra_text).alias("extra_names"),
        )
    )


def extra_fields_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly means of extra columns such as humidity, matched by header name across file layouts.

    A file's first line is treated as a header if its first field is `day`. Files without a header are
    skipped because their extra columns cannot be identified.
    """
    return mean_extra_fields(read_dataset(spark, data_dir, "weather_lines"))
