"""Query the text folder in place as a typed table, or convert it to Parquet partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.days import real_day
from gaugeline.functions.metrics import is_complete
from gaugeline.operators.parsing import parse_lines_lenient
from gaugeline.operators.series import with_day
from gaugeline.schemas import METRIC_COLUMNS
from gaugeline.sources.datasets import read_dataset
from gaugeline.sources.text_folder import (
    EXTERNAL_TABLE,
    as_text_folder,
    read_lines,
    register_external_table,
    write_lines,
)
from gaugeline.stores.table import TableSpec, Table
from gaugeline.workspace import new_output_path

OBSERVATIONS_BY_YEAR = TableSpec(
    f"day date, location string, {METRIC_COLUMNS}, year int", partition_by="year"
)
UNDATED_LINES = TableSpec("line_text string", file_format="text")


def partition_by_year(spark: SparkSession, input_dir: str, output_dir: str) -> Table:
    """Load a text folder into `<output_dir>/observations`, overwriting the year partitions present in the input.

    Lines without a valid date are written unchanged to `<output_dir>/quarantine`, which each run overwrites.
    """
    lines = read_lines(spark, input_dir)
    undated_lines = lines.filter(
        real_day(F.substring_index("line_text", ",", 1)).isNull()
    )
    Table(spark, f"{output_dir}/quarantine", UNDATED_LINES).replace(undated_lines)

    observations = with_day(parse_lines_lenient(lines)).filter("day IS NOT NULL")
    table = Table(spark, f"{output_dir}/observations", OBSERVATIONS_BY_YEAR)
    table.replace_partitions(observations.withColumn("year", F.year("day")))
    return table


def summarise_years(observations: DataFrame) -> DataFrame:
    """Return the line counts, distinct location count and date range for each year."""
    return observations.groupBy("year").agg(
        F.count("*").alias("lines"),
        F.count_if(is_complete()).alias("complete_lines"),
        F.count_distinct("location").alias("locations"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def delimited_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the lines as a typed external table, reading malformed values as null instead of failing.

    Every line produces a row, including headers and blank lines. The table stays registered as `weather`.
    """
    input_dir = new_output_path(spark, "input")
    write_lines(read_dataset(spark, data_dir, "weather_lines"), input_dir)
    register_external_table(spark, input_dir)
    return spark.sql(
        f"SELECT d, location, min_temp, max_temp, rainfall FROM {EXTERNAL_TABLE}"
    )


def text_to_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the text folder to a columnar table partitioned by year, and summarise each partition.

    Downstream jobs can then skip text parsing and use partition pruning.
    """
    with as_text_folder(read_dataset(spark, data_dir, "weather_lines")) as input_dir:
        table = partition_by_year(spark, input_dir, new_output_path(spark, "by-year"))
    return summarise_years(table.read())
