"""Archive topics as text files that the batch jobs can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.days import utc_day
from gaugeline.functions.text import BYTE_ORDER_MARK
from gaugeline.schemas import MESSAGE_SCHEMA
from gaugeline.sources.datasets import stream_dataset
from gaugeline.streaming.runner import (
    EVERY_TWO_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    await_all,
)
from gaugeline.workspace import new_output_path, create_small_dataframe


class TextArchive:
    """Writes each message as a line under `<folder>/lines/topic=<URL-encoded name>/year=<UTC year>`.

    Values that are null or contain a line break are quarantined in `<folder>/set_aside`. Spark's file
    sink logs the files of committed batches, so a reader of `lines_folder` sees each message exactly once.

    Each year is further partitioned by `marks`, the number of leading byte order marks (BOMs), which is nearly
    always 0. Readers strip a BOM at the start of a file, and the partition value lets them restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.lines_folder = f"{folder}/lines"

    def start(
        self, messages: DataFrame, trigger: Trigger = EVERY_TWO_SECONDS
    ) -> list[StreamingQuery]:
        """Start the text and quarantine streaming queries, or resume them from their checkpoints."""
        value = F.col("msg_value")
        is_invalid_line = value.isNull() | value.contains("\r") | value.contains("\n")
        bom_count = F.length(value) - F.length(F.ltrim(value, F.lit(BYTE_ORDER_MARK)))
        lines = messages.filter(~is_invalid_line).select(
            "msg_value",
            F.url_encode("topic").alias("topic"),
            F.year(utc_day("msg_time")).alias("year"),
            F.when(value.startswith(BYTE_ORDER_MARK), bom_count)
            .otherwise(0)
            .alias("marks"),
        )
        writers = {
            "lines": lines.writeStream.format("text").partitionBy(
                "topic", "year", "marks"
            ),
            "set_aside": messages.filter(is_invalid_line).writeStream.format("parquet"),
        }
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint/{name}")
            .start(f"{self.folder}/{name}")
            for name, writer in writers.items()
        ]

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Archive all currently available messages and return a summary of the archive."""
        await_all(self.start(messages, AVAILABLE_NOW))
        return self.read()

    def read(self) -> DataFrame:
        """Count the lines, distinct lines and bytes per topic and year in the archived files."""
        return (
            self._lines()
            .groupBy("topic", F.col("year").cast("int").alias("year"))
            .agg(
                F.count("*").alias("lines"),
                F.count_distinct("line").alias("distinct_lines"),
                F.sum(F.octet_length("line")).alias("bytes"),
            )
            .withColumn("topic", F.url_decode(F.coalesce("topic", F.lit(""))))
        )

    def set_aside(self) -> DataFrame:
        """Read the quarantined messages that could not be written as lines."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            f"{self.folder}/set_aside"
        )

    def _lines(self) -> DataFrame:
        schema = "line string, topic string, year string, marks string"
        # Spark discovers the last three as partition columns only if at least one file exists.
        if not self.spark.read.text(self.lines_folder).inputFiles():
            return create_small_dataframe(self.spark, [], schema)
        bom = F.lit(BYTE_ORDER_MARK)
        bom_count = F.col("marks").cast("int")
        restored_line = F.concat(F.repeat(bom, bom_count), F.ltrim("line", bom))
        lines = self.spark.read.schema(schema).text(self.lines_folder)
        return lines.withColumn(
            "line", F.when(bom_count > 0, restored_line).otherwise(F.col("line"))
        )


def stream_archive_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics as text files partitioned by topic and year, and return a summary of the archive.

    Values are written unparsed, so batch jobs can reprocess them long after the broker's retention period.
    """
    archive = TextArchive(spark, new_output_path(spark, "archive"))
    return archive.catch_up(stream_dataset(spark, data_dir, "weather_messages"))
