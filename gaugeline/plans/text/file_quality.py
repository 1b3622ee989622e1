"""Data quality checks to run on input files before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.text import trim_blanks
from gaugeline.operators.columns import with_pushdown_barrier
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.parsing import parse_lines
from gaugeline.operators.sliced_window import SlicedWindow
from gaugeline.sources.datasets import read_dataset
from gaugeline.workspace import checkpoint

_COUNT_COLUMNS = ("lines", "blank_lines", "na_lines", "complete_lines", "other_lines")
_FILE_LINES_WINDOW = SlicedWindow(keys=["file_id"], order=["line_no"])

# SHA-256 digests are summed in four chunks of 15 hex digits, so that each chunk fits in a bigint.
_DIGEST_PIECES = 4
_PIECE_DIGITS = 15


def assess_files(input_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's line counts by status, whether it lacks a header, and any earlier file it duplicates."""
    profiles = checkpoint(
        input_files.select("file_id").join(_profile_files(lines), "file_id", "left")
    )
    return profiles.join(_copies(profiles, lines), "file_id", "left").select(
        "file_id",
        *(F.zeroifnull(name).alias(name) for name in _COUNT_COLUMNS),
        F.coalesce("headerless", F.lit(False)).alias("headerless"),
        "copy_of",
    )


def _profile_files(lines: DataFrame) -> DataFrame:
    """Compute line counts and an order-independent `checksum` for each file."""
    status = F.col("status")
    return (
        parse_lines(lines, "line_text")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if((status == "short") & (trim_blanks("line_text") == "")).alias(
                "blank_lines"
            ),
            F.count_if(status == "missing").alias("na_lines"),
            F.count_if(status == "record").alias("complete_lines"),
            F.min_by(status.isin("missing", "record"), "line_no").alias("headerless"),
            F.bit_xor(F.xxhash64("line_text")).alias("checksum"),
        )
        .withColumn(
            "other_lines", F.expr("lines - blank_lines - na_lines - complete_lines")
        )
    )


def _copies(profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `file_id` and `copy_of` for each file that is a line-for-line duplicate of one with a lower ID.

    The cheap checksum ignores line order, so it is only used to select candidates. These are compared by the
    sum of their per-line digests, which include the row number. Summing allows partial aggregation across tasks.
    """
    duplicate_checksums = LookupTable(
        profiles.groupBy("lines", "checksum").count().filter("count > 1"),
        ["lines", "checksum"],
    )
    candidates = LookupTable(
        duplicate_checksums.join(profiles, how="semi").select("file_id"), ["file_id"]
    )
    candidate_lines = checkpoint(candidates.join(lines, how="semi"))
    numbered = _FILE_LINES_WINDOW.row_number(
        _FILE_LINES_WINDOW.slice(candidate_lines), "place"
    )
    digests = with_pushdown_barrier(
        numbered, digest=F.sha2(F.concat_ws(",", "place", "line_text"), 256)
    )

    chunks = {
        f"piece_{i}": F.conv(
            F.substring("digest", i * _PIECE_DIGITS + 1, _PIECE_DIGITS), 16, 10
        )
        for i in range(_DIGEST_PIECES)
    }
    chunk_sums = [
        F.sum(chunk.cast("long").cast("decimal(28, 0)")).alias(name)
        for name, chunk in chunks.items()
    ]
    fingerprints = checkpoint(digests.groupBy("file_id").agg(*chunk_sums))
    originals = LookupTable(
        fingerprints.groupBy(*chunks).agg(F.min("file_id").alias("copy_of")),
        list(chunks),
    )
    return (
        originals.join(fingerprints)
        .filter("copy_of < file_id")
        .select("file_id", "copy_of")
    )


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and invalid line counts per input file, and flag missing headers and duplicate files.

    Publishing skips each file's first line, so a `headerless` file would lose an observation. A file with
    `copy_of` set would be double-counted in the means.
    """
    return assess_files(
        read_dataset(spark, data_dir, "input_files"),
        read_dataset(spark, data_dir, "weather_lines"),
    )
