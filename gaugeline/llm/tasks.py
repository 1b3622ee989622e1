"""Helpers for running NumPy code on a text column in Spark tasks, processing Arrow batches in bounded slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugeline.llm.corpus import sanitize_text
from gaugeline.shipping import ship_library

# A slice ends at whichever limit is hit first. Texts are never split, so task memory scales with the longest text.
_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 1024

# Spark's default limit suits narrow rows. A text batch that large is copied several times in off-heap memory.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def prepare_executors(spark: SparkSession) -> None:
    """Ship the library to the executors, and cap the Arrow batch size unless the session already sets one."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Yield consecutive slices of `texts`, each with its starting row index. `texts` must not contain nulls."""
    byte_ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop_by_bytes = int(
            np.searchsorted(
                byte_ends,
                _SLICE_BYTES + (byte_ends[start - 1] if start else 0),
                side="right",
            )
        )
        stop = min(max(stop_by_bytes, start + 1), start + _SLICE_ROWS)
        yield start, texts[start:stop].to_pylist()
        start = stop


def map_texts(
    spark: SparkSession,
    func: Callable[[list[str]], Sequence],
    result_ddl: str,
    text: Column | None = None,
) -> Column:
    """Apply `func` to the texts one slice at a time in an Arrow UDF, returning a column of type `result_ddl`."""
    prepare_executors(spark)
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(text_slice), arrow_type)
            for _, text_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, result_type)(
        sanitize_text() if text is None else text
    )


def count_terms(
    docs: DataFrame, label: str, extract_terms: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Count occurrences (`n`) of each `term` per non-null `label`. `extract_terms` maps texts to 64-bit terms."""
    prepare_executors(docs.sparkSession)
    rows = docs.select(
        F.col(label).cast("string").alias("label"), sanitize_text().alias("text")
    )

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in pc.unique(batch["label"]):
                for _, texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["label"], value))
                ):
                    terms, counts = pc.value_counts(
                        extract_terms(texts).view(np.int64)
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(value, len(terms)),
                            "term": terms,
                            "n": counts,
                        }
                    )

    partial_counts = rows.where("label IS NOT NULL").mapInArrow(
        count_batch_terms, "label string, term bigint, n bigint"
    )
    return partial_counts.groupBy("label", "term").agg(F.sum("n").alias("n"))
