"""Deduplication for streams in which a key may have an unbounded number of duplicates."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the batch where the key first occurs. The state store holds only the keys.

    `dropDuplicates` alone would shuffle all duplicates of a key to one task, so deduplicate locally first to limit skew.
    """

    # A nested function is serialized by value, so this package need not be installed on the executors.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
