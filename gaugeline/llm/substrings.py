"""Substring deduplication across a corpus, using the digests of content-defined chunks.

The first occurrence of each digest is kept, ordered by document id and then by position. A passage is a run of
duplicate chunks totalling at least `min_words` words; shorter runs are treated as common phrases and kept.

The boundary chunks of a duplicate passage also contain other text, so up to `2 * max_chunk_words + 6` of its words
may go unmatched. The defaults therefore detect every duplicate of 50 words or more, and none under 22.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.chunking import Chunks, chunk_texts
from gaugeline.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    build_document_key,
    sanitize_text,
    join_document_results,
)
from gaugeline.llm.tasks import prepare_executors, iter_text_slices
from gaugeline.workspace import materialize

MAX_CHUNK_WORDS = 11
MIN_WORDS = 22

_CHUNK_SCHEMA = "digest bigint, id bigint, hash bigint, start int, length int, words int, is_later boolean"


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, max_chunk_words: int = MAX_CHUNK_WORDS
) -> DataFrame:
    """Return one row per `document` that repeats earlier text (including its own), with its sorted `passages`.

    Each passage has `start` and `end` offsets in code points and a `words` count. Duplicate rows are treated as
    one document, not as copies of each other. Only digests and positions are shuffled.
    """
    prepare_executors(docs.sparkSession)
    texts = docs.select(
        *(document_key()[field].alias(field) for field in ("id", "hash")),
        sanitize_text().alias("text")
    )
    chunks = texts.mapInArrow(
        lambda batches: _chunk_batches(batches, max_chunk_words), _CHUNK_SCHEMA
    )

    # Each batch has one candidate per digest. The rest are known duplicates, so salt them by document to avoid skew.
    digest_window = Window.partitionBy(
        "digest", F.when(F.col("is_later"), F.xxhash64("id", "hash"))
    )
    rank = F.rank().over(digest_window.orderBy(F.asc_nulls_last("id"), "hash", "start"))
    duplicates = chunks.withColumn("place", rank).filter("is_later OR place > 1")
    key = build_document_key(F.col("id"), F.col("hash"))
    spans = duplicates.select(
        key.alias(DOCUMENT_KEY), "start", F.expr("start + length AS end"), "words"
    )

    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start")
    is_run_start = ~F.lag("end").over(doc_window).eqNullSafe(F.col("start"))
    return (
        spans.repartition(DOCUMENT_KEY)
        .distinct()
        .withColumn("run", F.sum(is_run_start.cast("int")).over(doc_window))
        .groupBy(DOCUMENT_KEY, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
        )
        .filter(F.col("words") >= min_words)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "words"))).alias(
                "passages"
            )
        )
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, max_chunk_words: int = MAX_CHUNK_WORDS
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from `text` and list them in `removed`.

    No rows are dropped. Fully duplicated texts become empty; texts without repeats, including nulls, are unchanged.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        passages = F.coalesce(result["passages"], F.array())
        deduped_text = F.arrow_udf(_remove_passages, "string")(
            F.when(result.isNotNull(), sanitize_text()), passages
        )
        return {"text": F.coalesce(deduped_text, "text"), "removed": passages}

    return join_document_results(
        docs,
        materialize(
            find_repeated_passages(docs, min_words, max_chunk_words), "repeats"
        ),
        build_columns,
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's chunks, flagging duplicates within the batch so that no digest becomes a hot key."""
    for batch in filter(len, batches):
        docs = _deduplicate_and_sort(batch)
        parts = (
            (offset, chunk_texts(texts, max_words))
            for offset, texts in iter_text_slices(docs["text"])
        )
        reindexed = [part._replace(rows=part.rows + offset) for offset, part in parts]
        chunks = Chunks(*map(np.concatenate, zip(*reindexed, strict=True)))
        is_duplicate = np.ones(len(chunks.digests), bool)
        is_duplicate[np.unique(chunks.digests, return_index=True)[1]] = False
        yield pa.record_batch(
            {
                "digest": chunks.digests,
                "id": docs["id"].take(chunks.rows),
                "hash": docs["hash"].take(chunks.rows),
                "start": chunks.starts.astype(np.int32),
                "length": (chunks.ends - chunks.starts).astype(np.int32),
                "words": chunks.words.astype(np.int32),
                "is_later": is_duplicate,
            }
        )


def _deduplicate_and_sort(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the batch's distinct documents, sorted by id and hash with nulls last."""
    rows = pa.table(
        {"id": batch["id"], "hash": batch["hash"], "row": np.arange(len(batch))}
    )
    distinct = rows.group_by(["id", "hash"], use_threads=False).aggregate(
        [("row", "min")]
    )
    order = pc.sort_indices(
        distinct, [("id", "ascending"), ("hash", "ascending")], null_placement="at_end"
    )
    return batch.take(distinct["row_min"].take(order).combine_chunks())


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    def remove_spans(text: str, spans: list[dict]) -> str:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return "".join(text[start:end] for start, end in zip(starts, ends, strict=True))

    pairs = zip(texts.to_pylist(), passages.to_pylist(), strict=True)
    return pa.array(
        [text and remove_spans(text, spans) for text, spans in pairs], pa.string()
    )
