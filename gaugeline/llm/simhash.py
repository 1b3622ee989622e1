"""Near-duplicate detection with SimHash: finds texts whose 64-bit fingerprints are within a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    apply_dedup_decisions,
    join_document_results,
)
from gaugeline.llm.pigeonring import find_near_pairs
from gaugeline.llm.tasks import map_texts
from gaugeline.operators.components import connected_components
from gaugeline.operators.skew import HeavyKeys
from gaugeline.workspace import ScratchSpace, reduce_partitions, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint. Each bit is set if over half of the XXH64 shingle hashes have it set.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time. A text
    shorter than a shingle is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `document` key and `fingerprint`, with the `first` document and `size` of its group.

    Groups are the connected components of the graph that links fingerprints within Hamming distance
    `max_distance`. Texts with no words are grouped like any others. Only distinct fingerprints are searched and
    linked, so exact duplicates add no cost to those steps.
    """
    spark = docs.sparkSession
    fingerprint = map_texts(
        spark, lambda texts: [simhash(text, shingle_words) for text in texts], "bigint"
    )
    with ScratchSpace() as scratch:
        doc_fingerprints = scratch.materialize(
            docs.select(
                document_key().alias(DOCUMENT_KEY), fingerprint.alias("fingerprint")
            )
        )
        n_rows = doc_fingerprints.count()
        counts = doc_fingerprints.groupBy("fingerprint").agg(
            F.min(DOCUMENT_KEY).alias("first"), F.count("*").alias("size")
        )
        fingerprints = scratch.materialize(reduce_partitions(counts, n_rows))
        components = scratch.hold(
            connected_components(
                scratch.hold(find_near_pairs(fingerprints, max_distance))
            )
        )
        duplicates = (
            fingerprints.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            )
            .filter("size > 1 OR component IS NOT NULL")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        members = scratch.materialize(reduce_partitions(duplicates, n_rows))
        groups = members.groupBy("component").agg(
            F.min("first").alias("first"),
            F.sum("size").alias("size"),
            F.count("*").alias("prints"),
        )
        hot_components = HeavyKeys.of(groups, "component", "prints")
        hot_fingerprints = HeavyKeys.of(members, "fingerprint", "size")
        fingerprint_groups = hot_components.join(
            members.select("fingerprint", "component"), groups, ["component"]
        )
        doc_groups = hot_fingerprints.join(
            doc_fingerprints, fingerprint_groups, ["fingerprint"], "left"
        )
        result = doc_groups.selectExpr(
            DOCUMENT_KEY,
            "fingerprint",
            f"coalesce(first, {DOCUMENT_KEY}) AS first",
            "coalesce(size, 1) AS size",
        )
        return materialize(reduce_partitions(result, n_rows), "near-duplicates")


def with_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add `fingerprint`, `component_id` (the group's lowest id, null only if all ids are) and `group_size` in rows."""
    doc_groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return join_document_results(
        docs,
        doc_groups.distinct(),
        lambda result: {
            "fingerprint": result["fingerprint"],
            "component_id": result["first"]["id"],
            "group_size": result["size"],
        },
        HeavyKeys.of(doc_groups.groupBy(DOCUMENT_KEY).count(), DOCUMENT_KEY, "count"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group: the one with the lowest id, breaking ties by text hash and then by row."""
    with ScratchSpace() as scratch:
        doc_groups = scratch.hold(
            find_near_duplicate_groups(docs, shingle_words, max_distance)
        )
        decisions = doc_groups.groupBy(
            DOCUMENT_KEY, (F.col(DOCUMENT_KEY) == F.col("first")).alias("stays")
        ).agg(F.count("*").alias("rows"))
        return apply_dedup_decisions(
            docs,
            materialize(reduce_partitions(decisions, doc_groups.count()), "keepers"),
        )
