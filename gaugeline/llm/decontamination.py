"""Detect documents that leak benchmark items, even if the passage was edited or its sentences were reordered.

A seed is a window of `min_match` words. Documents and items that share a seed are tiled with their longest common
word sequences, and a document is contaminated if its tiles cover enough of an item.

The corpus is scanned once and no text is shuffled. A size-bounded Bloom filter selects the windows that may occur
in the benchmark, which are the only ones a tile can use. A benchmark that saturates the filter causes more false
positives but does not change the result. A pair is tiled only if its shared seeds could reach the coverage
threshold, so the many pairs that share a phrase by chance cost one narrow row each.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugeline.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    filter_by_keys,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from gaugeline.llm.tasks import map_texts
from gaugeline.llm.tiling import WindowIndex
from gaugeline.llm.words import SpanHashes, Words
from gaugeline.operators.skew import HeavyKeys, salted_join
from gaugeline.workspace import ScratchSpace, reduce_partitions, materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The Bloom filter has a power-of-two number of 64-bit blocks, capped at 32 MB. A seed's low bits select its block,
# and the six bits at each of these offsets select a bit to set in that block.
_BLOCKS_PER_SEED = 8
_MAX_BLOCKS = 1 << 22
_BIT_OFFSETS = (40, 46, 52, 58)

# A document's candidate items are tiled in blocks of this size. Each block builds the document's window index once.
_ITEMS_AT_ONCE = 256


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per `document` and benchmark item (`item_id`, `text`) with coverage of at least `min_coverage`.

    `coverage` is the fraction of the item's words covered by tiles. `tiles` holds each tile's `start` and `end` in
    the document, in code points, and its length in `words`. Case, punctuation and whitespace are ignored. Items with
    fewer than `min_match` words, including null ones, have no tiles. Duplicate rows in either table count once.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    with ScratchSpace() as scratch:
        items = scratch.materialize(
            _prepare_benchmark_items(benchmark, min_match, min_coverage)
        )
        windows = scratch.materialize(
            _find_candidate_windows(docs, _build_bloom_filter(items), min_match)
        )
        num_windows = windows.selectExpr("zeroifnull(sum(size(windows.at)))").first()[0]
        candidates = scratch.materialize(
            reduce_partitions(
                _find_candidate_pairs(windows, items, min_match), num_windows
            )
        )

        covered_words = F.expr(
            "aggregate(tiles.words, 0, (total, words) -> total + words)"
        )
        overlaps = (
            _tiled_pairs(candidates, items, windows, min_match)
            .where(covered_words >= F.col("needed"))
            .select(
                DOCUMENT_KEY,
                "item_id",
                (covered_words / F.size("words")).alias("coverage"),
                "tiles",
            )
        )
        return materialize(overlaps.hint("rebalance"), "overlaps")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the `item_id`, `coverage` and `tiles` of the item with the highest coverage.

    Ties are broken by the lowest item id. A clean document has a null `item_id`, a coverage of 0 and no tiles.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage", "tiles"),
        F.struct(-F.col("coverage"), "item_id", "tiles"),
    )
    overlaps = find_overlaps(docs, benchmark, min_match, min_coverage)
    return join_document_results(
        docs,
        overlaps.groupBy(DOCUMENT_KEY).agg(
            F.count("*").alias("n_items"), best_match.alias("best")
        ),
        lambda result: {
            "contaminated": result.isNotNull(),
            "n_items": F.zeroifnull(result["n_items"]),
            "item_id": result["best"]["item_id"],
            "coverage": F.zeroifnull(result["best"]["coverage"]),
            "tiles": F.coalesce(result["best"]["tiles"], F.array()),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows that are not contaminated by any benchmark item, without adding columns."""
    overlaps = find_overlaps(docs, benchmark, min_match, min_coverage)
    return filter_by_keys(docs, overlaps.select(DOCUMENT_KEY).distinct(), "anti")


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each distinct `item` with its ordered `words` and `seeds` and the number of words to cover (`needed`)."""

    def hash_words_and_seeds(texts: list[str]) -> list[tuple]:
        words = Words(texts)
        hashes_per_text = np.split(words.hashes(), words.offsets[1:-1])
        return [
            (
                hashes.view(np.int64),
                SpanHashes(hashes).windows(min_match).view(np.int64),
            )
            for hashes in hashes_per_text
        ]

    distinct_items = benchmark.select(
        "item_id", sanitize_text().alias("text")
    ).distinct()
    hashes_col = map_texts(
        benchmark.sparkSession,
        hash_words_and_seeds,
        "words array<bigint>, seeds array<bigint>",
    )
    min_covered_words = F.ceil(F.round(F.size("words") * min_coverage, 9)).cast("int")
    return (
        with_struct_fields(distinct_items, hashes_col)
        .where("size(seeds) > 0")
        .select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            "words",
            "seeds",
            min_covered_words.alias("needed"),
        )
    )


def _find_candidate_pairs(
    windows: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return the (`document`, `item`) pairs whose shared seeds could reach the item's coverage threshold."""
    doc_seeds = windows.select(
        DOCUMENT_KEY, F.explode(F.array_distinct("windows.seed")).alias("seed")
    )
    seed_matches = salted_join(
        doc_seeds,
        _select_probe_seeds(items, min_match),
        ["seed"],
        spread=[DOCUMENT_KEY],
    )
    upper_bounds = seed_matches.groupBy(DOCUMENT_KEY, "item", "lacking").agg(
        F.sum("covers").alias("covers")
    )
    return upper_bounds.where("covers >= lacking").select(DOCUMENT_KEY, "item")


def _select_probe_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Select each item's rarer seeds as join keys, with an upper bound on the number of words each seed `covers`.

    Seeds from a template shared by many items would join every document containing the template to all of them.
    As in prefix filtering, an item's most frequent seeds can be dropped as long as they cannot reach the coverage
    threshold alone: any document that reaches it must then cover the remaining words (`lacking`) with other seeds.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("at", "seed"))
    seed_counts = seeds.groupBy("seed").agg(F.count("*").alias("uses"))
    seeds_with_counts = HeavyKeys.of(seed_counts, "seed", "uses").join(
        seeds, seed_counts, ["seed"]
    )
    item_seeds = seeds_with_counts.groupBy("item", "needed").agg(
        F.expr("sort_array(collect_list(struct(at, seed, uses))) AS own")
    )
    covering_counts_sql = f"slice(own, greatest(word - {min_match} + 1, 1), least(word, {min_match})).uses"
    max_counts_sql = f"transform(sequence(1, size(own) + {min_match} - 1), word -> array_max({covering_counts_sql}))"
    return (
        item_seeds.withColumn(
            "commonness", F.expr(f"sort_array({max_counts_sql}, false)")
        )
        .withColumn("most_uses", F.expr("element_at(commonness, needed)"))
        .withColumn(
            "lacking", F.expr("needed + 1 - array_position(commonness, most_uses)")
        )
        .select("item", "lacking", "most_uses", F.inline("own"))
        .where("uses <= most_uses")
        .groupBy("seed", "item", "lacking")
        .agg((F.count("*") * min_match).alias("covers"))
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of all seeds in Spark, collecting at most `_MAX_BLOCKS` blocks to the driver."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    blocks = np.zeros(
        min(1 << (seeds.count() * _BLOCKS_PER_SEED).bit_length(), _MAX_BLOCKS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    masks = (
        seeds.groupBy(F.expr(f"seed & {len(blocks) - 1} AS block"))
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    blocks[masks["block"].to_numpy()] = masks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _find_candidate_windows(
    docs: DataFrame, seed_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return documents with `windows` that pass the Bloom filter, each as (`seed`, word index `at`, `start`, `end`)."""
    windows = map_texts(
        docs.sparkSession,
        partial(_filter_windows, seed_filter=seed_filter, min_match=min_match),
        "array<struct<seed: bigint, at: int, start: int, end: int>>",
    )
    doc_windows = with_struct_fields(
        docs.select(document_key().alias(DOCUMENT_KEY), "text"),
        F.struct(windows.alias("windows")),
    )
    return doc_windows.where("size(windows) > 0").drop("text")


def _filter_windows(
    texts: list[str], seed_filter: np.ndarray, min_match: int
) -> list[list[tuple]]:
    words = Words(texts)
    seeds = SpanHashes(words.hashes()).windows(min_match)
    blocks = seed_filter[seeds & np.uint64(len(seed_filter) - 1)]
    hits = np.flatnonzero((blocks != 0) & words.begins_window(min_match))
    for offset in _BIT_OFFSETS:
        hits = hits[(blocks[hits] >> ((seeds[hits] >> offset) & 63)) & 1 == 1]

    rows = words.rows[hits]
    text_starts = words.characters.starts[rows]
    starts = words.starts[hits] - text_starts
    ends = words.ends[hits + min_match - 1] - text_starts
    table = np.column_stack(
        [rows, seeds[hits].view(np.int64), hits - words.offsets[rows], starts, ends]
    )
    windows = [[] for _ in texts]
    for row, *window in table.tolist():
        windows[row].append(tuple(window))
    return windows


def _tiled_pairs(
    candidates: DataFrame, items: DataFrame, windows: DataFrame, min_match: int
) -> DataFrame:
    """Tile each candidate pair, returning the `document`, the item's `item_id`, `needed` and `words`, and `tiles`."""
    row_number = F.row_number().over(Window.partitionBy(DOCUMENT_KEY).orderBy("item"))
    blocks = (
        salted_join(candidates, items.drop("seeds"), ["item"], spread=[DOCUMENT_KEY])
        .withColumn("block", F.ceil(row_number / _ITEMS_AT_ONCE))
        .groupBy(DOCUMENT_KEY, "block")
        .agg(F.collect_list(F.struct("item_id", "needed", "words")).alias("items"))
    )
    tiled = with_struct_fields(
        blocks.join(windows.dropDuplicates([DOCUMENT_KEY]), DOCUMENT_KEY),
        F.struct(_tiles_column(min_match).alias("tiles")),
    )
    return tiled.select(DOCUMENT_KEY, F.inline(F.arrays_zip("items", "tiles"))).select(
        DOCUMENT_KEY, "items.*", "tiles"
    )


def _tiles_column(min_match: int) -> Column:
    result_type = DataType.fromDDL(
        "array<array<struct<start: int, end: int, words: int>>>"
    )
    arrow_type = to_arrow_type(result_type)

    def tile_blocks(items: pa.Array, windows: pa.Array) -> pa.Array:
        blocks = zip(items, windows, strict=True)
        return pa.array(
            [
                _compute_block_tiles(block.values, doc_windows.values, min_match)
                for block, doc_windows in blocks
            ],
            arrow_type,
        )

    return F.arrow_udf(tile_blocks, result_type)("items.words", "windows")


def _compute_block_tiles(
    items: pa.ListArray, windows: pa.StructArray, min_match: int
) -> list[list[tuple]]:
    """Return each item's tiles in a single document, sorted by position in the document."""
    seeds, positions, starts, ends = (column.to_numpy() for column in windows.flatten())
    index = WindowIndex(seeds, positions, min_match)
    return [
        sorted(
            (starts[first], ends[first + length - min_match], length)
            for first, length in index.tiles(item)
        )
        for item in (words.values.to_numpy() for words in items)
    ]
