"""Test greedy string tiling against a reference implementation, and overlap search against all-pairs tiling."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import decontamination, tiling
from gaugeline.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    with_contamination,
)
from gaugeline.llm.tiling import WindowIndex, greedy_tiles
from gaugeline.llm.words import SpanHashes
from tests.llm.made_up import collect_by_id, make_texts_df, generate_text, words
from tests.support.compare import assert_same_rows


def reference_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and j + n < len(text)
                    and item[i + n] == text[j + n]
                ):
                    n += 1
                best = (i, j, n) if n > best[2] else best
        i, j, n = best
        if n < min_match:
            return tiles
        item[i : i + n], text[j : j + n] = [object()] * n, [object()] * n
        tiles.append(best)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(item, text, min_match):
    tiles = greedy_tiles(np.array(item, np.int64), np.array(text, np.int64), min_match)
    assert tiles == reference_tiles(item, text, min_match)


def build_window_index(text: list[int], min_match: int) -> WindowIndex:
    hashes = SpanHashes(np.array(text, np.uint64)).windows(min_match)
    return WindowIndex(hashes, np.arange(len(hashes)), min_match)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=12),
    st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=7), st.integers(1, 8)),
        max_size=4,
    ),
    st.integers(1, 4),
)
def test_window_index_tiles_match_full_text_tiling(item, repeated_phrases, min_match):
    text = [token for phrase, repeats in repeated_phrases for token in phrase * repeats]
    expected = [
        (text_start, length)
        for _, text_start, length in reference_tiles(item, text, min_match)
    ]
    assert (
        build_window_index(text, min_match).tiles(np.array(item, np.int64)) == expected
    )


def test_tiling_input_is_bounded_for_repetitive_text(monkeypatch):
    text_lengths = []

    def spy_greedy_tiles(item, text, min_match):
        text_lengths.append(len(text))
        return greedy_tiles(item, text, min_match)

    monkeypatch.setattr(tiling, "greedy_tiles", spy_greedy_tiles)
    index = build_window_index([1, 2, 3, 4, 9] * 10_000 + [1, 2, 3, 4, 5], 4)
    assert index.tiles(np.array([1, 2, 3, 4, 5, 1, 2, 3, 4])) == [(50_000, 5), (0, 4)]
    assert max(text_lengths) < 30


def test_low_overlap_pairs_are_pruned_before_tiling(spark, monkeypatch):
    original_tiled_pairs = decontamination._tiled_pairs
    candidate_counts = []

    def spy_tiled_pairs(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_tiled_pairs(candidates_df, *args)

    monkeypatch.setattr(decontamination, "_tiled_pairs", spy_tiled_pairs)
    item = [f"word{i}" for i in range(40)]
    docs_df = make_texts_df(
        spark, [" ".join(item[10:30]), *(" ".join(item[i : i + 6]) for i in range(35))]
    )
    overlaps_df = find_overlaps(
        docs_df, make_texts_df(spark, [" ".join(item)], "item_id")
    )
    assert_same_rows(overlaps_df.select("document.id", "coverage"), [(0, 0.5)])
    assert candidate_counts == [1]


@pytest.mark.parametrize(("filter_blocks", "items_at_once"), [(1, 3), (1 << 22, 256)])
def test_find_overlaps_matches_all_pairs_tiling(
    spark, no_broadcasts, monkeypatch, filter_blocks, items_at_once
):
    monkeypatch.setattr(decontamination, "_MAX_BLOCKS", filter_blocks)
    monkeypatch.setattr(decontamination, "_ITEMS_AT_ONCE", items_at_once)
    rng = random.Random(1)
    phrases = [words(rng, rng.randint(1, 7)) for _ in range(14)]
    items, texts = (
        [
            sum(rng.choices(phrases, k=rng.randint(0, max_phrases)), [])
            for _ in range(40)
        ]
        for max_phrases in (5, 8)
    )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            covered_words = sum(
                length for _, _, length in reference_tiles(item, text, 4)
            )
            if covered_words and covered_words >= len(item) / 2:
                expected.append((doc_id, item_id, covered_words / len(item)))
    overlaps_df = find_overlaps(
        make_texts_df(spark, map(" ".join, texts)),
        make_texts_df(spark, map(" ".join, items), "item_id"),
    )
    assert 20 < len(expected) < 800
    assert_same_rows(overlaps_df.select("document.id", "item_id", "coverage"), expected)


def test_detects_reordered_and_edited_passages_but_not_short_phrases(spark):
    rng = random.Random(2)
    item = words(rng, 30)
    coverage_by_passage = {
        " ".join(item): 1.0,
        ". ".join(
            " ".join(item[i : i + 5]).upper() for i in (20, 0, 25, 10, 5, 15)
        ): 1.0,
        " ".join("zzz" if i % 6 == 5 else word for i, word in enumerate(item)): 25 / 30,
        " ".join(item[:8] * 5): 0.0,
        " ".join(reversed(item)): 0.0,
    }
    texts = [
        f"😀 {generate_text(rng, 40, 'bb')} {passage}, {generate_text(rng, 40, 'bb')}"
        for passage in coverage_by_passage
    ]
    benchmark_df = make_texts_df(
        spark, [None, "", "too short", " ".join(item)], "item_id"
    )
    docs_df = make_texts_df(spark, texts)

    rows = sorted(
        with_contamination(docs_df, benchmark_df.union(benchmark_df)).collect()
    )
    assert [(row.coverage, row.n_items) for row in rows] == [
        (coverage, int(coverage > 0)) for coverage in coverage_by_passage.values()
    ]
    assert [texts[0][tile.start : tile.end] for tile in rows[0].tiles] == [
        " ".join(item)
    ]
    assert all(
        len(re.findall(r"\w+", texts[1][tile.start : tile.end])) == 5
        for tile in rows[1].tiles
    )
    assert set(collect_by_id(drop_contaminated(docs_df, benchmark_df), "text")) == {
        3,
        4,
    }


def test_document_containing_entire_benchmark_matches_every_item(spark):
    rng = random.Random(3)
    items = [f"which of the following is {generate_text(rng, 20)}" for _ in range(1500)]
    docs_df = make_texts_df(
        spark, ["\n".join(items), "which of the following is " * 1000]
    )
    assert collect_by_id(
        with_contamination(docs_df, make_texts_df(spark, items, "item_id")), "n_items"
    ) == {0: 1500, 1: 0}


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_texts_df(spark, ["a b c d e"]), make_texts_df(spark, [], "item_id")
        ).count()
        == 1
    )
