"""Test content-defined chunking and compare substring deduplication with a sequential reference."""

import random
from itertools import groupby

import numpy as np

from gaugeline.llm.chunking import GEAR_TABLE, chunk_texts, gear_hashes
from gaugeline.llm.queries import texts_without_repeats
from gaugeline.llm.substrings import MAX_CHUNK_WORDS, MIN_WORDS, remove_repeats
from tests.llm.made_up import (
    collect_by_id,
    make_documents_df,
    make_texts_df,
    generate_text,
)


def remove_substrings_reference(texts: list[str]) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        chunks = []
        for _, start, end, word_count, digest in zip(
            *chunk_texts([text], MAX_CHUNK_WORDS), strict=True
        ):
            chunks.append((digest in seen, word_count, text[start:end]))
            seen.add(digest)
        runs = [list(run) for _, run in groupby(chunks, lambda chunk: chunk[0])]
        retained_runs = [
            run
            for run in runs
            if not run[0][0] or sum(word_count for _, word_count, _ in run) < MIN_WORDS
        ]
        deduplicated.append(
            "".join(substring for run in retained_runs for _, _, substring in run)
            if chunks
            else text
        )
    return deduplicated


def test_gear_hashes_match_rolling_recurrence():
    code_points = np.random.default_rng(1).integers(0, 0x10000, 100).astype(np.uint32)
    expected = 0
    for code_point, actual in zip(code_points, gear_hashes(code_points), strict=True):
        expected = (2 * expected + int(GEAR_TABLE[code_point])) % 2**16
        assert actual == expected


def test_chunks_cover_each_text_regardless_of_batching():
    rng = random.Random(2)
    texts = [
        f" «{generate_text(rng, 500)}». ",
        "",
        "...",
        "one",
        "中文" * 40,
        generate_text(rng, 12, "cc"),
    ]
    batch_chunks = chunk_texts(texts, 11)
    assert batch_chunks.words.max() == 11
    for row, text in enumerate(texts):
        row_chunks = chunk_texts([text], 11)
        assert (
            batch_chunks.digests[batch_chunks.rows == row].tolist()
            == row_chunks.digests.tolist()
        )
        substrings = [
            text[start:end]
            for start, end in zip(row_chunks.starts, row_chunks.ends, strict=True)
        ]
        assert "".join(substrings) == (text if row not in (1, 2) else "")


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(random.Random(3), 3000)
    before, after = (
        set(chunk_texts([variant], 11).digests)
        for variant in (text, f"{text[:4000]} x y z {text[4000:]}")
    )
    assert len(before) > 400 and len(before - after) <= 5


def test_query_matches_sequential_reference(
    spark, settings, sample_data, sample_documents
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    doc_ids = sorted(sample_documents)
    expected = dict(
        zip(
            doc_ids,
            remove_substrings_reference(
                [sample_documents[doc_id]["text"] for doc_id in doc_ids]
            ),
            strict=True,
        )
    )
    assert collect_by_id(texts_without_repeats(spark, sample_data), "text") == expected


def test_detects_fifty_word_duplicates_and_ignores_twenty_word_duplicates(
    spark, no_broadcasts
):
    rng = random.Random(4)
    long_passages = [generate_text(rng, 50) for _ in range(150)] + [
        " ".join(rng.choices("abcdefgh", k=50)) for _ in range(150)
    ]
    passages = long_passages + [generate_text(rng, 20) for _ in range(100)]
    texts = [
        f"{generate_text(rng, rng.randint(1, 40), 'bb')} {passage}\n{generate_text(rng, 30, 'bb')}"
        for passage in passages * 2
    ]
    removed_spans = collect_by_id(
        remove_repeats(make_texts_df(spark, texts)), "removed"
    )
    assert {doc_id for doc_id, spans in removed_spans.items() if spans} == set(
        range(400, 700)
    )
    assert all(
        texts[i][span.start : span.end] in texts[i - 400]
        for i in range(400, 700)
        for span in removed_spans[i]
    )


def test_keeps_first_occurrence_even_if_its_row_is_duplicated(spark):
    text = generate_text(random.Random(5), 80)
    rows = [(doc_id, text, "aa", "host") for doc_id in (None, 7, 3, 3, 7, 3)]
    result = (
        remove_repeats(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(result, key=str) == [(3, text)] * 3 + [(7, "")] * 2 + [(None, "")]
