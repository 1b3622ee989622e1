"""Test cached token counts against the underlying tokenizer libraries."""

import os
import random

import pytest
import sentencepiece
import tokenizers

from gaugeline.llm.queries import VOCABULARY_FILE, token_counts
from gaugeline.llm.token_counts import TokenCountCache, Tokenizer
from tests.llm.made_up import collect_by_id, make_texts_df, generate_text
from tests.support.faults import fail_first_attempt

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 ́\x00'.1aZΣİ😀中",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<s>",
]


def make_reference_counter(filename: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if filename.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_query_matches_tokenizer_library(spark, sample_data, sample_documents):
    count_tokens = make_reference_counter(VOCABULARY_FILE)
    expected = [
        (doc_id, len(doc["text"].encode()), count_tokens(doc["text"]))
        for doc_id, doc in sample_documents.items()
    ]
    assert sorted(token_counts(spark, sample_data).collect()) == sorted(
        (*row, row[2] > 2048) for row in expected
    )


def test_tokenizers_sharing_cache_directory_match_libraries_on_edge_cases(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [
        None,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(1500)
        ),
    ]
    for filename in (VOCABULARY_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"):
        cache = TokenCountCache(
            spark,
            str(tmp_path),
            Tokenizer.load(filename, ignores_spacing=filename == VOCABULARY_FILE),
        )
        count_tokens = make_reference_counter(filename)
        expected = {
            doc_id: count_tokens(text or "") for doc_id, text in enumerate(texts)
        }
        assert (
            collect_by_id(cache.count(make_texts_df(spark, texts)), "n_tokens")
            == expected
        )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_only_distinct_cache_misses_are_encoded_and_stored(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("gaugeline.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    texts = [generate_text(rng, 5) for _ in range(20)] + [
        "much  copied",
        " much copied\n",
    ] * 300
    cache = TokenCountCache(
        spark, str(tmp_path), Tokenizer.load(VOCABULARY_FILE, ignores_spacing=True)
    )
    first_counts = collect_by_id(
        cache.count(fail_first_attempt(make_texts_df(spark, texts))), "n_tokens"
    )
    assert cache.entries().count() == 21

    second_counts = collect_by_id(
        cache.count(make_texts_df(spark, [*texts, "new", "new"])), "n_tokens"
    )
    assert cache.entries().count() == 22
    assert second_counts == first_counts | {620: 1, 621: 1}


def test_rejects_incompatible_vocabularies():
    with pytest.raises(ValueError, match="does not ignore spacing"):
        Tokenizer.load("byte_bpe_50k.json", ignores_spacing=True)
    with pytest.raises(ValueError, match="not a .json or .model"):
        Tokenizer.load("byte_bpe_50k.tiktoken")
