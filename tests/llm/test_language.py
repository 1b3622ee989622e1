"""Test hyperdimensional profiles against a reference implementation, and predictions on held-out documents."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gaugeline.llm import language
from gaugeline.llm.language import train_language_model, letter_vectors, encode_texts
from gaugeline.llm.queries import language_predictions
from tests.llm.made_up import SYLLABLES, make_documents_df, make_texts_df, generate_text


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    padded_words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
    profile = np.zeros(dimensions)
    for trigram, count in Counter(
        word[i : i + 3] for word in padded_words for i in range(len(word) - 2)
    ).items():
        first, second, third = letter_vectors(
            np.array(list(map(ord, trigram))), dimensions
        )
        profile += np.rint(4 * count**0.5) * (
            np.roll(first, 2) * np.roll(second, 1) * third
        )
    return profile


def test_profiles_match_reference(monkeypatch):
    monkeypatch.setattr(language, "_TRIGRAMS_AT_ONCE", 7)
    texts = [
        "",
        "The the, HET!",
        "12 _",
        "a",
        "Größe 中文 до-ре",
        generate_text(random.Random(1), 300),
    ]
    assert (
        encode_texts(texts, 100) == [reference_profile(text, 100) for text in texts]
    ).all()


def test_identifies_language_of_held_out_documents(
    spark, sample_data, sample_documents
):
    rows = language_predictions(spark, sample_data).collect()
    assert len(rows) == len(sample_documents) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == sample_documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, monkeypatch
):
    rng = random.Random(2)
    rows = [(0, generate_text(rng, 500, lang), lang, None) for lang in SYLLABLES]
    rows += [(1, "123", "dd", None), (2, "x", None, None)]
    model = train_language_model(make_documents_df(spark, rows))
    assert model.languages == ("aa", "bb", "cc")

    lang_by_text = {
        f"{generate_text(rng, 300)} {generate_text(rng, 3000, 'bb')}": "bb",
        "ДОРЕ": "cc",
    }
    lang_by_text |= {None: "und", "": "und", "1 + 2 😀": "und"}
    predictions = sorted(
        model.predict(make_texts_df(spark, lang_by_text))
        .select("doc_id", "lang_pred", "lang_score")
        .collect()
    )
    assert [(lang, score > 0) for _, lang, score in predictions] == [
        (lang, lang != "und") for lang in lang_by_text.values()
    ]

    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(make_documents_df(spark, rows))
