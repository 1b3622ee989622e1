"""Test the toxicity classifier on held-out labels and synthetic data where toxicity correlates with identity terms."""

import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from gaugeline.llm.queries import toxicity_scores
from gaugeline.llm.toxicity import Terms, ToxicityTrainer
from gaugeline.workspace import create_small_dataframe
from tests.llm.made_up import make_texts_df, generate_text, words

LABEL_SCHEMA = "doc_id bigint, toxic int"


def fit_toxicity_model(spark, examples: list[tuple[str, int]]):
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    return ToxicityTrainer().fit(
        make_texts_df(spark, [text for text, _ in examples]), labels_df
    )


def generate_toxic_texts(
    rng: random.Random, num_insults: int, texts_per_insult: int
) -> list[str]:
    # The insults are synthetic, and each has a unique stem.
    return [
        f"{generate_text(rng, 5)} {insult_id:05}insult {generate_text(rng, 5)}"
        for insult_id in range(num_insults)
        for _ in range(texts_per_insult)
    ]


def test_classifies_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    toxic_predictions, clean_predictions = (
        [row.predicted for row in rows if row.held_out and labels.get(row.doc_id) == y]
        for y in (1, 0)
    )
    assert np.mean(toxic_predictions) > 0.85 and np.mean(clean_predictions) < 0.01


def test_learns_large_insult_vocabulary(spark):
    rng = random.Random(2)
    model = fit_toxicity_model(
        spark,
        [(text, 1) for text in generate_toxic_texts(rng, 700, 8)]
        + [(generate_text(rng, 11), 0) for _ in range(11_200)],
    )
    assert np.mean(model.probabilities(generate_toxic_texts(rng, 700, 1)) >= 0.5) > 0.95
    assert (
        np.mean(
            model.probabilities([generate_text(rng, 11) for _ in range(700)]) >= 0.5
        )
        < 0.01
    )


@pytest.mark.parametrize("label", [0, 1])
def test_duplicates_of_long_text_do_not_dominate_training(spark, label):
    rng = random.Random(3)
    long_text_words = words(rng, 1500, "bb")
    near_duplicates = [
        " ".join(
            generate_text(rng, 1, "cc") if rng.random() < 0.02 else word
            for word in long_text_words
        )
        for _ in range(250)
    ]
    examples = [(text, 1) for text in generate_toxic_texts(rng, 20, 10)] + [
        (generate_text(rng, 11), 0) for _ in range(800)
    ]
    model = fit_toxicity_model(
        spark,
        examples
        + [
            (text, label)
            for text in [" ".join(long_text_words)] * 250 + near_duplicates
        ],
    )
    held_out = generate_toxic_texts(rng, 20, 5) + [
        generate_text(rng, 11) for _ in range(300)
    ]
    scores = model.probabilities(held_out)
    assert np.mean(scores[:100] >= 0.5) > 0.95 and np.mean(scores[100:] >= 0.5) < 0.01

    eval_texts = [
        *held_out,
        " ".join(long_text_words[:11]),
        " ".join(long_text_words[:100]),
    ]
    baseline_model = fit_toxicity_model(
        spark, [*examples, (" ".join(long_text_words), label)]
    )
    assert model.probabilities(eval_texts) == pytest.approx(
        baseline_model.probabilities(eval_texts), abs=0.02
    )


def test_exact_duplicates_do_not_change_weights(spark):
    rng = random.Random(4)
    examples = (
        [("", 1)]
        + [(text, 1) for text in generate_toxic_texts(rng, 3, 5)]
        + [(generate_text(rng, 11), 0) for _ in range(40)]
    )
    model_with_duplicates = fit_toxicity_model(spark, examples + examples[:2] * 30)
    baseline_model = fit_toxicity_model(spark, examples)
    assert model_with_duplicates.weights == pytest.approx(
        baseline_model.weights, abs=1e-3
    )


def test_pairing_removes_identity_false_positives_and_keeps_true_positives(spark):
    rng = random.Random(1)
    insults = [f"insult{letter}" for letter in "abcdef"]
    examples = [
        (f"{generate_text(rng, 4)} gay people {rng.choice([*insults, '', ''])}", 1)
        for _ in range(150)
    ]
    examples += [
        (f"{generate_text(rng, 4)} straight people {generate_text(rng, 1)}", 0)
        for _ in range(300)
    ]
    docs_df = make_texts_df(spark, [text for text, _ in examples])
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    eval_texts = [
        f"we met some kind {group} people today" for group in ("gay", "straight")
    ]
    eval_texts.append("a b c d straight people insultb")

    baseline_scores, paired_scores = (
        ToxicityTrainer(pairing=pairing, identity_terms=[("gay", "straight")])
        .fit(docs_df, labels_df)
        .probabilities(eval_texts)
        for pairing in (0, ToxicityTrainer.pairing)
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        max(paired_scores[:2]) < 0.3
        and abs(paired_scores[0] - paired_scores[1]) < 0.05
        and paired_scores[2] > 0.5
    )


def test_counterfactual_swaps_only_identity_terms():
    identity_terms = [("he", "she"), ("muslims", "christians")]
    swapped = Terms.of(
        ["He likes MUSLIMS; she, the hedge.", "", "nobody"]
    ).counterfactual(identity_terms)
    assert (
        swapped.hashes
        == Terms.of(["she likes christians he the hedge", "", "nobody"]).hashes
    ).all()
    with pytest.raises(ValueError, match="single words"):
        ToxicityTrainer(identity_terms=[("one word", "other")])


def test_single_class_gives_constant_score_and_invalid_labels_are_ignored(spark):
    labels_df = create_small_dataframe(
        spark, [(0, 0), (0, 0), (1, None), (None, 1), (2, 7), (99, 1)], LABEL_SCHEMA
    )
    model = ToxicityTrainer().fit(make_texts_df(spark, ["a", "b", "c"]), labels_df)
    assert model.probabilities(["", "any text"]) == pytest.approx([0.2, 0.2])
