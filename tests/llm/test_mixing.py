"""Test domain posteriors, and compare fitted sampling rates with NumPy's least-squares solution."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from gaugeline.llm.domains import train_domain_model
from gaugeline.llm.mixing import fit_mixture
from gaugeline.llm.queries import mixture_rates
from gaugeline.workspace import create_small_dataframe
from tests.llm.made_up import collect_by_id, make_documents_df, generate_text

DOMAINS = ("books", "code", "web")


@pytest.fixture
def soft(spark):
    """Return token counts, posteriors and a DataFrame for documents with soft membership in all three domains."""
    rng = np.random.default_rng(1)
    token_counts = rng.integers(10, 500, 400)
    posteriors = rng.dirichlet([0.3, 0.3, 1.2], 400)
    rows = [
        (doc_id, "", int(token_counts[doc_id]), posteriors[doc_id].tolist())
        for doc_id in range(400)
    ]
    docs_df = create_small_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, n_words bigint, posterior array<double>",
    )
    return token_counts, posteriors, docs_df


def collect_sampling_rates(mixture, docs_df) -> np.ndarray:
    return np.array(
        [
            rate
            for _, rate in sorted(
                collect_by_id(mixture.with_copies(docs_df), "rate").items()
            )
        ]
    )


def test_rates_for_feasible_targets_match_least_squares(soft):
    token_counts, posteriors, docs_df = soft
    mixture = fit_mixture(docs_df, DOMAINS, {"books": 1, "code": 1, "web": 2})
    residuals = (
        token_counts.sum() * np.array([0.25, 0.25, 0.5]) - token_counts @ posteriors
    )
    rate_deltas = np.linalg.lstsq(posteriors.T * np.sqrt(token_counts), residuals)[
        0
    ] / np.sqrt(token_counts)
    assert collect_sampling_rates(mixture, docs_df) == pytest.approx(
        1 + rate_deltas, abs=1e-3
    )


def test_projected_rates_stay_within_bounds_and_meet_targets(soft):
    token_counts, posteriors, docs_df = soft
    mixture = fit_mixture(
        docs_df,
        DOMAINS,
        {"books": 0.45, "code": 0.2, "web": 0.35},
        budget=80_000,
        max_rate=3,
    )
    rates = collect_sampling_rates(mixture, docs_df)
    assert (rates.min(), rates.max()) == (0, 3) and len(mixture.directions) > 2
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [36_000, 16_000, 28_000], rel=1e-3
    )
    assert mixture.expected == pytest.approx((rates * token_counts) @ posteriors)


def test_max_rate_reports_shortfall_and_invalid_weights_raise(spark):
    rows = [
        (0, "", 900, [1.0, 0.0]),
        (1, "", 100, [0.0, 1.0]),
        (2, "", None, [0.5, 0.5]),
        (3, "", 5, None),
    ]
    docs_df = create_small_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, n_words bigint, posterior array<double>",
    )
    uncapped = fit_mixture(docs_df, ["a", "b"], {"a": 1, "b": 1})
    assert (
        uncapped.expected == pytest.approx((500, 500), abs=0.1)
        and not uncapped.shortfall
    )
    with pytest.warns(UserWarning, match="below their targets: {'b'"):
        capped = fit_mixture(docs_df, ["a", "b"], {"a": 1, "b": 1}, max_rate=4)
    assert capped.shortfall == pytest.approx({"b": 100})
    assert capped.targets == (500, 500) and capped.expected == pytest.approx(
        (500, 400), abs=0.1
    )
    for weights in ({"c": 1}, {"a": -1, "b": 2}, {"a": 0}):
        with pytest.raises(ValueError, match="weights must"):
            fit_mixture(docs_df, ["a", "b"], weights)


def test_low_resource_language_is_upsampled_to_target(spark, tmp_path):
    rng = random.Random(3)
    languages = ["cc"] * 10 + ["aa"] * 1990
    docs_df = make_documents_df(
        spark,
        [
            (i, generate_text(rng, 20, lang), lang, None)
            for i, lang in enumerate(languages)
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    target = 40_000 * 10**0.5 / (10**0.5 + 1990**0.5)
    rates = mixture_rates(spark, str(tmp_path)).filter("doc_id < 10").collect()
    assert sum(row.rate * row.n_tokens for row in rates) == pytest.approx(
        target, rel=0.01
    )
    mixed_df = corpus_pipeline.mix(spark, docs_df, str(tmp_path))
    assert 20 * mixed_df.filter("lang = 'cc'").count() == pytest.approx(
        target, rel=0.05
    )


def test_mixes_sources_with_model_trained_on_labelled_subset(spark):
    rng = random.Random(2)
    lang_by_source = {"web": "aa", "books": "bb", "code": "cc"}
    sources = rng.choices(list(lang_by_source), [7, 2, 1], k=3000)
    docs_df = make_documents_df(
        spark,
        [
            (i, generate_text(rng, 20, lang_by_source[source]), None, source)
            for i, source in enumerate(sources)
        ],
    )
    model = train_domain_model(docs_df.filter("doc_id < 300"), "source")
    assert model.domains == DOMAINS
    (_, mixed_posterior), (_, empty_posterior) = model.memberships(
        [f"{generate_text(rng, 2000, 'bb')} {generate_text(rng, 2000, 'cc')}", ""]
    )
    assert min(mixed_posterior[:2]) > 0.1 and empty_posterior == pytest.approx(
        [0.2, 0.1, 0.7], abs=0.05
    )

    posteriors_df = model.predict(docs_df)
    mixed_rows = (
        fit_mixture(posteriors_df, model.domains, {"web": 4, "books": 3, "code": 3})
        .resample(posteriors_df)
        .collect()
    )
    assert len({(row.doc_id, row.copy_no) for row in mixed_rows}) == len(mixed_rows)
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 1200, "books": 900, "code": 900}, rel=0.06
    )


def test_classifies_and_mixes_100_sources(spark):
    sources = [f"host{i:02}" for i in range(100)]
    token_counts = 10 + np.arange(100)
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{source} " * (10 + i), None, source)
            for i, source in enumerate(sources)
        ],
    )
    model = train_domain_model(docs_df, "source")
    assert [
        model.domains[posterior.argmax()] for _, posterior in model.memberships(sources)
    ] == sources

    posteriors_df = model.predict(docs_df)
    targets = token_counts.sum() * np.sqrt(token_counts) / np.sqrt(token_counts).sum()
    assert collect_sampling_rates(
        fit_mixture(posteriors_df, model.domains), posteriors_df
    ) * token_counts == pytest.approx(targets, rel=0.01)


def test_mixture_rates_query_flattens_true_language_distribution(
    spark, sample_data, sample_documents
):
    input_tokens = Counter()
    resampled_tokens = Counter()
    for row in mixture_rates(spark, sample_data).collect():
        input_tokens[sample_documents[row.doc_id]["lang"]] += row.n_tokens
        resampled_tokens[sample_documents[row.doc_id]["lang"]] += (
            row.n_tokens * row.rate
        )
    scale = input_tokens.total() / sum(count**0.5 for count in input_tokens.values())
    assert resampled_tokens == pytest.approx(
        {lang: scale * count**0.5 for lang, count in input_tokens.items()}, rel=0.02
    )
