"""Test quality signals against hand-computed values and reference SQL, and host-level filtering on synthetic hosts."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.quality import (
    SIGNALS,
    drop_low_quality,
    evaluate_documents,
    evaluate_hosts,
    measure,
    with_signals,
)
from gaugeline.llm.queries import quality_verdicts
from gaugeline.workspace import create_small_dataframe
from tests.llm.made_up import collect_by_id, make_documents_df, generate_text
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize(
    ("text", "signals"),
    [
        ("", (0, 0, 0, 0, 0, 0, 0)),
        (" \t\n\x0b\x0c\r\n\n", (0, 0, 0, 0, 0, 0, 0)),
        ("é😀\xa0x\x1f <B>", (2, 8, 2, 0, 0, 1, 1)),
        ("a b\n\n\na b\na b \n \n ", (6, 6, 0, 1, 6, 3, 0)),
        ("a a a", (3, 3, 0, 0, 0, 1, 0)),
        ("a a a a", (4, 4, 0, 0, 4, 1, 0)),
        ("a b c x a b c y A b c", (11, 11, 0, 0, 6, 1, 1)),
    ],
)
def test_measure_computes_expected_signals(text, signals):
    assert measure([text]) == [signals]


def plain_signals(text: str) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigrams.count(trigram) > 1
                for offset in range(3)
            }
        ),
        len(lines),
        sum(word.encode().isupper() for word in words),
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a b ", "a ", "A1 ", *"aBÉé#\0 \t\n\v\f\r\x1c\x85\xa0😀"])
        ).map("".join)
    )
)
def test_batched_signals_match_per_text_reference(texts):
    assert measure(texts * 2) == list(map(plain_signals, texts * 2))


def test_quality_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        quality_verdicts(spark, sample_data), quality_verdicts, sample_data
    )


def test_host_filter_drops_spam_hosts_but_not_small_sample_hosts(spark, no_broadcasts):
    rng = random.Random(1)
    hosts = {f"good{i}.example": (38, 2) for i in range(30)}
    hosts |= {
        "https://www.Spam.example/a": (5, 45),
        "spam.example": (5, 45),
        "unlucky.example": (1, 2),
        None: (1, 50),
    }
    rows = [
        (host, generate_text(rng, num_words))
        for host, (num_good, num_bad) in hosts.items()
        for num_words in [60] * num_good + [3] * num_bad
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text, "aa", host) for doc_id, (host, text) in enumerate(rows)]
    )

    expected_ids = {
        doc_id
        for doc_id, (host, text) in enumerate(rows)
        if len(text) > 50 and "pam" not in (host or "")
    }
    assert {
        doc_id
        for doc_id, is_kept in collect_by_id(
            evaluate_documents(with_signals(docs_df)), "kept"
        ).items()
        if is_kept
    } == expected_ids
    assert set(collect_by_id(drop_low_quality(docs_df), "text")) == expected_ids


def test_shrinkage_reduces_failure_rate_estimation_error(spark):
    rng = np.random.default_rng(2)
    true_rates = rng.beta(3, 12, 400)
    doc_counts = rng.integers(2, 20, 400)
    failures = rng.binomial(doc_counts, true_rates)
    rows = [
        (str(host), 0 if i < num_failed else 100, *[0] * (len(SIGNALS) - 1))
        for host, (num_docs, num_failed) in enumerate(
            zip(doc_counts, failures, strict=True)
        )
        for i in range(num_docs)
    ]
    signals_df = create_small_dataframe(
        spark,
        rows,
        ", ".join(["source string", *(f"{signal} bigint" for signal in SIGNALS)]),
    )
    rate_by_host = collect_by_id(evaluate_hosts(signals_df), "failure_rate", "host")
    shrunk_rates = np.array([rate_by_host[str(host)] for host in range(400)])
    assert np.mean((shrunk_rates - true_rates) ** 2) < 0.5 * np.mean(
        (failures / doc_counts - true_rates) ** 2
    )
    assert np.abs(shrunk_rates - (3 + failures) / (15 + doc_counts)).mean() < 0.025
