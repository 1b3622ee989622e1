"""Soft domain classification: naive Bayes on hashed words, with counts aggregated by Spark from a labelled table."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gaugeline.llm.corpus import with_struct_fields
from gaugeline.llm.tasks import count_terms, map_texts
from gaugeline.llm.words import Words

# The model is shipped to every task. It takes 10 bytes per non-empty bucket of a domain, so at most 320 KB per domain.
_NUM_BUCKETS = 1 << 15

# Jelinek-Mercer smoothing: the weight of the all-domain background in each domain's word distribution.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model holding the `domains` sorted by name, their log priors and the buckets `seen` in each.

    `lifts` are the log likelihoods of those buckets minus their baseline in a domain where they are unseen. The
    baseline is the same for all domains and cancels out of the posterior, so small domains need little memory.

    Words are not independent, and treating them as such would make predictions for long texts overconfident. A text's
    evidence is therefore capped at `evidence_words` times its per-word mean, so mixed texts keep a mixed posterior.
    """

    domains: tuple[str, ...]
    log_priors: np.ndarray
    seen: tuple[np.ndarray, ...]
    lifts: tuple[np.ndarray, ...]
    evidence_words: int

    def memberships(self, texts: Sequence[str]) -> list[tuple[int, np.ndarray]]:
        words = Words(texts)
        buckets = _hash_to_buckets(words)
        evidence = np.zeros((len(texts), len(self.domains)))
        for domain, (seen, lifts) in enumerate(zip(self.seen, self.lifts, strict=True)):
            evidence[:, domain] = np.bincount(
                words.rows, np.bincount(seen, lifts, _NUM_BUCKETS)[buckets], len(texts)
            )
        damping = self.evidence_words / words.counts.clip(min=self.evidence_words)
        scores = self.log_priors + evidence * damping[:, None]
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        return list(
            zip(
                words.counts.tolist(),
                exp_scores / exp_scores.sum(axis=1, keepdims=True),
                strict=True,
            )
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `n_words` and `posterior`, a probability for each of the `domains`. Texts with no words get the prior."""
        return_schema = "n_words bigint, posterior array<double>"
        return with_struct_fields(
            docs, map_texts(docs.sparkSession, self.memberships, return_schema)
        )


def train_domain_model(
    labelled_docs: DataFrame, domain_col: str, evidence_words: int = 8
) -> DomainModel:
    """Train on all rows of a table with `text` and a label in `domain_col`, ignoring null labels and empty texts."""
    table = count_terms(
        labelled_docs, domain_col, lambda texts: _hash_to_buckets(Words(texts))
    ).toArrow()
    global_counts = np.bincount(
        table["term"].to_numpy(), table["n"].to_numpy(), _NUM_BUCKETS
    )
    background_probs = (global_counts + 1) / (global_counts.sum() + _NUM_BUCKETS)

    table = (
        table.group_by("label")
        .aggregate([("term", "list"), ("n", "list"), ("n", "sum")])
        .sort_by("label")
    )
    totals = table["n_sum"].to_numpy()
    seen = []
    lifts = []
    for buckets, counts, total in zip(
        table["term_list"], table["n_list"], totals, strict=True
    ):
        seen.append(buckets.values.to_numpy().astype(np.uint16))
        weighted_probs = (1 - _SMOOTHING) * counts.values.to_numpy() / total
        lifts.append(
            np.log1p(weighted_probs / (_SMOOTHING * background_probs[seen[-1]]))
        )
    domains = tuple(table["label"].to_pylist())
    return DomainModel(
        domains,
        np.log(totals / totals.sum()),
        tuple(seen),
        tuple(lifts),
        evidence_words,
    )


def _hash_to_buckets(words: Words) -> np.ndarray:
    return (words.hashes() % _NUM_BUCKETS).astype(np.int64)
