"""Fit sampling rates that give each domain its target token share when documents belong to multiple domains.

A document with t tokens, domain posterior p and sampling rate r contributes an expected r * t * p tokens to the domains.
Projected gradient descent minimises the squared error between token totals and targets, subject to non-negative
rates. The error is preconditioned with the Gram matrix of the posteriors, so a step size of 1 works regardless of
domain overlap. Rates are initialised uniformly and adjusted only as much as necessary.

Each iteration runs one aggregation that returns a value per domain. A document's gradient is its posterior times the
step direction, so its rate can be recomputed from the list of directions without storing a table of rates.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.corpus import document_key
from gaugeline.workspace import ScratchSpace

# Stop when every domain's residual is within both _TOLERANCE * budget and _DOMAIN_TOLERANCE * its target,
# or when the rate bounds limit the progress of a step to less than _MIN_PROGRESS * the largest residual.
_TOLERANCE = 1e-5
_DOMAIN_TOLERANCE = 1e-3
_MIN_PROGRESS = 0.005

# Fraction of each domain's token count added to the Gram matrix diagonal to regularise near-collinear domains.
_RIDGE = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient steps, with per-domain `targets` and `expected` token counts."""

    domains: tuple[str, ...]
    targets: tuple[float, ...]
    expected: tuple[float, ...]
    first_rate: float
    max_rate: float | None
    directions: tuple[tuple[float, ...], ...] = ()

    @property
    def shortfall(self) -> dict[str, float]:
        """Token deficit of each domain that is below its target."""
        residuals = _target_residuals(np.array(self.targets), np.array(self.expected))
        return {
            domain: residual
            for domain, residual in zip(self.domains, residuals.tolist(), strict=True)
            if residual > 0
        }

    def rate(self) -> Column:
        """Return a row's sampling rate (expected number of copies), computed from its `posterior` column."""

        def apply_step(rate: Column, direction: Column) -> Column:
            updated = F.aggregate(
                F.zip_with("posterior", direction, lambda p, d: p * d),
                rate,
                lambda acc, x: acc + x,
            )
            clipped = F.greatest(updated, F.lit(0.0))
            return (
                clipped
                if self.max_rate is None
                else F.least(clipped, F.lit(float(self.max_rate)))
            )

        directions = F.array(
            *(F.lit(np.array(direction)) for direction in self.directions)
        )
        return F.aggregate(
            directions.cast("array<array<double>>"), F.lit(self.first_rate), apply_step
        )

    def with_copies(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add `rate` and its stochastic rounding, `copies`. Rounding uses the document hash so retries are deterministic."""
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_key()), 11) / 2.0**53
        )
        return docs.withColumn("rate", self.rate()).withColumn(
            "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each row `copies` times (see `with_copies`), with a zero-based `copy_no`."""
        docs_with_copies = self.with_copies(docs, seed)
        return docs_with_copies.withColumn(
            "copy_no",
            F.explode(F.expr("if(copies > 0, sequence(0, copies - 1), null)")),
        )


def fit_mixture(
    docs: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float] | None = None,
    budget: float | None = None,
    token_count_col: str = "n_words",
    max_rate: float | None = None,
) -> Mixture:
    """Fit sampling rates for rows with a `posterior` over `domains` and a token count in `token_count_col`.

    `weights` sets the relative target of each domain; omitted domains get zero. It defaults to the square root of
    each domain's size, which upsamples small domains. `budget` is the total token target and defaults to the number
    of available tokens. Rates have no upper bound unless `max_rate` is set. If the targets are infeasible, fitting
    stops once progress stalls and a warning reports the `shortfall`. Rows are not deduplicated, and null token
    counts are treated as zero. If there are no domains or tokens, all rates are 1 (capped at `max_rate`).
    """
    rate_cap = np.inf if max_rate is None else float(max_rate)
    if rate_cap <= 0 or (budget is not None and budget <= 0):
        raise ValueError("max_rate and budget must be positive")
    zeros = (0.0,) * len(domains)
    with ScratchSpace() as scratch:
        tokens_df = scratch.materialize(
            docs.select(F.col(token_count_col).alias("tokens"), "posterior").filter(
                "tokens > 0"
            )
        )
        gram = _domain_sums(
            tokens_df,
            [F.col("posterior")[i] for i in range(len(domains))],
            len(domains),
        )
        available_tokens = gram.sum(axis=1)
        if not available_tokens.any():
            return Mixture(tuple(domains), zeros, zeros, min(1.0, rate_cap), max_rate)

        budget = budget or available_tokens.sum()
        targets = budget * _target_proportions(domains, weights, available_tokens)
        initial_rate = float(min(budget / available_tokens.sum(), rate_cap))
        preconditioner = np.linalg.pinv(
            gram + _RIDGE * np.diag(available_tokens), hermitian=True
        )
        mixture = Mixture(
            tuple(domains), tuple(targets.tolist()), zeros, initial_rate, max_rate
        )
        expected, max_change = initial_rate * available_tokens, np.inf
        while (
            0
            < np.abs(_target_residuals(targets, expected)).max()
            < max_change / _MIN_PROGRESS
        ):
            # Round so that Spark's summation order does not affect the rates.
            direction = (preconditioner @ (targets - expected)).round(9)
            mixture = replace(
                mixture, directions=(*mixture.directions, tuple(direction.tolist()))
            )
            new_expected = _domain_sums(tokens_df, [mixture.rate()], len(domains))[:, 0]
            expected, max_change = new_expected, np.abs(new_expected - expected).max()
    mixture = replace(mixture, expected=tuple(expected.tolist()))
    if mixture.shortfall:
        warnings.warn(
            f"these domains stay so many tokens below their targets: {mixture.shortfall}",
            stacklevel=2,
        )
    return mixture


def _target_residuals(targets: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return target minus expected tokens per domain, or zero where the difference is within tolerance."""
    tolerance = np.minimum(
        _TOLERANCE * targets.sum(),
        np.where(targets > 0, _DOMAIN_TOLERANCE * targets, np.inf),
    )
    return np.where(np.abs(targets - expected) > tolerance, targets - expected, 0.0)


def _target_proportions(
    domains: Sequence[str],
    weights: Mapping[str, float] | None,
    available_tokens: np.ndarray,
) -> np.ndarray:
    if weights is None:
        raw_weights = np.sqrt(available_tokens)
    else:
        raw_weights = np.array([weights.get(domain, 0.0) for domain in domains], float)
        if set(weights) - set(domains) or not (
            np.isfinite(raw_weights).all()
            and raw_weights.min() >= 0 < raw_weights.sum()
        ):
            raise ValueError(
                f"weights must be for the domains {list(domains)}, none negative and not all zero"
            )
    return raw_weights / raw_weights.sum()


def _domain_sums(
    df: DataFrame, factors: Sequence[Column], n_domains: int
) -> np.ndarray:
    """Sum factor * tokens * posterior over all rows, returning a matrix indexed by (domain, factor)."""
    sums = np.zeros((n_domains, len(factors)))
    if factors:
        weighted = df.select(
            "posterior",
            F.array(*(factor * F.col("tokens") for factor in factors)).alias("weights"),
        )
        agg_exprs = (
            F.sum(F.col("share") * F.col("weights")[i]) for i in range(len(factors))
        )
        by_domain = weighted.select(
            "weights", F.posexplode("posterior").alias("domain", "share")
        ).groupBy("domain")
        for domain, *totals in by_domain.agg(*agg_exprs).collect():
            sums[domain] = totals
    return sums
