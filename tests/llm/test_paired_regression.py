"""Test the sparse solver against Newton's method on synthetic data that is nearly separable by a few features."""

from unittest import mock

import numpy as np
import pytest

from gaugeline.llm.paired_regression import BLOCK_SCHEMA, SparseMatrix, fit_weights
from gaugeline.shipping import ship_library
from gaugeline.workspace import create_small_dataframe


def pack_as_sparse(dense: np.ndarray) -> tuple[bytes, ...]:
    return SparseMatrix.of(len(dense), *dense.nonzero(), dense[dense != 0]).pack()


def test_solver_converges_in_few_full_feature_passes(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(2000) < 0.1).astype(float)
    informative_features = (rng.random((2000, 20)) < 0.4) * labels[:, None]
    features = np.column_stack(
        [np.ones(2000), informative_features, rng.random((2000, 300)) < 0.1]
    )
    pair_diffs = np.zeros(features.shape)
    pair_diffs[::3, 21:23] = 1, -1
    l2_penalties = np.repeat([1e-3, 0.1, 100], [1, 20, 300])

    def objective(weights: np.ndarray) -> float:
        log_odds = features @ weights
        losses = (
            np.logaddexp(0, log_odds) - labels * log_odds + (pair_diffs @ weights) ** 2
        )
        return losses.sum() + l2_penalties @ weights**2 / 2

    newton_weights = np.zeros(len(l2_penalties))
    penalty = 2 * pair_diffs.T @ pair_diffs + np.diag(l2_penalties)
    for _ in range(25):
        probabilities = (1 + np.tanh(features @ newton_weights / 2)) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + penalty
        newton_weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ newton_weights
        )

    ship_library(spark)
    rows = [
        (
            labels[i::2].tolist(),
            [1.0] * 1000,
            pack_as_sparse(features[i::2]),
            pack_as_sparse(pair_diffs[i::2]),
        )
        for i in (0, 1)
    ]
    with mock.patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as spy_broadcast:
        weights = fit_weights(
            create_small_dataframe(spark, rows, BLOCK_SCHEMA),
            1.0,
            l2_penalties,
            np.arange(23),
        )

    assert objective(weights) == pytest.approx(objective(newton_weights), rel=1e-4)
    assert (
        0
        < sum(
            call.args[0].shape[-1] == len(l2_penalties)
            for call in spy_broadcast.call_args_list
        )
        <= 8
    )


def test_empty_sparse_rows_multiply_to_zero():
    matrix = SparseMatrix.of(
        5, np.array([1, 1, 3]), np.array([0, 2, 1]), np.array([1.0, 2.0, 3.0])
    )
    assert matrix.times(np.array([1.0, 10.0, 100.0])).tolist() == [0, 201, 0, 30, 0]
    assert matrix.less(matrix).times(np.ones(3)).tolist() == [0] * 5
