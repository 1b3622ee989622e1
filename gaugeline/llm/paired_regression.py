"""Sparse logistic regression with a penalty on score differences between paired inputs, fitted with L-BFGS on Spark.

The objective is the weighted log loss, plus `pairing` times the squared logit difference within each pair, plus an
L2 penalty. The pairing penalty and frequent features make the problem ill-conditioned, which stalls first-order
methods. Each step is therefore preconditioned with the exact Hessian for a few `coupled` features and with the
Hessian diagonal for the rest. The choice of coupled features affects convergence speed, not the optimum.

Far from the optimum, a step can be hundreds of times too large. The fit is therefore warm-started with Newton's method
on the coupled features alone, and large steps use a line search that evaluates all step sizes in one cheap pass.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.workspace import ScratchSpace

# Each training row is a block of examples: labels, sample weights (`shares`) and two sparse matrices with one row per
# example. `changes` holds each example's `features` minus those of its paired input.
_SPARSE_MATRIX_TYPE = "struct<sizes: binary, columns: binary, values: binary>"
BLOCK_SCHEMA = f"labels array<float>, shares array<double>, features {_SPARSE_MATRIX_TYPE}, changes {_SPARSE_MATRIX_TYPE}"

_PARTIAL_SUMS_SCHEMA = (
    "loss double, columns binary, gradient binary, diagonal binary, hessian binary"
)

# Each task returns one row of partial sums per pass, so this limits the data collected to the driver.
_MAX_TASKS = 32

# The fit has converged when a full step's predicted relative decrease in the objective falls below this value.
_TOLERANCE = 1e-5

# The Hessian dominates the cost of a pass, so recompute it only when the predicted relative decrease reaches this value.
_LONG_STEP_THRESHOLD = 0.02

_HISTORY_SIZE = 10

# Candidate step multipliers for the line search.
_STEP_SIZES = 2 ** np.arange(-14, 3, 0.25)

# The diagonal approximation overshoots for co-occurring features. Their step is initially scaled by this factor,
# then by one estimated from the curvature along the previous step.
_MIN_DIAGONAL_SCALE = 0.01


class SparseMatrix(NamedTuple):
    """CSR-style sparse matrix: entry counts per row, plus column indices and values in row-major order."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, n_rows: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> Self:
        """Build a matrix from coordinate (COO) entries, summing duplicates and dropping zeros."""
        keys, inverse = np.unique(rows << 32 | columns, return_inverse=True)
        sums = np.bincount(inverse, values)
        keys, sums = keys[sums != 0], sums[sums != 0]
        sizes = np.bincount(keys >> 32, minlength=n_rows)
        return cls(
            sizes.astype(np.int32), keys.astype(np.int32), sums.astype(np.float32)
        )

    @classmethod
    def unpack(cls, matrix: pa.StructScalar) -> Self:
        buffers = (matrix[field].as_buffer() for field in cls._fields)
        sizes, columns, values = map(
            np.frombuffer, buffers, (np.int32, np.int32, np.float32)
        )
        return cls(sizes, columns.astype(np.intp), values)

    def pack(self) -> tuple[bytes, ...]:
        """Serialise the arrays to bytes to avoid per-element processing in Spark."""
        return tuple(array.tobytes() for array in self)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights.take(self.columns, mode="clip").astype(float, copy=False)
        products *= self.values
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            products, (np.cumsum(self.sizes) - self.sizes)[is_nonempty]
        )
        return sums

    def scaled(self, factors: np.ndarray) -> np.ndarray:
        """Return the stored values, each multiplied by the factor for its row."""
        products = np.repeat(factors, self.sizes)
        products *= self.values
        return products

    def among(self, index_map: np.ndarray) -> Self:
        """Reindex columns using `index_map`, dropping those that map to a negative index."""
        new_columns = index_map.take(self.columns, mode="clip")
        selected = np.flatnonzero(new_columns >= 0)
        sizes = np.diff(np.searchsorted(selected, np.cumsum(self.sizes)), prepend=0)
        return type(self)(
            sizes.astype(np.int32), new_columns[selected], self.values[selected]
        )

    def less(self, other: Self) -> Self:
        entries = (
            (self.rows(), other.rows()),
            (self.columns, other.columns),
            (self.values, -other.values),
        )
        return self.of(len(self.sizes), *map(np.concatenate, entries))


class _QuadraticApproximation(NamedTuple):
    """Local second-order approximation of the objective. `hessian` covers only the coupled features."""

    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    hessian: np.ndarray


def fit_weights(
    blocks: DataFrame, pairing: float, l2_reg: np.ndarray, coupled: np.ndarray
) -> np.ndarray:
    """Return the optimal weights. `l2_reg` holds a positive L2 strength per feature, and `coupled` holds column indices."""
    n_columns = len(l2_reg)
    weights = np.zeros(len(l2_reg), np.float32)
    with ScratchSpace() as scratch:
        coupled_blocks = scratch.materialize(
            blocks.mapInArrow(
                lambda batches: _select_features(batches, coupled, n_columns),
                BLOCK_SCHEMA,
            )
        )
        weights[coupled] = _minimize(
            coupled_blocks,
            pairing,
            l2_reg[coupled],
            np.arange(len(coupled)),
            weights[coupled],
            _LONG_STEP_THRESHOLD,
        )
    return _minimize(blocks, pairing, l2_reg, coupled, weights, _TOLERANCE)


def _minimize(
    blocks: DataFrame,
    pairing: float,
    l2_reg: np.ndarray,
    coupled: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Iterate from the initial `weights` until the predicted relative decrease in the objective is within `tolerance`."""
    sc = blocks.sparkSession.sparkContext
    blocks = blocks.coalesce(min(_MAX_TASKS, sc.defaultParallelism))

    def run_pass(
        partition_func: Callable, schema: str, weights: np.ndarray, *args: object
    ) -> pa.Table:
        # Broadcast the weights: capturing them in the closure would leave a copy per pass on every executor's disk.
        broadcast_weights = sc.broadcast(weights)
        try:
            return blocks.mapInArrow(
                lambda batches: partition_func(
                    batches, broadcast_weights.value, pairing, *args
                ),
                schema,
            ).toArrow()
        finally:
            broadcast_weights.destroy()

    def find_step_size(weights: np.ndarray, step: np.ndarray) -> float:
        partials = run_pass(
            _line_search_losses,
            "losses array<double>",
            np.stack([weights, step], dtype=np.float32),
        )
        penalties = _STEP_SIZES**2 * (l2_reg * step @ step) / 2 - _STEP_SIZES * (
            l2_reg * weights @ step
        )
        return _STEP_SIZES[
            np.argmin(np.sum(partials["losses"].to_pylist(), axis=0) + penalties)
        ]

    def evaluate_objective(
        weights: np.ndarray, cached: _QuadraticApproximation | None = None
    ) -> _QuadraticApproximation:
        partials = run_pass(
            _sums, _PARTIAL_SUMS_SCHEMA, weights, None if cached else coupled
        )
        gradient = l2_reg * weights
        loss = gradient @ weights / 2
        diagonal, hessian = (
            (cached.diagonal, cached.hessian)
            if cached
            else (l2_reg.copy(), np.diag(l2_reg[coupled]))
        )
        for partial in (
            row for batch in partials.to_batches() for row in batch.to_pylist()
        ):
            columns = np.flatnonzero(
                np.unpackbits(np.frombuffer(partial["columns"], np.uint8)).view(bool)
            )
            loss += partial["loss"]
            gradient[columns] += np.frombuffer(partial["gradient"], np.float32)
            if not cached:
                diagonal[columns] += np.frombuffer(partial["diagonal"], np.float32)
                hessian += np.frombuffer(partial["hessian"]).reshape(hessian.shape)
        return _QuadraticApproximation(loss, gradient, diagonal, hessian)

    # If all features are coupled, the Hessian is exact and needs no L-BFGS correction.
    history = deque(maxlen=_HISTORY_SIZE if len(coupled) < len(l2_reg) else 0)
    approx = evaluate_objective(weights)
    step, overshot = _quasi_newton_step(approx, coupled, history), False
    while (predicted_decrease := approx.gradient @ step / approx.loss) > tolerance:
        if overshot or predicted_decrease >= _LONG_STEP_THRESHOLD:
            step *= find_step_size(weights, step)
            predicted_decrease = approx.gradient @ step / approx.loss
        trial_weights = (weights - step).astype(np.float32)
        trial_approx = evaluate_objective(
            trial_weights, approx if predicted_decrease < _LONG_STEP_THRESHOLD else None
        )
        overshot = not trial_approx.loss < approx.loss
        if not overshot:
            history.append(
                (
                    weights - trial_weights,
                    (approx.gradient - trial_approx.gradient).astype(np.float32),
                )
            )
            weights, approx = trial_weights, trial_approx
            step = _quasi_newton_step(approx, coupled, history)
        else:
            step /= 2
    return weights - step


def _quasi_newton_step(
    approx: _QuadraticApproximation,
    coupled: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Compute a step with the L-BFGS two-loop recursion, preconditioned by the coupled Hessian block and the diagonal."""
    residual, alphas = approx.gradient.copy(), []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ residual / (weight_delta @ grad_delta))
        residual -= alphas[-1] * grad_delta
    step = (
        residual
        / approx.diagonal
        * (
            _diagonal_scale(approx, coupled, *history[-1])
            if history
            else _MIN_DIAGONAL_SCALE
        )
    )
    step[coupled] = np.linalg.solve(approx.hessian, residual[coupled])
    for (weight_delta, grad_delta), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        step += (alpha - grad_delta @ step / (weight_delta @ grad_delta)) * weight_delta
    return step


def _diagonal_scale(
    approx: _QuadraticApproximation,
    coupled: np.ndarray,
    weight_delta: np.ndarray,
    grad_delta: np.ndarray,
) -> float:
    """Estimate the step scale for uncoupled features as the ratio of actual to diagonal-predicted weight change."""
    weight_delta, grad_delta, diagonal = (
        np.delete(values, coupled)
        for values in (weight_delta, grad_delta, approx.diagonal)
    )
    predicted = grad_delta @ (grad_delta / diagonal)
    return (
        np.clip(grad_delta @ weight_delta / predicted, _MIN_DIAGONAL_SCALE, 1)
        if predicted
        else 1.0
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, SparseMatrix, SparseMatrix]]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        labels, sample_weights = (
            block[name].values.to_numpy() for name in ("labels", "shares")
        )
        yield labels, sample_weights, SparseMatrix.unpack(
            block["features"]
        ), SparseMatrix.unpack(block["changes"])


def _column_index_map(columns: np.ndarray, n_columns: int) -> np.ndarray:
    """Map each column index to its position in `columns`, or -1 if absent."""
    index_map = np.full(n_columns, -1, np.int32)
    index_map[columns] = np.arange(len(columns))
    return index_map


def _select_features(
    batches: Iterator[pa.RecordBatch], columns: np.ndarray, n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Project each block onto the given feature `columns`."""
    index_map = _column_index_map(columns, n_columns)
    for batch in batches:
        for labels, sample_weights, *matrices in _unpack_blocks([batch]):
            block = (
                labels,
                sample_weights,
                *(matrix.among(index_map).pack() for matrix in matrices),
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array([block], pa.struct(batch.schema))
            )


def _example_losses(
    labels: np.ndarray, logits: np.ndarray, logit_diffs: np.ndarray, pairing: float
) -> np.ndarray:
    return np.logaddexp(0, logits) - labels * logits + pairing * logit_diffs**2


def _line_search_losses(
    batches: Iterator[pa.RecordBatch], line: np.ndarray, pairing: float
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's loss at each of the `_STEP_SIZES`. `line` stacks the current weights and the step."""
    losses = np.zeros(len(_STEP_SIZES))
    coefficients = np.column_stack([np.ones(len(_STEP_SIZES)), -_STEP_SIZES])
    for labels, sample_weights, *matrices in _unpack_blocks(batches):
        logits, logit_diffs = (
            coefficients @ [matrix.times(vector) for vector in line]
            for matrix in matrices
        )
        losses += _example_losses(labels, logits, logit_diffs, pairing) @ sample_weights
    yield pa.record_batch({"losses": [losses]})


def _sums(
    batches: Iterator[pa.RecordBatch],
    weights: np.ndarray,
    pairing: float,
    coupled: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's loss, gradient and, unless `coupled` is None, Hessian terms.

    The gradient and diagonal include only the features set in the output `columns` bitmap.
    """
    loss = 0.0
    gradient = np.zeros(len(weights))
    diagonal = np.empty(0)
    hessian = np.empty(0)
    if coupled is not None:
        diagonal = np.zeros(len(weights))
        hessian = np.zeros((len(coupled), len(coupled)))
        index_map = _column_index_map(coupled, len(weights))
    for labels, sample_weights, features, feature_diffs in _unpack_blocks(batches):
        logits = features.times(weights)
        logit_diffs = feature_diffs.times(weights)
        probs = (1 + np.tanh(logits / 2)) / 2
        loss += _example_losses(labels, logits, logit_diffs, pairing) @ sample_weights
        for matrix, row_gradients, row_curvatures in (
            (
                features,
                sample_weights * (probs - labels),
                sample_weights * probs * (1 - probs),
            ),
            (
                feature_diffs,
                2 * pairing * sample_weights * logit_diffs,
                2 * pairing * sample_weights,
            ),
        ):
            np.add.at(gradient, matrix.columns, matrix.scaled(row_gradients))
            if coupled is not None:
                _accumulate_hessian(
                    matrix, row_curvatures, index_map, diagonal, hessian
                )
    is_nonzero = gradient != 0
    if coupled is not None:
        is_nonzero |= diagonal != 0
        diagonal = diagonal[is_nonzero]
    gradient = np.compress(is_nonzero, gradient).astype(np.float32)
    diagonal = diagonal.astype(np.float32)
    arrays = {
        "columns": np.packbits(is_nonzero),
        "gradient": gradient,
        "diagonal": diagonal,
        "hessian": hessian,
    }
    yield pa.record_batch(
        {"loss": [loss]} | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _accumulate_hessian(
    matrix: SparseMatrix,
    row_curvatures: np.ndarray,
    index_map: np.ndarray,
    diagonal: np.ndarray,
    hessian: np.ndarray,
) -> None:
    """Add the rows' contributions in place to `diagonal` and, for the columns selected by `index_map`, to `hessian`."""
    scaled_values = matrix.scaled(np.sqrt(row_curvatures))
    submatrix = matrix._replace(values=scaled_values).among(index_map)
    # Pair differences touch very few columns; in that case, restrict the dense product to the active ones.
    is_active = np.bincount(submatrix.columns, minlength=len(hessian)) > 0
    is_active |= is_active.mean() > 0.25
    dense = np.zeros((len(row_curvatures), is_active.sum()))
    dense[submatrix.rows(), (np.cumsum(is_active) - 1)[submatrix.columns]] = (
        submatrix.values
    )
    hessian[... if is_active.all() else np.ix_(is_active, is_active)] += dense.T @ dense
    np.add.at(diagonal, matrix.columns, np.square(scaled_values, out=scaled_values))
