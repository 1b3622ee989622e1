"""Fit seasonal cycles to monthly station series and detect step changes in their differences from the region.

Stations are processed in batches, independently of each other. Axis 0 of every array is the station, and axis 1 of
value arrays is the metric (minimum, maximum). Rows are padded to equal length: values with NaN, which also marks a
missing month, and days with `SENTINEL_DAY`. Dates are days since the Unix epoch; a month is keyed by its first day.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Marks padding or a missing day. Sorts after every valid date.
SENTINEL_DAY = 1 << 30

_DAYS_PER_YEAR = 365.2425

# A metric's shift is significant if it is at least this many standard errors.
_MIN_METRIC_SCORE = 2.5

# Hysteresis: a move is dropped below this fraction of the detection threshold, so borderline moves do not oscillate.
_KEEP_THRESHOLD_RATIO = 0.8

# Relative tolerance within which scores are treated as equal, to allow for rounding error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class StepSearchConfig:
    """Parameters and thresholds for step detection."""

    # Side length of a cubic grid cell. A station's region is its own cell and the adjacent ones.
    cube_km: float = 100.0
    min_neighbours: int = 2
    min_days_in_month: int = 15
    min_months_each_side: int = 6
    # The test's 99% critical value for two series of 50 to 250 independent values is 14 to 16. Months are not fully
    # independent and many stations are tested, so the threshold is higher.
    min_score: float = 20.0
    min_degrees: float = 0.5


class Moves(NamedTuple):
    """Each station's instrument moves: the first `days` at a new level and the `shifts` of both metrics."""

    days: np.ndarray
    shifts: np.ndarray

    def counts(self) -> np.ndarray:
        return (self.days != SENTINEL_DAY).sum(axis=1)


class Months:
    """Monthly series for a batch of stations, with both metrics' `means` and bitmasks of the observed `days`."""

    def __init__(
        self,
        month_starts: np.ndarray,
        means: np.ndarray,
        days: np.ndarray,
        search: StepSearchConfig,
    ):
        self.firsts = month_starts
        self.means = means
        self.search = search
        masks, mask_idx = np.unique(days, return_inverse=True)
        self._mask_of = mask_idx.reshape(days.shape)
        observed = masks[:, None] >> np.arange(32) & 1
        counts = observed.sum(axis=1).clip(min=1)
        self._share_from = _reverse_cumsum(observed) / counts[:, None]
        phase_per_day = 2j * np.pi / _DAYS_PER_YEAR
        harmonic = (observed @ np.exp(phase_per_day * np.arange(32)) / counts)[
            self._mask_of
        ] * np.exp(phase_per_day * month_starts)[:, None]
        self._seasons = np.stack([days != 0, harmonic.imag, harmonic.real], axis=3)

    def anomalies(self, moves: Moves) -> np.ndarray:
        """Adjust the means to the current instrument's level, then refit and subtract the seasonal cycle."""
        adjusted = (
            self.means + moves.shifts.sum(axis=2, keepdims=True) - self._shifted(moves)
        )
        residuals = _LeastSquaresFit(adjusted, self._seasons).left
        return np.where(
            np.isfinite(adjusted) & self.is_testable(adjusted)[..., None],
            residuals,
            np.nan,
        )

    def is_testable(self, values: np.ndarray) -> np.ndarray:
        return np.isfinite(values).sum(axis=2) >= 2 * self.search.min_months_each_side

    def test_steps(
        self, differences: np.ndarray, known_days: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and size of a candidate step at each month, controlling for steps on `known_days`."""
        present = np.isfinite(differences)
        n_remaining = _reverse_cumsum(present)
        has_enough_months = (
            np.minimum(n_remaining[..., :1] - n_remaining, n_remaining)
            >= self.search.min_months_each_side
        )
        scores, shifts = _LeastSquaresFit(differences, self._design(known_days)).scan(
            has_enough_months & present.any(axis=1, keepdims=True)
        )
        sizes = np.abs(shifts).max(axis=1)
        return scores * (sizes >= self.search.min_degrees), sizes

    def clearest_step(
        self, scores: np.ndarray, sizes: np.ndarray, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-scoring non-`excluded` step's month (`SENTINEL_DAY` if below the threshold) and size."""
        scores = np.where(excluded, 0, scores)
        best_idx = _argmax_with_tolerance(scores)
        return (
            np.where(
                scores[best_idx] >= self.search.min_score,
                self.firsts[best_idx],
                SENTINEL_DAY,
            ),
            sizes[best_idx],
        )

    def date_step(
        self, differences: np.ndarray, days: np.ndarray, daily_deviations: np.ndarray
    ) -> np.ndarray:
        """Find the first of `days` at the new level, using the monthly `differences` plus their `daily_deviations`."""
        daily = (
            np.take_along_axis(
                differences, find_asof_indices(self.firsts, days)[:, None], axis=2
            )
            + daily_deviations
        )
        scores, _ = _LeastSquaresFit(daily, np.ones((*daily.shape, 1))).scan(True)
        return days[
            _argmax_with_tolerance(np.where(days == SENTINEL_DAY, -np.inf, scores))
        ]

    def measure(self, differences: np.ndarray, moves: Moves, days: np.ndarray) -> Moves:
        """Estimate shifts on `days` from `differences` already adjusted for `moves`, dropping insignificant steps."""
        differences = differences + self._shifted(moves)
        step_days = np.sort(days, axis=1)
        step_days[:, 1:][step_days[:, 1:] == step_days[:, :-1]] = SENTINEL_DAY
        scores = np.zeros(step_days.shape)
        shifts = np.zeros((*differences.shape[:2], step_days.shape[1]))
        while step_days.size:
            for i in range(step_days.shape[1]):
                reduced_fit = _LeastSquaresFit(
                    differences, self._design(np.delete(step_days, i, axis=1))
                )
                scores[:, [i]], shifts[..., [i]] = reduced_fit.test(
                    self._steps(step_days[:, [i]])
                )
            effective_scores = np.where(
                step_days == SENTINEL_DAY,
                np.inf,
                scores * (np.abs(shifts).max(axis=1) >= self.search.min_degrees),
            )
            below_threshold = (
                effective_scores.min(axis=1)
                < _KEEP_THRESHOLD_RATIO * self.search.min_score
            )
            if not below_threshold.any():
                break
            step_days[
                below_threshold,
                np.lexsort((scores, effective_scores))[below_threshold, 0],
            ] = SENTINEL_DAY
        return Moves(step_days, shifts)

    def _design(self, step_days: np.ndarray) -> np.ndarray:
        """Build the design matrix: monthly means of an intercept, an annual harmonic and steps on `step_days`."""
        return np.concatenate([self._seasons, self._steps(step_days)], axis=3)

    def _steps(self, days: np.ndarray) -> np.ndarray:
        """Return the monthly means of a unit step function starting on each of `days`."""
        day_offsets = (days[:, None, None, :] - self.firsts[:, None, :, None]).clip(
            0, 31
        )
        return self._share_from[self._mask_of[..., None], day_offsets]

    def _shifted(self, moves: Moves) -> np.ndarray:
        """Return the cumulative shift that `moves` caused in each month's means."""
        return (self._steps(moves.days) * moves.shifts[:, :, None]).sum(axis=3)


class _LeastSquaresFit:
    """A least-squares fit with step tests on its residuals, which are stored in `left` (zero for missing values).

    A test returns each candidate step's joint score for both metrics, and its shift per metric where significant.
    The score is the statistic of the standard normal homogeneity test (Alexandersson, 1986) for two series, which
    accounts for their correlated noise.
    """

    def __init__(self, values: np.ndarray, design: np.ndarray):
        self._present = np.isfinite(values)
        basis, singular_values, _ = np.linalg.svd(
            design * self._present[..., None], full_matrices=False
        )
        self._basis = (
            basis
            * self._present[..., None]
            * (singular_values > 1e-9 * singular_values[..., :1])[:, :, None]
        )
        self.left = self._residuals(values[..., None])[..., 0]

    def test(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Test the candidate steps along the last axis."""
        steps = self._residuals(steps)
        return self._scores(
            (self.left[..., None] * steps).sum(axis=2), (steps**2).sum(axis=2)
        )

    def scan(self, allowed: np.ndarray | bool) -> tuple[np.ndarray, np.ndarray]:
        """Test a step at each `allowed` position, in linear time using suffix sums."""
        explained = (_reverse_cumsum(self._basis.swapaxes(2, 3)) ** 2).sum(axis=2)
        return self._scores(
            _reverse_cumsum(self.left),
            (_reverse_cumsum(self._present) - explained).clip(min=0) * allowed,
        )

    def _residuals(self, columns: np.ndarray) -> np.ndarray:
        columns = np.where(self._present[..., None], columns, 0)
        return columns - self._basis @ (self._basis.swapaxes(2, 3) @ columns)

    def _scores(
        self, dot_products: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sum_squares = (self.left**2).sum(axis=2, keepdims=True).clip(min=1e-9)
        is_estimable = weights > 1e-6
        shifts = np.where(is_estimable, dot_products / weights.clip(min=1e-6), 0)
        z_scores = shifts * np.sqrt(
            weights * self._present.sum(axis=2, keepdims=True) / sum_squares
        )
        z_min_temp, z_max_temp = z_scores.swapaxes(0, 1)
        sum_products = self.left.prod(axis=1).sum(axis=1, keepdims=True)
        correlation = (sum_products / np.sqrt(sum_squares.prod(axis=1))).clip(
            -0.99, 0.99
        ) * is_estimable.all(axis=1)
        scores = (
            z_min_temp**2 + z_max_temp**2 - 2 * correlation * z_min_temp * z_max_temp
        ) / (1 - correlation**2)
        return scores, np.where(np.abs(z_scores) >= _MIN_METRIC_SCORE, shifts, 0.0)


def find_asof_indices(sorted_days: np.ndarray, days: np.ndarray) -> np.ndarray:
    """For each of a station's `days`, return the index of its last entry in `sorted_days` on or before that day."""
    station_idx = np.arange(len(days))[:, None]
    offsets = station_idx * 2 * SENTINEL_DAY
    return (
        np.searchsorted((sorted_days + offsets).ravel(), days + offsets, side="right")
        - 1
        - station_idx * sorted_days.shape[1]
    )


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[..., ::-1], axis=-1)[..., ::-1]


def _argmax_with_tolerance(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(scores)), (
        scores >= (1 - _EPSILON) * scores.max(axis=1, keepdims=True)
    ).argmax(axis=1)
