"""Fit iterative MLlib models to convergence. By default they stop silently at `maxIter`."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

_INITIAL_MAX_ITER = 500


def fit_to_convergence(
    estimator: Estimator, training_df: DataFrame, first_limit: int = _INITIAL_MAX_ITER
) -> Model:
    """Fit a model to the estimator's tolerance, restarting with a higher `maxIter` whenever the limit is reached."""
    max_iter = first_limit
    while True:
        model = estimator.fit(training_df, {estimator.getParam("maxIter"): max_iter})
        summary = model.summary
        iterations = (
            summary.numIter
            if hasattr(type(summary), "numIter")
            else summary.totalIterations
        )
        if iterations < max_iter:
            return model
        max_iter *= 4
