"""Least-squares regression in a single aggregation, either per key or over all rows."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
TIME_ORIGIN = "2020-01-01"


def years_since_origin(day: Column | str) -> Column:
    """Return the fractional years from `TIME_ORIGIN` to `day`, negative for earlier dates."""
    return F.datediff(day, F.lit(TIME_ORIGIN)) / DAYS_PER_YEAR


def annual_harmonics(day: Column | str = "day") -> dict[str, Column]:
    """Return the `sine` and `cosine` features that encode a date's position in the annual cycle."""
    angle = years_since_origin(day) * (2 * math.pi)
    return {"sine": F.sin(angle), "cosine": F.cos(angle)}


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit a linear regression of `target` on a small number of non-null `features` for each key.

    Returns `count`, `intercept`, `rmse`, each coefficient under its feature's name, and `mean_<name>`
    for the target and each feature. Coefficients are null if there is no unique solution.

    Only moments are aggregated, so groups are never collected and can be of any size. The normal
    equations are then solved by Cramer's rule, which is practical for up to four features.
    """
    names = [*features, target]
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        *(F.avg(name).alias(f"mean_{name}") for name in names),
        *(
            F.covar_pop(*pair).alias(_covariance_column_name(*pair))
            for pair in combinations_with_replacement(names, 2)
        ),
    )

    def determinant(columns: Sequence[str]) -> str:
        return _determinant_sql(
            [
                [_covariance_column_name(row, column) for column in columns]
                for row in features
            ]
        )

    coefficients = []
    for feature in features:
        numerator_columns = [target if name == feature else name for name in features]
        coefficients.append(
            f"try_divide({determinant(numerator_columns)}, {determinant(features)}) AS {feature}"
        )

    mean_contribution = " + ".join(
        f"{feature} * mean_{feature}" for feature in features
    )
    explained_variance = " + ".join(
        f"{feature} * {_covariance_column_name(feature, target)}"
        for feature in features
    )
    return moments.selectExpr("*", *coefficients).selectExpr(
        *keys,
        "count",
        f"mean_{target} - ({mean_contribution}) AS intercept",
        *features,
        f"sqrt(abs({_covariance_column_name(target, target)} - ({explained_variance}))) AS rmse",
        *(f"mean_{name}" for name in names),
    )


def fit_linear_predictor(
    training_df: DataFrame, target: str, features: Sequence[str]
) -> Column:
    """Fit a global linear model of `target` in one pass and return its prediction as an expression over `features`.

    Constant or collinear features are supported. With no training rows, the model predicts zero.
    """
    terms = [F.lit(1.0), *map(F.col, features)]
    product_sums = [
        F.array(*(F.sum(term * other) for other in (*terms, F.col(target))))
        for term in terms
    ]
    normal_equations = np.nan_to_num(
        np.array(training_df.agg(*product_sums).first(), dtype=float)
    )
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
    )[0]
    return sum(
        weight * term for weight, term in zip(weights.tolist(), terms, strict=True)
    )


def _covariance_column_name(first: str, second: str) -> str:
    """Return the covariance column name for a pair of columns, regardless of their order."""
    return "_".join(["covar", *sorted([first, second])])


def _determinant_sql(matrix: list[list[str]]) -> str:
    """Build a SQL expression for the determinant of a square matrix of column names."""
    first_row, *rest = matrix
    if not rest:
        return first_row[0]
    terms = (
        f"{'-' if i % 2 else '+'} {name} * {_determinant_sql([row[:i] + row[i + 1 :] for row in rest])}"
        for i, name in enumerate(first_row)
    )
    return f"({' '.join(terms)})"
