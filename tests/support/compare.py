"""Helpers for comparing query results, ignoring row order."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.plain_sql import expand_snippets, plain_sql


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained DuckDB statement against the Parquet files in `data_dir`."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB statement that may use the library's shared views and return its rows."""
    return to_tuples(run_sql(data_dir, expand_snippets(sql)))


def assert_matches_sql(result_df: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that `result_df` has the same columns and rows as the plain SQL for `query` run on `data_dir`."""
    expected = run_sql(data_dir, plain_sql(query))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the results are equal as multisets. NaN equals NaN, and other floats are compared within `tolerance`."""
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        repr(value) if value is None else str(value)
        for value in row
        if not isinstance(value, float)
    ]
    float_keys = [
        (True, 0.0) if math.isnan(value) else (False, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
