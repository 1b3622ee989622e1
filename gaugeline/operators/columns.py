"""Helpers for adding and reshaping columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projection's expressions, so a filter on
    three parsed fields would split and parse each line several times. Filters on a generator's output
    are not pushed down, so a single-row generator is used. Filters on other columns still reach the scan.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(computed))
    )


def unpivot_metrics(rows: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the struct columns named in `metrics` into rows of `metric` and the struct's fields.

    Aggregating in wide format and unpivoting afterwards shuffles each group only once.
    """
    keys = [column for column in rows.columns if column not in metrics]
    return rows.unpivot(keys, list(metrics), "metric", "fields").select(
        *keys, "metric", "fields.*"
    )
