"""Validation expressions for the three metrics. All but `is_complete` return null for null input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.schemas import METRICS

# Inclusive ranges of physically plausible readings, in degrees Celsius and millimetres per day.
PLAUSIBLE_RANGES = {"min_temp": (-90, 60), "max_temp": (-90, 60), "rainfall": (0, 2000)}

# Minimum rainfall for a rain day, in millimetres.
RAIN_DAY_MM = 1


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_complete() -> Column:
    """Check that all three metrics are non-null. NaN and infinite values count as present."""
    return F.expr(" AND ".join(f"{metric} IS NOT NULL" for metric in METRICS))


def all_finite(struct_col: str | None = None) -> Column:
    """Check that all three metrics are finite, either at the top level or within `struct_col`."""
    prefix = f"{struct_col}." if struct_col else ""
    return F.expr(
        " AND ".join(
            f"abs({prefix}{metric}) < double('Infinity')" for metric in METRICS
        )
    )


def is_plausible(*metrics: str) -> Column:
    """Check that the given metrics (all three by default) are within their plausible ranges."""
    ranges = {metric: PLAUSIBLE_RANGES[metric] for metric in metrics or METRICS}
    return F.expr(
        " AND ".join(
            f"{name} >= {low} AND {name} <= {high}"
            for name, (low, high) in ranges.items()
        )
    )


def null_if_implausible(metric: str) -> Column:
    """Return the metric, or null if it is outside its plausible range."""
    return F.when(is_plausible(metric), F.col(metric))
