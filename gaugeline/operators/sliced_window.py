"""Skew-tolerant row_number, lag and lead over groups of any size.

A standard window sends each group to one task, and one file or topic partition may hold most of the
data. This module range-partitions oversized groups into slices. The window runs within each slice,
and a summary table with one row per slice carries values across slice boundaries.

Boundaries come from a fixed-size sample. They affect only load balancing, never the result.
Sampling is hash-based, so a retried task computes the same boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeline.operators.columns import with_pushdown_barrier

SLICE_COLUMN = "slice_no"
UNSLICED = -1

_SLICES_PER_TASK = 4
_MAX_SLICES = 1 << 16
_SAMPLES_PER_SLICE = 16


def max_slices_per_group(spark: SparkSession) -> int:
    """Return the number of slices for a group that contains every row."""
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(num_tasks * _SLICES_PER_TASK, _MAX_SLICES)


class _CarrySpec(NamedTuple):
    """The three stages of a window column. Each reads the previous stage's value by the output column name."""

    summary: Column
    from_other_slices: Column
    result: Column


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `keys` and sorted ascending by `order`.

    Both must be non-null, and `order` must be unique within a group.
    Call `slice` first. Its output may be filtered before it is passed to the other methods.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, which increases with `order` in skewed groups and is `UNSLICED` elsewhere."""
        max_slices = max_slices_per_group(df.sparkSession)
        with_bounds = df.withColumn("group_hash", F.xxhash64(*self.keys)).join(
            F.broadcast(self._cuts(df, max_slices)), "group_hash", "left"
        )
        slice_no = F.when(F.isnull("cuts"), UNSLICED).otherwise(F.col("cuts_below"))
        sliced = with_pushdown_barrier(
            self._count_cuts_below(with_bounds, max_slices), **{SLICE_COLUMN: slice_no}
        )
        return sliced.select(*df.columns, SLICE_COLUMN)

    def row_number(self, sliced: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        return self._add(sliced, {name: self._place(name)})

    def lag(self, sliced: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
        """Add a struct of the previous row's `columns`; null for a group's first row."""
        return self._add(sliced, {name: self._adjacent(columns, name, F.lag, F.max_by)})

    def lead(self, sliced: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
        """Add a struct of the next row's `columns`; null for a group's last row."""
        return self._add(
            sliced, {name: self._adjacent(columns, name, F.lead, F.min_by)}
        )

    def row_number_and_lead(
        self, sliced: DataFrame, number_col: str, columns: Sequence[str], lead_col: str
    ) -> DataFrame:
        """Add the row number and lead columns, sharing one slice aggregation and join."""
        return self._add(
            sliced,
            {
                number_col: self._place(number_col),
                lead_col: self._adjacent(columns, lead_col, F.lead, F.min_by),
            },
        )

    def _cuts(self, df: DataFrame, max_slices: int) -> DataFrame:
        """Compute sorted slice boundaries per skewed group, at most `max_slices` in total for any input."""
        sample = (
            df.select(F.xxhash64(*self.keys).alias("group_hash"), *self.order)
            .withColumn("draw", F.xxhash64("group_hash", *self.order))
            .groupBy(F.pmod("draw", F.lit(max_slices * _SAMPLES_PER_SLICE)))
            .agg(
                *(
                    F.min_by(column, "draw").alias(column)
                    for column in ("group_hash", *self.order)
                )
            )
        )
        bound_indices = (
            f"sequence({_SAMPLES_PER_SLICE}, size(drawn), {_SAMPLES_PER_SLICE})"
        )
        return (
            sample.groupBy("group_hash")
            .agg(F.sort_array(F.collect_list(F.struct(*self.order))).alias("drawn"))
            .filter(F.size("drawn") > _SAMPLES_PER_SLICE)
            .selectExpr(
                "group_hash",
                f"transform({bound_indices}, place -> element_at(drawn, place)) AS cuts",
            )
        )

    def _count_cuts_below(self, with_bounds: DataFrame, max_slices: int) -> DataFrame:
        """Add `cuts_below` using a binary search, unrolled so that it stays in whole-stage codegen."""
        sort_key = f"struct({', '.join(self.order)})"
        steps, count_expr = [], "0"
        for bit in reversed(range(max_slices.bit_length())):
            probe = f"{count_expr} + {1 << bit}"
            steps.append(
                f"if(try_element_at(cuts, {probe}) < {sort_key}, {probe}, {count_expr}) AS below_{bit}"
            )
            count_expr = f"below_{bit}"
        return with_bounds.selectExpr("*", *steps, f"{count_expr} AS cuts_below")

    def _place(self, name: str) -> _CarrySpec:
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        row_number = F.zeroifnull(name) + F.row_number().over(self._within_slice())
        return _CarrySpec(F.count("*"), F.sum(name).over(preceding_slices), row_number)

    def _adjacent(
        self, columns: Sequence[str], name: str, offset_fn: Callable, edge_agg: Callable
    ) -> _CarrySpec:
        """Apply `offset_fn` within a slice, falling back to the row `edge_agg` selects from the adjacent slice."""
        value = F.struct(*columns)
        adjacent = F.coalesce(offset_fn(value).over(self._within_slice()), name)
        return _CarrySpec(
            edge_agg(value, F.struct(*self.order)),
            offset_fn(name).over(self._across_slices()),
            adjacent,
        )

    def _add(self, sliced: DataFrame, specs: Mapping[str, _CarrySpec]) -> DataFrame:
        """Join in the values carried from other slices, then compute the window columns within each slice.

        Skewed groups have at most two slices per boundary, so `max_slices_per_group` bounds the broadcast size.
        """
        carry_values = (
            sliced.filter(F.col(SLICE_COLUMN) != UNSLICED)
            .groupBy(SLICE_COLUMN, *self.keys)
            .agg(*(spec.summary.alias(name) for name, spec in specs.items()))
            .withColumns({name: spec.from_other_slices for name, spec in specs.items()})
        )
        joined = sliced.join(
            F.broadcast(carry_values), [*self.keys, SLICE_COLUMN], "left"
        )
        return joined.withColumns({name: spec.result for name, spec in specs.items()})

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
