"""Deduplicate or aggregate to one row per key. Map-side reduction before the shuffle avoids skew from hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by the `order` columns in descending order.

    Spark plans the row number filter as a partial `WindowGroupLimit` before the shuffle.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    )
    return df.withColumn("recency", recency_rank).filter("recency = 1").drop("recency")


def merge_per_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per key. The result can be merged again with other partial results.

    `aggregations` maps each column to the function applied over all rows of a key: `sum`, `min` or `max`.
    If `order` is given, the remaining columns come from the key's latest row; otherwise they are dropped.
    """
    if not aggregations:
        return latest_per_key(df, keys, order) if order else df.select(*keys).distinct()

    agg_exprs = [
        F.call_function(agg_func, column).alias(column)
        for column, agg_func in aggregations.items()
    ]
    if not order:
        return df.groupBy(*keys).agg(*agg_exprs)

    passthrough_columns = [
        column for column in df.columns if column not in (*keys, *order, *aggregations)
    ]
    latest = F.max(F.struct(*order, *passthrough_columns)).alias("latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *agg_exprs)
        .select(*keys, "latest.*", *aggregations)
    )
