"""Joins on skewed keys, where the right side may be too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.sliced_window import max_slices_per_group

# Keys with at most this many rows are too small to cause skew.
MAX_LIGHT_KEY_ROWS = 256


def key_hash(table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in `table` so both sides of a join hash identically."""
    return F.xxhash64(
        *(F.col(key).try_cast(table.schema[key].dataType) for key in keys)
    )


@dataclass(frozen=True)
class HeavyKeys:
    """Hashes of skewed keys whose rows must not be shuffled to one task, capped at `max_slices_per_group`."""

    hashes: Sequence[int]

    @classmethod
    def of(cls, counts: DataFrame, key_col: str, count_col: str) -> Self:
        """Identify skewed keys from precomputed row counts per key."""
        skewed_keys = counts.filter(F.col(count_col) > MAX_LIGHT_KEY_ROWS).orderBy(
            F.desc(count_col)
        )
        top_keys = skewed_keys.limit(max_slices_per_group(counts.sparkSession))
        return cls(
            [
                hash_value
                for (hash_value,) in top_keys.select(
                    key_hash(counts, [key_col])
                ).collect()
            ]
        )

    def join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `left` to `right`, which must have at most one row per key.

        Skewed keys use a broadcast join to avoid shuffling their rows. All other keys use a shuffle join.
        """
        keys = list(keys)
        if not self.hashes:
            return left.join(right, keys, how)
        is_skewed = key_hash(right, keys).isin(list(self.hashes))
        skewed_joined = left.filter(is_skewed).join(
            F.broadcast(right.filter(is_skewed)), keys, how
        )
        return skewed_joined.union(left.filter(~is_skewed).join(right, keys, how))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Inner join with a salt hashed from the `spread` columns, distributing each key across many tasks.

    Each right row is replicated only for the salts that occur for its key on the left, so rare keys are
    cheap. No broadcast is needed, and `right` may have multiple rows per key. `left` is read twice.
    """
    num_salts = F.lit(max_slices_per_group(left.sparkSession))
    salted_left = left.withColumn(
        "salt", F.pmod(F.xxhash64(*spread), num_salts).cast("int")
    )
    salted_right = salted_left.select(*keys, "salt").distinct().join(right, list(keys))
    return salted_left.join(salted_right, [*keys, "salt"]).drop("salt")
