"""Find all pairs of 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting segment
from which the first l segments contain at most l * d / m differing bits, for every l. The prefix whose threshold is
below one bit must match exactly, so it serves as the bucket key. Within a bucket, the remaining prefixes of the
chain prune candidate pairs before the full Hamming distance is computed.

Fingerprints in a bucket differ only in their non-key bits, so the principle applies recursively to those bits.
Oversized buckets are split this way until they are small enough. No pair is missed, and no fingerprint is compared
with more than `max_bucket_size` others per bucket, whether the bucket grew from near-duplicates or from corpus size.
"""

from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.skew import HeavyKeys
from gaugeline.workspace import ScratchSpace, reduce_partitions, materialize

MAX_BUCKET_SIZE = 256

_FINGERPRINT_BITS = 64


def build_chain_masks(fixed_mask: int, n_segments: int) -> list[list[int]]:
    """Split the bits outside `fixed_mask` into a ring and return the cumulative prefix masks for each starting segment."""
    free_bits = [
        1 << bit for bit in range(_FINGERPRINT_BITS) if not fixed_mask >> bit & 1
    ]
    ring = [
        sum(
            free_bits[
                len(free_bits)
                * i
                // n_segments : len(free_bits)
                * (i + 1)
                // n_segments
            ]
        )
        for i in range(n_segments)
    ]
    return [
        [
            _to_signed_int64(mask)
            for mask in accumulate(ring[start:] + ring[:start], or_)
        ]
        for start in range(n_segments)
    ]


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return `fingerprint` pairs `a` < `b` within Hamming distance `max_distance`. The result may contain duplicates."""
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1}")
    # With 2d + 1 segments, the threshold stays below one bit for the first two segments of a chain.
    n_segments = 2 * max_distance + 1
    with ScratchSpace() as scratch:
        pending, masks, pair_dfs = (
            fingerprints.selectExpr("fingerprint", "0L AS settled"),
            [0],
            [],
        )
        while masks:
            bucketed, n_rows = (
                _assign_buckets(pending, masks, n_segments),
                n_segments * pending.count(),
            )
            # Buckets with too few free bits to split cannot hold many distinct fingerprints anyway.
            bucket_sizes = (
                bucketed.filter(F.bit_count(F.bitwise_not("equal")) >= n_segments)
                .groupBy("bucket", "equal")
                .count()
            )
            oversized = scratch.materialize(
                reduce_partitions(
                    bucket_sizes.filter(F.col("count") > max_bucket_size), n_rows
                )
            )
            # Each split yields `n_segments` child masks, so the size of this collect is bounded by the split depth.
            masks = [mask for (mask,) in oversized.select("equal").distinct().collect()]
            if masks:
                heavy_buckets = HeavyKeys.of(oversized, "bucket", "count")
                to_split = heavy_buckets.join(
                    bucketed, oversized, ["bucket"], "semi"
                ).selectExpr("fingerprint", "equal AS settled")
                pending = scratch.materialize(
                    reduce_partitions(to_split.distinct(), n_rows)
                )
                bucketed = heavy_buckets.join(bucketed, oversized, ["bucket"], "anti")
            pair_dfs.append(
                reduce_partitions(
                    _pairs_within_buckets(bucketed, max_distance, n_segments), n_rows
                )
            )
        return materialize(reduce(DataFrame.union, pair_dfs), "near-pairs")


def _assign_buckets(pending: DataFrame, masks: list[int], n_segments: int) -> DataFrame:
    """Emit one row per fingerprint and starting segment, with its `chain`, exact-match mask (`equal`) and `bucket` key."""

    def build_map_entry(fixed_mask: int) -> str:
        structs = (
            f"struct({fixed_mask | chain[min(1, n_segments - 1)]}L AS equal, array({'L, '.join(map(str, chain))}L) AS chain)"
            for chain in build_chain_masks(fixed_mask, n_segments)
        )
        return f"{fixed_mask}L, array({', '.join(structs)})"

    exploded = pending.selectExpr(
        "fingerprint", f"inline(map({', '.join(map(build_map_entry, masks))})[settled])"
    )
    return exploded.withColumn("bucket", F.expr("xxhash64(equal, fingerprint & equal)"))


def _pairs_within_buckets(
    bucketed: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    left = bucketed.select("bucket", F.col("fingerprint").alias("a"), "chain")
    right = bucketed.select("bucket", F.col("fingerprint").alias("b"))
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    return (
        left.join(right, "bucket")
        .filter("a < b")
        .filter(is_prefix_viable(diff_bits, F.col("chain"), max_distance, n_segments))
        .filter(F.bit_count(diff_bits) <= max_distance)
        .select("a", "b")
    )


def is_prefix_viable(
    diff_bits: Column, chain: Column, max_distance: int, n_segments: int
) -> Column:
    """Check whether every proper prefix of the chain is within its proportional share of `max_distance`."""
    prefix_conditions = (
        F.bit_count(diff_bits.bitwiseAND(chain[length - 1]))
        <= length * max_distance // n_segments
        for length in range(1, n_segments)
    )
    return reduce(and_, prefix_conditions, F.lit(True))


def _to_signed_int64(mask: int) -> int:
    return mask - (1 << _FINGERPRINT_BITS) if mask >> (_FINGERPRINT_BITS - 1) else mask
