"""Skew-aware joins to lookup tables, such as locations or files, where one key may account for most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.skew import HeavyKeys, key_hash
from gaugeline.operators.sliced_window import max_slices_per_group

# Broadcast threshold for a lookup table, measured as its size in JSON.
BROADCAST_BYTES = 32 << 20


class LookupTable:
    """A table with at most one row per key. Its size is computed once and reused across joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self.size = (
            table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        )
        self.is_empty = self.size == 0
        self.fits_broadcast = self.size <= BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` (the left side) to the lookup table. `how` is `inner`, `left`, `semi` or `anti`.

        A small table is broadcast in full. For a large table, only the entries for hot keys are broadcast
        (at most `max_slices_per_group`), so only rows with other keys are shuffled.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        return HeavyKeys(self._heavy_hashes(df)).join(df, self.table, self.keys, how)

    def _heavy_hashes(self, df: DataFrame) -> list[int]:
        """Return up to N = `max_slices_per_group` hot key hashes, including every key with over 1/N of the rows."""
        max_keys = max_slices_per_group(df.sparkSession)
        key_counts = df.groupBy(key_hash(self.table, self.keys)).count()
        top_counts = dict(key_counts.orderBy(F.desc("count")).limit(max_keys).collect())
        skew_threshold = sum(top_counts.values()) / max_keys
        return [
            hash_value
            for hash_value, count in top_counts.items()
            if count > skew_threshold
        ]
