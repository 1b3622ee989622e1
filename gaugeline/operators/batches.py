"""Helpers for converting between Spark's Arrow record batches and numpy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key is split across batches. The input must be sorted by a non-null `key`."""
    pending = None
    for batch in filter(len, batches):
        combined = pa.concat_batches([pending, batch]) if pending else batch
        last_key_start = pc.index(combined[key], combined[key][-1]).as_py()
        if last_key_start:
            yield combined[:last_key_start]
        pending = combined[last_key_start:]
    if pending:
        yield pending


def lists_to_matrix(lists: pa.Array, fill_value: float) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. `fill_value` replaces nulls and pads shorter lists."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    matrix = np.full((len(sizes), sizes.max()), fill_value)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = (
        pc.list_flatten(lists).fill_null(fill_value).to_numpy()
    )
    return matrix


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def serialize_rows(values: np.ndarray) -> pa.Array:
    """Serialize each row of doubles to bytes, which avoids per-element processing in Spark."""
    return pa.array([row.tobytes() for row in values], pa.binary())


def deserialize_rows(rows: pa.Array, *shape: int) -> np.ndarray:
    """Deserialize the output of `serialize_rows` into rows of the given shape."""
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False))).reshape(
        -1, *shape
    )
