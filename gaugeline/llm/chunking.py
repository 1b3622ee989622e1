"""Content-defined text chunking, with boundaries at local minima of a gear rolling hash.

The gear hash at a position depends only on the last 16 characters. A boundary follows each word whose ending
hash is the minimum in some window of `max_words` consecutive words. Boundaries therefore depend only on local
context, and an insertion changes only the neighbouring chunks. Unlike splitting where the hash has enough zero
bits, this also bounds the chunk length without falling back to fixed-position splits.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from gaugeline.llm.words import TEXT_PADDING, Words, mix64

# A character is shifted out of the 16-bit hash after 16 more, which matches the padding between texts in a batch.
GEAR_WINDOW = TEXT_PADDING
GEAR_TABLE = mix64(np.arange(1 << 16)).astype(np.uint16)


class Chunks(NamedTuple):
    """Parallel arrays in chunk order: source row index, start and end code point offsets, word count and digest."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    digests: np.ndarray


def gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[code]` at every position, vectorised by doubling the window."""
    hashes = GEAR_TABLE[code_points.astype(np.uint16)]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_texts(texts: Sequence[str], max_words: int) -> Chunks:
    """Split each text into chunks of up to `max_words` words that cover it fully. Texts with no words are skipped.

    Each digest also covers the preceding characters that determined the chunk's start boundary. Otherwise chunks
    of a few common words would match by chance throughout the corpus.
    """
    words = Words(texts)
    characters = words.characters
    is_last_word = np.diff(words.rows, append=-1) != 0
    is_boundary = is_last_word.copy()
    min_indices = _sliding_argmin(
        gear_hashes(characters.codes)[words.ends - 1], max_words
    )
    is_boundary[min_indices[words.begins_window(max_words)]] = True

    boundaries = np.flatnonzero(is_boundary)
    row_indices = words.rows[boundaries]
    text_starts = characters.starts[row_indices]
    ends = np.where(
        is_last_word[boundaries], characters.ends[row_indices], words.ends[boundaries]
    )
    starts = np.maximum(np.append(0, ends)[:-1], text_starts)
    buffer = memoryview(characters.codes)
    spans = zip((starts - GEAR_WINDOW).tolist(), ends.tolist(), strict=True)
    digests = np.fromiter(
        (xxhash.xxh3_64_intdigest(buffer[start:end]) for start, end in spans),
        np.uint64,
        len(boundaries),
    )
    return Chunks(
        row_indices,
        starts - text_starts,
        ends - text_starts,
        np.diff(boundaries, prepend=-1),
        digests.view(np.int64),
    )


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index in `values` of each sliding window's minimum, taking the first on ties."""
    packed = values.astype(np.int64) << 32 | np.arange(len(values))
    minima = packed[window_size - 1 :].copy()
    for offset in range(window_size - 1):
        np.minimum(minima, packed[offset : offset + len(minima)], out=minima)
    return minima & 0xFFFFFFFF
