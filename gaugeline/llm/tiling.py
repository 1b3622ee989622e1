"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from gaugeline.llm.words import SpanHashes, mix64


class Tile(NamedTuple):
    """A match of `length` tokens, starting at `item_at` in the item and `text_at` in the text."""

    item_at: int
    text_at: int
    length: int


class WindowIndex:
    """A hash index over a subset of a text's `min_match`-token windows, given in order of their token `positions`.

    Tiles consist of windows shared by the text and the item. If all shared windows are indexed, the tiles match
    those of the full text, and the tiling cost depends only on the shared windows.
    """

    def __init__(self, hashes: np.ndarray, positions: np.ndarray, min_match: int):
        self._at, self._min_match = positions, min_match
        self._by_hash = np.argsort(hashes.view(np.uint64))
        self._hashes = hashes.view(np.uint64)[self._by_hash]

    def tiles(self, item: np.ndarray) -> list[tuple[int, int]]:
        """Run `greedy_tiles` on the item's tokens and return (first window index, length) for each tile."""
        windows, item_positions = self._shared_with(item)
        if not len(windows):
            return []
        # Replace each gap between windows with one non-matching sentinel token so that no tile can span it.
        gap_step = self._min_match + 1
        steps = np.diff(self._at[windows], prepend=-gap_step).clip(max=gap_step)
        # Ties go to the earliest text position, so cap identical segments at the number of tiles that fit in the item.
        keep_mask = (
            _count_prior_duplicates(
                item_positions * gap_step + steps, steps == gap_step
            )
            < len(item) // self._min_match
        )
        windows, item_positions, text_positions = (
            windows[keep_mask],
            item_positions[keep_mask],
            np.cumsum(steps[keep_mask]),
        )

        text = np.zeros(text_positions[-1] + self._min_match, item.dtype)
        offsets = np.arange(self._min_match)
        text[text_positions[:, None] + offsets] = item[
            item_positions[:, None] + offsets
        ]
        tiles = greedy_tiles(item, text, self._min_match)
        return [
            (windows[np.searchsorted(text_positions, tile.text_at)], tile.length)
            for tile in tiles
        ]

    def _shared_with(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of windows shared with the item, and each one's first position in the item."""
        hashes, positions = np.unique(
            SpanHashes(item.view(np.uint64)).windows(self._min_match), return_index=True
        )
        starts, stops = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        counts = stops - starts
        windows = self._by_hash[
            np.repeat(stops - np.cumsum(counts), counts) + np.arange(counts.sum())
        ]
        order = np.argsort(windows)
        return windows[order], np.repeat(positions, counts)[order]


def _count_prior_duplicates(
    values: np.ndarray, is_segment_start: np.ndarray
) -> np.ndarray:
    """For each value, count the earlier segments identical to the segment containing it."""
    bounds = np.append(np.flatnonzero(is_segment_start), len(values))
    hashes = SpanHashes(mix64(values)).of(bounds[:-1], bounds[1:])
    order = np.argsort(hashes, kind="stable")
    prior_counts = np.empty_like(order)
    prior_counts[order] = np.arange(len(order)) - np.searchsorted(
        hashes[order], hashes[order]
    )
    return np.repeat(prior_counts, np.diff(bounds))


class _TokenSequence:
    """A token sequence that marks the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens.tolist()
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = SpanHashes(tokens.astype(np.uint64))

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return (position, hash) for each window that has no marked tokens."""
        marked_counts = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return zip(
            starts.tolist(),
            self._hashes.of(starts, starts + length).tolist(),
            strict=True,
        )

    def is_free(self, pos: int) -> bool:
        return 0 <= pos < len(self.tokens) and not self.marked[pos]


def greedy_tiles(
    item_tokens: np.ndarray, text_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens until no run of `min_match` tokens remains.

    Tiles do not overlap in either sequence, and their order is unspecified. Ties are broken by earliest position
    in the item, then in the text. The search starts with long windows and halves their length, so that long
    matches are marked before short windows can match all their fragments.
    """
    item = _TokenSequence(item_tokens)
    text = _TokenSequence(text_tokens)
    tiles, search_length = [], min(len(item_tokens), len(text_tokens))
    while search_length >= min_match:
        matches = sorted(
            (-match.length, match)
            for match in _maximal_matches(item, text, search_length)
        )
        while matches:
            _, match = heapq.heappop(matches)
            item_marks = item.marked[match.item_at : match.item_at + match.length]
            text_marks = text.marked[match.text_at : match.text_at + match.length]
            marked = item_marks | text_marks
            if not marked.any():
                item_marks[:] = text_marks[:] = True
                tiles.append(match)
            elif not marked.all():
                for submatch in _unmarked_submatches(match, marked, search_length):
                    heapq.heappush(matches, (-submatch.length, submatch))
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _maximal_matches(
    item: _TokenSequence, text: _TokenSequence, search: int
) -> Iterator[Tile]:
    """Yield common runs of at least `search` unmarked tokens that cannot be extended in either direction."""

    def is_unmarked_match(item_pos: int, text_pos: int) -> bool:
        return (
            item.is_free(item_pos)
            and text.is_free(text_pos)
            and item.tokens[item_pos] == text.tokens[text_pos]
        )

    positions_by_hash = defaultdict(list)
    for item_pos, window_hash in item.free_windows(search):
        positions_by_hash[window_hash].append(item_pos)
    for text_pos, window_hash in text.free_windows(search):
        for item_pos in positions_by_hash.get(window_hash, ()):
            if not is_unmarked_match(item_pos - 1, text_pos - 1):
                length = 0
                while is_unmarked_match(item_pos + length, text_pos + length):
                    length += 1
                if length >= search:
                    yield Tile(item_pos, text_pos, length)


def _unmarked_submatches(
    match: Tile, marked: np.ndarray, search: int
) -> Iterator[Tile]:
    """Yield the parts of a match that no tile covers yet and that have at least `search` tokens."""
    offset = 0
    for is_marked, run in groupby(marked.tolist()):
        length = len(list(run))
        if not is_marked and length >= search:
            yield Tile(match.item_at + offset, match.text_at + offset, length)
        offset += length
