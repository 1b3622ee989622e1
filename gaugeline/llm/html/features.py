"""Build the network's feature vector for each block from its tag path, hashed words and a few numeric features."""

import zlib
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from gaugeline.llm.html.blocks import Element, Page
from gaugeline.llm.html.markup import ARTICLE_TAGS, BOILERPLATE_TAGS, Zone
from gaugeline.llm.words import Words

_NUM_PATH_BITS = 192
_WORD_BUCKETS = 48
_NUM_NUMERIC_FEATURES = 9
FEATURE_DIM = _NUM_PATH_BITS + _WORD_BUCKETS + _NUM_NUMERIC_FEATURES


class PageFeatures(NamedTuple):
    """The text, hashed tag path bitmask and numeric features of each block on a page."""

    texts: list[str]
    paths: list[int]
    measures: list[tuple]


def extract_page_features(
    page: Page, zones: dict[Element, Zone] | None
) -> PageFeatures:
    """Extract per-block features. If `zones` is None, semantic tags are masked as `div` and name tokens are dropped."""
    root = page.elements[0]
    tags, paths = {root: ""}, {root: 0}
    for element in page.elements[1:]:
        is_semantic = element.tag in BOILERPLATE_TAGS or element.tag in ARTICLE_TAGS
        tags[element] = "div" if zones is None and is_semantic else element.tag
        paths[element] = paths[element.parent] | _hash_element_bits(
            tags[element], () if zones is None else element.names
        )

    parents = [None, *(block.element.parent or root for block in page.blocks), None]
    features = PageFeatures([], [], [])
    for block, prev_parent, parent, next_parent in zip(
        page.blocks, parents, parents[1:], parents[2:], strict=False
    ):
        zone = zones and zones[block.element]
        features.texts.append(block.text)
        features.paths.append(
            paths[block.element]
            | _hash_element_bits(f"{tags[parent]}>{tags[block.element]}", ())
        )
        features.measures.append(
            (
                len(block.text).bit_length() / 8,
                block.link_share,
                block.text[-1] in ".!?",
                parent.prose_chars / max(root.prose_chars, 1),
                parent.has_headline,
                parent is prev_parent,
                parent is next_parent,
                zone is Zone.ARTICLE,
                zone is Zone.FURNITURE,
            )
        )
    return features


def block_vectors(features: Sequence[PageFeatures]) -> np.ndarray:
    """Return a matrix with one row of `FEATURE_DIM` values for each block of the pages, in order."""
    paths = b"".join(
        path.to_bytes(_NUM_PATH_BITS // 8) for page in features for path in page.paths
    )
    words = Words([text for page in features for text in page.texts])
    flat_indices = words.rows * _WORD_BUCKETS + (words.hashes() % _WORD_BUCKETS).astype(
        np.int64
    )
    counts = np.bincount(
        flat_indices, minlength=len(words.counts) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    parts = (
        np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, _NUM_PATH_BITS),
        counts / (words.counts[:, None] + 4),
        np.array(
            [row for page in features for row in page.measures], np.float32
        ).reshape(-1, _NUM_NUMERIC_FEATURES),
    )
    return np.hstack(parts, dtype=np.float32)


@lru_cache(maxsize=4096)
def _hash_element_bits(tag: str, names: tuple[str, ...]) -> int:
    return sum(
        {
            1 << zlib.crc32(token.encode()) % _NUM_PATH_BITS
            for token in (f"<{tag}", *names)
        }
    )
