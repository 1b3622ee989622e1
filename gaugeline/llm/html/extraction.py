"""Train the block labeller on a table of pages and use it to extract their main text.

The pages are unlabelled, but tags such as `article` and `nav` provide weak labels for many of them. The network
is trained on three views of each page: the original, one with semantic tags and name tokens masked, and one with
a random layout. The second view teaches it to identify an article from its blocks and their neighbours alone, as
in BoilerNet (Leonhardt, Anand and Khosla, 2020). The third helps it generalise to layouts missing from the sample.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.corpus import bounded_sample, sanitize_text, with_struct_fields
from gaugeline.llm.html.blocks import parse_page
from gaugeline.llm.html.features import (
    FEATURE_DIM,
    block_vectors,
    extract_page_features,
)
from gaugeline.llm.html.lstm import Batch, BiLstm, train
from gaugeline.llm.html.markup import weak_labels, classify_zones
from gaugeline.llm.html.restyling import restyle
from gaugeline.llm.tasks import map_texts

# Backpropagation is truncated to this many blocks. Longer pages yield windows at their start, middle and end.
_WINDOW_BLOCKS = 64
_WINDOWS_PER_VIEW = 3
_WINDOWS_PER_BATCH = 16
_SAMPLE_TASKS = 4


@dataclass(frozen=True)
class BlockLabeller:
    network: BiLstm

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        features = [
            extract_page_features(page, classify_zones(page))
            for page in map(parse_page, htmls)
        ]
        lengths = np.array([len(page.texts) for page in features])
        is_main = np.split(
            self.network.log_odds(block_vectors(features), lengths) > 0,
            np.cumsum(lengths)[:-1],
        )
        return [
            "\n".join(compress(page.texts, mask))
            for page, mask in zip(features, is_main, strict=True)
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add `text`: the blocks of the full `html` that the network classifies as main text, one per line.

        Each block is classified in the context of all others on its page. The text is empty if `html` is null,
        is empty or has no article. Rows are processed independently, so duplicate rows get the same text.
        """
        text_col = map_texts(
            pages.sparkSession, self.main_texts, "string", sanitize_text("html")
        )
        return with_struct_fields(pages, F.struct(text_col.alias("text")))


@dataclass(frozen=True)
class LabellerTrainer:
    """Trains a `BlockLabeller` with the given hyperparameters.

    Training uses at most `max_pages` pages, sampled by hash. Each page yields at most nine windows of 64 blocks,
    which limits the training data collected to the driver to 300 kB per page.
    """

    max_pages: int = 500
    hidden: int = 16
    updates: int = 400
    learning_rate: float = 0.02
    seed: int = 0

    def fit(self, pages: DataFrame) -> BlockLabeller:
        """Train on a table with `page_id` and `html`. Pages without text are ignored."""
        sample = bounded_sample(
            pages.select("page_id", sanitize_text("html").alias("text")), self.max_pages
        )
        windows_col = map_texts(
            pages.sparkSession,
            lambda htmls: [list(_training_windows(html)) for html in htmls],
            "array<struct<vectors: binary, labels: binary>>",
        )
        windows = (
            sample.repartition(_SAMPLE_TASKS).select(F.inline(windows_col)).toArrow()
        )
        network = train(
            list(_batches(windows)),
            FEATURE_DIM,
            self.hidden,
            self.updates,
            self.learning_rate,
            self.seed,
        )
        return BlockLabeller(network)


def _training_windows(html: str) -> Iterator[tuple[bytes, bytes]]:
    """The vectors and weak labels of a page's blocks: with and without its telling markup, and in another layout."""
    page = parse_page(html)
    zones = classify_zones(page)
    is_main = weak_labels(page, zones)
    restyled = parse_page(restyle(page, is_main, Random(zlib.crc32(html.encode()))))
    restyled_zones = classify_zones(restyled)
    views = (
        (extract_page_features(page, zones), is_main),
        (extract_page_features(page, None), is_main),
        (
            extract_page_features(restyled, restyled_zones),
            weak_labels(restyled, restyled_zones),
        ),
    )
    for view, labels in views:
        vectors = block_vectors([view]).astype("<f2")
        num_windows = min(math.ceil(len(labels) / _WINDOW_BLOCKS), _WINDOWS_PER_VIEW)
        for start in np.linspace(
            0, len(labels) - _WINDOW_BLOCKS, num_windows, dtype=int
        ):
            yield vectors[start : start + _WINDOW_BLOCKS].tobytes(), bytes(
                labels[start : start + _WINDOW_BLOCKS]
            )


def _batches(windows: pa.Table) -> Iterator[Batch]:
    """Yield batches of similar-length windows to minimise the number of time steps."""
    rows = sorted(
        windows.to_pylist(),
        key=lambda row: (len(row["labels"]), zlib.crc32(row["vectors"])),
    )
    for start in range(0, len(rows), _WINDOWS_PER_BATCH):
        batch_rows = rows[start : start + _WINDOWS_PER_BATCH]
        inputs = np.frombuffer(
            b"".join(row["vectors"] for row in batch_rows), "<f2"
        ).reshape(-1, FEATURE_DIM)
        labels = np.frombuffer(b"".join(row["labels"] for row in batch_rows), np.uint8)
        yield Batch(
            inputs.astype(np.float32),
            np.array([len(row["labels"]) for row in batch_rows]),
            labels,
        )
