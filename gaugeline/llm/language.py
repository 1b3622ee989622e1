"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram is encoded by binding (multiplying) its letter vectors,
each rotated by its position so that `the` and `het` are uncorrelated. Text profiles and language prototypes are built
by bundling (summing) trigram vectors. The prediction is the language whose prototype has the highest cosine similarity.

Trigrams are weighted by the square root of their count so that frequent words do not dominate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.corpus import with_struct_fields
from gaugeline.llm.tasks import count_terms, map_texts
from gaugeline.llm.words import Characters, mix64

UNDETERMINED = "und"
DIMENSIONS = 2048

# Prototypes are shipped to every task, so cap the number of languages.
MAX_LANGUAGES = 1000

_LETTER_BITS = 21
_TRIGRAMS_AT_ONCE = 2048


def extract_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and packed code points of the trigram centred on each letter. Non-letters are encoded as 0."""
    characters = Characters(texts)
    letters = characters.letters().astype(np.int64)
    positions = np.flatnonzero(letters)
    trigrams = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )[positions - 1]
    return (
        np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(positions, characters.ends), prepend=0),
        ),
        trigrams,
    )


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bipolar vector per code point, derived by hashing so that every task generates the same vectors."""
    hashes = mix64(
        mix64(letters)[:, None] + np.arange(-(-dimensions // 64), dtype=np.uint64)
    ).astype("<u8")
    return 1 - 2 * np.unpackbits(hashes.view(np.uint8), axis=1, count=dimensions).view(
        np.int8
    )


def bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each packed trigram as the product of its letter vectors, rotated by 2, 1 and 0 positions respectively."""
    vectors = np.ones((len(trigrams), dimensions), np.int8)
    for shift in range(3):
        letters, inverse = np.unique(
            trigrams >> shift * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
            return_inverse=True,
        )
        vectors *= np.roll(letter_vectors(letters, dimensions), shift, axis=1)[inverse]
    return vectors


def bundle_trigrams(
    n_rows: int,
    rows: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    dimensions: int,
) -> np.ndarray:
    """Sum the weighted trigram vectors per row, given counts of distinct (row, trigram) pairs.

    Equal trigrams must be contiguous. Weights are rounded to integers so that summation order does not affect the result.
    """
    is_group_start = np.diff(trigrams, prepend=-1) != 0
    unique_trigrams = trigrams[is_group_start]
    columns = np.cumsum(is_group_start) - 1
    sums = np.zeros((n_rows, dimensions))
    for offset in range(0, len(unique_trigrams), _TRIGRAMS_AT_ONCE):
        chunk = unique_trigrams[offset : offset + _TRIGRAMS_AT_ONCE]
        chunk_slice = slice(*np.searchsorted(columns, [offset, offset + len(chunk)]))
        weights = np.zeros((n_rows, len(chunk)), np.float32)
        weights[rows[chunk_slice], columns[chunk_slice] - offset] = np.rint(
            4 * np.sqrt(counts[chunk_slice])
        )
        sums += weights @ bind_trigrams(chunk, dimensions).astype(np.float32)
    return sums


def encode_texts(texts: Sequence[str], dimensions: int) -> np.ndarray:
    """Encode each text as a bundle of trigram vectors. Texts with no letters map to the zero vector."""
    rows, trigrams = extract_trigrams(texts)
    encoded = pc.dictionary_encode(trigrams)
    keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + rows,
        return_counts=True,
    )
    return bundle_trigrams(
        len(texts),
        keys % len(texts),
        encoded.dictionary.to_numpy()[keys // len(texts)],
        counts,
        dimensions,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-length prototype per language. `languages` is sorted by name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        vectors = _l2_normalize(encode_texts(texts, self.prototypes.shape[1]))
        similarities = np.einsum("td,ld->tl", vectors, self.prototypes)
        labels = np.where(
            vectors.any(axis=1),
            np.array(self.languages, object)[similarities.argmax(axis=1)],
            UNDETERMINED,
        )
        return list(
            zip(
                labels.tolist(),
                similarities.max(axis=1).clip(0, 1).tolist(),
                strict=True,
            )
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `lang_score` (cosine similarity clipped to [0, 1]), using only the full text.

        Returns `und` with a score of 0 if the text is null or has no letters, or if the model has no languages.
        Ties resolve to the first language by name.
        """
        return with_struct_fields(
            docs,
            map_texts(
                docs.sparkSession, self.identify, "lang_pred string, lang_score double"
            ),
        )


def train_language_model(
    docs: DataFrame, language: str = "lang", dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Train a prototype for each non-null label in the `language` column whose texts contain at least one letter.

    Bundling is linear, so trigram counts are aggregated in Spark first and each distinct trigram is bound only once.
    """

    def compute_partial_prototypes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("term")
            labels = pc.dictionary_encode(sorted_batch["label"])
            columns = (
                column.to_numpy()
                for column in (labels.indices, sorted_batch["term"], sorted_batch["n"])
            )
            sums = bundle_trigrams(len(labels.dictionary), *columns, dimensions)
            yield pa.record_batch(
                {
                    "label": labels.dictionary,
                    "sums": pa.array(list(sums), pa.list_(pa.float64())),
                }
            )

    trigram_counts = count_terms(
        docs, language, lambda texts: extract_trigrams(texts)[1]
    )
    prototypes = (
        trigram_counts.mapInArrow(
            compute_partial_prototypes, "label string, sums array<double>"
        )
        .select("label", F.posexplode("sums"))
        .groupBy("label", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("label")
        .agg(F.expr("sort_array(collect_list(struct(pos, total))).total AS vector"))
        .orderBy("label")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in prototypes]).reshape(-1, dimensions)
    return LanguageModel(tuple(row.label for row in prototypes), _l2_normalize(vectors))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
