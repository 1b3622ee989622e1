"""A toxicity classifier trained to be insensitive to the identity groups that a text mentions.

Abusive text often names its targets, so a naive classifier learns to treat identity terms as toxic. Counterfactual
logit pairing (Garg et al., 2019) swaps the identity terms in each labelled text and penalises the change in its logit.
For a linear model, that change is the dot product of the weights and the difference between the two feature vectors.

Every word and stem in the labelled texts is hashed to a bucket with its own weight. Most terms are uninformative, so
each gets its own ridge penalty, which decreases as the term's association with either label increases.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.llm.corpus import (
    DOCUMENT_KEY,
    bounded_sample,
    document_key,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from gaugeline.llm.paired_regression import BLOCK_SCHEMA, SparseMatrix, fit_weights
from gaugeline.llm.tasks import map_texts, iter_text_slices
from gaugeline.llm.words import Words, mix64
from gaugeline.operators.lookup import LookupTable
from gaugeline.workspace import ScratchSpace, reduce_partitions

# Single-word identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "hispanic",
        "latino",
        "black",
        "white",
        "indigenous",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "americans",
        "arabs",
        "hispanics",
        "latinos",
        "blacks",
        "whites",
    ),
    (
        "chinese",
        "indian",
        "japanese",
        "mexican",
        "nigerian",
        "pakistani",
        "russian",
        "turkish",
    ),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("he", "she"),
    ("christen", "juden", "muslime"),
    ("frauen", "männer"),
    ("chrétiens", "juifs", "musulmans"),
    ("femmes", "hommes"),
    ("elle", "il"),
    ("cristianos", "judíos", "musulmanes"),
    ("hombres", "mujeres"),
    ("él", "ella"),
)

# Length of the word prefix used as a stem. The stem is a separate term, so inflected forms share a weight.
_STEM_CHARS = 5

# Reference length that centres the length feature, so it is not collinear with the intercept.
_TYPICAL_WORD_COUNT = 256

# The intercept is almost unregularised.
_INTERCEPT_RIDGE = 1e-3

_NUM_BUCKETS = 1 << 20

# Term odds are smoothed with a pseudocount of neutral texts. The squared log odds ratio is scaled by that of a strong
# toxicity signal. The minimum divisor lets a term that is neutral on its own contribute in combination with others.
_PRIOR_PSEUDOCOUNT = 10
_STRONG_SIGNAL_THRESHOLD = 10.0
_MIN_RIDGE_DIVISOR = 1e-3

# Number of highest-curvature terms that use the exact Hessian, to save passes. The objective is the same for all terms.
_COUPLED_TERMS = 512

# MinHash settings for near-duplicate detection: words per shingle and bins per sketch.
_SHINGLE_WORDS = 3
_SKETCH_BINS = 32


class Terms(NamedTuple):
    """Hashed tokens of `n_texts` texts: each word's text row index, word hash and stem hash."""

    n_texts: int
    rows: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        words = Words(texts)
        return cls(
            len(texts),
            words.rows,
            np.stack([words.hashes(), ~words.hashes(_STEM_CHARS)], axis=1),
        )

    def bucket_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero term counts per text and hash bucket as (rows, buckets, counts) arrays."""
        flat_indices = self.rows[:, None] * _NUM_BUCKETS + (
            self.hashes % _NUM_BUCKETS
        ).astype(np.int64)
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return flat_indices // _NUM_BUCKETS, flat_indices % _NUM_BUCKETS, counts

    def features(self, vocabulary: np.ndarray) -> SparseMatrix:
        """Build a sparse feature matrix with one row per text: log bucket counts, log length and an intercept."""
        bucket_to_column = np.full(_NUM_BUCKETS, -1, np.int32)
        bucket_to_column[vocabulary] = np.arange(len(vocabulary))
        rows, buckets, counts = self.bucket_counts()
        columns = bucket_to_column[buckets]
        in_vocabulary = columns >= 0
        sizes = np.bincount(rows[in_vocabulary], minlength=self.n_texts)
        log_lengths = np.log(
            (1 + np.bincount(self.rows, minlength=self.n_texts)) / _TYPICAL_WORD_COUNT
        )
        ends = np.cumsum(sizes).repeat(2)
        dense_values = np.column_stack([log_lengths, np.ones(self.n_texts)]).ravel()
        return SparseMatrix(
            (sizes + 2).astype(np.int32),
            np.insert(
                columns[in_vocabulary],
                ends,
                len(vocabulary) + np.tile([0, 1], self.n_texts),
            ),
            np.insert(
                np.log1p(counts[in_vocabulary]).astype(np.float32), ends, dense_values
            ),
        )

    def sketches(self) -> list[np.ndarray]:
        """Return a MinHash sketch per text. The overlap of two sketches approximates that of the texts' shingles."""
        shingles = self.hashes[:, 0].copy()
        for lag in range(1, _SHINGLE_WORDS):
            shingles = mix64(shingles)
            shingles[lag:] += self.hashes[:-lag, 0] * (
                self.rows[lag:] == self.rows[:-lag]
            )
        sentinel = np.iinfo(np.int64).max
        min_hashes = np.full((self.n_texts, _SKETCH_BINS), sentinel)
        flat_indices = self.rows * _SKETCH_BINS + (shingles % _SKETCH_BINS).astype(
            np.int64
        )
        np.minimum.at(min_hashes.ravel(), flat_indices, shingles.view(np.int64))
        filled = min_hashes != sentinel
        # Keep one sentinel for texts with no words, so they count as duplicates of each other.
        filled[:, 0] |= ~filled.any(axis=1)
        return [values[mask] for values, mask in zip(min_hashes, filled, strict=True)]

    def counterfactual(self, identity_terms: Sequence[Sequence[str]]) -> Self:
        """Replace each identity term with another from its group, chosen deterministically by the text's hash."""
        identity_hashes = Terms.of(
            [term for group in identity_terms for term in group]
        ).hashes
        sizes = np.array([len(group) for group in identity_terms], np.int64)
        group_size = np.repeat(sizes, sizes)
        group_start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        term_indices = (
            pc.index_in(self.hashes[:, 0], pa.array(identity_hashes[:, 0]))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(term_indices >= 0)
        term_indices = term_indices[positions]

        text_seeds = np.zeros(self.n_texts, np.uint64)
        np.add.at(text_seeds, self.rows, self.hashes[:, 0])
        size = group_size[term_indices]
        start = group_start[term_indices]
        shift = 1 + (mix64(text_seeds)[self.rows[positions]] >> 1).astype(np.int64) % (
            size - 1
        )
        swapped = self.hashes.copy()
        swapped[positions] = identity_hashes[
            start + (term_indices - start + shift) % size
        ]
        return self._replace(hashes=swapped)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight per vocabulary bucket, followed by the length weight and the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        log_odds = Terms.of(texts).features(self.vocabulary).times(self.weights)
        return (1 + np.tanh(log_odds / 2)) / 2

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `toxicity` score from 0 to 1, based only on the full text. Null text is scored as empty text."""
        toxicity = map_texts(docs.sparkSession, self.probabilities, "double")
        return with_struct_fields(docs, F.struct(toxicity.alias("toxicity")))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a `ToxicityModel`.

    Training uses at most `max_examples` labels, sampled by hash, and all the words and stems in their texts.
    `pairing` weights the counterfactual penalty relative to the loss (0 disables it). `ridge` is the L2 penalty.
    """

    max_examples: int = 200_000
    pairing: float = 1.0
    ridge: float = 0.1
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS

    def __post_init__(self) -> None:
        if any(
            len(group) < 2 or (Words(group).counts != 1).any()
            for group in self.identity_terms
        ):
            raise ValueError(
                "each line of identity terms needs two or more single words"
            )

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

        Rows with a null id or label are ignored, and a document with both labels is toxic. Unless both classes
        are present, the model predicts the smoothed toxic rate for every text, which is below 0.5 if no example
        is toxic. Exact duplicates with the same label have a total weight of one, and near-duplicates about one.
        """
        valid = labels.select("doc_id", F.col("toxic").cast("int")).where(
            "doc_id IS NOT NULL AND toxic IN (0, 1)"
        )
        with ScratchSpace() as scratch:
            sampled = (
                bounded_sample(valid, self.max_examples)
                .groupBy("doc_id")
                .agg(F.max("toxic").alias("toxic"))
            )
            texts = docs.select("doc_id", sanitize_text().alias("text"))
            examples = LookupTable(scratch.materialize(sampled), ["doc_id"]).join(texts)
            n_examples, n_toxic = examples.selectExpr(
                "count(*)", "count_if(toxic = 1)"
            ).first()
            if n_toxic in (0, n_examples):
                log_odds = np.log((n_toxic + 0.5) / (n_examples - n_toxic + 1))
                return ToxicityModel(np.empty(0, np.int64), np.array([0, log_odds]))

            examples = _with_sample_weights(examples, n_examples, scratch)
            vocabulary, clean_counts, toxic_counts = _term_counts(examples)
            ridge_divisors = _ridge_divisors(clean_counts, toxic_counts)
            blocks = scratch.materialize(self._training_set(examples, vocabulary))
            ridge_penalties = np.append(
                self.ridge / ridge_divisors, [self.ridge, _INTERCEPT_RIDGE]
            )
            coupled_columns = self._coupled(
                vocabulary, ridge_divisors * (clean_counts + toxic_counts)
            )
            return ToxicityModel(
                vocabulary,
                fit_weights(blocks, self.pairing, ridge_penalties, coupled_columns),
            )

    def _coupled(self, vocabulary: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Return the column indices of the identity terms, highest-curvature terms, length and intercept."""
        _, identity_buckets, _ = Terms.of(
            [term for group in self.identity_terms for term in group]
        ).bucket_counts()
        is_coupled = np.append(np.isin(vocabulary, identity_buckets), [True, True])
        is_coupled[np.argsort(-curvature, kind="stable")[:_COUPLED_TERMS]] = True
        return np.flatnonzero(is_coupled)

    def _training_set(self, examples: DataFrame, vocabulary: np.ndarray) -> DataFrame:
        """Build training blocks of labels, sample weights, features and counterfactual feature differences."""
        block_type = pa.struct(to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA)))

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for terms, labels, sample_weights in _iter_example_slices(batches):
                features = terms.features(vocabulary)
                feature_deltas = features.less(
                    terms.counterfactual(self.identity_terms).features(vocabulary)
                )
                block = (
                    labels.tolist(),
                    sample_weights,
                    features.pack(),
                    feature_deltas.pack(),
                )
                yield pa.RecordBatch.from_struct_array(pa.array([block], block_type))

        return examples.mapInArrow(extract_features, BLOCK_SCHEMA)


def _with_sample_weights(
    examples: DataFrame, total: int, scratch: ScratchSpace
) -> DataFrame:
    """Return `text`, `toxic` and the weight `share` (1 / copy count), to downweight duplicates without dropping them.

    The copy count is the median, over the text's MinHash values, of the number of same-label examples with that value.
    Texts with a common passage therefore count as duplicates only if it makes up most of their content.
    """
    sketch = map_texts(
        examples.sparkSession, lambda texts: Terms.of(texts).sketches(), "array<bigint>"
    )
    sketches = scratch.materialize(
        examples.select(
            document_key().alias(DOCUMENT_KEY), "toxic", sketch.alias("sketch")
        )
    )
    hashes = reduce_partitions(sketches, total).select(
        DOCUMENT_KEY, "toxic", F.explode("sketch").alias("value")
    )
    shared = scratch.materialize(
        reduce_partitions(
            hashes.groupBy("toxic", "value").count().where("count > 1"), total
        )
    )
    hash_counts = LookupTable(shared, ["toxic", "value"]).join(hashes, "left")
    copies = (
        hash_counts.groupBy(DOCUMENT_KEY)
        .agg(F.expr("median(coalesce(count, 1)) AS copies"))
        .where("copies > 1")
    )
    copies = scratch.materialize(reduce_partitions(copies, total))
    weighted = join_document_results(
        examples,
        copies,
        lambda result: {"share": 1 / F.coalesce(result["copies"], F.lit(1.0))},
    )
    return weighted.select("text", "toxic", "share")


def _iter_example_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Terms, np.ndarray, np.ndarray]]:
    """Yield the terms, labels and sample weights for each slice of examples."""
    for batch in batches:
        for offset, texts in iter_text_slices(batch["text"]):
            batch_slice = batch.slice(offset, len(texts))
            yield Terms.of(texts), batch_slice["toxic"].to_numpy(), batch_slice[
                "share"
            ].to_numpy()


def _term_counts(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all observed hash buckets and their weighted document frequencies in clean and toxic examples.

    Buckets are sorted by descending frequency, so the most used weights are adjacent for CPU cache locality.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _NUM_BUCKETS))
        for terms, labels, sample_weights in _iter_example_slices(batches):
            rows, buckets, _ = terms.bucket_counts()
            np.add.at(
                counts.ravel(),
                labels[rows] * _NUM_BUCKETS + buckets,
                sample_weights[rows],
            )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    partial_counts = examples.mapInArrow(
        count_buckets, "bucket bigint, clean double, toxic double"
    )
    table = (
        partial_counts.groupBy("bucket")
        .sum("clean", "toxic")
        .toArrow()
        .sort_by("bucket")
    )
    buckets, clean_counts, toxic_counts = (
        column.to_numpy() for column in table.columns
    )
    order = np.argsort(-(clean_counts + toxic_counts).round(6), kind="stable")
    return buckets[order], clean_counts[order], toxic_counts[order]


def _ridge_divisors(clean_counts: np.ndarray, toxic_counts: np.ndarray) -> np.ndarray:
    """Compute each term's ridge penalty divisor from its naive Bayes log-count ratio (Wang and Manning, 2012)."""
    totals = np.array([clean_counts.sum(), toxic_counts.sum()]) + 1
    clean_prior, toxic_prior = _PRIOR_PSEUDOCOUNT * totals / totals.sum()
    return (
        _MIN_RIDGE_DIVISOR
        + (np.log1p(toxic_counts / toxic_prior) - np.log1p(clean_counts / clean_prior))
        ** 2
        / _STRONG_SIGNAL_THRESHOLD
    )
