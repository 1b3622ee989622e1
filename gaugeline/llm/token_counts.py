"""Token counts computed once per distinct text and tokenizer, and cached across runs.

The cache is a Parquet table of (`tokenizer`, `content`, `n_tokens`), partitioned by tokenizer. Both keys are digests:
`tokenizer` of the vocabulary file and its library, `content` of the normalised text. Writes are append-only and
equal keys have equal counts, so failed or repeated jobs cannot corrupt the cache.
"""

import hashlib
import importlib.metadata
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Self

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.files import FileSystem
from gaugeline.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    apply_dedup_decisions,
    sanitize_text,
    join_document_results,
)
from gaugeline.llm.tasks import map_texts
from gaugeline.operators.skew import HeavyKeys
from gaugeline.workspace import (
    ScratchSpace,
    reduce_partitions,
    materialize,
    create_small_dataframe,
)

_CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"

# The vocabulary is shipped to every task, so its size is capped.
_MAX_VOCABULARY_BYTES = 64 << 20

_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_WORD_BYTES = 32

# Sample text for checking whether a tokenizer emits whitespace tokens.
_SPACING_PROBE = " It's 21 degrees,  isn't it?\n\n\tNaïve  guess. "


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a `tokenizers` (.json) or `sentencepiece` (.model) vocabulary.

    Counts cover the full text, with no added special tokens, truncation or padding. Set `ignores_spacing` if
    the tokenizer splits on all whitespace and emits no tokens for it. Texts that differ only in whitespace
    then share a cache entry, and a task encodes each word only once.
    """

    library: str
    vocabulary: bytes = field(repr=False)
    ignores_spacing: bool = False

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, ignores_spacing: bool = False
    ) -> Self:
        """Load a vocabulary file from `folder` (default: `TOKENIZER_DIR`). The file is only needed on the driver."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries or path.stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} is not a .json or .model file of at most {_MAX_VOCABULARY_BYTES} bytes"
            )
        tokenizer = cls(libraries[path.suffix], path.read_bytes(), ignores_spacing)
        encode = _load_encoder(tokenizer)
        if ignores_spacing and encode(_SPACING_PROBE) != [
            i for word in _SPACING_PROBE.split() for i in encode(word)
        ]:
            raise ValueError(f"{path} does not ignore spacing")
        return tokenizer

    @property
    def version(self) -> str:
        """A digest of everything that determines the counts: the library, its version and the vocabulary."""
        library_version = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.vocabulary).hexdigest()

    def normalise(self, text: Column) -> Column:
        """Collapse and trim whitespace if the tokenizer ignores it, leaving the token count unchanged."""
        if not self.ignores_spacing:
            return text
        return F.trim(F.regexp_replace(text, r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "))

    def count(self, texts: list[str]) -> list[int]:
        if self.ignores_spacing:
            count_word_tokens = _get_word_token_cache(self).__getitem__
            return [
                sum(map(count_word_tokens, text.encode().split())) for text in texts
            ]
        return [len(tokens) for tokens in map(_load_encoder(self), texts)]


@lru_cache(maxsize=2)
def _load_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    if tokenizer.library == "sentencepiece":
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.vocabulary
        ).encode
    encoder = tokenizers.Tokenizer.from_buffer(tokenizer.vocabulary)
    encoder.no_truncation()
    encoder.no_padding()
    return lambda text: encoder.encode(text, add_special_tokens=False).ids


class _WordTokenCache(dict):
    """A per-worker cache of token counts, keyed by each word's UTF-8 bytes and cleared when full."""

    def __init__(self, tokenizer: Tokenizer):
        self._encode = _load_encoder(tokenizer)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        count = len(self._encode(word.decode()))
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = count
        return count


_get_word_token_cache = lru_cache(maxsize=1)(_WordTokenCache)


class TokenCountCache:
    """A persistent cache of one tokenizer's counts. Multiple tokenizers can share the same `folder`."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer):
        self.spark = spark
        self.folder = folder
        self.tokenizer = tokenizer

    def entries(self) -> DataFrame:
        """Return the cached (`content`, `n_tokens`) rows. Concurrent jobs may have written duplicates."""
        if FileSystem(self.spark, self.folder).exists(self.folder):
            stored = self.spark.read.schema(_CACHE_SCHEMA).parquet(self.folder)
        else:
            stored = create_small_dataframe(self.spark, [], _CACHE_SCHEMA)
        return stored.filter(F.col("tokenizer") == self.tokenizer.version).drop(
            "tokenizer"
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, which is 0 for null or empty text. Cache misses are tokenized and appended to the cache."""
        with ScratchSpace() as scratch:
            doc_digests, hot_digests = self._look_up(docs, scratch)
            n_docs = doc_digests.count()
            n_tokens = map_texts(self.spark, self.tokenizer.count, "bigint")
            misses = apply_dedup_decisions(docs.select("doc_id", "text"), doc_digests)
            new_counts = scratch.materialize(
                misses.select(
                    document_key().alias(DOCUMENT_KEY), n_tokens.alias("n_tokens")
                )
            )
            self._append(
                reduce_partitions(new_counts.join(doc_digests, DOCUMENT_KEY), n_docs)
            )

            joined_counts = hot_digests.join(
                doc_digests, self._stored_counts(), ["content"]
            ).select(DOCUMENT_KEY, "n_tokens")
            counts = materialize(
                reduce_partitions(joined_counts, n_docs), "token-counts"
            )
            hot_doc_keys = HeavyKeys.of(doc_digests, DOCUMENT_KEY, "rows")
        return join_document_results(
            docs, counts, lambda result: {"n_tokens": result["n_tokens"]}, hot_doc_keys
        )

    def _look_up(
        self, docs: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, HeavyKeys]:
        """Return per-document `content` digests and their hot keys. `stays` flags the first cache miss per digest."""
        digest = F.unhex(F.sha2(self.tokenizer.normalise(sanitize_text()), 256))
        row_digests = scratch.materialize(
            docs.select(document_key().alias(DOCUMENT_KEY), digest.alias("content"))
        )
        n_rows = row_digests.count()
        doc_digests = row_digests.groupBy(DOCUMENT_KEY, "content").agg(
            F.count("*").alias("rows")
        )
        digest_counts = doc_digests.groupBy("content").agg(
            F.min(DOCUMENT_KEY).alias("first"), F.count("*").alias("copies")
        )
        digest_stats = scratch.materialize(
            reduce_partitions(
                digest_counts.join(self._stored_counts(), "content", "left"), n_rows
            )
        )

        hot_digests = HeavyKeys.of(digest_stats, "content", "copies")
        is_first_miss = f"{DOCUMENT_KEY} = first AND n_tokens IS NULL AS stays"
        flagged = hot_digests.join(doc_digests, digest_stats, ["content"]).selectExpr(
            DOCUMENT_KEY, "content", "rows", is_first_miss
        )
        return scratch.materialize(reduce_partitions(flagged, n_rows)), hot_digests

    def _stored_counts(self) -> DataFrame:
        return (
            self.entries().groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
        )

    def _append(self, counts: DataFrame) -> None:
        entries = counts.select(
            "content", "n_tokens", F.lit(self.tokenizer.version).alias("tokenizer")
        )
        entries.write.mode("append").partitionBy("tokenizer").parquet(self.folder)
