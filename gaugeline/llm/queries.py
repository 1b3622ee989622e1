"""Queries that run each operator on a full table in a data directory, using production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Every query returns one row per input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.corpus import DOCUMENT_KEY, assign_fold, read_table, sanitize_text
from gaugeline.llm.decontamination import with_contamination
from gaugeline.llm.domains import train_domain_model
from gaugeline.llm.html.extraction import LabellerTrainer
from gaugeline.llm.language import train_language_model
from gaugeline.llm.mixing import fit_mixture
from gaugeline.llm.pii.extraction import with_personal_data
from gaugeline.llm.pii.mentions import PII_FORMATS
from gaugeline.llm.quality import SIGNALS, evaluate_documents, with_signals
from gaugeline.llm.simhash import find_near_duplicate_groups
from gaugeline.llm.substrings import remove_repeats
from gaugeline.llm.token_counts import TokenCountCache, Tokenizer
from gaugeline.llm.toxicity import ToxicityTrainer
from gaugeline.workspace import materialize, new_output_path

VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the validated spans, and all spans with those learned."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    spans = F.col("personal_data")
    validated = F.filter(spans, lambda span: span["validated"])
    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_validated, PII_FORMATS),
        F.sha2(serialize_spans(validated), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
        (F.size(spans) - F.size(validated)).cast("bigint").alias("n_learned"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, its host's evaluation, and whether it is kept.

    `base_failed` flags documents that fail the `too_short` or `repeated_words` rule.
    """
    signals = with_signals(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", *SIGNALS
    )
    return evaluate_documents(materialize(signals, "signals")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and locate the matches for its highest-coverage item."""
    flagged = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "coverage", "n_items", "item_id", "tiles"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens and flag context window overflow. `cache_dir` defaults to a new cache."""
    tokenizer = Tokenizer.load(VOCABULARY_FILE, ignores_spacing=True)
    cache = TokenCountCache(
        spark, cache_dir or new_output_path(spark, "token-cache"), tokenizer
    )
    docs = read_table(spark, data_dir, "documents")
    docs_with_size = docs.select(
        "doc_id",
        "text",
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return cache.count(docs_with_size).select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of one of five folds are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    model = ToxicityTrainer().fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = F.col("toxicity")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the lowest id and the size of its group of near duplicates."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        F.col(DOCUMENT_KEY)["id"].alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first")["id"].alias("component_id"),
        F.col("size").alias("group_size"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = LabellerTrainer().fit(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from prototypes. One of four folds is `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(4).eqNullSafe(2)
    predictions = train_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus, returning each document's remaining text and removed spans."""
    removed_words = F.aggregate(
        "removed.words", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (removed_words > 0).alias("has_repeats"),
        removed_words.alias("n_removed_words"),
        "removed",
        "text",
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates that weight each language by the square root of its token count.

    The domain model is trained on documents with a known language, and `membership` maps each domain to its
    probability. The total token count is preserved.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train_domain_model(docs, "lang")
    predictions = model.predict(docs)
    mixture = fit_mixture(predictions, model.domains)
    membership = F.map_from_arrays(
        F.lit(list(model.domains)).cast("array<string>"), "posterior"
    )
    return mixture.with_copies(predictions).select(
        "doc_id",
        "source",
        F.col("n_words").alias("n_tokens"),
        membership.alias("membership"),
        "rate",
        "copies",
    )
