"""Detect and redact PII in documents using known formats and learned context patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.corpus import DOCUMENT_KEY, sanitize_text, join_document_results
from gaugeline.llm.pii.bootstrap import Bootstrap
from gaugeline.llm.pii.mentions import PII_FORMATS, find_mentions, normalize_identifier
from gaugeline.llm.pii.spans import mask_spans
from gaugeline.operators.skew import HeavyKeys
from gaugeline.workspace import ScratchSpace, reduce_partitions, materialize

DEFAULT_BOOTSTRAP = Bootstrap()


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: Bootstrap = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """One row per `document` with personal data, and its `spans` by start, then by kind in the order of `FORMS`.

    Each valid email address, IP address, card number and phone number is a span that is `validated`. These seed
    the bootstrap, together with the caller's `seeds` (`kind`, `value`), whose kinds may be new. Every other
    mention of a seed or of a learned identifier is a span too, with the `confidence` of its instance. Spans
    may overlap. Seeds with a null are ignored.
    """
    with ScratchSpace() as scratch:
        mentions = scratch.materialize(find_mentions(docs))
        validated_mentions = mentions.withColumn("kind", F.explode("forms")).withColumn(
            "confidence", F.lit(1.0)
        )
        all_seeds = validated_mentions.select("instance", "kind")
        if seeds is not None:
            all_seeds = all_seeds.union(
                seeds.select(normalize_identifier(F.col("value")), "kind")
            )
        known_instances = scratch.hold(bootstrap.run(mentions, all_seeds))
        learned_mentions = HeavyKeys.of(known_instances, "instance", "mentions").join(
            mentions.filter("size(forms) = 0"),
            known_instances.select("instance", "kind", "confidence"),
            ["instance"],
        )

        rank = F.array_position(
            F.array(*map(F.lit, PII_FORMATS), "kind"), F.col("kind")
        ).alias("rank")
        is_valid = F.expr("size(forms) > 0 AS validated")
        span_struct = F.struct(
            "start",
            rank,
            "kind",
            "end",
            is_valid,
            "confidence",
            "byte_start",
            "byte_end",
        )
        spans = F.transform(
            F.sort_array(F.collect_list(span_struct)),
            lambda span: span.dropFields("rank"),
        )
        spans_df = (
            validated_mentions.unionByName(learned_mentions)
            .groupBy(DOCUMENT_KEY)
            .agg(spans.alias("spans"))
        )
        return materialize(
            reduce_partitions(spans_df, mentions.count()), "personal-data"
        )


def with_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: Bootstrap = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Add a `personal_data` array of spans from `find_personal_data`. It is empty for null, empty or PII-free text."""
    spans_df = find_personal_data(docs, seeds, bootstrap)
    return join_document_results(
        docs,
        spans_df,
        lambda result: {"personal_data": F.coalesce(result["spans"], F.array())},
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: Bootstrap = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`. Rows with null or PII-free text pass through unchanged."""

    def redact_text(result: Column) -> dict[str, Column]:
        return {
            "text": F.when(result.isNull(), F.col("text")).otherwise(
                mask_spans(sanitize_text(), result["spans"])
            )
        }

    return join_document_results(
        docs, find_personal_data(docs, seeds, bootstrap), redact_text
    )
