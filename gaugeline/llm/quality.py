"""Document-level and host-level quality filtering.

A host whose documents mostly fail the rules is likely a spam farm, so even its passing documents are dropped.
Small samples, such as three failures in four documents, are weak evidence. Each host's failure rates are therefore
shrunk towards a beta prior fitted across all hosts, and the blocking decision uses the posterior.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.corpus import unique_column_name, with_struct_fields
from gaugeline.llm.tasks import map_texts
from gaugeline.operators.lookup import LookupTable
from gaugeline.workspace import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)

# Word delimiters, and the characters counted as symbols.
_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"

# Min and max prior strength, in pseudo-documents. Without a cap, hosts with similar rates would make it infinite.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A host is blocked if its posterior failure rate, for a single rule or overall, exceeds `max_host_rate` and is
    more than `host_margin` standard deviations above the mean rate across hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_upper_percent: int = 60
    max_mean_word_length: int = 15
    max_host_rate: float = 0.5
    host_margin: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the `SIGNALS` columns."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "shouting": 100 * F.col("n_upper_words") > self.max_upper_percent * n_words,
            "long_words": F.col("word_chars") > self.max_mean_word_length * n_words,
        }

    def failed_rules(self) -> Column:
        return F.array_compact(
            F.array(*(F.when(fails, rule) for rule, fails in self.failures().items()))
        )


DEFAULT_RULES = QualityRules()


def measure(texts: Sequence[str]) -> list[tuple[int, ...]]:
    """Compute the `SIGNALS` for each text, splitting words on ASCII whitespace.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. `n_repeat_words` counts the
    words covered by any trigram that occurs more than once in the text.
    """
    signals = []
    for text, n_words, n_repeat_words, n_upper_words in zip(
        texts, *_count_words(texts), strict=True
    ):
        content = text.encode()
        lines = [line for line in content.split(b"\n") if line.strip()]
        n_whitespace, n_symbols = (
            len(content) - len(content.translate(None, chars))
            for chars in (_WHITESPACE, _SYMBOLS)
        )
        word_chars = len(text) - n_whitespace
        n_dup_lines = len(lines) - len(set(lines))
        signals.append(
            (
                n_words,
                word_chars,
                n_symbols,
                n_dup_lines,
                n_repeat_words,
                len(lines),
                n_upper_words,
            )
        )
    return signals


def _count_words(texts: Sequence[str]) -> list[list[int]]:
    """Return per-text counts of all words, words in repeated trigrams, and uppercase words."""
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    row_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = pc.dictionary_encode(tokens.flatten().filter(is_word))
    word_ids = encoded.indices.to_numpy()
    is_repeat = _in_repeated_window(row_ids, word_ids, len(encoded.dictionary))
    is_upper = pc.ascii_is_upper(encoded.dictionary).to_numpy(zero_copy_only=False)[
        word_ids
    ]
    return [
        np.bincount(ids, minlength=len(texts)).tolist()
        for ids in (row_ids, row_ids[is_repeat], row_ids[is_upper])
    ]


def _in_repeated_window(
    row_ids: np.ndarray, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Flag words in trigrams that repeat within a row. Trigrams are dictionary-encoded to avoid hash collisions."""
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    prefixes = row_ids[starts] * vocab_size + word_ids[starts]
    for offset in (1, 2):
        ngram_ids = pc.dictionary_encode(
            prefixes * vocab_size + word_ids[starts + offset]
        ).indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        prefixes = ngram_ids[is_repeated].astype(np.int64)
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the `SIGNALS` columns, computed on the full text. Null or empty texts get all zeros and fail `too_short`."""
    schema = ", ".join(f"{signal} bigint" for signal in SIGNALS)
    return with_struct_fields(docs, map_texts(docs.sparkSession, measure, schema))


def extract_host(source: str) -> Column:
    """Extract the URL host, falling back to the source name. The result is lowercase, without `www.`, null if empty."""
    name = F.trim(F.col(source).cast("string"))
    host = F.lower(F.coalesce(F.try_parse_url(name, F.lit("HOST")), name))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def evaluate_hosts(
    signals: DataFrame, rules: QualityRules = DEFAULT_RULES, source: str = "source"
) -> DataFrame:
    """Aggregate `SIGNALS` to one row per `host`, with its smoothed `failure_rate` and the rules it is `blocked_for`.

    Duplicate rows are included in the counts. Documents without a host are excluded.
    """
    failures = rules.failures() | {"any": F.size(rules.failed_rules()) > 0}
    totals = signals.groupBy(extract_host(source).alias("host")).agg(
        F.count("*").alias("n"),
        *(F.count_if(fails).alias(rule) for rule, fails in failures.items()),
    )
    counts = materialize(totals.filter("host IS NOT NULL"), "hosts").unpivot(
        ["host", "n"], [*failures], "rule", "k"
    )

    # The priors have one row per rule, so they are safe to broadcast.
    posterior_strength = F.col("n") + F.col("strength")
    rate = (F.col("k") + F.col("strength") * F.col("mean")) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_blocked = (rate > rules.max_host_rate) & (
        rate - rules.host_margin * stddev > F.col("mean")
    )
    return (
        counts.join(F.broadcast(_estimate_beta_priors(counts)), "rule")
        .groupBy("host")
        .agg(
            F.max(F.when(F.col("rule") == "any", rate)).alias("failure_rate"),
            F.sort_array(F.collect_list(F.when(is_blocked, F.col("rule")))).alias(
                "blocked_for"
            ),
        )
    )


def _estimate_beta_priors(counts: DataFrame) -> DataFrame:
    """Estimate the `mean` and `strength` of each rule's beta prior on failure rates by the method of moments.

    The observed variance combines between-host variance with sampling noise, which is known from the host sizes.
    Hosts are weighted equally so that a very large one cannot dominate the prior.
    """
    moments = counts.groupBy("rule").agg(
        F.expr("avg(k / n) AS mean"),
        F.expr("var_samp(k / n) AS variance"),
        F.expr("avg(1 / n) AS chance"),
    )
    correlation = F.expr(
        "try_divide(try_divide(variance, mean * (1 - mean)) - chance, 1 - chance)"
    )
    min_strength, max_strength = _PRIOR_STRENGTH
    strength = F.greatest(
        1 / F.greatest(correlation, F.lit(1 / (1 + max_strength))) - 1,
        F.lit(min_strength),
    )
    return moments.select("rule", "mean", strength.alias("strength"))


def evaluate_documents(
    signals: DataFrame, rules: QualityRules = DEFAULT_RULES, source: str = "source"
) -> DataFrame:
    """Add `failed_rules`, `host_failure_rate`, `host_blocked` and `kept` to documents with `SIGNALS`.

    A document is kept if it passes every rule and its host is not blocked. Without a host, the rate is null and only
    the document rules apply. `signals` is read twice, so materialize it first if the texts are no longer needed.
    """
    host_col = unique_column_name(signals, "host")
    result_col = unique_column_name(signals, "verdict")
    hosts = evaluate_hosts(signals, rules, source).select(
        "host", F.struct("failure_rate", "blocked_for")
    )
    lookup = LookupTable(
        materialize(hosts.toDF(host_col, result_col), "verdicts"), [host_col]
    )
    is_blocked = F.coalesce(
        F.array_size(F.col(result_col)["blocked_for"]) > 0, F.lit(False)
    )
    new_cols = {
        "failed_rules": rules.failed_rules(),
        "host_failure_rate": F.col(result_col)["failure_rate"],
        "host_blocked": is_blocked,
        "kept": (F.size(rules.failed_rules()) == 0) & ~is_blocked,
    }
    return (
        lookup.join(signals.withColumn(host_col, extract_host(source)), "left")
        .withColumns(new_cols)
        .drop(host_col, result_col)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, source: str = "source"
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps, with only their original columns.

    Signals are computed twice to avoid shuffling the texts: only the host blocklist is joined to them.
    """
    hosts = evaluate_hosts(with_signals(docs), rules, source)
    blocklist = LookupTable(
        materialize(hosts.filter("size(blocked_for) > 0").select("host"), "blocked"),
        ["host"],
    )
    rows = docs.select(
        F.struct("*").alias("row"), "text", extract_host(source).alias("host")
    )
    return (
        with_signals(blocklist.join(rows, "anti"))
        .filter(F.size(rules.failed_rules()) == 0)
        .select("row.*")
    )
