"""Column expressions for text spans that run in O(n log n) time in the number of spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of context characters to keep on each side of a match.
_CONTEXT_CHARS = 60


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark otherwise re-evaluates it per element inside a lambda."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers with `combine`, doubling the stride at each step."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.greatest(F.size(arr), F.lit(1))).cast("int")),
            arr,
            scan_step,
        )

    return let(values, scan)


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping regex matches, each with its `before` and `after` context.

    Each match's `value` spans [`start`, `end`) in code points and [`byte_start`, `byte_end`) in UTF-8 bytes, both
    zero-based. Spark does not return match offsets, so they are cumulative sums of the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def get_ends(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(
                matches, lambda value, i: length_fn(F.get(gaps, i)) + length_fn(value)
            )
            return running(lengths, lambda a, b: a + b)

        def build_span(ends: Column, i: Column) -> Column:
            value = F.get(matches, i)
            return F.struct(
                (ends["chars"] - F.length(value)).alias("start"),
                ends["chars"].alias("end"),
                (ends["bytes"] - F.octet_length(value)).alias("byte_start"),
                ends["bytes"].alias("byte_end"),
                value.alias("value"),
                F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        ends = F.zip_with(
            get_ends(F.length),
            get_ends(F.octet_length),
            lambda a, b: F.struct(a.alias("chars"), b.alias("bytes")),
        )
        return F.transform(ends, build_span)

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Spans must be sorted by start; overlapping spans merge into the first."""

    def build_masked_text(content: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            offset = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.substr(content, offset + 1, span["byte_start"] - offset).cast(
                "string"
            )
            return F.when(
                span["byte_start"] >= offset,
                F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        suffix = F.substr(
            content, F.coalesce(F.array_max(max_ends), F.lit(0)) + 1
        ).cast("string")
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return let(
        text.cast("binary"),
        lambda content: let(
            running(spans["byte_end"], F.greatest),
            lambda ends: build_masked_text(content, ends),
        ),
    )
