"""Test PII detection against reference regexes, and pattern bootstrapping on known contexts. All PII is synthetic."""

import hashlib
import random
import re

from gaugeline.llm.pii.extraction import (
    find_personal_data,
    redact_personal_data,
    with_personal_data,
)
from gaugeline.llm.pii.mentions import find_mentions
from gaugeline.llm.queries import personal_data_spans
from gaugeline.workspace import create_small_dataframe
from tests.llm.made_up import collect_by_id, make_texts_df, generate_text


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_learned_spans(spark, texts: list[str], **kwargs) -> dict[str, str]:
    rows = find_personal_data(make_texts_df(spark, texts), **kwargs).collect()
    spans = [
        (texts[key.id], span)
        for key, doc_spans in rows
        for span in doc_spans
        if not span.validated
    ]
    return {text[span.start : span.end]: span.kind for text, span in spans}


def test_pii_query_matches_reference_patterns(spark, sample_data, sample_documents):
    rows = personal_data_spans(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_documents)
    for row in rows:
        spans = reference_spans(sample_documents[row.doc_id]["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans


def test_validated_spans_match_reference_patterns_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        *"..@@  +-_()%\n",
        "a",
        "b.c",
        "😀",
        "é",
        "0",
        "1.2",
        "255",
        "256",
        "007",
        "4111 1111",
        "11111111",
        "+1 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000001.2.3.4",
        "+378282246310005",
        "٤" * 16,
    ]
    spans_by_id = collect_by_id(
        with_personal_data(make_texts_df(spark, texts)), "personal_data"
    )
    assert {kind for text in texts for kind, _, _ in reference_spans(text)} == set(
        REFERENCE_PATTERNS
    )
    for doc_id, text in enumerate(texts):
        assert [
            (span.kind, span.start, span.end)
            for span in spans_by_id[doc_id]
            if span.validated
        ] == reference_spans(text)


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "1-" * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "1.2.3.4 x " * 10_000,
    ]
    mentions_df = find_mentions(make_texts_df(spark, texts)).where("size(forms) > 0")
    assert dict(mentions_df.groupBy("document.id").count().collect()) == {
        3: 1,
        4: 10_000,
    }


def test_bootstrapping_iteratively_learns_identifiers_and_patterns(
    spark, no_broadcasts
):
    rng = random.Random(2)
    handles = [f"user_{i:03}" for i in range(60)]
    texts = [f"{generate_text(rng, 3)} write to p{i}@example.org" for i in range(400)]
    texts += [
        f"{generate_text(rng, 3)} write to {handle}"
        for handle in [*handles, "kim (at) example (dot) org"]
    ]
    texts += [
        f"{generate_text(rng, 3)} my handle {handle}"
        for handle in [*handles, "only_here_77"]
    ]
    texts += [
        "seen elsewhere only_here_77",
        "order number 20240131",
        *["my handle user_000"] * 400,
    ]
    assert collect_learned_spans(spark, texts) == dict.fromkeys(
        [*handles, "kim (at) example (dot) org", "only_here_77"], "email"
    )


def test_bootstrapping_ignores_duplicate_seeds_and_common_numbers(spark):
    rng = random.Random(3)
    texts = ["ring me on +44 20 7946 0001"] * 300 + ["ring me on 7946-0002"]
    texts += [f"host is 10.0.0.{i}" for i in range(20)] + ["host is 2024-01-31"]
    texts += [
        f"{generate_text(rng, 2)} 2024-01-31 {generate_text(rng, 2)}" for _ in range(20)
    ]
    assert collect_learned_spans(spark, texts) == {}


def test_custom_seeds_add_new_pii_kinds(spark):
    texts = [f"patient record MR-{i:05}" for i in range(12)]
    seeds = [
        *(("record", f"mr-{i:05}") for i in range(10)),
        (None, "MR-00011"),
        ("record", None),
    ]
    learned_spans = collect_learned_spans(
        spark,
        texts,
        seeds=create_small_dataframe(spark, seeds, "kind string, value string"),
    )
    assert learned_spans == {f"MR-{i:05}": "record" for i in range(12)}


def test_redaction_masks_overlapping_spans_once_without_python_udfs(spark, capsys):
    expected_by_text = {
        "😀 a@b.org, é 10.0.0.1": "😀 [EMAIL], é [IP]",
        "+378282246310005 end": "[PHONE] end",
        "a@1.2.3.4.org 4111 1111 1111 1111": "[EMAIL] [CARD]",
        "version 2.0": "version 2.0",
        "": "",
        None: None,
    }
    redacted_df = redact_personal_data(make_texts_df(spark, expected_by_text))
    assert collect_by_id(redacted_df, "text") == dict(
        enumerate(expected_by_text.values())
    )
    redacted_df.explain()
    find_mentions(make_texts_df(spark, expected_by_text).repartition(2)).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
