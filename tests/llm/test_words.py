"""Test the array representation of texts and the slicing and sampling used by the operators."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import tasks
from gaugeline.llm.corpus import bounded_sample
from gaugeline.llm.quality import with_signals
from gaugeline.llm.words import Words


@settings(deadline=None)
@given(st.lists(st.text("aAbé1 .\0_́中😀", max_size=12), max_size=5))
def test_word_spans_match_regex_and_hashes_identify_lowercased_words(texts):
    expected = [
        (row, match)
        for row, text in enumerate(texts)
        for match in regex.finditer("中|[aAbé1́]+", text)
    ]
    words = Words(texts)
    text_offsets = words.characters.starts[words.rows]
    spans = zip(
        words.rows, words.starts - text_offsets, words.ends - text_offsets, strict=True
    )
    assert list(spans) == [(row, *match.span()) for row, match in expected]
    hash_word_pairs = set(
        zip(
            words.hashes().tolist(),
            (match[0].lower() for _, match in expected),
            strict=True,
        )
    )
    assert (
        len(hash_word_pairs)
        == len(dict(hash_word_pairs))
        == len({word for _, word in hash_word_pairs})
    )


def test_slices_are_bounded_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 4)
    monkeypatch.setattr(tasks, "_SLICE_ROWS", 3)
    slices = tasks.iter_text_slices(
        pa.array(["ab", "cd", "far too long", "", "", "", "é"])
    )
    assert list(slices) == [
        (0, ["ab", "cd"]),
        (2, ["far too long"]),
        (3, ["", "", ""]),
        (6, ["é"]),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5000, numPartitions=n), 40).collect()
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 40
    assert bounded_sample(spark.range(9).selectExpr("id % 3 AS id"), 40).count() == 3


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT string(X'61FF2062') AS text")
    assert with_signals(docs_df).select("n_words", "word_chars").first() == (2, 3)
