"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.made_up import make_documents_df, make_texts_df, generate_text


def write_data_folder(
    spark, folder: Path, rows: list[tuple], benchmark_items: list[str]
) -> str:
    make_documents_df(spark, rows).write.parquet(str(folder / "documents.parquet"))
    make_texts_df(spark, benchmark_items, "item_id").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    item = generate_text(rng, 30, "bb")
    duplicate_text = generate_text(rng, 60, "bb")
    prefix = generate_text(rng, 60, "bb")
    dirty_texts = ["too short", "spam " * 80, duplicate_text, f"{duplicate_text}\n"]
    dirty_texts += [f"{generate_text(rng, 60, 'bb')} {item}", f"{prefix} a@example.org"]
    rows = [(doc_id, text, "bb", "host") for doc_id, text in enumerate(dirty_texts)]
    rows += [
        (10 + i, generate_text(rng, 60, lang), lang, "host")
        for i, lang in enumerate(["bb"] * 98 + ["aa"] * 900)
    ]

    output_rows = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows, [item])
    ).collect()
    assert {row.doc_id: row.text for row in output_rows if row.doc_id < 10} == {
        2: duplicate_text,
        5: f"{prefix} [EMAIL]",
    }
    assert {row.doc_id for row in output_rows} >= set(range(10, 108))
    assert all(row.n_chars == len(row.text) for row in output_rows)
    assert Counter(row.lang for row in output_rows) == pytest.approx(
        {"aa": 750, "bb": 250}, rel=0.08
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )
