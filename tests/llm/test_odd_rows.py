"""Test operators and stages on nulls, empty and very long texts, duplicates, column name conflicts and empty input."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeline.llm.decontamination import with_contamination
from gaugeline.llm.domains import train_domain_model
from gaugeline.llm.html.extraction import LabellerTrainer
from gaugeline.llm.language import train_language_model
from gaugeline.llm.mixing import fit_mixture
from gaugeline.llm.pii.extraction import with_personal_data
from gaugeline.llm.quality import evaluate_documents, with_signals
from gaugeline.llm.simhash import with_groups
from gaugeline.llm.substrings import remove_repeats
from gaugeline.llm.token_counts import TokenCountCache, Tokenizer
from gaugeline.llm.toxicity import ToxicityTrainer
from gaugeline.workspace import materialize, new_output_path
from tests.llm.made_up import make_documents_df, make_texts_df, generate_text

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "document Result computed host verdict row content count seed salt first size start spans a.b".split()

RNG = random.Random(1)
ITEM, REPEATED, UNNAMED, SHARING_AN_ID = (generate_text(RNG, 60) for _ in range(4))
LONG_TEXT = f"{generate_text(RNG, 230_000)} {ITEM} made-up@example.org"
ROWS = [
    (1, None, None, None),
    (2, "", "aa", ""),
    *[(3, REPEATED, "aa", "host")] * 3,
    (3, SHARING_AN_ID, None, "host"),
    (None, UNNAMED, "bb", None),
    (4, "\0 😀 \N{BYTE ORDER MARK}", "bb", "http://[broken"),
    (5, LONG_TEXT, "aa", "host"),
]


def tokens(docs_df):
    tokenizer = Tokenizer.load("word_bpe_49k.json", ignores_spacing=True)
    return TokenCountCache(
        docs_df.sparkSession, new_output_path(docs_df.sparkSession, "cache"), tokenizer
    ).count(docs_df)


def main_text(docs_df):
    pages_df = docs_df.withColumns({"page_id": F.col("doc_id"), "html": F.col("text")})
    extracted_df = LabellerTrainer(updates=30).fit(pages_df).extract(pages_df)
    return extracted_df.withColumns({"article": F.col("text"), "text": F.col("html")})


def mixed(docs_df):
    model = train_domain_model(docs_df, "lang")
    return fit_mixture(model.predict(docs_df), model.domains).with_copies(
        model.predict(docs_df)
    )


def toxicity(docs_df):
    return (
        ToxicityTrainer()
        .fit(docs_df, docs_df.selectExpr("doc_id", "int(doc_id = 5) AS toxic"))
        .score(docs_df)
    )


# Each entry: (operator, SQL expression on its output, expected value for empty text, expected value for LONG_TEXT).
OPERATORS = {
    "personal data": (with_personal_data, "size(personal_data)", 0, 1),
    "quality": (
        lambda docs_df: evaluate_documents(with_signals(docs_df)),
        "if(kept, n_words, -1)",
        -1,
        230_061,
    ),
    "contamination": (
        lambda docs_df: with_contamination(
            docs_df, make_texts_df(docs_df.sparkSession, [ITEM], "item_id")
        ),
        *("coverage", 0, 1),
    ),
    "tokens": (tokens, "least(n_tokens, 230061)", 0, 230_061),
    "toxicity": (toxicity, "toxicity > 0.5", False, True),
    "near duplicates": (
        with_groups,
        "if(doc_id IS NULL AND component_id IS NULL, -1, component_id)",
        1,
        5,
    ),
    "main text": (main_text, "length(article)", 0, len(LONG_TEXT)),
    "language": (
        lambda docs_df: train_language_model(docs_df).predict(docs_df),
        "lang_pred",
        "und",
        "aa",
    ),
    "repeats": (remove_repeats, "size(removed)", 0, 0),
    "mixing": (mixed, "if(copies >= 0, n_words, -1)", 0, 230_064),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    return materialize(
        make_documents_df(spark, ROWS).withColumns(
            {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        ),
        "odd",
    )


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("benchmark")
    make_texts_df(spark, [ITEM, None], "item_id").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_rows_and_columns(odd_docs, name):
    operator, outcome_expr, expected_empty, expected_long = OPERATORS[name]
    result_df = operator(odd_docs)
    rows = result_df.withColumn("outcome", F.expr(outcome_expr)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in ROWS
    )
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    assert all(row.outcome is not None for row in rows)
    assert len({row.outcome for row in rows if row.text == REPEATED}) == 1
    outcomes = {row.doc_id: row.outcome for row in rows}
    assert [outcomes[1], outcomes[2], outcomes[5]] == [
        expected_empty,
        expected_empty,
        expected_long,
    ]

    # Rerun on an empty DataFrame that already has all of the operator's output columns.
    rerun_df = operator(result_df.limit(0))
    assert (rerun_df.dtypes, rerun_df.count()) == (result_df.dtypes, 0)


@pytest.mark.parametrize(
    ("operator", "result", "value"),
    [(tokens, "n_tokens", 0), (with_groups, "group_size", 4000)],
)
def test_heavily_duplicated_row_does_not_skew_partitions(
    spark, settings, no_broadcasts, operator, result, value
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids_df = spark.range(5000, numPartitions=4).selectExpr(
        "if(id % 5 = 0, id, NULL) AS doc_id"
    )
    docs_df = ids_df.withColumn("text", F.concat(F.lit("text "), "doc_id"))
    rows = (
        operator(docs_df)
        .select("doc_id", result, F.spark_partition_id().alias("task"))
        .collect()
    )
    duplicate_rows = [row for row in rows if row.doc_id is None]
    assert len(rows) == 5000 and all(row[result] is not None for row in rows)
    assert {row[result] for row in duplicate_rows} == {value}
    assert sorted(Counter(row.task for row in duplicate_rows).values()) == [1000] * 4


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(zip(dict(corpus_pipeline.STAGES), [6, 6, 8, 9, None], strict=True)),
)
def test_stage_preserves_input_columns(spark, odd_docs, benchmark_dir, stage, kept):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    docs_df = odd_docs.withColumns(
        {"n_words": F.lit("own"), "kept": F.lit("own"), "rate": F.lit("own")}
    )
    result_df = run_stage(spark, docs_df, benchmark_dir)
    rows = result_df.collect()
    assert rows and all(
        row[column] == column for row in rows for column in CONFLICTING_COLUMNS
    )
    if kept is not None:
        assert (result_df.dtypes, len(rows)) == (docs_df.dtypes, kept)
