"""Small corpora. Every text here, and all personal data in the tests, is made up."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.workspace import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo".split(),
    "bb": "sch ung ver ein zu gä rü ßt heit pf ach tz wer nö lich".split(),
    "cc": "до ре ми фа со ля си ну жа пы".split(),
}


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def make_texts_df(
    spark: SparkSession, texts: Iterable[str | None], id_column: str = "doc_id"
) -> DataFrame:
    return create_small_dataframe(
        spark, list(enumerate(texts)), f"{id_column} bigint, text string"
    ).coalesce(2)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, lang, source) tuples."""
    return create_small_dataframe(
        spark, [(*row, row[1] and len(row[1]) or None) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> dict:
    return dict(df.select(id_column, column).collect())
