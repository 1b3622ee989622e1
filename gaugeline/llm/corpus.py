"""Shared helpers for reading document tables and joining operator results back to them.

A document table has an integer `doc_id`, a `text`, and any other columns. Every operator follows these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD.
- A document is identified by its id and text together, so ids may be null or non-unique. Duplicate rows count as
  one document and all receive the same result.
- An operator that adds columns returns every input row once. An input column with the same name as an added one
  is replaced; all others pass through, regardless of name.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.skew import HeavyKeys
from gaugeline.sources.datasets import dataset_path

# Name of the `document_key` column in result tables.
DOCUMENT_KEY = "document"

# Candidate rows drawn per requested row, so that a sample is very unlikely to be too small.
_OVERSAMPLING_FACTOR = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    return spark.read.parquet(dataset_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return the key that identifies documents and orders them by precedence: lowest id first, null ids last."""
    return build_document_key(
        F.col("doc_id").cast("bigint"), F.xxhash64(sanitize_text())
    )


def build_document_key(doc_id: Column, text_hash: Column) -> Column:
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), text_hash.alias("hash")
    )


def assign_fold(num_folds: int) -> Column:
    """Assign each document a stable fold: the CRC-32 of its id as a string, modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. Exploding a one-element array stops later filters from recomputing it."""
    temp_col = unique_column_name(df, "computed")
    exploded_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    skewed_keys: HeavyKeys | None = None,
) -> DataFrame:
    """Left-join `results` and add the columns that `build_columns` derives from each result (null if unmatched).

    Small results are broadcast to avoid shuffling the text. Otherwise the columns used downstream are shuffled
    once, except for documents with heavily skewed keys. A caller that has a result for every document can pass
    those keys as `skewed_keys` to skip measuring the results and counting the rows.
    """
    key_col = unique_column_name(docs, DOCUMENT_KEY)
    result_col = unique_column_name(docs, "result")
    packed_df = results.select(
        F.col(DOCUMENT_KEY).alias(key_col),
        F.struct(*results.drop(DOCUMENT_KEY).columns).alias(result_col),
    )
    keyed_df = docs.withColumn(key_col, document_key())
    if skewed_keys is None:
        joined_df = LookupTable(packed_df, [key_col]).join(keyed_df, "left")
    else:
        joined_df = skewed_keys.join(keyed_df, packed_df, [key_col], "left")
    return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `docs` with a `semi` or `anti` join on the distinct `keys`. Shuffles as in `join_document_results`."""
    key_col = unique_column_name(docs, DOCUMENT_KEY)
    return (
        LookupTable(keys.select(F.col(DOCUMENT_KEY).alias(key_col)), [key_col])
        .join(docs.withColumn(key_col, document_key()), how)
        .drop(key_col)
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per retained document. `decisions` holds every document's `stays` flag and `rows` count.

    The join uses the smaller of the retained and dropped key sets. Among a document's duplicate rows,
    the one with the lowest hash is kept.
    """
    keep_unique = F.expr("stays AND rows = 1")
    keep_duplicated = F.expr("stays AND rows > 1")
    num_docs, num_unique, num_duplicated = decisions.agg(
        F.count("*"), F.count_if(keep_unique), F.count_if(keep_duplicated)
    ).first()
    if 2 * num_unique < num_docs:
        unique_df = filter_by_keys(docs, decisions.filter(keep_unique), "semi")
    else:
        unique_df = filter_by_keys(docs, decisions.filter(~keep_unique), "anti")
    if not num_duplicated:
        return unique_df
    duplicates_df = filter_by_keys(
        docs, decisions.filter(keep_duplicated), "semi"
    ).select(document_key(), F.struct("*"))
    deduped_df = (
        duplicates_df.toDF(DOCUMENT_KEY, "row")
        .groupBy(DOCUMENT_KEY)
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return unique_df.union(deduped_df.select("row.*"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash. The result is stable across partitionings and retries."""
    fraction = _OVERSAMPLING_FACTOR * (max_rows + 32) / max(df.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2.0**53
    return (
        df.filter(uniform_hash < fraction)
        .distinct()
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
