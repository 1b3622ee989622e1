"""Remove duplicate documents that reruns have added to the yearly means index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.columns import with_pushdown_barrier
from gaugeline.operators.latest import merge_per_key
from gaugeline.schemas import INDEX_DOCUMENT_SCHEMA, MEAN_COLUMNS, MEANS
from gaugeline.sources.datasets import read_dataset
from gaugeline.stores.table import TableSpec, Table
from gaugeline.workspace import checkpoint, new_output_path

DEDUPLICATED_DOCUMENTS = TableSpec(
    f"year string, location string, doc_key string, {MEAN_COLUMNS}, copies bigint",
    file_format="json",
)
QUARANTINED_DOCUMENTS = TableSpec(INDEX_DOCUMENT_SCHEMA)

# Sort keys that determine which document is the latest.
DOCUMENT_ORDER = ("indexed_at", "doc_key")

_DEDUP_KEYS = ("year", "location")
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "gaugeline_end_of_document"


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse the five fields of `doc_json` into columns. A field is null if it is missing or has the wrong JSON type.

    All fields are null unless the text is exactly one JSON object. Spark stops parsing after the first value,
    so each document is wrapped in an array with a sentinel as its second element to detect trailing content.
    """
    fields_ddl = ", ".join(
        f"{name}: variant" for name in (*_DEDUP_KEYS, *MEANS, _SENTINEL_FIELD)
    )
    wrapped = F.concat(F.lit("["), "doc_json", F.lit(f', {{"{_SENTINEL_FIELD}": 1}}]'))
    parsed = with_pushdown_barrier(
        documents,
        listed=F.from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON),
    )
    body = F.expr(
        f"if(size(listed) = 2 AND get(listed, 1).{_SENTINEL_FIELD} IS NOT NULL, get(listed, 0), NULL)"
    )
    field_exprs = {name: _json_text(F.col(f"body.{name}")) for name in _DEDUP_KEYS}
    field_exprs |= {name: _json_number(F.col(f"body.{name}")) for name in MEANS}
    return with_pushdown_barrier(parsed.withColumn("body", body), **field_exprs).drop(
        "listed", "body"
    )


def deduplicate_index(documents: DataFrame, output_dir: str) -> Table:
    """Write the latest document per year and location to `<output_dir>/index`, with its number of copies.

    Documents missing a year or location are written unchanged to `<output_dir>/quarantine`.
    """
    spark = documents.sparkSession
    is_invalid = F.expr("year IS NULL OR location IS NULL")
    parsed = checkpoint(
        parse_documents(documents).withColumn(
            "doc_json", F.when(is_invalid, F.col("doc_json"))
        )
    )
    Table(spark, f"{output_dir}/quarantine", QUARANTINED_DOCUMENTS).replace(
        parsed.filter(is_invalid)
    )

    valid_documents = (
        parsed.filter(~is_invalid).drop("doc_json").withColumn("copies", F.lit(1))
    )
    index = Table(spark, f"{output_dir}/index", DEDUPLICATED_DOCUMENTS)
    index.replace(
        merge_per_key(valid_documents, _DEDUP_KEYS, {"copies": "sum"}, DOCUMENT_ORDER)
    )
    return index


def _json_text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _json_number(value: Column) -> Column:
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.cast("double"))


def index_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an index that reruns have appended to, keeping the latest document per year and location.

    A mean missing from the latest document stays null; it is never filled from an older duplicate.
    """
    documents = read_dataset(spark, data_dir, "index_documents")
    return deduplicate_index(documents, new_output_path(spark, "deduplicated")).read()
