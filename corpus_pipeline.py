"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All but the last
preserve their input columns. The first stage drops null and empty texts, and the second drops duplicate rows;
later stages pass such rows through when run on their own. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.corpus import read_table
from gaugeline.llm.decontamination import drop_contaminated
from gaugeline.llm.domains import train_domain_model
from gaugeline.llm.mixing import fit_mixture
from gaugeline.llm.pii.extraction import redact_personal_data
from gaugeline.llm.quality import drop_low_quality
from gaugeline.llm.simhash import drop_near_duplicates
from gaugeline.session import job_session
from gaugeline.workspace import ScratchSpace, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule or come from a blocked host."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that leak an item from the benchmark in `data_dir`."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put marks in place of personal data, and count `n_chars` anew."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents so each language's token share is proportional to the square root of its input tokens."""
    model = train_domain_model(docs, "lang")
    labelled_docs = model.predict(docs)
    return fit_mixture(labelled_docs, model.domains).resample(labelled_docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`. Each Parquet output is deleted once the next is written."""
    docs = read_table(spark, data_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.materialize(stage(spark, docs, data_dir), replacing=docs)
        return materialize(final_stage(spark, docs, data_dir), "training-mixture")


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    args = parser.parse_args()
    with job_session("corpus pipeline") as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
