import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="session")
def sample_documents(sample_data):
    rows = pq.read_table(os.path.join(sample_data, "documents.parquet")).to_pylist()
    return {row["doc_id"]: row for row in rows}
