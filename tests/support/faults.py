"""Fault injection helpers that simulate node failures, plus row-read and shuffle metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame, SparkSession

from gaugeline.stores.table import Table


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Wrap `df` so that every task reading it fails on its first attempt, after yielding its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def dying_at_commit(path: str) -> Iterator[None]:
    """Fail commits to the table at `path` after the data is written, and assert that the block raises that error."""
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args) -> None:
        if table.path == str(path):
            raise RuntimeError("the machine was lost")
        original_commit(table, *args)

    with mock.patch.object(Table, "_commit", commit_or_fail), pytest.raises(
        Exception, match="the machine was lost"
    ):
        yield
