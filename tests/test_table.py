"""Tests for file-backed keyed tables and document indexes."""

import shutil
from pathlib import Path

import pytest

from gaugeline.files import FileSystem
from gaugeline.plans.upkeep.documents import copy_to_index
from gaugeline.stores.commit_log import Commit, CommitLog
from gaugeline.stores.table import PART, BatchId, TableSpec, Table
from gaugeline.workspace import create_small_dataframe
from tests.support.compare import assert_same_rows
from tests.support.faults import dying_at_commit, fail_first_attempt

SCHEMA = "key string, version int, writes bigint"
LAST_WRITE_WINS_LAYOUT = TableSpec(SCHEMA, keys=["key"], combine={"writes": "sum"})
VERSIONED_LAYOUT = TableSpec(
    SCHEMA, keys=["key"], order=["version"], combine={"writes": "sum"}
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(
        spark, [(key, version, 1) for key, version in pairs], SCHEMA
    )


@pytest.fixture
def table_of(spark, tmp_path):
    return lambda spec: Table(spark, str(tmp_path / "table"), spec)


def test_new_table_is_empty_and_cannot_be_opened(spark, table_of):
    table = table_of(VERSIONED_LAYOUT)
    assert table.read().columns == ["key", "version", "writes"]
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table.open(spark, table.path)


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, table_of, rows):
    table = table_of(VERSIONED_LAYOUT)
    table.upsert(rows(("a", 5), ("a", 3), ("b", 1), (None, 1)))
    table.upsert(rows(("a", 4), ("b", 2), (None, 2)))
    assert_same_rows(
        Table.open(spark, table.path).read(), [("a", 5, 3), ("b", 2, 2), (None, 2, 2)]
    )


def test_last_write_wins_without_ordering_columns(table_of, rows):
    table = table_of(LAST_WRITE_WINS_LAYOUT)
    table.append(rows(("a", 5), ("b", 5)))
    table.append(rows(("a", None)))
    assert_same_rows(table.read(), [("a", None, 2), ("b", 5, 1)])


def test_columns_aggregate_across_writes_and_compaction(table_of, rows):
    table = table_of(
        TableSpec(SCHEMA, keys=["key"], combine={"version": "min", "writes": "sum"})
    )
    table.upsert(rows(("a", 5), ("a", 3), ("b", None)))
    table.upsert(rows(("a", 4), ("b", 7)))
    table.compact()
    table.upsert(rows(("b", 6)))
    assert_same_rows(table.read(), [("a", 3, 3), ("b", 6, 3)])


def test_upsert_is_idempotent_per_batch_id(table_of, rows):
    for batch in [
        BatchId("one", 0),
        BatchId("one", 1),
        BatchId("one", 1),
        BatchId("one", 0),
        BatchId("other", 0),
    ]:
        table_of(VERSIONED_LAYOUT).upsert(rows(("a", 1)), batch)
    assert_same_rows(table_of(VERSIONED_LAYOUT).read(), [("a", 1, 3)])


def test_failed_commit_leaves_table_unchanged(table_of, rows):
    table = table_of(VERSIONED_LAYOUT)
    table.upsert(rows(("a", 1)))
    with dying_at_commit(table.path):
        table.replace(rows(("b", 1)))
    table.upsert(rows(("c", 1)))
    assert_same_rows(table.read(), [("a", 1, 1), ("c", 1, 1)])


def test_retried_task_writes_rows_exactly_once(spark, table_of):
    table = table_of(TableSpec("id bigint", file_format="json"))
    table.append(fail_first_attempt(spark.range(0, 100, numPartitions=2)))
    assert_same_rows(table.read(), spark.range(100))


def test_reset_clears_rows_and_batch_ids_without_deleting_files(table_of, rows):
    table = table_of(VERSIONED_LAYOUT)
    table.upsert(rows(("a", 1)), BatchId("one", 0))
    snapshot_df = table.read()
    table.reset()
    table.upsert(rows(("b", 1)), BatchId("one", 0))
    assert_same_rows(table.read(), [("b", 1, 1)])
    assert_same_rows(snapshot_df, [("a", 1, 1)])


def test_deleted_key_stays_deleted_after_compaction_and_can_be_reinserted(
    table_of, rows
):
    table = table_of(TableSpec(SCHEMA, keys=["key"], deleted_when="version = 0"))
    table.append(rows(("a", 1), ("b", 1)))
    table.append(rows(("a", 0)))
    table.compact()
    assert_same_rows(table.read(), [("b", 1, 1)])
    table.append(rows(("a", 2)))
    assert_same_rows(table.read(), [("a", 2, 1), ("b", 1, 1)])


def test_compaction_runs_only_on_request_and_above_part_threshold(table_of, rows):
    table = table_of(LAST_WRITE_WINS_LAYOUT)
    part_counts = []
    for version in range(5):
        table.append(rows(("a", version)))
        table.compact(above_parts=3)
        part_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert part_counts == [1, 2, 3, 1, 2]
    assert_same_rows(table.read(), [("a", 4, 5)])


@pytest.mark.parametrize("column", ["part", "PART"])
def test_copy_to_index_preserves_column_named_part(spark, tmp_path, column):
    source_df = create_small_dataframe(spark, [(1, "bolt")], f"id int, {column} string")
    copied_df = copy_to_index(source_df, str(tmp_path)).read()
    assert (copied_df.columns, copied_df.collect()) == (["id", column], [(1, "bolt")])


def test_part_column_name_is_reserved(table_of):
    with pytest.raises(ValueError, match="reserved"):
        table_of(TableSpec(f"{PART.upper()} string"))


@pytest.mark.parametrize("wanted", [[], ["it's \\ ${x}", "😀"], ["😀", "long" * 50]])
def test_key_lookup_returns_only_requested_keys(spark, table_of, rows, wanted):
    table = table_of(VERSIONED_LAYOUT)
    for version in (1, 2):
        table.append(rows(*((key, version) for key in ["other", None, *wanted])))
    keys_df = create_small_dataframe(spark, list(zip(wanted * 2)), "key string")
    assert_same_rows(table.read(keys_df), [(key, 2, 2) for key in wanted])


def test_superseded_paths_can_be_removed(spark, table_of, rows):
    table = table_of(VERSIONED_LAYOUT)
    table.upsert(rows(("a", 1)), BatchId("one", 0))
    table.upsert(rows(("a", 2)), BatchId("one", 1))
    table.compact()
    for path in map(Path, table.superseded_paths()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()

    reopened = Table.open(spark, table.path)
    assert reopened.superseded_paths() == []
    assert reopened.has(BatchId("one", 1))
    assert_same_rows(reopened.read(), [("a", 2, 2)])


def test_partition_overwrite_preserves_other_partitions(table_of, rows):
    table = table_of(TableSpec(SCHEMA, partition_by="version"))
    table.replace_partitions(rows(("a", 1), ("b", 2)))
    table.replace_partitions(rows(("c", 2), ("d", 3)))
    assert_same_rows(table.read(), [("a", 1, 1), ("c", 2, 1), ("d", 3, 1)])


def test_write_with_mismatched_table_spec_is_rejected(table_of, rows):
    table_of(VERSIONED_LAYOUT).upsert(rows(("a", 1)))
    with pytest.raises(ValueError, match="another layout"):
        table_of(LAST_WRITE_WINS_LAYOUT).append(rows(("a", 1)))


def test_concurrent_writers_cannot_commit_same_version(spark, tmp_path):
    first_log, second_log = (
        CommitLog(FileSystem(spark, str(tmp_path)), str(tmp_path)) for _ in range(2)
    )
    first_log.add(Commit(1, ["first"]))
    with pytest.raises(FileExistsError):
        second_log.add(Commit(1, ["second"]))
    assert second_log.latest().parts == ["first"]
