"""Tests for publishing to and reading from topics, using synthetic lines and messages."""

from collections import defaultdict
from pathlib import Path

import pytest

from gaugeline.catalogue import QUERIES
from gaugeline.functions.text import TRIM_CHARS
from gaugeline.operators.parsing import rejected_messages
from gaugeline.plans.topics.contents import export_topic
from gaugeline.plans.topics.publish import (
    MessageCountMismatchError,
    publish_and_ingest,
    publish_keyed_by_location,
    publish_lines,
)
from gaugeline.plans.topics.repair import repair_quarantine
from gaugeline.schemas import LINE_SCHEMA, MESSAGE_SCHEMA, READING_SCHEMA, RECORD_FIELDS
from gaugeline.sources.datasets import dataset_path, read_dataset
from gaugeline.sources.topics import FolderTopic, open_log_topic
from gaugeline.workspace import create_small_dataframe
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.support.faults import fail_first_attempt
from tests.support.made_up import make_messages, make_readings, write_data_folder


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "log"), "feed")


def create_lines_df(spark, *lines):
    return create_small_dataframe(
        spark,
        [(1, line_no, text) for line_no, text in enumerate(lines, 1)],
        LINE_SCHEMA,
    )


def test_second_publish_continues_from_end_offset(spark, topic):
    publish_lines(create_lines_df(spark, "header", "a", ""), topic)
    publish_lines(create_lines_df(spark, "header", "b"), topic)
    assert_same_rows(
        topic.read().select("msg_offset", "msg_value"), [(0, "a"), (1, ""), (2, "b")]
    )


def test_offsets_stay_contiguous_after_task_retries(spark, topic):
    lines_df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "id div 1000 AS file_id", "id AS line_no", "string(id) AS line_text"
    )
    publish_lines(fail_first_attempt(lines_df), topic)
    expected = enumerate(str(line_no) for line_no in range(3000) if line_no % 1000)
    assert_same_rows(topic.read().select("msg_offset", "msg_value"), expected)


def test_keyed_publish_partitions_by_location_and_preserves_order(
    spark, awkward_rows, tmp_path
):
    extra_lines = [
        (0, line_no, f"2020-01-01,Place {line_no},1,2,3") for line_no in range(600)
    ]
    lines = sorted(awkward_rows["weather_lines"] + extra_lines)
    messages = sorted(
        to_tuples(
            publish_keyed_by_location(
                spark, write_data_folder(tmp_path, weather_lines=lines)
            )
        )
    )

    data_lines = [
        line
        for previous, line in zip(lines, lines[1:], strict=False)
        if previous[0] == line[0]
    ]
    assert [
        (file_id, line_no, value) for file_id, line_no, _, value, _, _ in messages
    ] == data_lines

    offsets_by_partition = defaultdict(list)
    partition_by_key = {}
    for _, _, key, value, partition, offset in messages:
        assert key == ([*value.split(","), ""][1].strip(TRIM_CHARS) or None)
        assert key is None or partition_by_key.setdefault(key, partition) == partition
        offsets_by_partition[partition].append(offset)
    assert sorted(offsets_by_partition) == list(range(16))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_publish_and_ingest_raises_on_message_count_mismatch(spark, topic, tmp_path):
    publish_lines(create_lines_df(spark, "header", "left over"), topic)
    with pytest.raises(
        MessageCountMismatchError,
        match="1 lines were published, but topic feed holds 2",
    ):
        publish_and_ingest(
            create_lines_df(spark, "header", "d,A,1,2,3"),
            topic,
            str(tmp_path / "ingest"),
        )


def test_export_deterministically_writes_each_partition_in_offset_order(
    spark, settings, sample_data, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    topic = open_log_topic(spark, sample_data)
    expected = defaultdict(str)
    for partition, _, value in sorted(
        to_tuples(topic.read().select("msg_partition", "msg_offset", "msg_value"))
    ):
        expected[partition] += f"{'null' if value is None else value}\n"

    for folder in (tmp_path / "first", tmp_path / "second"):
        export_topic(topic, str(folder))
        for partition, text in expected.items():
            files = sorted(Path(folder, f"msg_partition={partition}").glob("part-*"))
            assert b"".join(file.read_bytes() for file in files).decode() == text


def test_batching_splits_single_file_and_reads_directory_in_place(spark, awkward_data):
    source = open_log_topic(spark, awkward_data)
    with source.in_batches(3) as batched_topic, batched_topic.in_batches(
        6
    ) as rebatched_topic:
        assert len(batched_topic.read().inputFiles()) == 3
        assert_same_rows(batched_topic.read(), source.read())
        assert (
            rebatched_topic.path == batched_topic.path
            and rebatched_topic.batch_bytes < batched_topic.batch_bytes
        )


@pytest.mark.parametrize(
    "partition_by", [[], ["topic"], ["hour", "topic", "msg_partition"]]
)
def test_results_are_independent_of_log_partitioning(
    spark, settings, sample_data, tmp_path, partition_by
):
    settings({"spark.sql.shuffle.partitions": "2"})
    log_df = read_dataset(spark, sample_data, "weather_messages").selectExpr(
        "*", "hour(msg_time) % 2 AS hour"
    )
    log_df.repartition(2).write.parquet(
        dataset_path(str(tmp_path), "weather_messages"), partitionBy=partition_by
    )
    for name in (
        "stream_ingest_resumable",
        "stream_ingest_strict",
        "date_key_overwrite_loss",
        "topic_message_counts",
    ):
        assert_matches_sql(
            QUERIES[name](spark, str(tmp_path)), QUERIES[name], sample_data
        )


def test_streaming_read_preserves_partition_column(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "2"})
    readings_df = create_small_dataframe(
        spark, make_readings([("2020-01-05", "Dock", 1.0, 2.0, 3.0)]), READING_SCHEMA
    )
    readings_df.write.parquet(
        dataset_path(str(tmp_path), "weather_readings"), partitionBy="location"
    )
    means_df = QUERIES["stream_corrected_monthly_means"](spark, str(tmp_path))
    assert_same_rows(means_df.select("location", "days"), [("Dock", 1)])


def test_incompatible_directory_layout_raises_instead_of_skipping_messages(
    spark, topic, tmp_path
):
    create_small_dataframe(spark, make_messages(["a"]), MESSAGE_SCHEMA).write.parquet(
        topic.path, partitionBy="topic"
    )
    with pytest.raises(ValueError, match="another writer"):
        publish_lines(create_lines_df(spark, "header", "b"), topic)
    with pytest.raises(Exception, match="without a topic"):
        FolderTopic(spark, str(tmp_path), "feed").read().count()


def test_repaired_records_and_unrecoverable_messages_are_stored_separately(
    spark, tmp_path
):
    values = [
        "d;A;1,5;2;3",
        "d\tB\t1\t2\t3",
        '"d","C, East",1,2,3',
        " hopeless\r\n",
        None,
        "d,E,1,2,3",
    ]
    quarantined_df = rejected_messages(
        create_small_dataframe(spark, make_messages(values), MESSAGE_SCHEMA)
    )
    repaired_table, unrecoverable_table = repair_quarantine(
        quarantined_df, str(tmp_path)
    )

    expected_repairs = [
        ("semicolons", "A", 1.5),
        ("tabs", "B", 1.0),
        ("quotes", "C, East", 1.0),
    ]
    expected_records = [
        (repair, "d", location, min_temp, 2.0, 3.0)
        for repair, location, min_temp in expected_repairs
    ]
    assert_same_rows(
        repaired_table.read().select("repair", *RECORD_FIELDS), expected_records
    )
    assert_same_rows(
        unrecoverable_table.read(), quarantined_df.filter("msg_offset >= 3")
    )
