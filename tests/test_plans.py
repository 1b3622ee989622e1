"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from gaugeline.catalogue import QUERIES
from gaugeline.operators.parsing import records
from gaugeline.operators.series import daily_series
from gaugeline.sources.datasets import read_archive
from gaugeline.sources.topics import open_log_topic
from gaugeline.stores.table import BatchId, TableSpec, Table
from gaugeline.streaming.conditions import RecordAlerts
from gaugeline.workspace import (
    ScratchSpace,
    release,
    get_checkpoint_folder,
    temporary_folder,
)
from tests.support.compare import assert_matches_sql
from tests.support.faults import with_row_counter

DAILY_REPORTS = [
    "dry_spells",
    "gap_interpolation",
    "heatwaves",
    "reporting_gaps",
    "rolling_means",
    "yearly_extremes",
]


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Capture the physical plan of each DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df) -> None:
        plans.append(plan_of(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def test_yearly_means_prunes_columns_and_shuffles_partial_aggregates_once(
    spark, sample_data, plan_of
):
    plan = plan_of(QUERIES["yearly_means"](spark, sample_data))
    assert (
        "ReadSchema: struct<d:string,location:string,min_temp:double,max_temp:double,rainfall:double>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(min_temp), IsNotNull(max_temp), IsNotNull(rainfall)]"
        in plan
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_avg")


def test_topic_filter_is_pushed_down_and_lines_are_split_once(
    spark, sample_data, plan_of
):
    plan = plan_of(
        records(open_log_topic(spark, sample_data).read()).filter("min_temp < max_temp")
    )
    assert "EqualTo(topic,test2)" in plan
    assert plan.count("split(") == 1


def test_daily_series_partially_deduplicates_before_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(
        daily_series(read_archive(spark, sample_data), ["max_temp"]).filter(
            "max_temp > 0"
        )
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 1, Partial", plan)
    assert "min_temp" not in plan


@pytest.mark.parametrize("name", DAILY_REPORTS)
def test_daily_reports_scan_once_and_shuffle_twice(spark, sample_data, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_data))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "Python" not in plan


def test_rankings_apply_group_limit_before_shuffle(spark, sample_data, plan_of):
    plan = plan_of(QUERIES["top_locations_by_year"](spark, sample_data))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_key_filter_is_pushed_down_to_table_scan(spark, tmp_path, plan_of):
    table = Table(spark, str(tmp_path), TableSpec("id bigint", keys=["id"]))
    table.append(spark.range(3))
    table.append(spark.range(5))
    assert "EqualTo(id,4)" in plan_of(table.read().filter("id = 4"))
    table.compact()
    assert "Exchange" not in plan_of(table.read())


def test_key_lookup_filters_table_before_shuffle(spark, tmp_path, plan_of, monkeypatch):
    table = Table(spark, str(tmp_path), TableSpec("id bigint, value int", keys=["id"]))
    for value in (1, 2):
        table.append(spark.range(5).selectExpr("id", f"{value} AS value"))
    matched_df = table.read(among=spark.range(4, 9))
    assert matched_df.collect() == [(4, 2)]
    assert re.search(r"PushedFilters: \[In\(id", plan_of(matched_df))

    monkeypatch.setattr("gaugeline.stores.table._FILTER_VALUES", 2)
    matched_df = table.read(among=spark.range(4, 9))
    assert matched_df.collect() == [(4, 2)]
    plan = plan_of(matched_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_record_alerts_parses_batch_once_without_shuffling_large_extremes_table(
    spark, settings, sample_data, tmp_path, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = RecordAlerts(spark, str(tmp_path), read_archive(spark, sample_data))
    job.extremes.fits_broadcast = False
    messages_df, row_counter = with_row_counter(
        open_log_topic(spark, sample_data).read()
    )
    written_plans.clear()
    job.store(job.changes(messages_df), BatchId("stream", 0))

    assert row_counter.value == open_log_topic(spark, sample_data).read().count()
    assert not any(
        "SortMergeJoin" in plan or "ShuffledHashJoin" in plan for plan in written_plans
    )
    assert_matches_sql(job.read(), QUERIES["stream_record_alerts"], sample_data)


def test_published_lines_are_shuffled_once(spark, settings, sample_data, written_plans):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    QUERIES["publish_files_to_topic"](spark, sample_data)
    (plan,) = written_plans
    assert "SortMergeJoin" not in plan
    assert len(re.findall("ReadSchema: .*line_text", plan)) == 1


def test_export_reuses_sorted_rows_for_line_numbering(
    spark, sample_data, plan_of, written_plans
):
    plan = plan_of(QUERIES["topic_read_from_beginning"](spark, sample_data))
    assert "Exchange" not in written_plans[0]
    assert "FileScan" not in plan and "SortMergeJoin" not in plan


def test_version_and_valid_to_are_computed_in_one_window(spark, sample_data, plan_of):
    plan = plan_of(QUERIES["reading_version_history"](spark, sample_data))
    assert (plan.count("FileScan"), plan.count("Window [")) == (2, 2)


def test_scratch_space_deletes_replaced_copies_but_not_source_files(spark, tmp_path):
    def input_file_exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    spark.range(3).write.parquet(str(tmp_path / "input"))
    source_df = spark.read.parquet(str(tmp_path / "input"))
    with ScratchSpace() as scratch:
        first_df = scratch.materialize(source_df, replacing=source_df)
        second_df = scratch.materialize(first_df.filter("id > 0"), replacing=first_df)
        assert (
            input_file_exists(first_df),
            input_file_exists(second_df),
            second_df.count(),
        ) == (False, True, 2)
    assert not input_file_exists(second_df)
    release(source_df)
    assert input_file_exists(source_df)


def test_temporary_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with temporary_folder(spark) as folder:
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert Path(folder).is_dir()
    assert not Path(folder).exists()


def test_cluster_requires_checkpoint_dir():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
