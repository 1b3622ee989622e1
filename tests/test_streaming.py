"""Tests for streaming jobs with out-of-order data, restarts and batch retries. All messages are synthetic."""

import os
import time
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from gaugeline.functions.text import TRIM_CHARS, BYTE_ORDER_MARK
from gaugeline.operators.parsing import rejected_messages
from gaugeline.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ID,
    READING_SCHEMA,
    RECORD_COLUMNS,
    RECORD_FIELDS,
)
from gaugeline.sources.datasets import read_archive, read_dataset, stream_parquet
from gaugeline.sources.topics import RAW_TOPIC, FolderTopic, open_log_topic
from gaugeline.stores.connector import CannotReset, Connector, OutsideTable
from gaugeline.stores.table import TableSpec, Table
from gaugeline.streaming.archive import TextArchive, stream_archive_to_folder
from gaugeline.streaming.conditions import (
    CurrentConditions,
    RecordAlerts,
    stream_current_conditions,
    stream_record_alerts,
)
from gaugeline.streaming.ingest import (
    BY_DATE_AND_LOCATION,
    Ingest,
    stream_ingest_by_date,
    stream_ingest_progress,
    stream_ingest_resumable,
)
from gaugeline.streaming.means import (
    CorrectedMonthlyMeans,
    YearlyMeans,
    stream_corrected_monthly_means,
    stream_yearly_means,
)
from gaugeline.streaming.monitoring import (
    DailyHealth,
    ReportingSessions,
    stream_daily_health,
    stream_reporting_sessions,
)
from gaugeline.streaming.progress import describe_report
from gaugeline.streaming.rain_windows import DistrictRain, stream_district_rain_windows
from gaugeline.streaming.repeats import RepeatFilter
from gaugeline.streaming.runner import AVAILABLE_NOW
from gaugeline.streaming.strict import MalformedMessage, StrictIngest
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    select,
)
from tests.support.faults import dying_at_commit
from tests.support.made_up import make_utc_timestamp, make_messages, write_parquet


class FileStreamSource:
    """A file-based streaming source where each `deliver` call adds one file, and therefore one micro-batch."""

    def __init__(self, spark, folder: Path, columns: str):
        self.spark = spark
        self.folder = folder
        self.columns = columns
        folder.mkdir()

    def deliver(self, rows: list[tuple]) -> Path:
        staging_path = self.folder / "_draft"
        write_parquet(staging_path, self.columns, rows)
        return staging_path.rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def stream(self):
        return stream_parquet(self.spark, str(self.folder), self.columns, batch_bytes=1)


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def messages(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "messages", MESSAGE_SCHEMA)


@pytest.fixture
def readings(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "readings", READING_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def raw_feed(awkward_rows):
    return [row for row in awkward_rows["weather_messages"] if row[0] == RAW_TOPIC]


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(job_factory, source: FileStreamSource, rows: list[tuple]):
    """Process rows in three batches, recreating the job for each and forcing it to retry the previous batch."""
    for batch_index in range(3):
        source.deliver(rows[batch_index::3])
        job = job_factory()
        if batch_index:
            remove_last_commit(f"{job.folder}/checkpoint")
        result = job.catch_up(source.stream())
    return result


def test_yearly_means(spark, folder, messages, raw_feed, awkward_data):
    result = run_with_restarts(lambda: YearlyMeans(spark, folder), messages, raw_feed)
    assert_matches_sql(result, stream_yearly_means, awkward_data)


def test_current_conditions(spark, folder, messages, raw_feed, awkward_data):
    result = run_with_restarts(
        lambda: CurrentConditions(spark, folder), messages, raw_feed
    )
    assert_matches_sql(result, stream_current_conditions, awkward_data)


def test_record_alerts(spark, folder, messages, raw_feed, awkward_data):
    archive_df = read_archive(spark, awkward_data)
    result = run_with_restarts(
        lambda: RecordAlerts(spark, folder, archive_df), messages, raw_feed
    )
    assert_matches_sql(result, stream_record_alerts, awkward_data)


def test_daily_health(spark, folder, messages, awkward_rows, awkward_data):
    result = run_with_restarts(
        lambda: DailyHealth(spark, folder), messages, awkward_rows["weather_messages"]
    )
    assert_matches_sql(result, stream_daily_health, awkward_data)


def test_corrected_monthly_means(spark, folder, readings, awkward_rows, awkward_data):
    result = run_with_restarts(
        lambda: CorrectedMonthlyMeans(spark, folder),
        readings,
        awkward_rows["weather_readings"],
    )
    assert_matches_sql(result, stream_corrected_monthly_means, awkward_data)


def test_reporting_sessions(spark, folder, readings, awkward_rows, awkward_data):
    result = run_with_restarts(
        lambda: ReportingSessions(spark, folder),
        readings,
        awkward_rows["weather_readings"],
    )
    assert_matches_sql(result, stream_reporting_sessions, awkward_data)


def test_district_rain(spark, folder, readings, awkward_rows, awkward_data):
    stations_df = read_dataset(spark, awkward_data, "stations")
    result = run_with_restarts(
        lambda: DistrictRain(spark, folder, stations_df),
        readings,
        awkward_rows["weather_readings"],
    )
    assert_matches_sql(result, stream_district_rain_windows, awkward_data)


def test_messages_are_deduplicated_across_restarts(spark, folder, messages, raw_feed):
    forwarded = to_tuples(
        run_with_restarts(lambda: RepeatFilter(spark, folder), messages, raw_feed)
    )
    sent = {
        ((value or "").strip(TRIM_CHARS), partition, offset)
        for _, partition, offset, _, value, _ in raw_feed
    }
    assert set(forwarded) <= sent
    assert sorted(line for line, _, _ in forwarded) == sorted(
        {line for line, _, _ in sent} - {""}
    )


def test_correction_retracts_month_and_stale_reading_does_not_restore_it(
    spark, folder, readings
):
    job = CorrectedMonthlyMeans(spark, folder)
    for hour, rainfall, expected_count in [
        (1, 3.0, 1),
        (3, None, 0),
        (2, 3.0, 0),
        (4, 0.0, 1),
    ]:
        readings.deliver(
            [
                (
                    hour,
                    "2020-01-05",
                    "Dock",
                    1.0,
                    2.0,
                    rainfall,
                    make_utc_timestamp(2020, hours=hour),
                )
            ]
        )
        assert job.catch_up(readings.stream()).count() == expected_count


def test_late_file_with_old_modification_time_is_processed(spark, folder, messages):
    job = YearlyMeans(spark, folder)
    messages.deliver(make_messages(["2020,Dock,1,1,1"]))
    job.catch_up(messages.stream())
    late_file = messages.deliver(make_messages(["2020,Dock,3,3,3"], first_offset=1))
    os.utime(late_file, (0, make_utc_timestamp(2020).timestamp()))
    assert_same_rows(
        job.catch_up(messages.stream()), [("2020", "Dock", 2, 2.0, 2.0, 2.0)]
    )


def test_archive_writes_each_line_exactly_once(
    spark, folder, messages, awkward_rows, awkward_data
):
    rows = awkward_rows["weather_messages"]
    messages.deliver(rows[::2])
    TextArchive(spark, folder).catch_up(messages.stream())
    remove_last_commit(f"{folder}/checkpoint/lines")
    remove_last_commit(f"{folder}/checkpoint/set_aside")
    messages.deliver(rows[1::2])

    archive = TextArchive(spark, folder)
    assert_matches_sql(
        archive.catch_up(messages.stream()), stream_archive_to_folder, awkward_data
    )
    assert_same_rows(
        archive.set_aside(),
        [row for row in rows if row[4] is None or {"\r", "\n"} & set(row[4])],
    )


def test_archive_preserves_byte_order_marks(spark, folder, messages):
    messages.deliver(
        make_messages([f"{BYTE_ORDER_MARK * bom_count}a" for bom_count in (1, 1, 2, 0)])
    )
    assert_same_rows(
        TextArchive(spark, folder).catch_up(messages.stream()),
        [("feed", 2024, 4, 3, 16)],
    )


def test_ingest_resumes_after_crash_between_table_commits(
    spark, folder, messages, raw_feed, awkward_data
):
    def resume() -> Ingest:
        ingest = Ingest(spark, folder, BY_DATE_AND_LOCATION)
        ingest.resume(messages.stream(), AVAILABLE_NOW).awaitTermination()
        return ingest

    messages.deliver(raw_feed[::2])
    resume()
    messages.deliver(raw_feed[1::2])
    with dying_at_commit(f"{folder}/weather"):
        resume()
    resume()
    remove_last_commit(f"{folder}/checkpoint-0")
    ingest = resume()

    stored_df = ingest.table.read().select(*RECORD_FIELDS, *MESSAGE_ID, "writes")
    assert_matches_sql(stored_df, stream_ingest_resumable, awkward_data)
    assert_same_rows(
        ingest.quarantine.read(),
        rejected_messages(open_log_topic(spark, awkward_data).read()),
    )


def test_replay_starts_from_empty_table(
    spark, folder, messages, raw_feed, awkward_data, tmp_path
):
    stale_source = FileStreamSource(spark, tmp_path / "other", MESSAGE_SCHEMA)
    stale_source.deliver(make_messages(["stale,Dock,1,2,3", "malformed"]))
    Ingest(spark, folder).replay(
        stale_source.stream(), AVAILABLE_NOW
    ).awaitTermination()

    messages.deliver(raw_feed[::2])
    messages.deliver(raw_feed[1::2])
    ingest = Ingest(spark, folder)
    for _ in range(2):
        ingest.replay(messages.stream(), AVAILABLE_NOW).awaitTermination()

    assert_matches_sql(
        ingest.table.read().select("row_key", *RECORD_FIELDS),
        stream_ingest_by_date,
        awkward_data,
    )
    assert_same_rows(
        ingest.quarantine.read(),
        rejected_messages(open_log_topic(spark, awkward_data).read()),
    )


def test_batch_is_retried_after_mirror_write_failure(spark, folder, messages):
    messages.deliver(
        make_messages(["d,Dock,1,2,3", "d,Mill,1,2,3", "malformed", "d,Dock,4,5,6"])
    )
    failing_mirror = mock.Mock(**{"append.side_effect": OSError("no connection")})
    with pytest.raises(Exception, match="no connection"):
        ingest = Ingest(spark, folder, BY_DATE_AND_LOCATION, failing_mirror)
        ingest.resume(messages.stream(), AVAILABLE_NOW).awaitTermination()

    mirror = OutsideTable(Connector("parquet", {"path": f"{folder}/mirror"}))
    ingest = Ingest(spark, folder, BY_DATE_AND_LOCATION, mirror)
    ingest.resume(messages.stream(), AVAILABLE_NOW).awaitTermination()
    expected = [
        ("d,Dock", "d", "Dock", 4.0, 5.0, 6.0),
        ("d,Mill", "d", "Mill", 1.0, 2.0, 3.0),
    ]
    assert_same_rows(spark.read.parquet(f"{folder}/mirror"), expected)
    assert_same_rows(
        ingest.table.read().select("location", "writes"), [("Dock", 2), ("Mill", 1)]
    )
    assert ingest.quarantine.read().count() == 1


def test_mirror_matches_table_across_batch_boundaries_and_after_replay(
    spark, folder, messages
):
    replica = Table(
        spark,
        f"{folder}/copy",
        TableSpec(f"row_key string, {RECORD_COLUMNS}", keys=["row_key"]),
    )
    replica.append(spark.sql("SELECT 'stale' AS row_key"))
    messages.deliver([("feed", 0, 9, None, "d,Dock,1,2,3", make_utc_timestamp(2024))])
    messages.deliver([("feed", 1, 2, None, "d,Mill,4,5,6", make_utc_timestamp(2024))])

    with pytest.raises(CannotReset):
        Ingest(spark, folder, mirror=OutsideTable(replica)).replay(
            messages.stream(), AVAILABLE_NOW
        )
    ingest = Ingest(spark, folder, mirror=OutsideTable(replica, truncate=replica.reset))
    ingest.replay(messages.stream(), AVAILABLE_NOW).awaitTermination()
    assert_same_rows(replica.read(), [("d", "d", "Dock", 1.0, 2.0, 3.0)])


def test_ingest_stops_at_batch_boundary_and_skips_empty_quarantine_commits(
    spark, folder, messages, monkeypatch
):
    monkeypatch.setattr("gaugeline.streaming.ingest.COMPACT_ABOVE_PARTS", 2)
    for offset in range(3):
        messages.deliver(make_messages(["d,Dock,1,2,3"], offset))
    ingest = Ingest(spark, folder)
    for max_batches, expected_writes in [(1, 1), (5, 3)]:
        ingest.advance(messages.stream(), max_batches)
        assert_same_rows(ingest.table.read().select("writes"), [(expected_writes,)])
    assert len(ingest.table.read().inputFiles()) == 1
    assert not Path(ingest.quarantine.path).exists()


def test_deduplication_preserves_message_key(spark, folder, messages):
    messages.deliver(
        [
            ("feed", 0, offset, "Dock", " line ", make_utc_timestamp(2024))
            for offset in range(3)
        ]
    )
    job = RepeatFilter(spark, folder)
    job.catch_up(messages.stream())
    assert_same_rows(
        job.topic.read().select("msg_key", "msg_value"), [("Dock", "line")]
    )


def test_strict_ingest_commits_each_batch_until_malformed_message(
    spark, folder, messages
):
    for offset, values in [
        (0, ["a,Dock,1,2,3"]),
        (1, ["b,Dock,1,2,3"]),
        (2, ["c,Dock,1,2,3", None, "d,Dock,1,2,3"]),
    ]:
        os.utime(messages.deliver(make_messages(values, offset)), (0, offset))
    ingest = StrictIngest(spark, folder)
    topic = FolderTopic(spark, str(messages.folder), "feed", batch_bytes=1)
    with pytest.raises(MalformedMessage, match="offset 3: null_value"):
        ingest.run_up_to(None, topic, AVAILABLE_NOW)
    assert_same_rows(ingest.table.read().select("row_key"), [("a",), ("b",), ("c",)])
    assert len(ingest.table.read().inputFiles()) == 3


def test_ingest_runs_until_stopped(spark, folder, messages):
    ingest = Ingest(spark, folder)
    query = ingest.replay(messages.stream())
    try:
        for offset, location in enumerate(["Dock", "Mill"]):
            messages.deliver(make_messages([f"2020-01-01,{location},1,2,3"], offset))
            deadline = time.monotonic() + 60
            while to_tuples(ingest.table.read().select("location")) != [(location,)]:
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        query.stop()


def test_strict_ingest_reports_malformed_message_and_stores_only_earlier_offsets(
    spark, folder, messages
):
    messages.deliver(make_messages(["c,Dock,1,2,3", "also bad"], first_offset=3))
    messages.deliver(make_messages(["a,Dock,1,2,3", "b,Dock,NA", "b,Dock,1,2,oops"]))
    ingest = StrictIngest(spark, folder)
    with pytest.raises(
        MalformedMessage, match="topic feed, partition 0, offset 2: bad_number"
    ):
        ingest.run(FolderTopic(spark, str(messages.folder), "feed"), AVAILABLE_NOW)
    assert_same_rows(ingest.table.read().select("row_key"), [("a",)])


def test_progress_tracks_growing_topic_with_space_in_path(spark, folder, tmp_path):
    source = FileStreamSource(spark, tmp_path / "raw feed", MESSAGE_SCHEMA)
    topic = FolderTopic(spark, str(source.folder), "feed")
    ingest = Ingest(spark, folder, monitored=True)
    for first_offset in (0, 10):
        source.deliver(
            make_messages(
                ["d,Dock,1,2,3", "d,Mill,1,2,3", "d,Dock,NA", "malformed"], first_offset
            )
        )
        ingest.wait(ingest.resume(topic.stream(), AVAILABLE_NOW))
    columns = [
        "batch_id",
        "messages",
        "records",
        "rows_written",
        "quarantined",
        "end_offset",
        "lag_messages",
    ]
    assert_same_rows(
        ingest.progress.report(topic).select(columns),
        [(0, 4, 2, 1, 1, 4, 0), (1, 4, 2, 1, 1, 14, 0)],
    )


def test_consumer_lag_is_derived_from_spark_query_progress():
    source = {
        "endOffset": {"feed": {"0": 70}},
        "latestOffset": {"feed": {"0": 100, "1": 5}},
    }
    progress = {
        "batchId": 4,
        "timestamp": "2024-01-01T00:00:00.000Z",
        "durationMs": {"triggerExecution": 2000},
    }
    partition_lags = [(0, 100, 30), (1, 5, 5)]
    assert describe_report({**progress, "sources": [source]}) == (
        4,
        make_utc_timestamp(2024, seconds=2),
        2000,
        partition_lags,
    )


def test_progress_accounts_for_every_message(spark, sample_data):
    report = sorted(
        stream_ingest_progress(spark, sample_data).collect(),
        key=lambda row: row.batch_id,
    )
    partitions = select(
        sample_data,
        """SELECT msg_partition, count(*), max(msg_offset) + 1, count(*) FILTER (status = 'record' AND date <> '')
           FROM parsed_texts WHERE topic = 'test2' GROUP BY ALL""",
    )
    assert len({row.batch_id for row in report}) > 1
    for partition, message_count, end_offset, record_count in partitions:
        batches = [row for row in report if row.msg_partition == partition]
        consumed = Counter()
        for row in batches:
            consumed.update(messages=row.messages, records=row.records)
            assert (row.end_offset, row.lag_messages) == (
                end_offset,
                message_count - consumed["messages"],
            )
            assert row.duration_ms > 0 and row.rows_written <= row.records
        assert consumed == {"messages": message_count, "records": record_count}
