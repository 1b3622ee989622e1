"""End-to-end CLI tests, from synthetic input files to the output stores."""

import os

import pytest

from gaugeline.catalogue import QUERIES
from gaugeline.cli import main
from gaugeline.stores.connector import Connector
from gaugeline.stores.table import Table
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.made_up import (
    make_utc_timestamp,
    write_data_folder,
    write_text_files,
)

HEADER = "day,site,tmin_c,tmax_c,rain_mm"
MEANS = [("2020", "Dock", 2.0, 3.0, 4.0), ("2020", "Mill", 5.0, 6.0, 7.0)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@name` to a path in the test's temporary directory."""
    dock_lines = [
        HEADER,
        "2020-01-01,Dock,1,2,3",
        "2020-01-02,Dock,3,4,5",
        "2020-01-03,Dock,NA,0,0",
    ]
    write_text_files(
        tmp_path / "input", a=dock_lines, b=[HEADER, "2020-01-01,Mill,5,6,7", "garbled"]
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Table.open(spark, str(tmp_path / name)).read()


@pytest.fixture
def sent(monkeypatch):
    """Stub connector writes, capturing the last write's options and rows per HBase table or Elasticsearch index."""
    writes = {}

    def capture_write(connector: Connector, df) -> None:
        options = connector.options
        writes[options.get("hbase.table") or options["es.resource"]] = (
            options,
            sorted(to_tuples(df)),
        )

    monkeypatch.setattr(Connector, "append", capture_write)
    return writes


def test_jobs_write_directly_to_external_stores(spark, run, sent, tmp_path):
    with pytest.raises(SystemExit, match="--truncate-with"):
        run("means-to-table @input @stats --hbase stats")
    with pytest.raises(SystemExit, match="not emptied"):
        run("means-to-table @input @stats --hbase stats --truncate-with false")
    assert sent == {}

    run("publish @input feed --log @log")
    run(
        "refresh @input feed @jobs --log @log --batch-size 1 --hbase @weather @means --truncate-with touch "
        "--hbase-option zone=a=b --elasticsearch host:9200 index --elasticsearch-option es.net.ssl=true"
    )
    weather_write, means_write = (
        sent[str(tmp_path / name)] for name in ("weather", "means")
    )
    assert (tmp_path / "weather").exists() and (tmp_path / "means").exists()
    assert [(row[0], row[2]) for row in weather_write[1]] == [
        ("2020-01-01", "Mill"),
        ("2020-01-02", "Dock"),
    ]
    assert [row[1:] for row in means_write[1]] == sent["index"][1] == MEANS
    assert (
        weather_write[0]["zone"],
        means_write[0]["zone"],
        sent["index"][0]["es.net.ssl"],
    ) == ("a=b", "a=b", "true")

    run("means-to-index @input @index --elasticsearch host:9200 alone")
    spark.range(2).createOrReplaceTempView("orders")
    run("copy-table orders --elasticsearch host:9200 orders")
    assert (sent["alone"][1], sent["orders"][1]) == (MEANS, [(0,), (1,)])


def test_ingest_by_date_and_location_reports_progress_and_exports_to_hbase(
    run, sent, capsys
):
    run("publish @input feed --log @log")
    run("ingest feed @job --log @log --until-caught-up --key date-location --progress")
    run("progress feed @job --log @log")
    assert "|0|0|0|4|5|3|3|1|5|0|" in capsys.readouterr().out.replace(" ", "")
    run("to-hbase @job/weather weather info")
    assert [row[0] for row in sent["weather"][1]] == [
        "2020-01-01,Dock",
        "2020-01-01,Mill",
        "2020-01-02,Dock",
    ]


def test_batch_jobs(spark, run, stored, tmp_path, capsys):
    run("means-to-table @input @stats")
    assert_same_rows(stored("stats").drop("row_key"), MEANS)
    run("means-to-index @input @index")
    run("means-to-index @input @index")
    run("compact @index")
    assert_same_rows(stored("index"), MEANS * 2)
    assert "part=" in capsys.readouterr().out
    run("means-to-both @input @stats @index")
    run("show @index --output @shown")
    assert_same_rows(spark.read.parquet(str(tmp_path / "shown")), MEANS)

    run("means-incremental @input @running")
    assert "Mill" in capsys.readouterr().out
    main(
        ["sql", str(tmp_path / "input"), "SELECT max(rainfall) AS wettest FROM weather"]
    )
    assert "7.0" in capsys.readouterr().out
    run("split-by-year @input @years")
    assert stored("years/observations").count() == 4


def test_pipeline_from_files_through_topic_to_stores(run, stored, tmp_path, capsys):
    run("publish @input feed --log @log")
    run("count feed --log @log")
    assert "|feed|0|0|5|5|5|" in capsys.readouterr().out.replace(" ", "")
    run("export feed @text --log @log")
    assert "msg_partition=0" in os.listdir(tmp_path / "text")

    run("ingest feed @by-date --log @log --until-caught-up")
    by_date_df = stored("by-date/weather").select("row_key", "location")
    assert_same_rows(by_date_df, [("2020-01-01", "Mill"), ("2020-01-02", "Dock")])
    run(
        "ingest feed @by-place --log @log --until-caught-up --key date-location --policy resume"
    )
    assert stored("by-place/weather").count() == 3
    with pytest.raises(SystemExit, match="partition 0, offset 4: short"):
        run("ingest feed @strict --log @log --policy strict")

    run("follow feed @means yearly-means --log @log --until-caught-up")
    assert_same_rows(stored("means/table").drop("records"), MEANS)
    run("archive feed @archive --log @log --until-caught-up")
    run("means-to-table @archive/lines @stats")
    assert_same_rows(stored("stats").drop("row_key"), MEANS)


def test_streaming_jobs_that_read_the_archive(run, stored, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "2"})
    readings = [
        (
            day,
            f"2020-01-0{day}",
            "Dock",
            2.0,
            3.0,
            float(day),
            make_utc_timestamp(2020, 1, day),
        )
        for day in (1, 2)
    ]
    write_data_folder(
        tmp_path / "data",
        weather_readings=readings,
        stations=[("Dock", "North", 0.0, 0.0, 0.0)],
    )

    run("follow-readings @data @months monthly-means --until-caught-up")
    assert_same_rows(
        stored("months/table").select("location", "days", "avg_rainfall"),
        [("Dock", 2, 1.5)],
    )
    run("follow-rain @data @rain --until-caught-up")
    assert_same_rows(
        stored("rain/table").select("district", "sum_rainfall"), [("North", 3.0)]
    )
    run("publish @input feed --log @log")
    run("alert feed @data @alerts --log @log --until-caught-up")
    assert_same_rows(
        stored("alerts/table").select("kind", "value"), [("low", 1.0), ("high", 4.0)]
    )


def test_copies_catalog_table(spark, run, stored):
    spark.range(3).selectExpr(
        "id AS `order id`", "array(id) AS items"
    ).createOrReplaceTempView("orders")
    run("copy-table orders @index")
    assert_same_rows(stored("index"), spark.table("orders"))


def test_lists_and_runs_queries(run, sample_data, capsys):
    run("list")
    list_output = capsys.readouterr().out
    assert all(f"  {name}: " in list_output for name in QUERIES)
    run(f"query topic_message_counts {sample_data} --rows 1")
    assert "topic_messages" in capsys.readouterr().out
