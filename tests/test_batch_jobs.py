"""Test the data that batch jobs persist, covering reruns, failure recovery and side outputs.

All input lines and readings are synthetic.
"""

import json
import math
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeline.operators.parsing import records
from gaugeline.plans.means.incremental import (
    load_new_files,
    load_year_by_year,
    yearly_means_incremental,
)
from gaugeline.plans.means.publish import (
    MEAN_DOCUMENTS,
    StoreMismatchError,
    append_documents,
    compare_stores,
    publish_to_table_and_index,
    rebuild_keyed_table,
    get_rejected_groups_table,
)
from gaugeline.plans.readings.merge import ObservationTable
from gaugeline.plans.readings.validation import validate
from gaugeline.plans.spatial.map_grid import publish_map
from gaugeline.plans.text.scan import partition_by_year
from gaugeline.plans.upkeep.cells import (
    encode_cells,
    group_into_writes,
    rekey_by_date_and_location,
    select_complete_writes,
)
from gaugeline.plans.upkeep.deduplicate import deduplicate_index
from gaugeline.plans.upkeep.documents import upsert_yearly_means
from gaugeline.schemas import METRICS, READING_SCHEMA, STATION_SCHEMA
from gaugeline.sources.datasets import read_archive, read_dataset
from gaugeline.sources.text_folder import external_table, read_numbered_lines
from gaugeline.sources.topics import open_log_topic
from gaugeline.stores.table import Table
from gaugeline.workspace import create_small_dataframe
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.support.faults import dying_at_commit
from tests.support.made_up import make_utc_timestamp, make_readings, write_text_files

LINES = [
    "day,site,tmin_c,tmax_c,rain_mm",
    "2008-12-01,Dock,1,2,3",
    "2008-12-02,Dock,9,NA,3",
    "2008-12-03,Dock,3,4,5,further",
    "20,0-X,1,1,1",
    "20-0,X,2,2,Infinity",
    "\\N,Dock,5,5,5",
    "2008-12-04,\\N,6,6,6",
]
DOCUMENTS = [
    ("2008", "Dock", 2.0, 3.0, 4.0),
    ("20", "0-X", 1.0, 1.0, 1.0),
    ("20-0", "X", 2.0, 2.0, math.inf),
]


@pytest.fixture
def folder(tmp_path):
    return write_text_files(tmp_path / "input", first=LINES)


def list_input_files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in sorted(df.inputFiles())]


def read_json_documents(index: Table) -> list[dict]:
    return [
        json.loads(line)
        for file in list_input_files(index.read())
        for line in file.read_text().splitlines()
    ]


def create_readings_df(spark, *rows):
    return create_small_dataframe(spark, make_readings(rows), READING_SCHEMA)


def test_external_table_replaces_existing_view_and_preserves_files(spark, folder):
    spark.range(1).createOrReplaceTempView("weather")
    with external_table(spark, folder):
        assert spark.sql("SELECT count(*), count(max_temp) FROM weather").first() == (
            8,
            6,
        )
    assert not spark.catalog.tableExists("weather")
    assert os.listdir(folder) == ["first.csv"]


def test_numbered_lines_preserve_filename_and_line_order_across_splits(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    files = {
        "b": [f"line {i}" * (i % 3) for i in range(400)],
        "a": ["x"] + [""] * 700,
        "empty": [],
    }
    lines = sorted(
        to_tuples(
            read_numbered_lines(spark, write_text_files(tmp_path / "input", **files))
        )
    )
    assert [(file_id, text) for file_id, _, text in lines] == [
        (file_id, text)
        for file_id, name in [(1, "a"), (2, "b")]
        for text in files[name]
    ]
    assert len({line[:2] for line in lines}) == len(lines)


def test_rebuild_keyed_table_overwrites_previous_run(spark, folder, tmp_path):
    target_path = str(tmp_path / "stats")
    rebuild_keyed_table(
        spark,
        write_text_files(tmp_path / "old", old=["1999,Gone,1,1,1", "\\N,Gone,1,1,1"]),
        target_path,
    )
    table = rebuild_keyed_table(spark, folder, target_path)

    assert_same_rows(
        table.read(), [("2008-Dock", *DOCUMENTS[0]), ("20-0-X", *DOCUMENTS[2])]
    )
    assert_same_rows(
        get_rejected_groups_table(spark, target_path)
        .read()
        .select("year", "location", "reason"),
        [
            ("20", "0-X", "row_key_taken"),
            (None, "Dock", "null_year"),
            ("2008", None, "null_location"),
        ],
    )


def test_append_documents_writes_all_fields_and_duplicates_on_rerun(
    spark, folder, tmp_path
):
    index = Table(spark, str(tmp_path / "index"), MEAN_DOCUMENTS)
    for _ in range(2):
        append_documents(
            spark, folder, index, get_rejected_groups_table(spark, index.path)
        )

    assert_same_rows(index.read(), DOCUMENTS * 2)
    assert {tuple(document) for document in read_json_documents(index)} == {
        tuple(index.read().columns)
    }
    assert get_rejected_groups_table(spark, index.path).read().count() == 4


def test_retry_after_partial_publish_does_not_duplicate_documents(
    spark, folder, tmp_path
):
    store_paths = str(tmp_path / "stats"), str(tmp_path / "index")
    with dying_at_commit(store_paths[1]):
        publish_to_table_and_index(spark, folder, *store_paths)
    publish_to_table_and_index(spark, folder, *store_paths)
    result_df = publish_to_table_and_index(spark, folder, *store_paths)
    assert_same_rows(
        result_df,
        [
            (*DOCUMENTS[0], "2008-Dock"),
            (*DOCUMENTS[1], None),
            (*DOCUMENTS[2], "20-0-X"),
        ],
    )

    table_df, index_df = (Table.open(spark, path).read() for path in store_paths)
    with pytest.raises(StoreMismatchError, match="2008-Dock"):
        compare_stores(table_df, index_df.replace(3.0, 3.1, "avg_max_temp"))


def test_rerun_overwrites_only_affected_year_partitions(spark, tmp_path):
    target_path = str(tmp_path / "by-year")
    first_dir = write_text_files(
        tmp_path / "first", a=["2019-01-01,A,1,2,3", "2020-01-01,A,1,2,3"]
    )
    second_dir = write_text_files(
        tmp_path / "second", a=["2020-05-05,B,NA,2", "2021-02-29, C ,1,2,3 ", ""]
    )
    partition_by_year(spark, first_dir, target_path)
    table = partition_by_year(spark, second_dir, target_path)

    expected = [
        (date(2019, 1, 1), "A", 1.0, 2.0, 3.0, 2019),
        (date(2020, 5, 5), "B", None, 2.0, None, 2020),
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        Table.open(spark, f"{target_path}/quarantine").read(),
        [("2021-02-29, C ,1,2,3 ",), ("",)],
    )


@pytest.mark.parametrize("dies_at", ["loaded_files", "sums"])
def test_incremental_load_counts_each_file_once(spark, tmp_path, dies_at):
    input_dir = tmp_path / "input"
    target_path = str(tmp_path / "means")
    write_text_files(input_dir, a=["2020,A,1,1,1", "2020,B,7,7,7"])
    os.utime(input_dir / "a.csv", (0, make_utc_timestamp(2021).timestamp()))
    load_new_files(spark, str(input_dir), target_path)

    # A loaded file is not read again, so changing it has no effect.
    write_text_files(input_dir, a=["2020,A,100,100,100"], b=["2020,A,2,2,2"])
    os.utime(input_dir / "b.csv", (0, make_utc_timestamp(2022).timestamp()))
    with dying_at_commit(f"{target_path}/{dies_at}"):
        load_new_files(spark, str(input_dir), target_path)
    write_text_files(input_dir, c=["2020,A,6,6,6"])
    os.utime(input_dir / "c.csv", (0, make_utc_timestamp(2019).timestamp()))

    for _ in range(2):
        means = load_new_files(spark, str(input_dir), target_path)
        assert_same_rows(
            means.read(),
            [
                ("2020", "A", 3, 3.0, 3.0, 3.0, 2022),
                ("2020", "B", 1, 7.0, 7.0, 7.0, 2021),
            ],
        )


def test_load_year_by_year_resumes_after_failure(spark, awkward_data, tmp_path):
    files_df, lines_df = (
        read_dataset(spark, awkward_data, name)
        for name in ("input_files", "weather_lines")
    )
    with dying_at_commit(tmp_path / "sums"):
        load_year_by_year(files_df, lines_df, str(tmp_path))
    load_year_by_year(files_df, lines_df, str(tmp_path))
    means = load_year_by_year(files_df, lines_df, str(tmp_path))

    assert_matches_sql(means.read(), yearly_means_incremental, awkward_data)
    assert_same_rows(means.ledger.read().select("file_id"), files_df.select("file_id"))


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    observations = ObservationTable(spark, str(tmp_path))
    observations.merge(
        create_readings_df(spark, *((day, "A", 1.0, math.nan, 0.0) for day in "abc"))
    )
    batch_df = create_readings_df(
        spark,
        ("b", "A", 1.0, math.nan, 0.0),
        ("c", "A", 2.0, 2.0, 2.0),
        ("d", "A", 3.0, 3.0, 3.0),
    )

    with dying_at_commit(tmp_path):
        observations.merge(batch_df)
    assert observations.read().count() == 3

    observations.merge(batch_df)
    merged_df = observations.read()
    expected_actions = {"a": "kept", "b": "confirmed", "c": "updated", "d": "inserted"}
    assert dict(to_tuples(merged_df.select("d", "action"))) == expected_actions
    observations.merge(batch_df)
    assert_same_rows(observations.read().drop("action"), merged_df.drop("action"))


def test_valid_and_quarantined_readings_reconcile_with_distinct_input(
    spark, awkward_data, tmp_path
):
    readings_df = read_archive(spark, awkward_data)
    valid_df, quarantined_df = validate(
        readings_df, read_dataset(spark, awkward_data, "stations"), str(tmp_path)
    )
    assert_same_rows(
        valid_df.union(quarantined_df.drop("broken_rules")), readings_df.distinct()
    )


def test_upsert_by_id_preserves_other_documents(spark, tmp_path):
    initial_df = create_readings_df(
        spark, ("20", "0-X", 1.0, 1.0, 1.0), ("20-0", "X", 2.0, 2.0, 2.0)
    )
    upsert_yearly_means(initial_df, str(tmp_path))
    index = upsert_yearly_means(
        create_readings_df(spark, ("20", "0-X", 5.0, 5.0, 5.0)), str(tmp_path)
    )
    expected = [("20", "0-X", 5.0, 5.0, 5.0, 2), ("20-0", "X", 2.0, 2.0, 2.0, 1)]
    assert_same_rows(index.read().drop("doc_id"), expected)


def test_deduplicate_index_accounts_for_every_document(spark, awkward_data, tmp_path):
    documents_df = read_dataset(spark, awkward_data, "index_documents")
    index = deduplicate_index(documents_df, str(tmp_path))
    quarantined_df = Table.open(spark, f"{tmp_path}/quarantine").read()
    assert (
        index.read().agg(F.sum("copies")).first()[0] + quarantined_df.count()
        == documents_df.count()
    )
    assert quarantined_df.exceptAll(documents_df).isEmpty()


def test_encoded_cells_are_sorted_within_files_and_round_trip(
    spark, settings, awkward_data, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    parsed_df = records(open_log_topic(spark, awkward_data).read())
    encode_cells(parsed_df).write.parquet(str(tmp_path / "cells"))
    cells_df = spark.read.parquet(str(tmp_path / "cells"))

    keys_per_file = [
        to_tuples(pq.read_table(file, columns=["row_key", "qualifier"]))
        for file in list_input_files(cells_df)
    ]
    assert len(keys_per_file) > 1
    assert all(keys == sorted(keys) for keys in keys_per_file)
    writes_df = group_into_writes(
        cells_df.withColumn("put_id", F.col("msg_offset") * 10 + F.col("msg_partition"))
    )
    assert_same_rows(
        select_complete_writes(writes_df).drop("put_id"),
        parsed_df.select("date", "location", *METRICS),
        tolerance=0,
    )


def test_every_write_is_rekeyed_or_quarantined(spark, awkward_data, tmp_path):
    cells_df = read_dataset(spark, awkward_data, "store_cells")
    version_count = (
        rekey_by_date_and_location(cells_df, str(tmp_path))
        .read()
        .agg(F.sum("versions"))
        .first()[0]
    )
    quarantined_count = Table.open(spark, f"{tmp_path}/broken_writes").read().count()
    assert quarantined_count > 0
    assert (
        version_count + quarantined_count
        == cells_df.filter("cell_family = 'info'")
        .select("put_id", "row_key")
        .distinct()
        .count()
    )


def test_publish_map_writes_geo_points_and_overwrites_on_rerun(spark, tmp_path):
    stations_df = create_small_dataframe(
        spark, [("A", None, 0.0, 180.0, None)], STATION_SCHEMA
    )
    publish_map(
        create_readings_df(spark, ("2019-01-01", "A", 1.0, 2.0, 3.0)),
        stations_df,
        str(tmp_path),
    )
    index = publish_map(
        create_readings_df(spark, ("2020-01-01", "A", 1.0, 2.0, 3.0)),
        stations_df,
        str(tmp_path),
    )

    grid_nodes = [
        (0.0, -180.0),
        (0.5, -180.0),
        (-0.5, -180.0),
        (0.0, 179.5),
        (0.0, -179.5),
    ]
    actual = [
        (doc["year"], doc["position"]["lat"], doc["position"]["lon"])
        for doc in read_json_documents(index)
    ]
    assert_same_rows(actual, [(2020, *node) for node in grid_nodes])
