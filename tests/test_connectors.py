"""Tests for external system connectors. Spark data sources stand in for the real services."""

import json
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from gaugeline.plans.topics.publish import publish_lines
from gaugeline.schemas import LINE_SCHEMA, MESSAGE_SCHEMA
from gaugeline.sources.relational import read_jdbc_table
from gaugeline.sources.topics import KafkaTopic
from gaugeline.stores.connector import (
    CannotReset,
    Connector,
    HBaseTable,
    OutsideTable,
    elasticsearch_index,
    with_row_key,
)
from gaugeline.workspace import create_small_dataframe
from tests.support.compare import assert_same_rows


@pytest.fixture
def kafka_topic(spark, tmp_path, monkeypatch):
    """Return a topic backed by a fake broker that stores one file per partition and uses line numbers as offsets."""

    class Reader(DataSourceReader):
        def __init__(self, options):
            assert (options["startingOffsets"], options["kafka.security.protocol"]) == (
                "earliest",
                "SSL",
            )
            self.folder = Path(options["kafka.bootstrap.servers"])
            self.topic = options["subscribe"]

        def read(self, _):
            for file in self.folder.glob(f"{self.topic}.*"):
                for offset, line in enumerate(file.read_text().splitlines()):
                    key, value = json.loads(line)
                    yield key and key.encode(), value.encode(), self.topic, int(
                        file.suffix[1:]
                    ), offset, datetime.now()

    class Writer(DataSourceWriter):
        def __init__(self, options):
            assert options["kafka.security.protocol"] == "SSL"
            self.folder = Path(options["kafka.bootstrap.servers"])
            self.topic = options["topic"]

        def write(self, rows):
            for row in rows:
                with open(self.folder / f"{self.topic}.{row.partition}", "a") as file:
                    print(json.dumps([row.key, row.value]), file=file)
            return WriterCommitMessage()

    class Broker(DataSource):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Broker)
    monkeypatch.setattr(KafkaTopic, "data_source", "Broker")
    return KafkaTopic(
        spark,
        str(tmp_path),
        "feed",
        options={"kafka.security.protocol": "SSL"},
        ordered=True,
    )


def test_kafka_round_trip_preserves_line_order(spark, kafka_topic):
    lines = [
        (line_number // 100, line_number, f"Köln {line_number}")
        for line_number in range(300)
    ]
    publish_lines(
        create_small_dataframe(spark, lines, LINE_SCHEMA).repartition(5), kafka_topic
    )

    messages_df = kafka_topic.read()
    assert (
        messages_df.dtypes == create_small_dataframe(spark, [], MESSAGE_SCHEMA).dtypes
    )
    published_lines = [text for _, line_number, text in lines if line_number % 100]
    expected = [
        ("feed", 0, offset, None, text) for offset, text in enumerate(published_lines)
    ]
    assert_same_rows(messages_df.drop("msg_time"), expected)


def test_unordered_topic_skips_repartition_and_stream_is_rate_limited():
    mock_spark = mock.Mock(**{"sparkContext.defaultParallelism": 2})
    mock_messages_df = mock.Mock()
    topic = KafkaTopic(mock_spark, "broker:9092", "feed")
    topic.send(mock_messages_df)
    mock_messages_df.repartition.assert_not_called()
    topic.stream()
    mock_spark.readStream.option.assert_called_with("maxOffsetsPerTrigger", 4_000_000)


def test_reset_raises_if_external_table_cannot_be_truncated_unless_keep_old_rows():
    for truncate in (None, mock.Mock(side_effect=OSError("no connection"))):
        with pytest.raises(CannotReset):
            OutsideTable(mock.Mock(), truncate).reset()
        OutsideTable(mock.Mock(), truncate, keep_old_rows=True).reset()


def test_composite_row_keys_do_not_collide(spark):
    df = create_small_dataframe(
        spark,
        [("a,b", "c"), ("a", "b,c"), ("a\\", None), ("a\\", "\\N")],
        "x string, y string",
    )
    row_keys = [row.row_key for row in with_row_key(df, ["x", "y"]).collect()]
    assert row_keys == [r"a\,b,c", r"a,b\,c", r"a\\,\N", r"a\\,\\N"]


def test_connector_appends_through_its_data_source(spark, tmp_path):
    sink = Connector("json", {"path": str(tmp_path)})
    sink.append(spark.range(2))
    sink.append(spark.range(1))
    assert_same_rows(spark.read.json(str(tmp_path)), [(0,), (0,), (1,)])


def test_connector_options():
    connector = HBaseTable("stats", "data").connector(
        {"row_key": "string", "avg_rainfall": "double"}
    )
    assert (
        connector.options["hbase.columns.mapping"]
        == "row_key STRING :key, avg_rainfall DOUBLE data:avg_rainfall"
    )
    with pytest.raises(ValueError, match="need a column row_key"):
        HBaseTable("stats", "data").connector({"year": "string"})
    assert not {"es.mapping.id", "es.nodes.wan.only"} & set(
        elasticsearch_index("host:9200", "means").options
    )
    assert (
        elasticsearch_index("host:9200", "means", "doc_id").options["es.mapping.id"]
        == "doc_id"
    )


def test_jdbc_read_is_partitioned_by_column_bounds():
    mock_spark = mock.Mock()
    mock_options = mock_spark.read.format.return_value.options
    mock_options.return_value.load.return_value.first.return_value = (5, 900)

    read_jdbc_table(
        mock_spark, "jdbc:made-up", "orders", "id", 4, {"fetchsize": "1000"}
    )
    mock_options.assert_called_with(
        fetchsize="1000",
        url="jdbc:made-up",
        dbtable="orders",
        partitionColumn="id",
        lowerBound="5",
        upperBound="900",
        numPartitions="4",
    )
    with pytest.raises(ValueError, match="name a column"):
        read_jdbc_table(mock_spark, "jdbc:made-up", "orders", None, 4)
