"""Batch and streaming jobs for daily weather observations. Paths may be on any Hadoop file system."""

import inspect
import shlex
import subprocess
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeline.catalogue import QUERIES, QUERIES_BY_CATEGORY
from gaugeline.plans.means import incremental
from gaugeline.plans.means import publish as means
from gaugeline.plans.text.scan import partition_by_year, summarise_years
from gaugeline.plans.topics.contents import count_messages, export_topic
from gaugeline.plans.topics.publish import location_key, publish_lines
from gaugeline.plans.upkeep.cells import MEANS_FAMILY, OBSERVATIONS_FAMILY
from gaugeline.plans.upkeep.documents import copy_to_index
from gaugeline.plans.upkeep.refresh import refresh_stores
from gaugeline.session import job_session
from gaugeline.sources.datasets import read_archive, read_dataset, stream_dataset
from gaugeline.sources.relational import read_jdbc_table
from gaugeline.sources.text_folder import external_table, read_numbered_lines
from gaugeline.sources.topics import FolderTopic, KafkaTopic, Topic
from gaugeline.stores.connector import (
    CannotReset,
    HBaseTable,
    OutsideTable,
    Sink,
    elasticsearch_index,
    with_row_key,
)
from gaugeline.stores.table import Table
from gaugeline.streaming.archive import TextArchive
from gaugeline.streaming.conditions import CurrentConditions, RecordAlerts
from gaugeline.streaming.ingest import BY_DATE, BY_DATE_AND_LOCATION, Ingest
from gaugeline.streaming.means import CorrectedMonthlyMeans, YearlyMeans
from gaugeline.streaming.monitoring import DailyHealth, ReportingSessions
from gaugeline.streaming.progress import ProgressLog
from gaugeline.streaming.rain_windows import DistrictRain
from gaugeline.streaming.repeats import RepeatFilter
from gaugeline.streaming.runner import EVERY_TWO_SECONDS, AVAILABLE_NOW, await_all
from gaugeline.streaming.strict import MalformedMessage, StrictIngest

ROW_KEYS = {"date": BY_DATE, "date-location": BY_DATE_AND_LOCATION}
MESSAGE_CONSUMERS = {
    "current-conditions": CurrentConditions,
    "daily-health": DailyHealth,
    "drop-repeats": RepeatFilter,
    "yearly-means": YearlyMeans,
}
READING_CONSUMERS = {
    "monthly-means": CorrectedMonthlyMeans,
    "reporting-sessions": ReportingSessions,
}

_ARGUMENT_HELP = {
    "input": "folder of text files with lines of date,location,min_temp,max_temp,rainfall",
    "table": "folder of a keyed table or document index",
    "index": "folder of a document index",
    "folder": "folder for the job's tables and its saved position",
    "topic": "name of the topic",
    "data_dir": "folder of the Parquet datasets",
}


def means_to_table(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a keyed table with the yearly means of a text folder."""
    means.rebuild_keyed_table(
        spark, args.input, args.table, _hbase(args, args.hbase, MEANS_FAMILY)
    )


def means_to_index(spark: SparkSession, args: Namespace) -> None:
    """Append the yearly means of a text folder to a document index."""
    index = _build_elasticsearch_sink(args) or Table(
        spark, args.index, means.MEAN_DOCUMENTS
    )
    means.append_documents(
        spark, args.input, index, means.get_rejected_groups_table(spark, args.index)
    )


def means_to_both(spark: SparkSession, args: Namespace) -> None:
    """Replace a keyed table and a document index with one rollup, and check that they agree."""
    means.publish_to_table_and_index(spark, args.input, args.table, args.index)


def means_incremental(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the files that are new in a text folder to running yearly means."""
    return incremental.load_new_files(spark, args.input, args.folder).read()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query a text folder as the table weather(d, location, min_temp, max_temp, rainfall)."""
    with external_table(spark, args.input):
        return spark.sql(args.statement)


def split_by_year(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert a text folder to Parquet by year, replacing the years that it covers."""
    return summarise_years(partition_by_year(spark, args.input, args.folder).read())


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send the lines of a text folder to a topic, less each file's header."""
    key = location_key() if args.partitions > 1 else None
    publish_lines(
        read_numbered_lines(spark, args.input),
        _build_topic(spark, args),
        args.partitions,
        key,
    )


def count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the offset bounds and the number of messages of each partition of a topic."""
    return count_messages(_build_topic(spark, args).read())


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a topic from its beginning as text, one sub-folder per partition."""
    export_topic(_build_topic(spark, args), args.output)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic's records into a keyed table of observations."""
    topic = _build_topic(spark, args)
    layout = ROW_KEYS[args.key]
    mirror = _hbase(args, args.hbase, OBSERVATIONS_FAMILY)
    if args.policy == "strict":
        StrictIngest(spark, args.folder, layout, mirror, args.progress).run(
            topic, args.trigger
        )
        return
    job = Ingest(spark, args.folder, layout, mirror, args.progress)
    start = job.resume if args.policy == "resume" else job.replay
    job.wait(start(topic.stream(), args.trigger))


def progress(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the batches of an ingest that runs with --progress, the latest first."""
    return (
        ProgressLog(spark, args.folder)
        .report(_build_topic(spark, args))
        .orderBy("batch_id", ascending=False)
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the ingest and both rollups straight into HBase and Elasticsearch."""
    observations, stats = map(
        partial(_hbase, args), args.hbase, (OBSERVATIONS_FAMILY, MEANS_FAMILY)
    )
    refresh_stores(
        spark,
        args.input,
        _build_topic(spark, args),
        args.folder,
        observations,
        stats,
        _build_elasticsearch_sink(args),
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a result current from a topic, resuming where the last run stopped."""
    MESSAGE_CONSUMERS[args.job](spark, args.folder).start(
        _build_topic(spark, args).stream(), args.trigger
    ).awaitTermination()


def follow_readings(spark: SparkSession, args: Namespace) -> None:
    """Keep a result current as files are added to the archive of readings."""
    readings = stream_dataset(spark, args.data_dir, "weather_readings")
    READING_CONSUMERS[args.job](spark, args.folder).start(
        readings, args.trigger
    ).awaitTermination()


def follow_rain(spark: SparkSession, args: Namespace) -> None:
    """Keep each district's weekly rainfall current as files are added to the archive of readings."""
    job = DistrictRain(
        spark, args.folder, read_dataset(spark, args.data_dir, "stations")
    )
    job.start(
        stream_dataset(spark, args.data_dir, "weather_readings"), args.trigger
    ).awaitTermination()


def alert(spark: SparkSession, args: Namespace) -> None:
    """Store an alert for each temperature on a topic that beats the archive's record."""
    job = RecordAlerts(spark, args.folder, read_archive(spark, args.data_dir))
    job.start(_build_topic(spark, args).stream(), args.trigger).awaitTermination()


def archive(spark: SparkSession, args: Namespace) -> None:
    """Append a topic's messages to text files by year, resuming where the last run stopped."""
    await_all(
        TextArchive(spark, args.folder).start(
            _build_topic(spark, args).stream(), args.trigger
        )
    )


def copy_table(spark: SparkSession, args: Namespace) -> None:
    """Append every row of a relational table to a document index."""
    if args.jdbc:
        options = dict(args.jdbc_option)
        source = read_jdbc_table(
            spark, args.jdbc, args.source, args.split_column, args.connections, options
        )
    else:
        source = (
            spark.read.parquet(args.source)
            if "/" in args.source
            else spark.table(args.source)
        )
    if outside := _build_elasticsearch_sink(args):
        outside.append(source)
    else:
        copy_to_index(source, args.index)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current rows of a keyed table or document index."""
    return Table.open(spark, args.table).read()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table as one part, and print the paths that it no longer needs."""
    table = Table.open(spark, args.table)
    table.compact()
    print(*table.superseded_paths(), sep="\n")


def to_hbase(spark: SparkSession, args: Namespace) -> None:
    """Put the rows of a keyed table into an existing HBase table."""
    table = Table.open(spark, args.table)
    HBaseTable(args.name, args.family, dict(args.hbase_option)).append(
        with_row_key(table.read(), table.layout.keys)
    )


def to_elasticsearch(spark: SparkSession, args: Namespace) -> None:
    """Send the rows of a table to an Elasticsearch index."""
    index = elasticsearch_index(
        args.nodes, args.name, args.id_column, dict(args.elasticsearch_option)
    )
    index.append(Table.open(spark, args.table).read())


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the queries that `list` names on a data folder."""
    return QUERIES[args.name](spark, args.data_dir)


def build_parser() -> ArgumentParser:
    """A sub-command for each of the functions above."""
    parser = ArgumentParser(prog="gaugeline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    on_topic = _topic_options()
    streaming = _stream_options()
    reporting = _report_options()
    resetting = _reset_options()
    elasticsearch = _connector_options("elasticsearch")
    outside_index = {
        "nargs": 2,
        "metavar": ("NODES", "INDEX"),
        "help": "send the documents to this index",
    }

    def add(
        run: Callable, *arguments: str, options: Sequence[ArgumentParser] = ()
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=list(options)
        )
        command.set_defaults(run=run)
        for argument in arguments:
            command.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return command

    command = add(means_to_table, "input", "table", options=[resetting])
    command.add_argument(
        "--hbase",
        metavar="TABLE",
        help="also empty this HBase table and put the rows into it",
    )
    add(means_to_index, "input", "index", options=[elasticsearch]).add_argument(
        "--elasticsearch", **outside_index
    )
    add(means_to_both, "input", "table", "index")
    add(means_incremental, "input", "folder", options=[reporting])
    add(sql, "input", options=[reporting]).add_argument(
        "statement", help="Spark SQL that selects from weather"
    )
    add(split_by_year, "input", "folder", options=[reporting])

    command = add(publish, "input", "topic", options=[on_topic])
    command.add_argument(
        "--partitions",
        type=int,
        default=1,
        help="with more than one, lines are keyed by location",
    )
    command.add_argument(
        "--ordered",
        action="store_true",
        help="keep the order in Kafka, with one task per partition",
    )
    add(count, "topic", options=[on_topic, reporting])
    add(export, "topic", options=[on_topic]).add_argument(
        "output", help="new folder for the text"
    )

    command = add(ingest, "topic", "folder", options=[on_topic, streaming, resetting])
    command.add_argument(
        "--key",
        choices=ROW_KEYS,
        default="date",
        help="what identifies a row (default: date)",
    )
    command.add_argument(
        "--policy",
        choices=["replay", "resume", "strict"],
        default="replay",
        help="reset the table and read from the beginning (default); keep it and go on; "
        "or replay and fail at the first malformed message",
    )
    command.add_argument(
        "--hbase",
        metavar="TABLE",
        help="keep this existing HBase table equal to the table",
    )
    command.add_argument(
        "--progress", action="store_true", help="keep a record of each batch"
    )
    add(progress, "topic", "folder", options=[on_topic, reporting])
    command = add(
        refresh,
        "input",
        "topic",
        "folder",
        options=[on_topic, resetting, elasticsearch],
    )
    command.add_argument(
        "--hbase",
        nargs=2,
        metavar=("OBSERVATIONS", "MEANS"),
        required=True,
        help="the two tables",
    )
    command.add_argument("--elasticsearch", required=True, **outside_index)
    add(follow, "topic", "folder", options=[on_topic, streaming]).add_argument(
        "job", choices=MESSAGE_CONSUMERS
    )
    add(follow_readings, "data_dir", "folder", options=[streaming]).add_argument(
        "job", choices=READING_CONSUMERS
    )
    add(follow_rain, "data_dir", "folder", options=[streaming])
    add(alert, "topic", "data_dir", "folder", options=[on_topic, streaming])
    add(archive, "topic", "folder", options=[on_topic, streaming])

    command = add(copy_table, options=[elasticsearch, _connector_options("jdbc")])
    command.add_argument(
        "source",
        help="name of a table in Spark's catalog or in the database, or a Parquet path",
    )
    target = command.add_mutually_exclusive_group(required=True)
    target.add_argument("index", nargs="?", help=_ARGUMENT_HELP["index"])
    target.add_argument("--elasticsearch", **outside_index)
    command.add_argument(
        "--jdbc", metavar="URL", help="read the source from this database"
    )
    command.add_argument(
        "--split-column",
        help="number or date by which the database is read in parallel",
    )
    command.add_argument(
        "--connections", type=int, default=8, help="how many at once (default: 8)"
    )

    add(show, "table", options=[reporting])
    add(compact, "table")
    command = add(to_hbase, "table", options=[_connector_options("hbase")])
    command.add_argument("name", help="HBase table")
    command.add_argument("family", help="its column family")
    command = add(to_elasticsearch, "table", options=[elasticsearch])
    command.add_argument("nodes", help="host:port,...")
    command.add_argument("name", help="Elasticsearch index")
    command.add_argument(
        "--id-column",
        help="use this column as the id, so that a rerun replaces documents",
    )

    command = add(query, options=[reporting])
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("data_dir", help=_ARGUMENT_HELP["data_dir"])
    commands.add_parser("list", help="Name the queries and say what each is for.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    with job_session(f"gaugeline {args.command}") as spark:
        try:
            result = args.run(spark, args)
        except MalformedMessage as bad:
            raise SystemExit(f"malformed message at {bad}") from None
        except CannotReset as refusal:
            raise SystemExit(
                f"{refusal}: see --truncate-with and --keep-old-rows"
            ) from None
        if result is None:
            return
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=60)


def _list_queries() -> None:
    for subject, queries in QUERIES_BY_CATEGORY.items():
        print(subject)
        for function in queries:
            print(f"  {function.__name__}: {inspect.getdoc(function).splitlines()[0]}")


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    options = dict(args.topic_option)
    if args.kafka:
        return KafkaTopic(
            spark,
            args.kafka,
            args.topic,
            args.batch_size,
            options,
            getattr(args, "ordered", False),
        )
    return FolderTopic(spark, args.log, args.topic, args.batch_size, options)


def _hbase(args: Namespace, name: str | None, family: str) -> OutsideTable | None:
    if name is None:
        return None
    truncate = args.truncate_with and partial(
        subprocess.run, [*shlex.split(args.truncate_with), name], check=True
    )
    return OutsideTable(
        HBaseTable(name, family, dict(args.hbase_option)),
        truncate or None,
        args.keep_old_rows,
    )


def _build_elasticsearch_sink(args: Namespace) -> Sink | None:
    return args.elasticsearch and elasticsearch_index(
        *args.elasticsearch, options=dict(args.elasticsearch_option)
    )


def _connector_options(system: str) -> ArgumentParser:
    def key_and_value(text: str) -> tuple[str, str]:
        key, equals, value = text.partition("=")
        if not equals:
            raise ArgumentTypeError("expected KEY=VALUE")
        return key, value

    options = ArgumentParser(add_help=False)
    options.add_argument(
        f"--{system}-option",
        action="append",
        default=[],
        type=key_and_value,
        metavar="KEY=VALUE",
        help="an option for the connector; may be repeated",
    )
    return options


def _reset_options() -> ArgumentParser:
    options = _connector_options("hbase")
    options.add_argument(
        "--truncate-with",
        metavar="COMMAND",
        help="empties the HBase table that is named after it",
    )
    options.add_argument(
        "--keep-old-rows",
        action="store_true",
        help="go on if an HBase table cannot be emptied",
    )
    return options


def _topic_options() -> ArgumentParser:
    options = _connector_options("topic")
    place = options.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "--kafka", metavar="SERVERS", help="the topic is in this Kafka cluster"
    )
    place.add_argument("--log", metavar="FOLDER", help="the topic is in this folder")
    options.add_argument(
        "--batch-size",
        type=int,
        help="the most in a batch: messages of Kafka, or bytes of a log",
    )
    return options


def _stream_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--until-caught-up",
        dest="trigger",
        action="store_const",
        const=AVAILABLE_NOW,
        default=EVERY_TWO_SECONDS,
        help="stop at the topic's present end, instead of running a batch every two seconds until stopped",
    )
    return options


def _report_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    options.add_argument(
        "--rows",
        type=int,
        default=20,
        help="without --output, show this many rows (default: 20)",
    )
    return options
