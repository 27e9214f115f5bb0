"""Run the change data capture jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tideline import settings
from tideline.plans.bronze.edits import delete_offsets, restore_version
from tideline.plans.catalog import discover_queries
from tideline.plans.ingest.landing import ingest_topics
from tideline.plans.runs.lakehouse import Lakehouse
from tideline.sources import scratch
from tideline.sources.topics import (
    EARLIEST,
    LATEST,
    PROFILES_TOPIC,
    Broker,
    Replay,
    TopicSource,
)

# Credentials come from the environment, because other users can see a command line.
USERNAME_ENV_VAR = "TIDELINE_BROKER_USERNAME"
PASSWORD_ENV_VAR = "TIDELINE_BROKER_PASSWORD"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that `arguments` name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tideline").setLevel(logging.INFO)
    options.command(options)


def update(options: argparse.Namespace) -> None:
    """Land what is new on the topic and bring all tables up to date."""
    _create_lakehouse(options).update(_create_source(options), options.start)


def full_refresh(options: argparse.Namespace) -> None:
    """Start all tables but the sink anew and rebuild them from it."""
    _create_lakehouse(options).full_refresh(_create_source(options))


def delete_drawn(options: argparse.Namespace) -> None:
    """Delete the offsets of the stored draw from bronze; the next update passes that on."""
    tables = _create_lakehouse(options).tables()
    version = delete_offsets(tables.bronze, tables.offset_draw.read())
    print(
        "no row has a drawn offset"
        if version is None
        else f"deleted in version {version}"
    )


def restore(options: argparse.Namespace) -> None:
    """Take bronze back to an earlier version; the next update passes that on."""
    version = restore_version(
        _create_lakehouse(options).tables().bronze, options.version
    )
    print(
        "nothing has changed since"
        if version is None
        else f"restored in version {version}"
    )


def purge_sink(options: argparse.Namespace) -> None:
    """Drop copies and deleted records from the sink, so that no refresh brings them back."""
    _create_lakehouse(options).tables().ingest.purge_sink()


def compact(options: argparse.Namespace) -> None:
    """Fold each table's writes into one, for faster reading."""
    _create_lakehouse(options).tables().compact()


def erase(options: argparse.Namespace) -> None:
    """Remove users from all tables, and list the folders that must be expired to complete that."""
    lakehouse = _create_lakehouse(options)
    print(
        *lakehouse.tables().erase(lakehouse.spark.read.parquet(options.requests)),
        sep="\n",
    )


def publish(options: argparse.Namespace) -> None:
    """Put the sink, the profiles and the history in Spark's catalog, as plain files."""
    names = _create_lakehouse(options).publish(
        options.namespace, options.sink_namespace, options.format
    )
    print(*names.values(), sep="\n")


def sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the tables."""
    lakehouse = _create_lakehouse(options)
    lakehouse.tables().create_views()
    _write_or_show(lakehouse.spark.sql(options.statement), options)


def ingest(options: argparse.Namespace) -> None:
    """Land any topics, each in a bronze table and a sink of its own."""
    places = options.root, options.sink_root
    ingest_topics(
        _get_spark_session(),
        _create_source(options),
        options.topics,
        *places,
        options.start,
    )


def query(options: argparse.Namespace) -> None:
    """Run one of the listed queries over a folder of Parquet tables."""
    function = discover_queries()[options.name]
    if options.root:
        if "root" not in inspect.signature(function).parameters:
            raise SystemExit(f"{options.name} keeps no tables, so it takes no --root")
        function = partial(function, root=options.root)
    spark = _get_spark_session()
    with scratch.scope(spark):
        _write_or_show(function(spark, options.data_dir), options)


def list_queries(options: argparse.Namespace) -> None:
    """Name and describe the queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name:30}{function.__doc__.splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or settings.session_builder().getOrCreate()


def _create_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        _get_spark_session(),
        options.root,
        options.sink_root,
        topic=options.topic,
        existing_feed=options.existing_feed,
        existing_sink=options.existing_sink,
        strict=options.strict,
    )


def _create_source(options: argparse.Namespace) -> TopicSource:
    if options.replay:
        return Replay(options.replay)
    if USERNAME_ENV_VAR not in os.environ or PASSWORD_ENV_VAR not in os.environ:
        raise SystemExit(
            f"set {USERNAME_ENV_VAR} and {PASSWORD_ENV_VAR} to reach a broker"
        )
    login = os.environ[USERNAME_ENV_VAR], os.environ[PASSWORD_ENV_VAR]
    partitions = {topic: int(count) for topic, count in options.partitions}
    return Broker(options.servers, *login, partitions=partitions)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.save(options.output, options.format)
    else:
        result.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    places = argparse.ArgumentParser(add_help=False)
    places.add_argument(
        "--root", required=True, help="folder of the tables and flow progress"
    )
    places.add_argument("--sink-root", required=True, help="folder of the sinks")

    tables = argparse.ArgumentParser(add_help=False, parents=[places])
    tables.add_argument(
        "--topic", default=PROFILES_TOPIC, help="topic of the profile messages"
    )
    tables.add_argument(
        "--existing-feed", help="Parquet change feed that bronze continues"
    )
    tables.add_argument(
        "--existing-sink", help="Parquet bronze rows that the sink continues"
    )
    tables.add_argument(
        "--strict", action="store_true", help="fail on an unreadable payload"
    )

    source = argparse.ArgumentParser(add_help=False)
    either = source.add_mutually_exclusive_group(required=True)
    either.add_argument("--servers", help="bootstrap servers of a broker")
    either.add_argument("--replay", help="Parquet records to read in place of a broker")
    source.add_argument(
        "--partitions",
        nargs=2,
        action="append",
        default=[],
        metavar=("TOPIC", "COUNT"),
        help="lets an existing feed resume at its offsets without reading the topic's past",
    )

    start = argparse.ArgumentParser(add_help=False)
    start.add_argument(
        "--start",
        choices=[LATEST, EARLIEST],
        default=LATEST,
        help="where a first run attaches",
    )

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--output", help="new folder to write the whole result to")
    result.add_argument(
        "--format", default="parquet", help="any format that Spark can write"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    parser = argparse.ArgumentParser("tideline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=text, description=text
        )
        subparser.set_defaults(command=command)
        return subparser

    add(update, tables, source, start)
    add(full_refresh, tables, source)
    add(delete_drawn, tables)
    add(restore, tables).add_argument("version", type=int)
    add(purge_sink, tables)
    add(compact, tables)
    add(erase, tables).add_argument("requests", help="Parquet rows with a user_id")
    publish_parser = add(publish, tables)
    publish_parser.add_argument(
        "namespace", help="namespace of the profiles and the history"
    )
    publish_parser.add_argument("sink_namespace", help="namespace of the sink")
    publish_parser.add_argument(
        "--format", default="parquet", help="a file format of Spark's"
    )
    add(sql, tables, result).add_argument("statement")
    add(ingest, places, source, start).add_argument("topics", nargs="+")
    query_parser = add(query, result)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--root", help="folder for this query's tables; a rerun resumes"
    )
    add(list_queries)
    return parser
