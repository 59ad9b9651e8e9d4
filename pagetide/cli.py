"""Command-line interface for running jobs and pipeline stages, and for maintaining and querying an event store."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from pagetide.api import Reports
from pagetide.jobs import discover_jobs, get_docstring_summary
from pagetide.session import build_session
from pagetide.sources.captures import stream_capture_lines
from pagetide.sources.tables import SnapshotTable
from pagetide.sources.topics import KAFKA_BATCH_RECORDS, FolderTopic, KafkaTopic, Topic
from pagetide.streaming.counts import StreamMetricsRecorder
from pagetide.streaming.pipeline import consume_topic, flatten_topic, run_application
from pagetide.streaming.runner import TriggerConfig
from pagetide.streaming.store import EventStore


def iso_time(text: str) -> datetime:
    """Parse an ISO-8601 date or time. argparse shows this function's name in its error for invalid input."""
    return datetime.fromisoformat(text)


# Maps a parameter's type annotation to its argparse converter. All other options stay strings.
_OPTION_TYPES = {"int": int, "float": float, "Moment": iso_time}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    logging.basicConfig()
    logging.getLogger("pagetide").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except FileNotFoundError as error:
        sys.exit(f"pagetide: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagetide", description="Analytics for streams of page-creation events."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    job_subparsers = commands.add_parser(
        "run", help="run a job over a data folder"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument(
            "--output",
            help="publish the result as a table here instead of showing its first rows",
        )
        _add_options(job_parser, job)
        job_parser.set_defaults(command=_run_job, function=job)

    ingest = commands.add_parser(
        "ingest", help="run the pipeline from feed capture files to an event store"
    )
    ingest.add_argument(
        "--captures",
        required=True,
        help="folder of text files, one per feed connection",
    )
    ingest.add_argument("--storage", required=True, help="folder of the event store")
    ingest.add_argument("--raw-topic", default="input_stream")
    ingest.add_argument("--flat-topic", default="output_stream")
    ingest.add_argument(
        "--adopt-from",
        metavar="FOLDER",
        help="start a new store from the stored_ tables there",
    )

    flatten = commands.add_parser(
        "flatten", help="only flatten a raw topic into a flat topic"
    )
    flatten.add_argument(
        "--raw-topic",
        required=True,
        help="a Parquet folder, or with --kafka a topic name",
    )
    flatten.add_argument("--flat-topic", required=True, help="likewise")
    flatten.add_argument(
        "--storage", required=True, help="folder for the saved progress"
    )

    consume = commands.add_parser(
        "consume", help="only consume a flat topic into an event store"
    )
    consume.add_argument(
        "--flat-topic",
        required=True,
        help="a Parquet folder, or with --kafka a topic name",
    )
    consume.add_argument("--storage", required=True, help="folder of the event store")

    for stage_parser, handler in (
        (ingest, _run_ingest),
        (flatten, _run_flatten),
        (consume, _run_consume),
    ):
        stage_parser.add_argument(
            "--kafka", metavar="SERVERS", help="use Kafka topics instead of folders"
        )
        stage_parser.add_argument(
            "--records-per-batch",
            type=int,
            default=KAFKA_BATCH_RECORDS,
            help="the bound for Kafka",
        )
        _add_trigger_options(stage_parser)
        stage_parser.set_defaults(command=handler)

    counts = commands.add_parser(
        "counts", help="show what the streams have passed on, skipped or found late"
    )
    counts.add_argument(
        "--storage", required=True, help="folder of the event store or job"
    )
    counts.set_defaults(command=_show_counts)

    audit = commands.add_parser(
        "audit", help="check the tables of an event store against its event log"
    )
    audit.add_argument("--storage", required=True, help="folder of the event store")
    audit.set_defaults(command=_run_audit)

    compact = commands.add_parser(
        "compact", help="merge the keyed tables' batches, so that reads need not"
    )
    compact.add_argument("--storage", required=True, help="folder of the event store")
    compact.add_argument(
        "--buckets",
        type=int,
        help="default: as before, or at first the shuffle partitions",
    )
    compact.set_defaults(command=_run_compact)

    reports = commands.add_parser(
        "report", help="print a report's JSON from an event store"
    )
    report_subparsers = reports.add_subparsers(required=True, metavar="REPORT")
    for name, method in vars(Reports).items():
        if not name.startswith("_"):
            report_parser = report_subparsers.add_parser(
                name, help=get_docstring_summary(method)
            )
            report_parser.add_argument(
                "--storage", required=True, help="folder of the event store"
            )
            _add_options(report_parser, method)
            report_parser.set_defaults(command=_print_report, function=method)
    return parser


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a job or report, excluding the leading session or ``self``."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        if parameter.name == "pace":
            _add_trigger_options(parser)
            continue
        required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"), str),
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '30 seconds'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most input files in one batch"
    )


def _build_trigger_config(arguments: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(arguments.interval, arguments.files_per_batch)


def _call_with_arguments(first_arg: object, arguments: argparse.Namespace):
    names = (parameter.name for parameter in _get_cli_parameters(arguments.function))
    kwargs = {
        name: (
            _build_trigger_config(arguments)
            if name == "pace"
            else getattr(arguments, name)
        )
        for name in names
    }
    return arguments.function(first_arg, **kwargs)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28} {get_docstring_summary(job)}")


def _run_job(arguments: argparse.Namespace) -> None:
    spark = build_session(master=arguments.master)
    result = _call_with_arguments(spark, arguments)
    if arguments.output:
        SnapshotTable(spark, arguments.output).write(result)
    else:
        result.show(truncate=60)


def _run_ingest(arguments: argparse.Namespace) -> None:
    spark = build_session(master=arguments.master)
    captures = stream_capture_lines(
        spark, arguments.captures, arguments.files_per_batch
    )
    topics = None
    if arguments.kafka:
        topics = _topic(spark, arguments, arguments.raw_topic), _topic(
            spark, arguments, arguments.flat_topic
        )
    run_application(
        captures,
        arguments.storage,
        _build_trigger_config(arguments),
        topics,
        arguments.adopt_from,
    )


def _run_flatten(arguments: argparse.Namespace) -> None:
    spark = build_session(master=arguments.master)
    raw_topic = _topic(spark, arguments, arguments.raw_topic)
    flat_topic = (
        _topic(spark, arguments, arguments.flat_topic)
        if arguments.kafka
        else FolderTopic(arguments.flat_topic)
    )
    flatten_topic(
        spark,
        raw_topic,
        flat_topic,
        arguments.storage,
        _build_trigger_config(arguments),
    )


def _run_consume(arguments: argparse.Namespace) -> None:
    spark = build_session(master=arguments.master)
    consume_topic(
        spark,
        _topic(spark, arguments, arguments.flat_topic),
        arguments.storage,
        _build_trigger_config(arguments),
    )


def _topic(spark: SparkSession, arguments: argparse.Namespace, name: str) -> Topic:
    if arguments.kafka:
        return KafkaTopic(
            arguments.kafka, name, records_per_batch=arguments.records_per_batch
        )
    return FolderTopic.existing(spark, name, arguments.files_per_batch)


def _show_counts(arguments: argparse.Namespace) -> None:
    StreamMetricsRecorder(
        build_session(master=arguments.master), arguments.storage
    ).totals().orderBy("stage", "metric").show()


def _run_audit(arguments: argparse.Namespace) -> None:
    EventStore(build_session(master=arguments.master), arguments.storage).audit().show()


def _run_compact(arguments: argparse.Namespace) -> None:
    store = EventStore(build_session(master=arguments.master), arguments.storage)
    for name, batch_count in store.keyed.compact(arguments.buckets).items():
        print(f"{name:12} {batch_count} batches merged")


def _print_report(arguments: argparse.Namespace) -> None:
    report = _call_with_arguments(
        Reports(build_session(master=arguments.master), arguments.storage), arguments
    )
    for row in (
        report.orderBy("part") if "part" in report.columns else report
    ).toLocalIterator():
        print(row.document)
