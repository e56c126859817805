"""The command line: `python -m eventknit <command> ...`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventknit.jobs.aggregate import aggregate_topics, backfill_topics
from eventknit.jobs.archive import start_archiver
from eventknit.jobs.correlator import resume_from_saved_states
from eventknit.jobs.daily import merge_day
from eventknit.jobs.end_to_end import start_all_stages
from eventknit.jobs.enrichment import store_enriched_records
from eventknit.jobs.flatten import store_log_leaves
from eventknit.jobs.handover import backfill_and_start_stream
from eventknit.jobs.outputs import Outputs
from eventknit.jobs.persist import start_persister
from eventknit.jobs.publish import publish_events
from eventknit.jobs.recovery import recover_states
from eventknit.jobs.rekey import rekey_topics
from eventknit.jobs.repair import merge_late_events, store_partial_records
from eventknit.plans.catalog import all_queries
from eventknit.session import build_session
from eventknit.sources.tables import SCHEMAS, read_table, stream_files
from eventknit.sources.topics import read_topics, stream_topics
from eventknit.spec import EVENT_TOPICS, RESULT_TOPICS, TIMEOUT_MINUTES, CorrelationSpec
from eventknit.streaming.options import StreamOptions
from eventknit.streaming.runner import drain, stopping


def aggregate(spark: SparkSession, args: Namespace) -> None:
    """Correlate the event topics as a stream into the completed and expired topics."""
    queries = aggregate_topics(
        spark,
        args.source,
        _build_outputs(args),
        args.topics,
        args.timeout_minutes,
        _build_stream_options(args),
    )
    _run_queries(spark, queries, args.once, args.wall_clock)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all records from archived event topics in one batch run."""
    backfill_topics(
        spark, args.source, _build_outputs(args), args.topics, args.timeout_minutes
    )


def go_live(spark: SparkSession, args: Namespace) -> None:
    """Send the records of an archive up to a cut in batch, then go on as a stream."""
    queries = backfill_and_start_stream(
        spark,
        args.archive,
        args.source,
        _build_outputs(args),
        args.cut,
        args.topics,
        args.timeout_minutes,
        _build_stream_options(args),
    )
    _run_queries(spark, queries, args.once, args.wall_clock)


def recover(spark: SparkSession, args: Namespace) -> None:
    """After a crash, send the records missing from the result topics and expire overdue states."""
    states = spark.read.schema(SCHEMAS["saved_states"]).parquet(args.states)
    sent = read_topics(spark, args.source, RESULT_TOPICS)
    recover_states(
        states, sent, _build_outputs(args), args.topics, args.timeout_minutes
    )


def rekey(spark: SparkSession, args: Namespace) -> None:
    """Key and partition the event topics by transaction."""
    queries = rekey_topics(
        spark, args.source, _build_outputs(args), args.topics, args.partitions
    )
    _run_queries(spark, queries, args.once)


def flatten(spark: SparkSession, args: Namespace) -> None:
    """Load the logs of the result topics into a table of paths and values."""
    messages = read_topics(spark, args.source, RESULT_TOPICS)
    store_log_leaves(
        messages, _build_outputs(args), CorrelationSpec.for_topics(args.topics)
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish service logs to one topic per type."""
    publish_events(_read_logs(spark, args), _build_outputs(args))


def persist(spark: SparkSession, args: Namespace) -> None:
    """Keep one stored record per transaction from the result topics."""
    messages = stream_topics(spark, args.source, RESULT_TOPICS)
    spec = CorrelationSpec.for_topics(args.topics)
    _run_queries(
        spark, start_persister(messages, _build_outputs(args), spec), args.once
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Land the event topics in a permanent archive, each message once."""
    messages = stream_topics(spark, args.source, args.topics)
    _run_queries(spark, [start_archiver(messages, _build_outputs(args))], args.once)


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Publish, correlate and store a stream of service logs."""
    logs = _stream_logs(spark, args)
    queries = start_all_stages(
        logs, _build_outputs(args), _build_log_spec(args), _build_stream_options(args)
    )
    _run_queries(spark, queries, args.once, args.wall_clock)


def take_over(spark: SparkSession, args: Namespace) -> None:
    """Correlate a stream of service logs, starting from a stopped worker's status table."""
    logs = _stream_logs(spark, args)
    queries = resume_from_saved_states(
        logs,
        args.states,
        _build_log_spec(args),
        _build_outputs(args),
        _build_stream_options(args),
    )
    _run_queries(spark, queries, args.once, args.wall_clock)


def load_day(spark: SparkSession, args: Namespace) -> None:
    """Merge one UTC day of service logs into the status table."""
    logs = _read_logs(spark, args)
    table = _build_outputs(args).results
    merge_day(logs, args.day, table, args.as_of, _build_log_spec(args))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Store the partial records of the result topics, and merge late service logs into them."""
    table = _build_outputs(args).results
    store_partial_records(read_topics(spark, args.source, RESULT_TOPICS), table)
    merge_late_events(_read_logs(spark, args), table)


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Correlate service logs and store the records by day, with context and tenant."""
    names = ("service_logs", "txn_contexts", "tenants")
    store_enriched_records(
        *(read_table(spark, args.data, name) for name in names), _build_outputs(args)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and write its result or show the first rows."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    source, logs, data, outputs, topics, timeout, once, stream = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    source.add_argument(
        "--source", required=True, help="kafka://host:port or a topic folder"
    )
    logs.add_argument(
        "--logs", required=True, help="Parquet file or folder of service logs"
    )
    data.add_argument("--data", required=True, help="folder of <table>.parquet tables")
    outputs.add_argument(
        "--folder", required=True, help="for checkpoints and side tables"
    )
    outputs.add_argument(
        "--target", help="where the results go; <folder>/results by default"
    )
    topics.add_argument(
        "--topics", nargs="+", default=EVENT_TOPICS, help="one per expected type"
    )
    timeout.add_argument("--timeout-minutes", type=float, default=TIMEOUT_MINUTES)
    once.add_argument(
        "--once", action="store_true", help="stop when the input is used up"
    )
    stream.add_argument(
        "--wall-clock", action="store_true", help="time events as they are read"
    )
    stream.add_argument(
        "--grace-seconds", type=float, default=0, help="delay of timeouts"
    )
    stream.add_argument(
        "--trigger-seconds", type=float, default=1, help="between micro-batches"
    )
    stream.add_argument(
        "--retention-minutes", type=float, help="forget closed transactions"
    )
    stream.add_argument(
        "--max-lead-seconds", type=float, default=300, help="of a believable time"
    )

    parser = ArgumentParser(
        prog="eventknit", description="Correlate events by transaction."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        command.set_defaults(run=run)
        return command

    add(aggregate, source, outputs, topics, timeout, once, stream)
    add(backfill, source, outputs, topics, timeout)
    command = add(go_live, source, outputs, topics, timeout, once, stream)
    command.add_argument(
        "--archive", required=True, help="folder of archived event topics"
    )
    command.add_argument(
        "--cut", type=datetime.fromisoformat, required=True, help="in UTC"
    )
    command = add(recover, source, outputs, topics, timeout)
    command.add_argument("--states", required=True, help="the saved status table")
    command = add(rekey, source, outputs, topics, once)
    command.add_argument("--partitions", type=int, default=2)
    add(flatten, source, outputs, topics)
    add(publish, logs, outputs)
    add(persist, source, outputs, topics, once)
    add(archive, source, outputs, topics, once)
    add(run_all, logs, outputs, timeout, once, stream)
    command = add(take_over, logs, outputs, timeout, once, stream)
    command.add_argument("--states", required=True, help="the saved status table")
    command = add(load_day, logs, outputs, timeout)
    command.add_argument("--day", type=date.fromisoformat, required=True)
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="if the logs end mid-day"
    )
    add(repair, source, logs, outputs)
    add(enrich, data, outputs)
    command = add(query, data)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    command.add_argument("--output", help="new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventknit").setLevel(logging.INFO)
    args.run(build_session(f"eventknit {args.command}"), args)


def _build_outputs(args: Namespace) -> Outputs:
    return Outputs(args.folder, args.target)


def _build_stream_options(args: Namespace) -> StreamOptions:
    minutes = args.retention_minutes
    return StreamOptions(
        wall_clock=args.wall_clock,
        grace=timedelta(seconds=args.grace_seconds),
        max_lead=timedelta(seconds=args.max_lead_seconds),
        retention=None if minutes is None else timedelta(minutes=minutes),
        trigger=timedelta(seconds=args.trigger_seconds),
    )


def _build_log_spec(args: Namespace) -> CorrelationSpec:
    return CorrelationSpec(ttl=timedelta(minutes=args.timeout_minutes))


def _read_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["service_logs"]).parquet(args.logs)


def _stream_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_files(spark, args.logs, SCHEMAS["service_logs"])


def _run_queries(
    spark: SparkSession,
    queries: Sequence[StreamingQuery],
    once: bool,
    wall_clock: bool = False,
) -> None:
    if once:
        drain(queries, wall_clock)
    else:
        with stopping(queries):
            spark.streams.awaitAnyTermination()
