"""The command line: ``python -m echoless``, or ``spark-submit echoless/__main__.py`` on a cluster."""

import argparse
import re
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from uuid import NAMESPACE_URL, uuid4, uuid5

from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoless.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from echoless.jobs.consumer import ConsumerGroup, PositionTable
from echoless.jobs.producer import publish, publish_committed
from echoless.model import LINE_HEADERS, PAIR_HEADERS, POSITION, SOURCE_HEADERS
from echoless.operators.positions import plan_rewind
from echoless.operators.records import Extractor, JsonMember
from echoless.operators.rule import ARRIVAL_RULE, PARTITION_RULE
from echoless.session import build_session
from echoless.sources.broker import Broker
from echoless.sources.folders import Folder
from echoless.sources.tables import SCHEMAS, ParquetSource
from echoless.sources.text import export_lines
from echoless.sources.topics import PositionError, TopicStore, WriteId
from echoless.streaming.dedup import DedupJob
from echoless.streaming.ingest import TextIngestJob
from echoless.streaming.job import DEFAULT_INTERVAL, TopicJob
from echoless.streaming.join import JoinJob
from echoless.streaming.ledger import find_expired_state
from echoless.streaming.rekey import RekeyJob

UNITS_MS = {"ms": 1, "s": SECOND_MS, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}

Topics = Broker | TopicStore


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = _build_parser().parse_args(arguments)
    spark = spark or build_session(f"echoless {args.command}")
    topics = (
        Broker(spark, args.brokers) if args.brokers else TopicStore(spark, args.topics)
    )
    args.run(spark, topics, args)


def duration_ms(text: str) -> int:
    """A duration such as "150s" or "5m" in milliseconds."""
    match = re.fullmatch(rf"(\d+)({'|'.join(UNITS_MS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number followed by one of {', '.join(UNITS_MS)}"
        )
    return int(match[1]) * UNITS_MS[match[2]]


def follow(queries: Sequence[StreamingQuery], stop: threading.Event) -> None:
    """Wait until ``stop`` is set or a query ends. Then stop all, and raise the error of any that failed."""
    with _suppress_errors_on_shutdown(stop):
        while all(query.isActive for query in queries) and not stop.wait(1):
            pass
        for query in queries:
            query.stop()
        for query in queries:
            query.awaitTermination()


@contextmanager
def _suppress_errors_on_shutdown(stop: threading.Event) -> Iterator[None]:
    """A request to stop may interrupt a step, or end the JVM as well. The next start repeats that step."""
    try:
        yield
    except (ConnectionError, Py4JError, StreamingQueryException):
        if not stop.is_set():
            raise


def _register_shutdown_handlers() -> threading.Event:
    stop = threading.Event()
    for request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request, lambda *_: stop.set())
    return stop


def _build_extractor(args: argparse.Namespace) -> Extractor | None:
    return (
        JsonMember(args.member)
        if args.member
        else F.expr(args.expression) if args.expression else None
    )


def _run_stages(stages: Sequence[TopicJob], args: argparse.Namespace) -> None:
    if args.reset:
        for stage in stages:
            stage.reset()
    if args.once:
        for stage in stages:
            stage.run_available()
        return
    # Starting may take as long as a backlog does, so until then a signal ends the process as usual.
    queries = [stage.start(args.interval) for stage in stages]
    follow(queries, _register_shutdown_handlers())


def _dedup(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """Drop repeated events from a topic and deliver the rest to others."""
    rule = ARRIVAL_RULE if args.across_partitions else PARTITION_RULE
    rule = replace(rule, window_ms=args.window, retention_ms=args.retention)
    source = topics.topic(args.input)
    outputs = list(map(topics.topic, args.outputs))
    _run_stages(
        [
            DedupJob(
                spark,
                args.state,
                source,
                outputs,
                rule,
                event_id=_build_extractor(args),
            )
        ],
        args,
    )


def _join(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """Pair the records of two topics that have equal keys and nearby event times."""
    left = topics.topic(args.left)
    right = topics.topic(args.right)
    output = topics.topic(args.output, PAIR_HEADERS)
    _run_stages(
        [
            JoinJob(
                spark,
                args.state,
                left,
                right,
                output,
                args.window,
                args.wait,
                left_outer=args.left_outer,
            )
        ],
        args,
    )


def _rekey(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """Give each record a new key, through an intermediate topic."""
    through, output = (
        topics.topic(name, SOURCE_HEADERS) for name in (args.through, args.output)
    )
    _run_stages(
        RekeyJob(
            spark,
            args.state,
            topics.topic(args.input),
            through,
            output,
            _build_extractor(args),
        ).stages,
        args,
    )


def _load(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """Add a stored Parquet log to a topic: at its own positions, or at new ones if the topic has passed those."""
    log = ParquetSource(spark, args.log).read()
    topic = topics.topic(args.topic)
    write_id = WriteId(args.log, 0)
    try:
        topic.forward(log, write_id)
    except PositionError:
        topic.append(log, POSITION, write_id)


def _ingest(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """Append the lines of a folder's text files to a topic, each file once."""
    source = Folder(spark, args.folder).uri().rstrip("/")
    state = (
        args.state
        or f"{args.quarantine}/_progress/{uuid5(NAMESPACE_URL, f'{source}#{args.topic}').hex}"
    )
    topic = topics.topic(args.topic, LINE_HEADERS)
    job = TextIngestJob(
        spark,
        state,
        args.folder,
        topic,
        args.quarantine,
        args.separator,
        keyed=not args.plain,
    )
    if args.follow:
        stop = _register_shutdown_handlers()
        follow([job.start(f"{args.follow} milliseconds")], stop)
    else:
        job.run_available()


def _publish(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """Publish producers' sends, each once and each transaction wholly or not at all."""
    if not isinstance(topics, TopicStore):
        raise SystemExit(
            "publishing needs --topics: Spark's broker connector has no transactions"
        )
    sends = ParquetSource(spark, args.sends, SCHEMAS["producer_sends"]).read()
    if args.calls:
        receipts = publish_committed(
            topics, sends, ParquetSource(spark, args.calls, SCHEMAS["txn_calls"]).read()
        )
    else:
        receipts = publish(topics, sends.filter("txn_id IS NULL"))
    if args.receipts:
        receipts.write.parquet(args.receipts)


def _consume(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """Deliver the records that a group has not read yet, and save its positions."""
    group = ConsumerGroup(
        args.group,
        topics.topic(args.topic),
        _get_position_table(spark, args),
        args.deliveries,
    )
    if args.follow:
        with _suppress_errors_on_shutdown(stop := _register_shutdown_handlers()):
            group.follow(stop, args.follow)
    else:
        group.poll()


def _rewind(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """Move a group to the first records timed at or after a moment."""
    positions = _get_position_table(spark, args)
    moment = args.to if args.to.tzinfo else args.to.replace(tzinfo=UTC)
    own = positions.read().filter(F.col("group_name") == args.group)
    moves = plan_rewind(topics.topic(args.topic).read(), own, moment)
    positions.move(
        moves.withColumnRenamed("new_offset", "next_offset"), f"rewind-{uuid4().hex}"
    )


def _export(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """Write a topic as readable lines to a new folder."""
    export_lines(topics.topic(args.topic).read(), args.folder)


def _expired(spark: SparkSession, topics: Topics, args: argparse.Namespace) -> None:
    """List the folders in a job's state that it will never read again. Nothing is removed."""
    for folder in find_expired_state(Folder(spark, args.state)):
        print(folder)


def _get_position_table(spark: SparkSession, args: argparse.Namespace) -> PositionTable:
    return PositionTable(spark, Folder(spark, args.positions) / args.topic)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="echoless",
        description="De-duplicate, join and re-key event logs on Spark.",
    )
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument(
        "--topics", metavar="FOLDER", help="the folder that holds the topics"
    )
    where.add_argument(
        "--brokers", metavar="HOST:PORT", help="the brokers that hold the topics"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    continuous = argparse.ArgumentParser(add_help=False)
    continuous.add_argument(
        "--state",
        required=True,
        metavar="FOLDER",
        help="where progress and state are saved",
    )
    continuous.add_argument(
        "--reset",
        action="store_true",
        help="empty the outputs and start from the beginning",
    )
    continuous.add_argument(
        "--once", action="store_true", help="stop when the present input is used up"
    )
    continuous.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="time between micro-batches (%(default)s)",
    )
    grouped = argparse.ArgumentParser(add_help=False)
    grouped.add_argument(
        "--positions",
        required=True,
        metavar="FOLDER",
        help="where groups save their positions",
    )
    lasting = argparse.ArgumentParser(add_help=False)
    lasting.add_argument(
        "--follow",
        type=duration_ms,
        metavar="INTERVAL",
        help="look for more at this interval",
    )

    def extracted(
        each: argparse.ArgumentParser, what: str, default: str | None = None
    ) -> None:
        choice = each.add_mutually_exclusive_group()
        choice.add_argument(
            f"--{what}",
            dest="expression",
            default=default,
            help=f"SQL for the {what} (rec_value)",
        )
        choice.add_argument(
            f"--{what}-member",
            dest="member",
            help=f"the member of the JSON value that is the {what}",
        )

    def command(
        run, *positionals: str, parents: Sequence[argparse.ArgumentParser] = ()
    ) -> argparse.ArgumentParser:
        each = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=parents,
        )
        each.set_defaults(run=run)
        for name in positionals:
            each.add_argument(name)
        return each

    dedup = command(_dedup, "input", parents=[continuous])
    dedup.add_argument("outputs", nargs="+")
    dedup.add_argument(
        "--window",
        type=duration_ms,
        default="5m",
        help="reaches half of it each way (%(default)s)",
    )
    dedup.add_argument(
        "--retention",
        type=duration_ms,
        default="60m",
        help="how long sightings count (%(default)s)",
    )
    dedup.add_argument(
        "--across-partitions",
        action="store_true",
        help="compare all records, ageing them by arrival",
    )
    extracted(dedup, "id")
    join = command(_join, "left", "right", "output", parents=[continuous])
    join.add_argument(
        "--window",
        type=duration_ms,
        default="5m",
        help="reaches this far each way (%(default)s)",
    )
    join.add_argument(
        "--wait",
        type=duration_ms,
        default="1d",
        help="how long partners are awaited (%(default)s)",
    )
    join.add_argument(
        "--left-outer",
        action="store_true",
        help="also write left records that stay without a partner",
    )
    extracted(
        command(_rekey, "input", "through", "output", parents=[continuous]),
        "key",
        default="rec_value",
    )
    command(_load, "log", "topic")
    ingest = command(_ingest, "folder", "topic", parents=[lasting])
    ingest.add_argument(
        "--quarantine",
        required=True,
        metavar="FOLDER",
        help="where lines without a separator go",
    )
    ingest.add_argument(
        "--separator", default=":", help="between key and value (%(default)s)"
    )
    ingest.add_argument(
        "--plain", action="store_true", help="take each line as a value without a key"
    )
    ingest.add_argument(
        "--state",
        metavar="FOLDER",
        help="where progress is saved (hidden in the quarantine)",
    )
    publisher = command(_publish, "sends")
    publisher.add_argument(
        "--calls",
        metavar="TABLE",
        help="transaction calls; without them no transaction is sent",
    )
    publisher.add_argument(
        "--receipts",
        metavar="FOLDER",
        help="a new folder for the positions of all sends",
    )
    command(_consume, "topic", "group", "deliveries", parents=[grouped, lasting])
    rewind = command(_rewind, "topic", "group", parents=[grouped])
    rewind.add_argument(
        "to",
        type=datetime.fromisoformat,
        help="an ISO time, in UTC unless it has an offset",
    )
    command(_export, "topic", "folder")
    command(_expired, "state")
    return parser
