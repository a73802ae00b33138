"""The command line: run any job by name, keep the stream processor going, or query the warehouse."""

import argparse
import inspect
import signal
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from threading import Event

from pyspark.sql import DataFrame

from chainkpi.functions.times import as_utc
from chainkpi.operators.feeds import FETCHERS
from chainkpi.plans import (
    activity,
    admin,
    compaction,
    fetch,
    ingest,
    live,
    operations,
    research,
    serving,
    wealth,
)
from chainkpi.plans.shared import ensure_outbox, read_lookup
from chainkpi.session import build_session
from chainkpi.sources.broker import publish_kafka, stream_kafka, stream_messages
from chainkpi.sources.inputs import read_csv_lines, stream_input
from chainkpi.sources.tables import LEXICON
from chainkpi.sources.warehouse import Warehouse
from chainkpi.streaming.follower import build_feed_follower
from chainkpi.streaming.jobs import DEFAULT_INTERVAL_SECONDS, StreamJob, run_jobs
from chainkpi.streaming.processor import LAYERS, build_layer_processors

_JOB_MODULES = (
    fetch,
    wealth,
    activity,
    ingest,
    live,
    admin,
    compaction,
    serving,
    operations,
    research,
)
_JOB_FOLDERS = ("outbox", "warehouse_dir", "checkpoint_dir", "state_dir")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The ready-made jobs by name: the functions of ``spark, data_dir`` that do more than read."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list(arguments: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32} {job.__doc__.splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job over a folder of input tables."""
    job = discover_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: getattr(arguments, name)
        for name in _JOB_FOLDERS
        if getattr(arguments, name)
    }
    if unknown := options.keys() - parameters.keys():
        raise SystemExit(f"{arguments.job} takes no {', '.join(sorted(unknown))}")
    if "as_of" in parameters:
        options["as_of"] = arguments.as_of or (
            _utc_start_of_today()
            if job.__module__ == compaction.__name__
            else _utc_now()
        )
    if "policy" in parameters:
        options["policy"] = replace(
            parameters["policy"].default, as_of=arguments.as_of or _utc_start_of_today()
        )
    _write_or_show(
        job(build_session(), arguments.data_dir, **options), arguments.output
    )


def _bootstrap(arguments: argparse.Namespace) -> None:
    """Set up a warehouse from a folder of CSV files, and show the refused lines."""
    warehouse = Warehouse(build_session(), arguments.warehouse_dir)
    admin.bootstrap(warehouse, read_csv_lines(warehouse.spark, arguments.csv_dir))
    _write_or_show(warehouse.read(admin.REJECTED_LINES), None)


def _fetch(arguments: argparse.Namespace) -> None:
    """Publish the responses of all feeds as they land, until interrupted."""
    spark = build_session()
    responses = stream_input(spark, arguments.data_dir, "api_responses")
    outbox = ensure_outbox(spark, arguments.outbox)
    state = Warehouse(spark, arguments.state_dir)
    follower = build_feed_follower(
        responses,
        FETCHERS,
        outbox,
        state,
        read_lookup(spark, arguments.data_dir, LEXICON),
    )
    _run_streams([follower], arguments.once)


def _process(arguments: argparse.Namespace) -> None:
    """Load messages into a warehouse until interrupted, each layer at its own cadence."""
    spark = build_session()
    messages = (
        stream_kafka(spark, arguments.kafka)
        if arguments.kafka
        else stream_messages(spark, arguments.source)
    )
    warehouse = Warehouse(spark, arguments.warehouse_dir)
    layers = build_layer_processors(
        messages,
        warehouse,
        arguments.checkpoint_dir,
        arguments.interval,
        arguments.layers,
    )
    _run_streams(layers, arguments.once)


def _send(arguments: argparse.Namespace) -> None:
    """Send the new messages of an outbox to Kafka, until interrupted."""
    messages = stream_messages(build_session(), arguments.outbox)
    sender = StreamJob(
        messages,
        lambda rows, _: publish_kafka(rows, arguments.servers),
        arguments.checkpoint_dir,
    )
    _run_streams([sender], arguments.once)


def _compact(arguments: argparse.Namespace) -> None:
    """Thin the old rows of a warehouse as its configuration says."""
    warehouse = Warehouse(build_session(), arguments.warehouse_dir)
    compaction.compact_warehouse(warehouse, arguments.as_of or _utc_start_of_today())


def _sql(arguments: argparse.Namespace) -> None:
    """Query the views of a warehouse."""
    warehouse = Warehouse(build_session(), arguments.warehouse_dir)
    serving.register_views(warehouse, arguments.as_of)
    _write_or_show(warehouse.spark.sql(arguments.query), arguments.output)


def _run_streams(streams: Sequence[StreamJob], once: bool) -> None:
    if once:
        for stream in streams:
            stream.drain()
        return
    stopping = Event()
    for request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request, lambda *_: stopping.set())
    run_jobs(streams, stopping.is_set)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(microsecond=0)


def _utc_start_of_today() -> datetime:
    """Counted from here, compaction's buckets are the same every day, so it can leave finished days alone."""
    return as_utc(_utc_now().date())


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chainkpi", description=__doc__)
    commands = parser.add_subparsers(required=True)

    stored, timed, shown, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument("warehouse_dir")
    timed.add_argument(
        "--as-of",
        type=lambda text: as_utc(datetime.fromisoformat(text)),
        help="an ISO date or time, in UTC unless it names a zone (default: now; for compaction, last midnight)",
    )
    shown.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    streaming.add_argument(
        "--once", action="store_true", help="work off what has arrived, then stop"
    )

    def add(
        command: Callable[[argparse.Namespace], None], *parents: argparse.ArgumentParser
    ):
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_list)
    run = add(_run, timed, shown)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir")
    for name in _JOB_FOLDERS:
        run.add_argument(
            f"--{name.replace('_', '-')}",
            help="for the jobs that write there (default: scratch space)",
        )
    add(_bootstrap, stored).add_argument("csv_dir")
    publish = add(_fetch, streaming)
    for name in ("data_dir", "outbox", "state_dir"):
        publish.add_argument(name)
    process = add(_process, stored, streaming)
    process.add_argument("checkpoint_dir")
    source = process.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="an outbox or a stored message log")
    source.add_argument("--kafka", help="bootstrap servers")
    process.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    process.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        help="the batch layer's seconds",
    )
    send = add(_send, streaming)
    for name in ("outbox", "checkpoint_dir", "servers"):
        send.add_argument(name)
    add(_compact, stored, timed)
    add(_sql, stored, timed, shown).add_argument("query")
    return parser
