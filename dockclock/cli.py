"""Command-line interface: run a job once or on a schedule, start a stream, or run a SQL query."""

import argparse
import inspect
import logging
import pkgutil
import signal
import threading
import time
import types
import typing
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from dockclock import catalog, plans, streaming
from dockclock.defaults import SNAPSHOT_TIME
from dockclock.functions.filters import TimeRange
from dockclock.session import build_session
from dockclock.sources.folders import Folder
from dockclock.sources.kafka import MESSAGES_PER_BATCH, KafkaTables
from dockclock.sources.registry import SchemaRegistry
from dockclock.sources.store import Store, Table
from dockclock.sources.tables import Tables
from dockclock.streaming import metrics
from dockclock.streaming.erp import alerts, breach_tables, fulfilment, sinks
from dockclock.streaming.events import dedup, milestones, service_levels
from dockclock.streaming.job import wall_clock
from dockclock.streaming.shop import activity, consumers, revenue

logger = logging.getLogger(__name__)

STREAMS = {
    "shop": consumers.ShopConsumers,
    "shop-minutes": activity.MinuteActivity,
    "payment-matches": activity.PaymentMatcher,
    "revenue-totals": revenue.RevenueStream,
    "revenue-snapshots": revenue.RevenueSnapshotWriter,
    "revenue-history": revenue.RevenueHistory,
    "metrics": metrics.MetricIngest,
    "erp-validation": sinks.FeedValidator,
    "erp-headers": sinks.HeaderSink,
    "erp-lines": sinks.LineSink,
    "erp-picks": sinks.PickSink,
    "erp-events": sinks.EventSink,
    "erp-lookups": sinks.LookupSinks,
    "erp-raw": sinks.RawFanIn,
    "fulfilment": fulfilment.FulfilmentRecompute,
    "fulfilment-metrics": fulfilment.MetricsRefreshOnChange,
    "fulfilment-report": fulfilment.ReportFeed,
    "feed-alerts": alerts.AlertFeed,
    "breach-tables": breach_tables.BreachTableFeed,
    "clean-events": dedup.EventDeduplication,
    "milestones": milestones.MilestoneTracker,
    "pick-status": service_levels.PickStatusCounts,
    "breach-alerts": service_levels.BreachAlerts,
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in the job packages that take ``spark`` and ``data_dir`` first."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(job).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs_by_name[name] = job
    return dict(sorted(jobs_by_name.items()))


def parse_value(text: str, annotation: object) -> object:
    """Parse a setting according to its type annotation.

    Timestamps are ISO-8601 or 'now', ranges are FROM..TO, and lists are comma-separated.
    """
    if isinstance(annotation, types.UnionType):
        return parse_value(text, typing.get_args(annotation)[0]) if text else None
    if annotation is datetime:
        return wall_clock() if text == "now" else datetime.fromisoformat(text)
    if annotation is TimeRange:
        start, end = text.split("..")
        bounds = (
            parse_value(bound, datetime | None)
            for bound in (start, end.removeprefix("<"))
        )
        return TimeRange(*bounds, includes_end=not end.startswith("<"))
    if annotation is bool:
        return bool(["false", "true"].index(text))
    return (
        text.split(",")
        if typing.get_origin(annotation) is Sequence
        else annotation(text)
    )


def parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse NAME=VALUE settings into keyword arguments for a job."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    kwargs = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no setting {name}; it has {list(parameters)}"
            )
        try:
            kwargs[name] = parse_value(text, parameters[name].annotation)
        except ValueError as error:
            raise SystemExit(f"cannot read {name}={text}: {error}") from error
    return kwargs


@contextmanager
def _shutdown_event() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, restoring the previous handlers on exit."""
    shutdown = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    old_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown.set()) for signum in signals
    }
    try:
        yield shutdown
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)


def _list(_: argparse.Namespace) -> None:
    for title, entries in (("Jobs, for run", jobs()), ("Streams, for follow", STREAMS)):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:30} {inspect.getdoc(entry).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    writes_tables = "out_dir" in inspect.signature(job).parameters

    def run_once() -> None:
        kwargs = parse_job_arguments(job, options.set)
        if options.out and writes_tables:
            kwargs["out_dir"] = options.out
        spark = build_session(options.job)
        result_df = job(spark, options.data, **kwargs)
        if options.out and not writes_tables:
            result_df = Store(spark, options.out).replace(Table(options.job), result_df)
        result_df.show(options.rows, truncate=False)

    if options.every is None:
        run_once()
        return
    with _shutdown_event() as shutdown:
        while not shutdown.is_set():
            next_run = time.monotonic() + options.every
            try:
                run_once()
            except Exception:
                logger.exception(
                    "%s failed; its last output stays in place", options.job
                )
            shutdown.wait(next_run - time.monotonic())


def _build_input_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.kafka is None:
        return Tables(spark, options.data, options.files_per_batch)
    registry = options.wire_schemas and SchemaRegistry(
        Folder(spark, options.wire_schemas)
    )
    # The shop stream defaults to the latest offsets because its tables already hold the history.
    starting_offsets = options.first_start or (
        "latest" if options.stream == "shop" else "earliest"
    )
    return KafkaTables(
        spark,
        options.data,
        options.kafka,
        starting_offsets,
        registry,
        options.messages_per_batch,
    )


def _follow(options: argparse.Namespace) -> None:
    spark = build_session(options.stream)
    spark.streams.resetTerminated()
    with _shutdown_event() as shutdown:
        STREAMS[options.stream](_build_input_tables(spark, options), options.out).start(
            options.every
        )
        try:
            while spark.streams.active and not shutdown.is_set():
                spark.streams.awaitAnyTermination(1)
        finally:
            for query in spark.streams.active:
                query.stop()


def _sql(options: argparse.Namespace) -> None:
    spark = build_session("sql")
    catalog.register(spark, options.data, parse_value(options.clock, datetime))
    spark.sql(options.query).show(options.rows, truncate=False)


def _unused(options: argparse.Namespace) -> None:
    for path in Store(build_session("unused"), options.out).snapshot().unused_paths():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockclock", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--data",
        required=True,
        nargs="+",
        metavar="FOLDER",
        help="the folder of the input tables, then any output folders of other jobs to read",
    )
    display_args = argparse.ArgumentParser(add_help=False)
    display_args.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )

    subparsers.add_parser("list", help="list jobs and streams").set_defaults(
        action=_list
    )

    run = subparsers.add_parser(
        "run", parents=[input_args, display_args], help="run a job"
    )
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument(
        "--out", help="the folder for the job's tables, or for a report's result"
    )
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument(
        "--every", type=float, metavar="SECONDS", help="repeat until stopped"
    )
    run.set_defaults(action=_run)

    follow = subparsers.add_parser(
        "follow", parents=[input_args], help="follow a stream until stopped"
    )
    follow.add_argument("stream", choices=STREAMS, metavar="STREAM")
    follow.add_argument(
        "--out", required=True, help="the folder for tables and progress"
    )
    follow.add_argument("--every", type=float, default=30, metavar="SECONDS")
    follow.add_argument(
        "--files-per-batch", type=int, help="limit micro-batches of files"
    )
    follow.add_argument("--kafka", metavar="SERVERS", help="read messages from Kafka")
    follow.add_argument("--messages-per-batch", type=int, default=MESSAGES_PER_BATCH)
    follow.add_argument("--first-start", choices=("latest", "earliest"))
    follow.add_argument(
        "--wire-schemas", metavar="FOLDER", help="the schemas of binary topics"
    )
    follow.set_defaults(action=_follow)

    sql = subparsers.add_parser(
        "sql", parents=[input_args, display_args], help="query tables and views"
    )
    sql.add_argument("query")
    sql.add_argument(
        "--clock", default=SNAPSHOT_TIME.isoformat(), help="a time, or 'now'"
    )
    sql.set_defaults(action=_sql)

    unused = subparsers.add_parser(
        "unused", help="list paths that no table needs any more"
    )
    unused.add_argument("--out", required=True, help="a job's output folder")
    unused.set_defaults(action=_unused)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dockclock").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)
