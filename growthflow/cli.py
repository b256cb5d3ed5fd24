"""Command-line interface: ``python -m growthflow COMMAND --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from growthflow.jobs.archive import archive_events
from growthflow.jobs.backfill import backfill
from growthflow.jobs.compaction import compact_by_key, compact_events
from growthflow.jobs.export import export_dashboard
from growthflow.jobs.quarantine import BAD_FEED_ITEMS, BAD_MESSAGES
from growthflow.jobs.refresh import refresh_all
from growthflow.jobs.repair import repair_windows
from growthflow.jobs.sketches import update_daily_sketches, update_monthly_sketches
from growthflow.jobs.statuses import (
    GROWTH_STATUSES,
    build_statuses,
    ingested_since,
    refresh_statuses,
)
from growthflow.jobs.views import define_views, install_views
from growthflow.models import next_month
from growthflow.operators.growth import growth_summary
from growthflow.operators.history import HISTORY_REPO
from growthflow.plans import catalog
from growthflow.reporting import logger
from growthflow.schemas import EVENTS, MESSAGES, POLLS, WINDOWS
from growthflow.session import build_session
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import stream_log
from growthflow.sources.history_csv import read_history_csv
from growthflow.sources.kafka import MAX_BATCH_RECORDS, Topic
from growthflow.sources.page_files import stream_page_files
from growthflow.streaming import windows
from growthflow.streaming.arrivals import CONTRIBUTOR_ARRIVALS, start_arrivals
from growthflow.streaming.dedup import start_dedup
from growthflow.streaming.notices import NOTICED_MONTHS, NOTICES, start_churn_notices
from growthflow.streaming.processor import run_processor
from growthflow.streaming.publisher import (
    PUBLISHED,
    published_messages,
    start_publisher,
    start_relay,
)
from growthflow.streaming.runtime import StreamContext, await_all
from growthflow.streaming.sessions import SESSIONS, start_sessions
from growthflow.streaming.summary import USER_MONTHS, start_summary
from growthflow.timing import BATCH_SECONDS, LATENESS_SECONDS

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

LIVE_JOBS = {
    "arrivals": start_arrivals,
    "churn-notices": start_churn_notices,
    "dedup": start_dedup,
    "exact-windows": windows.start_exact_activity,
    "repo-windows": windows.start_repo_activity,
    "sessions": start_sessions,
    "sliding-windows": windows.start_sliding_activity,
}
FORECASTS = {"churn": next_month.CHURN, "comeback": next_month.COMEBACK}
GROWING_TABLES = (
    WINDOWS,
    PUBLISHED,
    BAD_FEED_ITEMS,
    BAD_MESSAGES,
    GROWTH_STATUSES,
    USER_MONTHS,
    CONTRIBUTOR_ARRIVALS,
    NOTICED_MONTHS,
    NOTICES,
    SESSIONS,
    windows.EXACT_WINDOWS,
    windows.REPO_WINDOWS,
    windows.SLIDING_WINDOWS,
)


def _run_publish(spark: SparkSession, args: Arguments) -> None:
    """Publish one message per event from the feed polls."""
    context = _context(spark, args)
    if args.pages:
        polls = stream_page_files(spark, *args.pages)
    else:
        polls = stream_log(spark, args.polls, POLLS, args.max_files)
    publisher = start_publisher(polls, context)
    if args.once or not args.kafka:
        await_all(publisher)
    if args.kafka:
        await_all(publisher, start_relay(Topic(*args.kafka), context))


def _run_process(spark: SparkSession, args: Arguments) -> None:
    """Stream messages into the event and window tables."""
    run_processor(_read_messages(spark, args), _build_window_context(spark, args))


def _run_live(spark: SparkSession, args: Arguments) -> None:
    """Stream messages into one of the additional live tables."""
    await_all(
        LIVE_JOBS[args.job](
            _read_messages(spark, args), _build_window_context(spark, args)
        )
    )


def _run_summarize(spark: SparkSession, args: Arguments) -> None:
    """Keep the stored monthly summary in sync with the event table."""
    await_all(start_summary(_context(spark, args)))


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Insert placeholder events for the user-months in history CSV files."""
    backfill(
        read_history_csv(spark, args.history), _build_warehouse(spark, args), args.repo
    )


def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's two CSV files."""
    stored_windows = _build_warehouse(spark, args).table(WINDOWS).read()
    export_dashboard(args.to, growth_summary(_read_events(spark, args)), stored_windows)


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Publish, process, backfill and export all pending input in a data directory."""
    refresh_all(args.data, _build_warehouse(spark, args), args.to)


def _run_repair(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the stored window aggregates with the event table."""
    repair_windows(_build_warehouse(spark, args))


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the event table's changed month partitions, sorting by login."""
    warehouse = _build_warehouse(spark, args)
    if EVENTS.name not in warehouse.databases:
        compact_events(warehouse)
    for spec in GROWING_TABLES if args.all else ():
        if spec.name not in warehouse.databases:
            compact_by_key(warehouse, spec)


def _run_archive(spark: SparkSession, args: Arguments) -> None:
    """Archive old events that are not needed for the monthly growth metrics."""
    archive_events(_build_warehouse(spark, args), args.before)


def _run_classify(spark: SparkSession, args: Arguments) -> None:
    """Build the growth status table, or refresh it incrementally from newly ingested events."""
    events = _read_events(spark, args)
    warehouse = _build_warehouse(spark, args)
    if args.since:
        refresh_statuses(events.filter(ingested_since(args.since)), warehouse)
    else:
        build_statuses(events, warehouse)


def _run_sketch(spark: SparkSession, args: Arguments) -> None:
    """Update the stored daily and monthly contributor sketches."""
    warehouse = _build_warehouse(spark, args)
    update_daily_sketches(warehouse)
    update_monthly_sketches(warehouse)


def _run_forecast(spark: SparkSession, args: Arguments) -> None:
    """Predict each contributor's probability of churning or returning next month."""
    forecast = FORECASTS[args.outcome]
    history = next_month.history_to_date(_read_events(spark, args))
    if args.train:
        next_month.train_and_test(forecast, history, args.model)
    _write_or_show(next_month.score_latest_month(forecast, history, args.model), args)


def _run_views(spark: SparkSession, args: Arguments) -> None:
    """Register the three growth views in the catalog for other applications to query."""
    install_views(_build_warehouse(spark, args), args.allow_transient)


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL on the event table, the window table and the three growth views."""
    warehouse = _build_warehouse(spark, args)
    for spec in (EVENTS, WINDOWS):
        warehouse.table(spec).read().createOrReplaceTempView(spec.name)
    define_views(spark, EVENTS.name)
    _write_or_show(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data directory."""
    _write_or_show(catalog()[args.name](spark, args.data), args)


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    jdbc_options = {
        table: {"url": url, "dbtable": name} for table, url, name in args.jdbc
    }
    for table, option, value in args.jdbc_option:
        jdbc_options[table][option] = value
    return Warehouse(spark, args.warehouse, dict(args.base), jdbc_options)


def _read_events(spark: SparkSession, args: Arguments) -> DataFrame:
    return _build_warehouse(spark, args).table(EVENTS).read()


def _context(spark: SparkSession, args: Arguments) -> StreamContext:
    return StreamContext(
        _build_warehouse(spark, args), None if args.once else args.trigger_seconds
    )


def _build_window_context(spark: SparkSession, args: Arguments) -> StreamContext:
    return replace(
        _context(spark, args),
        lateness_seconds=args.lateness_seconds,
        max_ahead_seconds=args.max_ahead_seconds,
    )


def _read_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.kafka:
        return Topic(*args.kafka, args.max_records).stream(spark)
    if args.messages:
        return stream_log(spark, args.messages, MESSAGES, args.max_files)
    return published_messages(_build_warehouse(spark, args))


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(args.show, truncate=False)


def _add_warehouse_options(command: Parser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="folder of tables and stream progress"
    )
    command.add_argument(
        "--base",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="Parquet data that a table begins with; pass it to every command",
    )
    command.add_argument(
        "--jdbc",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "URL", "NAME"),
        help="keep a table in a database, under that name",
    )
    command.add_argument(
        "--jdbc-option",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "OPTION", "VALUE"),
        help="an option of Spark's JDBC source, or splitAt with keys to read in parallel between",
    )


def _add_stream_options(command: Parser) -> None:
    _add_warehouse_options(command)
    command.add_argument(
        "--once", action="store_true", help="handle what is waiting, then end"
    )
    command.add_argument(
        "--trigger-seconds",
        type=int,
        default=BATCH_SECONDS,
        help="time between batches",
    )


def _add_message_options(command: Parser) -> None:
    _add_stream_options(command)
    source = command.add_mutually_exclusive_group()
    source.add_argument(
        "--messages", help="read this Parquet log, not the published messages"
    )
    source.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="read a topic"
    )
    command.add_argument(
        "--max-files", type=int, help="most files of the log per batch"
    )
    command.add_argument(
        "--max-records",
        type=int,
        default=MAX_BATCH_RECORDS,
        help="most Kafka records per batch",
    )
    command.add_argument(
        "--lateness-seconds",
        type=int,
        default=LATENESS_SECONDS,
        help="how long windows stay open",
    )
    command.add_argument(
        "--max-ahead-seconds",
        type=int,
        help="keep events dated further ahead out of the windows",
    )


def _add_result_options(command: Parser) -> None:
    command.add_argument(
        "--to", help="write the whole result to this new Parquet folder"
    )
    command.add_argument("--show", type=int, default=50, help="rows to print otherwise")


def _build_parser() -> Parser:
    parser = Parser(
        prog="growthflow",
        description="Contributor growth accounting on Spark.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        run: Callable[[SparkSession, Arguments], None],
        *option_groups: Callable[[Parser], None]
    ) -> Parser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for add_options in option_groups:
            add_options(command)
        return command

    command = add_command("publish", _run_publish, _add_stream_options)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--polls", help="Parquet log of polls")
    source.add_argument(
        "--pages", nargs=2, metavar=("FOLDER", "REPO"), help="POLL_ID.json files"
    )
    command.add_argument(
        "--max-files", type=int, help="most files of the log per batch"
    )
    command.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="also feed a topic"
    )

    add_command("process", _run_process, _add_message_options)
    add_command("live", _run_live, _add_message_options).add_argument(
        "job", choices=LIVE_JOBS
    )
    add_command("summarize", _run_summarize, _add_stream_options)

    command = add_command("backfill", _run_backfill, _add_warehouse_options)
    command.add_argument("--history", required=True, help="CSV file or folder")
    command.add_argument(
        "--repo", default=HISTORY_REPO, help="repository of the history"
    )

    command = add_command("export", _run_export, _add_warehouse_options)
    command.add_argument("--to", required=True, help="export folder")

    command = add_command("refresh", _run_refresh, _add_warehouse_options)
    command.add_argument("--data", required=True, help="data folder")
    command.add_argument("--to", required=True, help="export folder")

    add_command("repair", _run_repair, _add_warehouse_options)
    add_command("sketch", _run_sketch, _add_warehouse_options)

    command = add_command("compact", _run_compact, _add_warehouse_options)
    command.add_argument(
        "--all", action="store_true", help="also rewrite the other tables in full"
    )

    command = add_command("archive", _run_archive, _add_warehouse_options)
    command.add_argument(
        "--before", required=True, help="the UTC time before which events are old"
    )

    command = add_command("views", _run_views, _add_warehouse_options)
    command.add_argument(
        "--allow-transient",
        action="store_true",
        help="accept a catalog that ends with the process",
    )

    command = add_command("classify", _run_classify, _add_warehouse_options)
    command.add_argument(
        "--since", help="apply only events ingested from this UTC time on"
    )

    command = add_command(
        "forecast", _run_forecast, _add_warehouse_options, _add_result_options
    )
    command.add_argument("outcome", choices=FORECASTS)
    command.add_argument("--model", required=True, help="folder of the saved model")
    command.add_argument(
        "--train", action="store_true", help="first train and save a new model"
    )

    add_command(
        "sql", _run_sql, _add_warehouse_options, _add_result_options
    ).add_argument("statement")

    command = add_command("query", _run_query, _add_result_options)
    command.add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("--data", required=True, help="data folder")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    args.run(
        spark or build_session(dict(pair.split("=", 1) for pair in args.conf)), args
    )
