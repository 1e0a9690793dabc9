"""Command-line interface to run queries, rebuild the lake, start streaming jobs and publish the gold tables."""

import argparse
import inspect
import logging
import threading
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.backfill import rebuild_gold, rebuild_silver
from hazeline.jobs.publish import (
    FIRST_RUN_REACH,
    PUBLISH_SECONDS,
    keep_publishing,
    publish_gold,
)
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.messages import parse_log_messages
from hazeline.plans.catalog import all_queries
from hazeline.plans.common import load_archive_readings
from hazeline.session import build_session
from hazeline.sources import landing
from hazeline.sources.inputs import read_input, stream_input
from hazeline.sources.kafka import Topic
from hazeline.sources.lake import GOLD_TABLES, TABLE_SPECS, RAW_LOG, Lake, ServingLake
from hazeline.streaming import alerts, deployment, gold, ingest
from hazeline.streaming.runner import await_jobs

_LOG_JOBS = {
    "silver": ingest.start_silver_ingest,
    "forward": ingest.start_stored_forwarder,
    "all": deployment.start_all,
}
_READING_JOBS = {
    "aqi": gold.start_station_aqi,
    "completeness": gold.start_completeness,
    "jumps": gold.start_pollutant_jumps,
    "stuck": gold.start_stuck_sensors,
    "live": deployment.start_live_gold,
    "alerts": alerts.start_dark_alerts,
}


def _get_query_options(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name)
        for option in _get_query_options(args.query)
    }
    if options.get("lake"):
        options["lake"] = Lake(spark, options["lake"])
    result_df = args.query(spark, args.data, **options)
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show(args.rows, truncate=48)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)
    rebuild_silver(read_input(spark, args.data, "readings_raw"), lake)
    rebuild_gold(load_archive_readings(spark, args.data), lake)


def _run_import_directory(spark: SparkSession, args: argparse.Namespace) -> None:
    landing.directory_locations(spark, args.landed).write.parquet(
        f"{args.data}/directory_locations.parquet"
    )


def _get_trigger_interval(args: argparse.Namespace) -> int | None:
    return None if args.once else args.every


def _run_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.landed:
        pages_df = landing.feed_pages(spark, args.landed, streaming=True)
    else:
        pages_df = stream_input(spark, args.data, "feed_pages")
    await_jobs(
        ingest.start_feed_publisher(
            pages_df, Lake(spark, args.lake), _get_trigger_interval(args)
        )
    )


def _run_forward(spark: SparkSession, args: argparse.Namespace) -> None:
    await_jobs(
        ingest.start_log_forwarder(
            Topic(*args.kafka), Lake(spark, args.lake), _get_trigger_interval(args)
        )
    )


def _read_log_stream(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        return Topic(*args.kafka).read_stream(lake.spark)
    return (
        stream_input(lake.spark, args.log, "topic_messages")
        if args.log
        else lake.table(RAW_LOG).read_stream()
    )


def _read_readings_stream(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.archive:
        return load_archive_readings(lake.spark, args.archive, streaming=True)
    return clean_readings(parse_log_messages(_read_log_stream(lake, args)))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)
    input_dfs = [args.open_stream(lake, args)]
    if args.start is gold.start_latest_board:
        input_dfs.append(load_archive_readings(spark, args.data))
    jobs = args.start(*input_dfs, lake, _get_trigger_interval(args))
    await_jobs(*(jobs if isinstance(jobs, list) else [jobs]))


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    source = Lake(spark, args.lake)
    target = ServingLake(spark, args.serving)
    initial_lookback = None if args.everything else timedelta(days=args.reach_days)
    if args.once:
        publish_gold(source, target, first_run_reach=initial_lookback)
    else:
        keep_publishing(source, target, threading.Event(), args.every, initial_lookback)


def _run_status(spark: SparkSession, args: argparse.Namespace) -> None:
    deployment.table_status(Lake(spark, args.lake)).show(truncate=False)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = [Lake(spark, args.lake).table(name) for name in TABLE_SPECS]
    if args.serving:
        tables += [ServingLake(spark, args.serving).table(name) for name in GOLD_TABLES]
    for table in tables:
        table.compact()
        for path in table.superseded_folders():
            print(path)
    for path in Lake(spark, args.lake).superseded_state():
        print(path)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")


def _add_trigger_arguments(
    parser: argparse.ArgumentParser, default_seconds: int
) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="take in what is there, then stop"
    )
    trigger_group.add_argument(
        "--every",
        type=int,
        default=default_seconds,
        metavar="SECONDS",
        help="default: %(default)s",
    )


def _add_query_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(query),
            description=_get_docstring_summary(query),
        )
        subparser.set_defaults(run=_run_query, query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; without it, some rows are shown",
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "json", "csv")
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        for option in _get_query_options(query):
            flag = f"--{option.name.replace('_', '-')}"
            default = option.default
            if option.name == "lake":
                subparser.add_argument(flag, help="use the stored tables of this lake")
            elif isinstance(default, tuple):
                arg_type = type(default[0])
                subparser.add_argument(
                    flag,
                    default=default,
                    type=arg_type,
                    nargs="+",
                    help="default: %(default)s",
                )
            else:
                arg_type = (
                    datetime.fromisoformat
                    if isinstance(default, datetime)
                    else type(default)
                )
                subparser.add_argument(
                    flag, default=default, type=arg_type, help="default: %(default)s"
                )


def _add_stream_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, start_job in {
        **_LOG_JOBS,
        **_READING_JOBS,
        "board": gold.start_latest_board,
    }.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(start_job),
            description="Without a source, reads the lake's raw log.",
        )
        subparser.set_defaults(
            run=_run_stream, start=start_job, open_stream=_read_log_stream
        )
        subparser.add_argument("--lake", required=True)
        _add_trigger_arguments(subparser, deployment.LIVE_SECONDS)
        source_group = subparser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--log", metavar="DATA", help="read topic_messages in this data folder"
        )
        source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
        if name not in _LOG_JOBS:
            source_group.add_argument(
                "--archive",
                metavar="DATA",
                help="read readings_raw in this data folder",
            )
            subparser.set_defaults(open_stream=_read_readings_stream)
        if start_job is gold.start_latest_board:
            subparser.add_argument(
                "--data",
                required=True,
                help="the data folder whose archive fills the board",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="hazeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_lake_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--lake", required=True, help="the root folder of the stored tables"
        )
        return subparser

    _add_query_commands(
        subparsers.add_parser("query", help="run a query and show or save its result")
    )
    _add_stream_commands(
        subparsers.add_parser("stream", help="keep tables of the lake current")
    )

    import_parser = subparsers.add_parser(
        "import-directory", help="turn the second provider's JSON into an input table"
    )
    import_parser.set_defaults(run=_run_import_directory)
    import_parser.add_argument(
        "--landed", required=True, help="the folder of the saved JSON responses"
    )
    import_parser.add_argument(
        "--data",
        required=True,
        help="a data folder that has no directory_locations yet",
    )

    backfill_parser = add_lake_command(
        "backfill", _run_backfill, "rebuild the silver and gold tables from the archive"
    )
    backfill_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )

    feed_parser = add_lake_command(
        "feed", _run_feed, "publish the new readings of landed polls to the raw log"
    )
    source_group = feed_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="read feed_pages in this data folder")
    source_group.add_argument(
        "--landed", help="read the JSON responses saved in this folder"
    )
    _add_trigger_arguments(feed_parser, ingest.POLL_SECONDS)

    forward_parser = add_lake_command(
        "forward", _run_forward, "send the raw log on to a Kafka topic"
    )
    forward_parser.add_argument(
        "--kafka", nargs=2, required=True, metavar=("SERVERS", "TOPIC")
    )
    _add_trigger_arguments(forward_parser, deployment.LIVE_SECONDS)

    publish_parser = add_lake_command(
        "publish", _run_publish, "copy changed gold rows to the serving lake"
    )
    publish_parser.add_argument(
        "--serving", required=True, help="the root folder of the serving lake"
    )
    lookback_group = publish_parser.add_mutually_exclusive_group()
    lookback_group.add_argument(
        "--reach-days",
        type=float,
        default=FIRST_RUN_REACH.days,
        help="how far back a first run goes",
    )
    lookback_group.add_argument(
        "--everything",
        action="store_true",
        help="let a first run copy all rows, however old",
    )
    _add_trigger_arguments(publish_parser, PUBLISH_SECONDS)

    add_lake_command(
        "status",
        _run_status,
        "show the size and newest time of the silver and gold tables",
    )
    compact_parser = add_lake_command(
        "compact",
        _run_compact,
        "fold each table into one commit and list the folders set free",
    )
    compact_parser.add_argument("--serving", help="also compact this serving lake")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
