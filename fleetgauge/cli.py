"""Driving-behaviour analytics for vehicle telemetry."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from fleetgauge.jobs import dashboard, extracts
from fleetgauge.jobs.incremental import StoredDailySpeeds, StoredSummary
from fleetgauge.operators.browse import browse_response
from fleetgauge.operators.speed import speed_series
from fleetgauge.operators.summary import driver_summary
from fleetgauge.plans.workspace import store
from fleetgauge.queries.catalog import QUERIES
from fleetgauge.schema import BROWSE_COLUMNS
from fleetgauge.session import build_session
from fleetgauge.sources.daily_files import read_records, stream_records
from fleetgauge.sources.live_feed import stream_reports
from fleetgauge.sources.versions import get_published_path
from fleetgauge.streaming import alerts, daily, events, monitors

# Each streaming job with the kind of folder that it watches.
STREAMING_JOBS = {
    "speed-monitor": (stream_records, daily.start_speed_monitor),
    "ingest": (stream_records, daily.start_ingest),
    "driver-summary": (stream_reports, monitors.start_driver_summary),
    "sliding-speed": (stream_reports, monitors.start_sliding_speed),
    "status-board": (stream_reports, monitors.start_status_board),
    "feed-health": (stream_reports, monitors.start_feed_health),
    "deduplicate": (stream_reports, events.start_deduplicating),
    "sessions": (stream_reports, events.start_sessions),
    "overspeed-then-brake": (stream_reports, events.start_overspeed_then_brake),
    "overspeed-alerts": (stream_reports, alerts.start_overspeed_alerts),
}


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the records, the summary and the speed series of a folder of daily files."""
    dashboard.refresh_dashboard(spark, args.input, args.output).show()
    print(get_published_path(spark, args.output))


def browse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one page of a refreshed dashboard's records as JSON."""
    records = dashboard.read_published_records(spark, args.dashboard)
    response = browse_response(
        records,
        args.term,
        args.order_by,
        args.descending,
        args.start,
        args.length,
        args.draw,
    )
    for part in response.toLocalIterator():
        print(part.json)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all matches of a search in a refreshed dashboard's records as ordered CSV files."""
    records = dashboard.read_published_records(spark, args.dashboard)
    extracts.export_search(
        records, args.output, args.term, args.order_by, args.descending
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the driver summary of a folder of daily files as CSV."""
    dashboard.write_report(driver_summary(read_records(spark, args.input)), args.output)
    print(get_published_path(spark, args.output))


def charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each driver's daily speeds from a folder of daily files as JSON."""
    dashboard.write_series(speed_series(read_records(spark, args.input)), args.output)
    print(get_published_path(spark, args.output))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add one named delivery of daily files to the stored summary and daily speeds."""
    records = store(read_records(spark, args.input), "delivery")
    for name, kind in (("summary", StoredSummary), ("daily_speeds", StoredDailySpeeds)):
        merged = kind(spark, f"{args.output}/{name}").merge(records, args.delivery)
        print(f"{name}: {'merged' if merged else 'already has'} {args.delivery}")


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on a folder of arriving files."""
    read, start = STREAMING_JOBS[args.job]
    stream = read(spark, args.input, args.max_batch_bytes)
    start(stream, args.output, every=args.every).query.awaitTermination()


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume comparing the live feed's speeds with a refreshed dashboard's records."""
    history = dashboard.read_published_records(spark, args.dashboard)
    usual = store(monitors.usual_top_speeds(history), "usual-speeds")
    stream = stream_reports(spark, args.input, args.max_batch_bytes)
    monitors.start_speed_vs_history(
        stream, args.output, usual, args.every
    ).query.awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Parsed arguments hold their command's function as ``run``."""
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in positional:
            subparser.add_argument(name)
        return subparser

    for run in (refresh, report, charts):
        command(run, "input", "output")
    command(merge, "delivery", "input", "output")

    browsing = command(browse, "dashboard")
    for searching in (browsing, command(export, "dashboard", "output")):
        searching.add_argument("--term", help="text to find; %% and _ are wildcards")
        searching.add_argument(
            "--order-by", default="id", choices=BROWSE_COLUMNS, metavar="COLUMN"
        )
        searching.add_argument("--descending", action="store_true")
    browsing.add_argument("--start", type=int, default=0, help="records to skip")
    browsing.add_argument("--length", type=int, default=10, help="records to show")
    browsing.add_argument("--draw", type=int, help="a counter that the response echoes")

    watching = command(watch)
    watching.add_argument(
        "job", choices=STREAMING_JOBS, metavar="job", help="%(choices)s"
    )
    for streaming in (watching, command(compare, "dashboard")):
        streaming.add_argument("input")
        streaming.add_argument("output")
        streaming.add_argument(
            "--every", help="such as '1 minute'; without it, stop when done"
        )
        streaming.add_argument(
            "--max-batch-bytes", type=int, help="split a backlog into batches"
        )

    querying = command(query)
    querying.add_argument("name", choices=QUERIES, metavar="name", help="%(choices)s")
    querying.add_argument("data")
    querying.add_argument(
        "--output", help="a new folder for Parquet; without it, show a few rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"fleetgauge: {error}\n")
