"""The command line: `python -m curbtime <command> ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from curbtime.loading.ingest import Options, ingest_months, ingest_pending
from curbtime.loading.publishing import publish_reports
from curbtime.loading.route_state import RouteState
from curbtime.loading.runs import force_reload
from curbtime.loading.transform import (
    find_stale_files,
    rebuild_clean,
    rebuild_quarantine,
)
from curbtime.loading.upkeep import build_status_report
from curbtime.operators.loads import detect_schema_drift
from curbtime.operators.reports import rank_unreliable_routes
from curbtime.plans.catalog import discover_jobs
from curbtime.schemas import FAILED
from curbtime.session import build_session
from curbtime.sources.trip_files import DataFolder
from curbtime.storage.tables import write_new_table
from curbtime.storage.warehouse import Warehouse
from curbtime.streaming.files import file_ingest_job

_PREVIEW_ROW_LIMIT = 50

_DIRECTORY_OPTIONS = {
    "--warehouse": "root folder of the stored tables",
    "--data-dir": "folder into which monthly files are delivered",
}


def _show_all_rows(rows: DataFrame) -> None:
    """Print all of a table that has a row per file, or is a report of bounded size."""
    rows.show(rows.count(), truncate=False)


def _write_or_preview(result: DataFrame, output: str | None) -> None:
    if output:
        write_new_table(result, output)
    else:
        result.show(_PREVIEW_ROW_LIMIT, truncate=False)


def ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the given months, or else every pending file, into the raw and clean tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.months:
        options = Options(keep_going=args.keep_going)
        results = ingest_months(
            warehouse, args.months, args.data_dir, args.force, args.zones, options
        )
    else:
        results = ingest_pending(warehouse, args.data_dir, args.zones)
    for result in results:
        counts = f"{result.raw_rows:,} raw rows, {result.clean_rows:,} clean rows"
        if result.source_rows is not None:
            counts += f", from {result.source_rows:,} rows in the file"
        reason = f": it {result.problem}" if result.problem else ""
        print(f"{result.source_file}: {result.outcome} ({counts}){reason}")
    return int(any(result.outcome == FAILED for result in results))


def reload(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the given source files again, or all delivered ones, and print what that changed."""
    changes = force_reload(Warehouse(spark, args.warehouse), args.data_dir, args.files)
    _show_all_rows(changes.orderBy("source_file"))
    return int(not changes.filter(changes.outcome == FAILED).isEmpty())


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest files as they arrive, until stopped."""
    job = file_ingest_job(Warehouse(spark, args.warehouse), args.data_dir)
    job.start(processingTime=args.every).awaitTermination()


def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the columns that each delivered file lacks or adds, without loading anything."""
    _show_all_rows(
        detect_schema_drift(DataFolder(spark, args.data_dir).columns()).orderBy(
            "source_file"
        )
    )


def transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the clean rows of the given source files, or of all."""
    warehouse = Warehouse(spark, args.warehouse)
    files = (
        find_stale_files(warehouse.clean, warehouse.raw)
        if args.outdated
        else args.files
    )
    for source_file, rows in sorted(rebuild_clean(warehouse, files).items()):
        print(f"{source_file}: {rows:,} clean rows")


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the rejected rows of the given source files, or of all, with their reasons."""
    warehouse = Warehouse(spark, args.warehouse)
    files = (
        find_stale_files(warehouse.quarantine, warehouse.raw)
        if args.outdated
        else args.files
    )
    for source_file, rows in sorted(rebuild_quarantine(warehouse, files).items()):
        print(f"{source_file}: {rows:,} rejected rows")


def reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and print the four standing reports."""
    for name, report in publish_reports(
        Warehouse(spark, args.warehouse), args.output
    ).items():
        print(name)
        _show_all_rows(report)


def routes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the least reliable routes, reading only the files that changed since the last time."""
    warehouse = Warehouse(spark, args.warehouse)
    state = RouteState(spark, f"{warehouse.root}/clean/route_state")
    print(f"Files counted anew: {len(state.catch_up(warehouse.clean))}")
    _show_all_rows(rank_unreliable_routes(state.read(), warehouse.zones.read()))


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the load registry, if wanted beside the delivered files or a recount of the tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.data_dir:
        files = build_status_report(warehouse, args.data_dir)
    else:
        files = warehouse.inventory() if args.recount else warehouse.registry.read()
    _show_all_rows(files.orderBy("source_file"))


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of replaced and abandoned loads that may be expired. Nothing is removed."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (warehouse.raw, warehouse.clean, warehouse.quarantine):
        for folder in table.unused_folders(timedelta(days=args.days)):
            print(table.data.child(folder))


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on raw_load_registry, raw_yellow_trips, clean_trips and clean_zones."""
    _write_or_preview(Warehouse(spark, args.warehouse).sql(args.statement), args.output)


def period(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the clean trips picked up from one time until just before another."""
    trips = Warehouse(spark, args.warehouse).trips_between(args.start, args.end)
    _write_or_preview(trips, args.output)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job, and write its whole result or print the first rows."""
    kept_in = {"workspace": args.workspace} if args.workspace else {}
    _write_or_preview(
        discover_jobs()[args.job](spark, args.folder, **kept_in), args.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbtime")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[..., int | None], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(action.__name__, help=action.__doc__)
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(
                folder, required=True, help=_DIRECTORY_OPTIONS[folder]
            )
        return subparser

    loading = command(ingest, "--warehouse", "--data-dir")
    loading.add_argument("--months", nargs="+", metavar="YYYY-MM")
    loading.add_argument(
        "--force", action="store_true", help="load the months again regardless"
    )
    loading.add_argument(
        "--keep-going", action="store_true", help="try months after a failed one"
    )
    loading.add_argument(
        "--zones", metavar="CSV", help="lookup to store if no zones are stored"
    )
    reloading = command(reload, "--warehouse", "--data-dir")
    reloading.add_argument("--files", nargs="+", help="source file names")
    watching = command(watch, "--warehouse", "--data-dir")
    watching.add_argument(
        "--every", default="1 minute", help="how often to look for files"
    )
    command(drift, "--data-dir")
    for action in (transform, quarantine):
        which = command(action, "--warehouse").add_mutually_exclusive_group()
        which.add_argument("--files", nargs="+", help="source file names")
        which.add_argument(
            "--outdated", action="store_true", help="files whose raw rows changed"
        )
    command(reports, "--warehouse").add_argument(
        "--output", help="new folder for the reports"
    )
    command(routes, "--warehouse")
    checking = command(status, "--warehouse").add_mutually_exclusive_group()
    checking.add_argument(
        "--data-dir", help="compare with the files delivered into this folder"
    )
    checking.add_argument(
        "--recount", action="store_true", help="count what the tables hold"
    )
    listing = command(unused, "--warehouse")
    listing.add_argument(
        "--days", type=float, default=7, help="how long a folder must be unused"
    )
    asking = command(sql, "--warehouse")
    asking.add_argument("statement")
    fetching = command(period, "--warehouse")
    for bound in ("start", "end"):
        fetching.add_argument(
            bound, type=datetime.fromisoformat, help="wall-clock time, ISO 8601"
        )
    running = command(run)
    running.add_argument(
        "--warehouse",
        "--tables",
        dest="folder",
        required=True,
        help="warehouse or exported tables",
    )
    running.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of %(choices)s"
    )
    for subparser in (asking, fetching, running):
        subparser.add_argument("--output", help="new folder for the whole result")
    running.add_argument(
        "--workspace", help="folder in which to keep the job's tables or model"
    )
    return parser


def _requires_workspace(job: str) -> bool:
    return "workspace" in inspect.signature(discover_jobs()[job]).parameters


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if a file failed to load, else 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is ingest and args.force and not args.months:
        parser.error("--force needs --months")
    if args.action is run and args.workspace and not _requires_workspace(args.job):
        parser.error(f"{args.job} stores nothing, so it takes no --workspace")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("curbtime").setLevel(logging.INFO)
    return args.action(build_session(), args) or 0
