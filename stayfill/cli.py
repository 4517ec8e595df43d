"""Command-line interface with one subcommand per job, plus ``query`` for running named queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stayfill.jobs import availability, extracts, outbox, supply_tables, vendor_fetch
from stayfill.jobs.capture_extraction import extract_captures
from stayfill.jobs.daily_alerts import run_daily_messages
from stayfill.jobs.database_copy import copy_databases, extract_day
from stayfill.jobs.inventory_ingest import (
    ingest_inventory,
    read_database_inventory,
    summarize_stored_inventory,
)
from stayfill.operators.fetching import archived_captures
from stayfill.operators.inventory import scraped_between
from stayfill.plans.catalog import named_queries
from stayfill.runtime import checkpoint
from stayfill.session import build_session
from stayfill.settings import RunSettings
from stayfill.sources.capture_files import read_capture_folder
from stayfill.sources.csv_files import write_report
from stayfill.sources.jdbc import Database
from stayfill.sources.json_files import read_archive
from stayfill.sources.tables import read_table
from stayfill.streaming import (
    capture_ingest,
    fetch_failures,
    latest_runs,
    order_matching,
    restock_alerts,
)
from stayfill.streaming.batches import read_landing_folder
from stayfill.views import Views

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments, RunSettings], DataFrame]

# Maps each streaming job name to its module and the input table expected in the landing directory.
STREAMING_JOBS = {
    "capture-ingest": (capture_ingest, "captures"),
    "latest-runs": (latest_runs, "inventory"),
    "order-matching": (order_matching, "stay_orders"),
    "fetch-failures": (fetch_failures, "responses"),
    "restock-alerts": (restock_alerts, "captures"),
}

INPUT_HELP = {
    "data": "folder of the input tables",
    "connections": 'JSON file with the connection settings of the "orders" and "inventory" databases',
    "extracts": "output folder of extract-orders and snapshot",
    "report": "per-order CSV report",
    "demand": "CSV export of the stays to ask about",
    "id-map": "CSV map of resort ids to vendor numbers",
    "landing": "folder in which Parquet files arrive",
}


def _load_database_config(args: Arguments, name: str) -> Database:
    return Database(
        **json.loads(Path(args.connections).read_text(encoding="utf-8"))[name]
    )


def _run_copy_databases(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Copy the source tables out of the two databases into a data folder."""
    databases = _load_database_config(args, "orders"), _load_database_config(
        args, "inventory"
    )
    return copy_databases(spark, *databases, args.output, args.first_day, args.last_day)


def _run_extract_day(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Take only the open orders and the day's live inventory out of the two databases."""
    return extract_day(
        spark,
        _load_database_config(args, "orders"),
        _load_database_config(args, "inventory"),
        args.output,
        settings,
    )


def _run_ingest(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Load all scrape days of the inventory, or a range of them, into folders by day."""
    date_range = args.first_day, args.last_day
    if args.data is None:
        source = read_database_inventory(
            spark, _load_database_config(args, "inventory"), *date_range
        )
    else:
        source = read_table(spark, args.data, "inventory")
    return summarize_stored_inventory(
        scraped_between(ingest_inventory(source, args.output, *date_range), *date_range)
    )


def _run_extract_orders(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Publish the watched vendor's open orders."""
    return extracts.publish_order_extract(
        Views(spark, args.data, settings).extract, args.output
    )


def _run_snapshot(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Publish each resort's latest scrape run of the day."""
    snapshot = Views(spark, args.data, settings).snapshot
    return extracts.publish_inventory_snapshot(snapshot, args.output, settings)


def _run_match(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Publish the free units on every night of every order, from the two extracts."""
    extract, supply = extracts.read_extracts(spark, args.extracts, settings)
    return availability.publish_nightly_report(extract, supply, args.output)


def _run_reports(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Publish all nine availability reports and their summaries, from one match of the two extracts."""
    match = availability.Match(*extracts.read_extracts(spark, args.extracts, settings))
    availability.publish_summaries(match, args.output)
    return availability.publish_all_reports(match, args.output)


def _run_daily(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Run the day from the input tables to the messages in the outbox. Pass the same run time to resume."""
    return run_daily_messages(
        Views(spark, args.data, settings), args.recipients, args.output
    )


def _run_outbox(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Write the alert messages for a per-order report."""
    return outbox.write_outbox(
        outbox.read_per_order_report(spark, args.report), args.output, settings
    )


def _run_fetch_report(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Plan the vendor requests, archive their logged responses and report the outcome."""
    headers = dict(args.demand_headers), dict(args.id_map_headers)
    demand, id_map = vendor_fetch.read_request_files(
        spark, args.demand, args.id_map, *headers
    )
    responses = read_table(spark, args.data, "responses")
    return vendor_fetch.run_vendor_fetch(
        demand, id_map, responses, args.output, settings.run_time
    )


def _run_extract_captures(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Flatten a folder of capture files, or the archive of fetch-report, into offer tables."""
    if args.archive is None:
        files = read_capture_folder(spark, args.captures)
    else:
        files = archived_captures(read_archive(spark, args.archive))
    return extract_captures(files, args.output, settings.run_time, args.latest_only)


def _run_backfill(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Rebuild the stored supply calendar for all scrape days, or a range of them."""
    inventory = read_table(spark, args.data, "inventory")
    date_range = args.first_day, args.last_day
    return supply_tables.backfill_supply(
        inventory, args.output, *date_range, settings.null_inventory_flag
    )


def _run_stream(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Run a streaming job on a landing folder."""
    job, table = STREAMING_JOBS[args.job]
    job_kwargs = {}
    if job is capture_ingest:
        job_kwargs["run_time"] = settings.run_time
    elif job is order_matching:
        if args.data is None:
            raise SystemExit(
                "order-matching needs --data for the listings and the inventory"
            )
        job_kwargs["views"] = Views(spark, args.data, settings)
    stream_df = read_landing_folder(spark, args.landing, table, args.files_per_batch)
    job.start(
        stream_df, args.output, interval=args.interval, **job_kwargs
    ).awaitTermination()
    return job.results(spark, args.output)


def _run_query(
    spark: SparkSession, args: Arguments, settings: RunSettings
) -> DataFrame:
    """Run a named query, and write its result as CSV to results/NAME."""
    query = named_queries()[args.name]
    optional_kwargs = {"settings": settings, "output_dir": args.output}
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        args.data,
        **{
            name: value
            for name, value in optional_kwargs.items()
            if name in query_params
        },
    )
    result = checkpoint(result)
    write_report(result, f"{args.output}/results/{args.name}")
    return result


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_header_mapping(text: str) -> tuple[str, str]:
    column, header = text.split("=", 1)
    return column, header


def _add_day_range_args(parser: argparse.ArgumentParser) -> None:
    for bound in ("first", "last"):
        parser.add_argument(
            f"--{bound}-day",
            type=date.fromisoformat,
            help=f"{bound} scrape day to replace",
        )


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", required=True, help="folder below which the outputs are published"
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="scrape day; default: the day of the run time",
    )
    parser.add_argument(
        "--run-time",
        type=_parse_utc_time,
        help="ISO time that stamps the run, in UTC; default: now",
    )
    parser.add_argument("--status-id", type=int, help="status of an open order")
    parser.add_argument(
        "--vendor-id", type=int, help="vendor whose resorts are watched"
    )
    parser.add_argument(
        "--default-vendor", help="name that alerts show when the vendor has none"
    )
    parser.add_argument(
        "--null-inventory-flag",
        action=argparse.BooleanOptionalAction,
        help="whether a missing bed flag on an inventory line counts as set",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=15,
        metavar="ROWS",
        help="rows of the result to print",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="stayfill", description="Match resort stay orders to availability."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    common_parser = _build_common_parser()

    def add_command(
        name: str, command: Command, *inputs: str
    ) -> argparse.ArgumentParser:
        sub = subcommands.add_parser(
            name,
            parents=[common_parser],
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for option in inputs:
            sub.add_argument(f"--{option}", required=True, help=INPUT_HELP[option])
        return sub

    _add_day_range_args(
        add_command("copy-databases", _run_copy_databases, "connections")
    )
    add_command("extract-day", _run_extract_day, "connections")

    ingest = add_command("ingest", _run_ingest)
    ingest_source = ingest.add_mutually_exclusive_group(required=True)
    for option in ("data", "connections"):
        ingest_source.add_argument(f"--{option}", help=INPUT_HELP[option])
    _add_day_range_args(ingest)

    add_command("extract-orders", _run_extract_orders, "data")
    add_command("snapshot", _run_snapshot, "data")
    add_command("match", _run_match, "extracts")
    add_command("reports", _run_reports, "extracts")
    add_command("outbox", _run_outbox, "report")

    daily = add_command("daily", _run_daily, "data")
    daily.add_argument(
        "--recipients",
        nargs="+",
        default=[],
        metavar="ADDRESS",
        help="who the messages are for",
    )

    fetch = add_command("fetch-report", _run_fetch_report, "demand", "id-map", "data")
    for export in ("demand", "id-map"):
        help_text = f"columns that the {export} file calls otherwise"
        fetch.add_argument(
            f"--{export}-headers",
            nargs="+",
            type=_parse_header_mapping,
            default=[],
            metavar="COLUMN=HEADER",
            help=help_text,
        )

    captures = add_command("extract-captures", _run_extract_captures)
    capture_source = captures.add_mutually_exclusive_group(required=True)
    capture_source.add_argument("--captures", help="folder of capture files")
    capture_source.add_argument(
        "--archive", help="capture archive that fetch-report wrote"
    )
    captures.add_argument(
        "--latest-only",
        action="store_true",
        help="use only each request's newest capture",
    )

    _add_day_range_args(add_command("backfill", _run_backfill, "data"))

    stream = add_command("stream", _run_stream, "landing")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("--data", help=f"{INPUT_HELP['data']}, for order-matching")
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; default: stop when the files at hand are done',
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to read in one batch"
    )

    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def build_run_settings(args: Arguments) -> RunSettings:
    """Build the run settings from CLI arguments. This is the only place that reads the system clock."""
    run_time = args.run_time or datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    cli_values = {
        field.name: getattr(args, field.name) for field in fields(RunSettings)
    }
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return RunSettings(**{"run_time": run_time, "as_of": run_time.date(), **overrides})


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stayfill").setLevel(logging.INFO)
    args.command(build_session(), args, build_run_settings(args)).show(
        args.show, truncate=40
    )
