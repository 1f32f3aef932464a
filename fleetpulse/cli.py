"""Run the fleet's ingestion, dashboards, analyses and streams."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import catalog
from fleetpulse.functions.times import DAY, date_range
from fleetpulse.jobs import archive, daily_batch, upload_dashboards
from fleetpulse.jobs.incidents import HOURS
from fleetpulse.jobs.publishing import EXPORTS, REPORTS, SOURCES, Publisher
from fleetpulse.jobs.trusted import load_uploads
from fleetpulse.schemas import PROCESSES, TELEMETRY
from fleetpulse.session import get_job_session
from fleetpulse.settings import ALERT_THRESHOLDS
from fleetpulse.sinks.state import superseded
from fleetpulse.sources import landed
from fleetpulse.sources.trusted import tiered
from fleetpulse.sources.uploads import read_upload_folder
from fleetpulse.streaming.runner import Pace
from fleetpulse.workspace import exists, materialize

# JDBC credentials are read from the environment to keep them out of process lists and shell history.
DB_CREDENTIAL_ENV_VARS = {
    "user": "FLEETPULSE_DB_USER",
    "password": "FLEETPULSE_DB_PASSWORD",
}

RELATIVE_DAY_OFFSETS = {"today": 0, "yesterday": 1}


class UsageError(Exception):
    """Raised for invalid or conflicting command-line arguments."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid arguments exit with status 2 before anything is written."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))


def list_queries(_: argparse.Namespace) -> None:
    """List all queries with their descriptions."""
    for group, queries in catalog.GROUPS.items():
        print(f"{group}:")
        for name, query in queries.items():
            print(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")


def run_query(options: argparse.Namespace) -> None:
    """Run one analysis, model, job or stream on the landed tables."""
    if options.name not in catalog.QUERIES:
        raise UsageError(f"unknown query {options.name}; see 'fleetpulse list'")
    query, kwargs = catalog.QUERIES[options.name], {}
    parameters = inspect.signature(query).parameters
    if options.output:
        if "output_dir" not in parameters:
            raise UsageError(
                f"{options.name} writes nothing itself; use --save for its result"
            )
        kwargs["output_dir"] = options.output
    if options.every or options.files_per_batch:
        if "pace" not in parameters or not options.output:
            raise UsageError(
                "--every and --files-per-batch need a stream and an --output to resume from"
            )
        kwargs["pace"] = Pace(options.every, options.files_per_batch)
    if options.company is not None:
        if "company" not in parameters:
            raise UsageError(f"{options.name} always covers all companies")
        kwargs["company"] = options.company
    _save_or_show(
        query(_create_spark_session(options), options.input, **kwargs), options
    )


def run_batch(options: argparse.Namespace) -> None:
    """Load landed rows into the trusted layer and write the process reports, resuming any interrupted run."""
    dates = _resolve_dates(options)
    _save_or_show(
        daily_batch.run(
            _create_spark_session(options), options.input, options.output, dates
        ).rows,
        options,
    )


def load_upload_folder(options: argparse.Namespace) -> None:
    """Load agent CSV uploads into the trusted layer and, if a registry is given, publish the process reports."""
    dates = _resolve_dates(options)
    spark = _create_spark_session(options)
    files = materialize(read_upload_folder(spark, options.input, dates))
    if options.registry:
        upload_dashboards.run(
            files, landed.read_displays(spark, options.registry), options.output, dates
        )
    else:
        for layer in (TELEMETRY, PROCESSES):
            load_uploads(files, layer, options.output, dates)


def archive_months(options: argparse.Namespace) -> None:
    """Compact closed months of the trusted layers into the archive."""
    today = _parse_date(options.today, ZoneInfo("UTC"))
    spark = _create_spark_session(options)
    for result in archive.archive_closed_months(spark, options.input, today):
        print(result)
    if options.superseded:
        paths = (
            tiered(spark, layer, options.input).superseded() for layer in archive.LAYERS
        )
        DataFrame.union(*paths).hint("rebalance").write.text(options.superseded)


def list_superseded(options: argparse.Namespace) -> None:
    """List a state table's superseded version directories, which are no longer read."""
    for path in superseded(_create_spark_session(options), options.input):
        print(path)


def publish_reports(options: argparse.Namespace) -> None:
    """Publish the dashboard JSON documents, or export trusted rows as CSV."""
    dates = _resolve_dates(options)
    overrides = dict(options.limit)
    requested = {*options.reports, *(REPORTS if "all" in options.reports else ())}
    Publisher(
        _create_spark_session(options),
        options.input,
        options.output,
        source=options.source,
        dates=dates,
        company=options.company,
        hours=options.hour or _get_hours_to_check(dates, options.timezone),
        as_of=options.as_of,
        limits=[
            limit._replace(ceiling=overrides.get(limit.metric, limit.ceiling))
            for limit in ALERT_THRESHOLDS
        ],
        database=options.database,
        database_options={
            name: os.environ[key]
            for name, key in DB_CREDENTIAL_ENV_VARS.items()
            if key in os.environ
        },
    ).publish([name for name in (*REPORTS, *EXPORTS) if name in requested])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_cmd(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_cmd("list", list_queries)
    add_cmd("superseded", list_superseded).add_argument(
        "--input", required=True, metavar="DIR", help="a state table"
    )
    compact = add_cmd("archive", archive_months)
    compact.add_argument(
        "--input", required=True, metavar="DIR", help="the output folder of the batches"
    )
    compact.add_argument(
        "--today",
        default="today",
        metavar="DATE",
        help="decides which months are closed",
    )
    compact.add_argument(
        "--superseded",
        metavar="DIR",
        help="new folder for a list of the paths that may be removed",
    )
    run = add_cmd("run", run_query)
    batch = add_cmd("batch", run_batch)
    uploads = add_cmd("uploads", load_upload_folder)
    publish = add_cmd("publish", publish_reports)
    for cmd in (run, batch, uploads, publish):
        cmd.add_argument("--input", required=True, metavar="DIR", help="folder to read")
        cmd.add_argument(
            "--output",
            required=cmd is not run,
            metavar="DIR",
            help="folder for data, state, reports",
        )
    for cmd in (batch, uploads, publish):
        cmd.add_argument(
            "--date",
            help="yyyy-mm-dd, today or yesterday (default: every date in the input)",
        )
        cmd.add_argument(
            "--through",
            metavar="DATE",
            help="last date of a range that starts at --date",
        )
        cmd.add_argument(
            "--timezone",
            type=time_zone,
            default="UTC",
            help="whose today is meant (default: UTC)",
        )
    for cmd in (run, batch):
        cmd.add_argument(
            "--save",
            metavar="DIR",
            help="write the whole result to a new folder instead of showing it",
        )
        cmd.add_argument(
            "--format",
            choices=("parquet", "json"),
            default="parquet",
            help="file format for --save",
        )
        cmd.add_argument(
            "--rows", type=int, default=20, help="rows to show (default: 20)"
        )
    for cmd in (run, publish):
        cmd.add_argument(
            "--company",
            type=int,
            metavar="ID",
            help="write this company's documents only",
        )
    uploads.add_argument(
        "--registry", metavar="DIR", help="folder with displays.parquet"
    )
    run.add_argument("name", help="a name from 'fleetpulse list'")
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, as in '1 minute'"
    )
    run.add_argument(
        "--files-per-batch", type=int, metavar="N", help="most files in one micro-batch"
    )
    publish.add_argument(
        "reports",
        nargs="+",
        choices=(*REPORTS, "all", *EXPORTS),
        help="'all' is every dashboard",
    )
    publish.add_argument(
        "--source",
        choices=SOURCES,
        default="landed",
        help="where the agents' rows come from",
    )
    publish.add_argument(
        "--hour",
        type=int,
        choices=HOURS,
        action="append",
        metavar="H",
        help="offline check to make",
    )
    publish.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="end of the reporting periods",
    )
    publish.add_argument(
        "--limit",
        type=alert_limit,
        action="append",
        default=[],
        help="an alert limit, as in cpu=70",
    )
    publish.add_argument(
        "--database",
        metavar="URL",
        help="JDBC URL of the registry, zones and service contracts",
    )
    return parser


def time_zone(name: str) -> ZoneInfo:
    """Parse a time zone argument such as ``America/Sao_Paulo``."""
    try:
        return ZoneInfo(name)
    except KeyError as error:
        raise ValueError(name) from error


def alert_limit(text: str) -> tuple[str, float]:
    """Parse a ``metric=threshold`` argument such as ``cpu=70``."""
    metric, _, threshold = text.partition("=")
    if metric not in {limit.metric for limit in ALERT_THRESHOLDS}:
        raise ValueError(text)
    return metric, float(threshold)


def _create_spark_session(options: argparse.Namespace) -> SparkSession:
    spark = get_job_session()
    if not exists(spark, options.input):
        raise UsageError(f"there is no folder {options.input}")
    return spark


def _resolve_dates(options: argparse.Namespace) -> list[date] | None:
    if options.date is None:
        if options.through is not None:
            raise UsageError("--through needs --date")
        return None
    dates = date_range(
        *(
            _parse_date(text, options.timezone)
            for text in (options.date, options.through or options.date)
        )
    )
    if not dates:
        raise UsageError("--through lies before --date")
    return dates


def _parse_date(text: str, tz: ZoneInfo) -> date:
    if text in RELATIVE_DAY_OFFSETS:
        return datetime.now(tz).date() - DAY * RELATIVE_DAY_OFFSETS[text]
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise UsageError(f"{text} is not a date") from error


def _get_hours_to_check(dates: list[date] | None, tz: ZoneInfo) -> range:
    """Return the hours to check, excluding future hours when the run covers only today."""
    now = datetime.now(tz)
    return range(now.hour + 1) if dates == [now.date()] else HOURS


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.format(options.format).save(options.save)
    else:
        result.show(options.rows, truncate=False)
