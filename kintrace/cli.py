"""The command line: `python -m kintrace COMMAND`, or the same through `spark-submit`."""

import argparse
import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections import deque
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kintrace.analytics.workers import overdue_contacts, write_facility_extracts
from kintrace.catalogue import READ_ONLY_PACKAGES, discover_queries
from kintrace.dates import PROGRAMME_START, ReportDates
from kintrace.jobs import facility_loads, latest_answers
from kintrace.jobs.deidentify import export_deidentified
from kintrace.jobs.line_list_merge import merge_line_list
from kintrace.jobs.publication import ReportRun
from kintrace.jobs.report_run import publish_report
from kintrace.jobs.sync import NoSourceReadable, every_day, run_daily_sync
from kintrace.plans.line_list import contact_line_list
from kintrace.quality.observations import validate_obs
from kintrace.schemas import CLINICAL_TABLES
from kintrace.session import build_session
from kintrace.sources.databases import database_source
from kintrace.sources.delimited import load_delimited, write_delimited
from kintrace.sources.extracts import read_org_units
from kintrace.sources.ingest import Source, folder_source
from kintrace.sources.intake import ingest_files
from kintrace.sources.records import Records, read_records, table_path
from kintrace.storage.database import Database
from kintrace.storage.history import Overtaken
from kintrace.storage.targets import expire, old_copies, open_table
from kintrace.streaming import caseloads, episodes, followup, line_list, tracing
from kintrace.streaming.runner import (
    Target,
    read_change_stream,
    read_obs_stream,
    read_record_streams,
)

# JDBC options and the environment variables they come from, which keeps passwords out of process lists.
CREDENTIAL_ENV_VARS = {"user": "KINTRACE_DB_USER", "password": "KINTRACE_DB_PASSWORD"}
TOKEN_SECRET_ENV_VAR = "KINTRACE_TOKEN_SECRET"

STREAMS = {
    "line-list": line_list.keep_line_list,
    "followup-snapshot": followup.keep_followup_snapshot,
    "daily-test-counts": tracing.keep_daily_test_counts,
    "distinct-answers": tracing.keep_distinct_answers,
    "positive-alerts": followup.keep_positive_contact_alerts,
    "acceptances": tracing.keep_acceptance_outcomes,
    "episodes": episodes.keep_tracing_episodes,
    "caseloads": caseloads.keep_worker_caseloads,
}


def sync(spark: SparkSession, args: Namespace) -> None:
    """Read every facility's own database or folder, then run and deliver the report. Fails if none can be read."""
    sources = {
        name: _build_source(spark, args, args.source.format(facility=name))
        for name in args.facilities
    }
    choices = {
        "staging": args.staging,
        "loose_text": args.loose_text,
        "deadlines": args.deadline,
    }

    def run_on(day: date) -> None:
        org_units = read_org_units(spark, args.org_units)
        _load_to_database(
            spark,
            args,
            run_daily_sync(
                sources,
                org_units,
                args.target,
                lambda: day,
                partial(_dates, args),
                **choices,
            ),
        )

    if args.every_day:
        deque(every_day(spark, run_on, args.target, partial(_last_day, args)), maxlen=0)
    else:
        run_on(_last_day(args))


def report(spark: SparkSession, args: Namespace) -> None:
    """Run the report over a folder of records and replace the published one."""
    _load_to_database(
        spark,
        args,
        publish_report(
            _records(spark, args), _dates(args), args.target, args.facilities
        ),
    )


def deidentify(spark: SparkSession, args: Namespace) -> None:
    """Copy the published report with tokens made from KINTRACE_TOKEN_SECRET, and print the folder to hand over."""
    published = open_table(spark, f"{args.target}/report").read()
    secret = os.environ.get(TOKEN_SECRET_ENV_VAR, "")
    print(
        export_deidentified(
            published, f"{args.target}/deidentified", secret, args.smallest_group
        ).folder
    )


def reload(spark: SparkSession, args: Namespace) -> None:
    """Replace the named facilities' rows in a report that is kept facility by facility."""
    table = facility_loads.facility_report_table(spark, args.target)
    facility_loads.reload_facilities(
        table, _records(spark, args), _dates(args), args.facilities
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Build the report a few facilities at a time, going on where a run with the same dates stopped."""
    table = facility_loads.facility_report_table(spark, args.target)
    facility_loads.Attempt(table, _records(spark, args), _dates(args)).finish_all(
        args.facilities_per_step
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a new line list into the stored one and log what changed."""
    merge_line_list(contact_line_list(_records(spark, args), _dates(args)), args.target)


def answers(spark: SparkSession, args: Namespace) -> None:
    """Bring the table of everyone's latest answers up to a day."""
    table = latest_answers.latest_answers_table(spark, args.target)
    latest_answers.upsert_latest_answers(
        table, _records(spark, args).obs, _last_day(args)
    )


def handouts(spark: SparkSession, args: Namespace) -> None:
    """Write each facility's queues of overdue contacts to a folder of its own."""
    dates = _dates(args)
    write_facility_extracts(
        overdue_contacts(
            contact_line_list(_records(spark, args), dates), dates.monitoring
        ),
        args.output,
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split the observations into a clean table and a quarantine."""
    validate_obs(_records(spark, args), args.output)


def load_text(spark: SparkSession, args: Namespace) -> None:
    """Load a comma-separated dump into a typed table and a quarantine."""
    load_delimited(spark, args.dump, args.table, args.output)


def intake(spark: SparkSession, args: Namespace) -> None:
    """Check newly delivered files, and add the sound ones to a compact table."""
    ingest_files(spark, args.deliveries, args.target, args.table)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from arriving files. The line list follows every clinical table of the records."""
    obs = read_obs_stream(
        spark, args.arrivals or table_path(args.records, "obs"), args.files_per_batch
    )
    job = STREAMS[args.name]
    clock = partial(_dates, args)
    target = Target(args.target, args.every)
    if job is line_list.keep_line_list:
        records = _apply_text_matching(
            read_record_streams(spark, args.records).replacing(obs=obs), args
        )
        changes = None
        if args.changes:
            changed = records.replacing(
                obs=read_change_stream(spark, args.changes, args.files_per_batch)
            )
            changes = _apply_text_matching(changed, args).obs
        job(records.obs, records, clock, target, changes)
    elif args.changes:
        raise SystemExit("only the line-list stream takes --changes")
    else:
        _call_with_supported_args(
            job, obs=obs, records=_records(spark, args), dates=clock, target=target
        )


def query(spark: SparkSession, args: Namespace) -> None:
    """Write a named query's result to a new folder."""
    function = discover_queries(READ_ONLY_PACKAGES)[args.name]
    dated = any((args.start, args.through, args.cutoff, args.monitoring, args.as_of))
    if dated and "dates" not in inspect.signature(function).parameters:
        raise SystemExit(f"{args.name} takes no dates")
    _write(
        args,
        _call_with_supported_args(
            function, spark=spark, folder=args.records, dates=_dates(args)
        ),
    )


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders of old copies that no reader or writer can need again, for a retention policy to remove."""
    for copy in (expire if args.unfinished else old_copies)(spark, args.target):
        if not copy.pending:
            print(copy.folder)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a stored table's current rows to a new folder, for tools that read plain files."""
    _write(args, open_table(spark, args.table).read())


def _call_with_supported_args(
    function: Callable[..., DataFrame], **available: object
) -> DataFrame:
    """Call a function with those of the available arguments that it takes."""
    taken = inspect.signature(function).parameters
    return function(
        **{name: value for name, value in available.items() if name in taken}
    )


def _last_day(args: Namespace) -> date:
    return args.through or date.today()


def _dates(args: Namespace, last_day: date | None = None) -> ReportDates:
    last_day = last_day or _last_day(args)
    ends = (args.cutoff, args.monitoring, args.as_of)
    return ReportDates(
        args.start or PROGRAMME_START, *(day or last_day for day in ends)
    )


def _records(spark: SparkSession, args: Namespace) -> Records:
    return _apply_text_matching(read_records(spark, args.records), args)


def _apply_text_matching(records: Records, args: Namespace) -> Records:
    return records.with_loose_text_keys() if args.loose_text else records


def _build_database(spark: SparkSession, args: Namespace, url: str) -> Database:
    options = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, url, options | dict(args.jdbc_option), args.connections)


def _build_source(spark: SparkSession, args: Namespace, place: str) -> Source:
    return (
        database_source(_build_database(spark, args, place))
        if place.startswith("jdbc:")
        else folder_source(spark, place)
    )


def _load_to_database(spark: SparkSession, args: Namespace, run: ReportRun) -> None:
    if args.database:
        run.load(_build_database(spark, args, args.database))


def _write(args: Namespace, rows: DataFrame) -> None:
    if args.format == "csv":
        write_delimited(rows, args.output)
    else:
        rows.write.parquet(args.output)


def _build_parent_parser(**flags: dict) -> ArgumentParser:
    """A set of options that several commands share."""
    shared = ArgumentParser(add_help=False)
    for name, settings in flags.items():
        shared.add_argument(f"--{name.replace('_', '-')}", **settings)
    return shared


def build_parser() -> ArgumentParser:
    """One subcommand per job."""
    day = {"type": date.fromisoformat, "metavar": "DAY"}
    through = _build_parent_parser(
        through={**day, "help": "last day of the run (today)"}
    )
    window = _build_parent_parser(
        start={**day, "help": f"first day of the window ({PROGRAMME_START})"},
        cutoff={**day, "help": "last day of enrolment, if not --through"},
        monitoring={**day, "help": "last day of follow-up, if not --through"},
        as_of={**day, "help": "day on which ages are taken, if not --through"},
    )
    loose = _build_parent_parser(
        loose_text={
            "action": "store_true",
            "help": "match ids and places whatever their case",
        }
    )
    folder = _build_parent_parser(
        records={"required": True, "help": "folder of source tables"}
    )
    target = _build_parent_parser(
        target={"required": True, "help": "folder in which the job keeps its tables"}
    )
    output = _build_parent_parser(
        output={"required": True, "help": "new folder to write"}
    )
    layout = _build_parent_parser(
        format={"choices": ("parquet", "csv"), "default": "parquet"}
    )
    database = _build_parent_parser(
        database={"metavar": "URL", "help": "JDBC URL of a database to load as well"},
        jdbc_option={
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("NAME", "VALUE"),
        },
        connections={
            "type": int,
            "default": 16,
            "help": "most connections to one database (%(default)s)",
        },
    )
    named = _build_parent_parser(
        facilities={"nargs": "+", "required": True, "metavar": "NAME"}
    )
    dates = (window, through)
    records = (folder, loose)

    parser = ArgumentParser(
        prog="kintrace",
        description="Contact-tracing line lists and analytics on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], *options: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=options, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    syncing = command(sync, named, target, database, loose, *dates)
    syncing.add_argument(
        "--source",
        required=True,
        help="JDBC URL or folder, with {facility} for the name",
    )
    syncing.add_argument(
        "--org-units",
        required=True,
        help="CSV or Parquet list of facilities and districts",
    )
    lifetime = syncing.add_mutually_exclusive_group()
    lifetime.add_argument(
        "--staging", help="new folder in which to keep the gathered records"
    )
    lifetime.add_argument(
        "--every-day",
        action="store_true",
        help="keep running, and remove each superseded report",
    )
    syncing.add_argument(
        "--deadline",
        type=float,
        metavar="SECONDS",
        help="give up on a source after this long",
    )
    command(report, *records, target, database, *dates).add_argument(
        "--facilities", nargs="+", metavar="NAME"
    )
    command(deidentify, target).add_argument("--smallest-group", type=int, default=5)
    command(reload, *records, target, named, *dates)
    command(resume, *records, target, *dates).add_argument(
        "--facilities-per-step", type=int, default=10
    )
    command(merge, *records, target, *dates)
    command(answers, *records, target, through)
    command(handouts, *records, output, *dates)
    command(validate, *records, output)
    loading = command(load_text, output)
    loading.add_argument("table", choices=CLINICAL_TABLES)
    loading.add_argument("dump", help="file or folder of files")
    taking = command(intake, target)
    taking.add_argument("table", choices=CLINICAL_TABLES)
    taking.add_argument("deliveries", help="folder of delivered Parquet files")
    streaming = command(stream, *records, target, *dates)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--arrivals", help="folder to watch, if not the records' own obs table"
    )
    streaming.add_argument(
        "--changes",
        help="folder to watch for edits, voidings and deletions of observations",
    )
    streaming.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )
    streaming.add_argument("--files-per-batch", type=int)
    command(export, output, layout).add_argument(
        "table", help="a table's folder, such as TARGET/report"
    )
    listing = command(unused)
    listing.add_argument("target", help="a job's target folder, or one table's")
    listing.add_argument(
        "--unfinished",
        action="store_true",
        help="also refuse and list writes that may be under way",
    )
    queries = discover_queries(READ_ONLY_PACKAGES)
    querying = command(query, folder, output, layout, *dates)
    querying.add_argument("name", choices=queries, metavar="NAME")
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Progress goes to standard error and never holds patient values."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("kintrace").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (NoSourceReadable, Overtaken) as error:
        raise SystemExit(str(error)) from error
