"""Daily job that ingests the facility sources, publishes the report and keeps a persistent log of every run."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kintrace import schemas
from kintrace.dates import ReportDates
from kintrace.jobs.publication import Publication, ReportRun
from kintrace.jobs.report_run import compute_report
from kintrace.sources.ingest import Deadlines, Ingested, Source, ingest
from kintrace.sources.records import table_path
from kintrace.storage.history import Overtaken
from kintrace.storage.targets import remove_superseded
from kintrace.storage.workspace import scratch_folder, scratch_scope

log = logging.getLogger(__name__)

# Polling interval while waiting for the next day.
_CLOCK_SECONDS = 60


class NoSourceReadable(RuntimeError):
    """Raised when none of a run's sources can be read. The run is logged, and the previous report stays in place."""


def stage_sources(
    sources: Mapping[str, Source],
    org_units: DataFrame,
    staging: str,
    deadlines: Deadlines = None,
) -> Ingested:
    """Stage every readable source, including dictionary tables, so that any query can run over `staging`."""
    tables = (*schemas.CLINICAL_TABLES, "facility")
    ingested = ingest(
        org_units.sparkSession, sources, staging, tables, deadlines=deadlines
    )
    org_units.write.parquet(table_path(staging, "org_units"))
    return ingested


def run_daily_sync(
    sources: Mapping[str, Source],
    org_units: DataFrame,
    target: str,
    clock: Callable[[], date] = date.today,
    get_report_dates: Callable[[date], ReportDates] = ReportDates.through,
    staging: str | None = None,
    loose_text: bool = False,
    deadlines: Deadlines = None,
) -> ReportRun:
    """Re-ingest every source and publish the report for the date given by `clock`, with its audit and log entry.

    `clock` is called once. A facility that fails or times out is skipped; if no source can be read,
    `NoSourceReadable` is raised. If a concurrent run publishes first, `Overtaken` is raised and nothing
    changes. Without a `staging` folder, the staged records last only for the lifetime of the application.
    """
    spark, run_date = org_units.sparkSession, clock()
    publication = Publication(spark, target)
    staged = stage_sources(
        sources, org_units, staging or scratch_folder(spark, "staging"), deadlines
    )
    records = staged.records.with_loose_text_keys() if loose_text else staged.records
    run = compute_report(records, get_report_dates(run_date), staged.failures)
    run = replace(run, run_date=run_date, ok=len(staged.failures) < len(sources))
    publication.publish(run)
    if not run.ok:
        raise NoSourceReadable(
            f"none of the {len(sources)} sources could be read on {run_date}"
        )
    return run


def every_day(
    spark: SparkSession,
    job: Callable[[date], object],
    target: str,
    clock: Callable[[], date] = date.today,
) -> Iterator[date]:
    """Run `job` immediately and whenever `clock` returns a new date, yielding the date after each run.

    Because a single process writes every report, each run can delete the previous report as well as its own scratch
    tables. A day with no readable source or with a commit conflict is logged and skipped.
    """
    last_run_date = None
    while True:
        if (today := clock()) == last_run_date:
            time.sleep(_CLOCK_SECONDS)
            continue
        try:
            with scratch_scope(spark):
                job(today)
        except (NoSourceReadable, Overtaken) as error:
            log.error("no report was published on %s: %s", today, error)
        remove_superseded(spark, target)
        yield (last_run_date := today)
