"""Queries that run each job over a folder of records, write to a scratch target and return its contents."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kintrace import schemas
from kintrace.dates import STANDARD_DATES, ReportDates
from kintrace.jobs import facility_loads, latest_answers
from kintrace.jobs.deidentify import export_deidentified
from kintrace.jobs.line_list_merge import line_list_table, merge_line_list
from kintrace.operators.shape import create_empty_table, union_by_name
from kintrace.plans.eligibility import get_eligible_pairs
from kintrace.plans.line_list import contact_line_list
from kintrace.plans.report import build_run_audit
from kintrace.sources.records import read_records
from kintrace.storage.history import Overtaken
from kintrace.storage.workspace import materialize, scratch_folder

OCTOBER_CLOSE = ReportDates.through(date(2024, 10, 20))
YEAR_END = ReportDates.through(date(2024, 12, 31))
PRE_PROGRAMME_DATES = ReportDates.through(date(2023, 12, 31))
MONTH_ENDS = (date(2024, 12, 31), date(2025, 1, 31), date(2025, 2, 28))

# Subset of report columns sufficient to identify which run produced a row.
SUMMARY_COLUMNS = [
    "us",
    "conviventePersonId",
    "patient_id",
    "allocationDate",
    "hivTestResultAfter",
    "periodo_alocacao",
    "distrito",
]


def report_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report after a run is interrupted halfway, with one facility uncommitted, and restarted twice."""
    records = read_records(spark, folder)
    table = facility_loads.facility_report_table(spark, scratch_folder(spark, "report"))
    interrupted_attempt = facility_loads.Attempt(table, records, STANDARD_DATES)
    facilities = interrupted_attempt.unfinished()
    midpoint = len(facilities) // 2
    interrupted_attempt.finish(facilities[:midpoint])
    interrupted_attempt.write(facilities[midpoint : midpoint + 1])
    for _ in range(2):
        facility_loads.Attempt(table, records, STANDARD_DATES).finish_all()
    return table.read().select(*SUMMARY_COLUMNS, "attempt")


def report_facility_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-end report after reloading two facilities: one with newer rows and one that now has none."""
    records = read_records(spark, folder)
    table = facility_loads.facility_report_table(spark, scratch_folder(spark, "report"))
    facility_loads.load_all_facilities(table, records, YEAR_END)
    for facility, dates in zip(
        records.facility_names(), (STANDARD_DATES, PRE_PROGRAMME_DATES)
    ):
        facility_loads.reload_facilities(table, records, dates, [facility])
    return table.read().select(*SUMMARY_COLUMNS, "run_date")


def line_list_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log from merging the current line list into the October snapshot."""
    records = read_records(spark, folder)
    target = scratch_folder(spark, "line-list")
    line_list_table(spark, target).replace(contact_line_list(records, OCTOBER_CLOSE))
    return merge_line_list(contact_line_list(records, STANDARD_DATES), target)


def latest_obs_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest answer per person and question after a year-end full load and monthly upserts."""
    obs = read_records(spark, folder).obs
    table = latest_answers.latest_answers_table(spark, scratch_folder(spark, "answers"))
    for month_end in MONTH_ENDS:
        latest_answers.upsert_latest_answers(table, obs, month_end)
    return table.read()
