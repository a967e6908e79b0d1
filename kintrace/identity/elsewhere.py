"""Find people on the report with visits at other facilities, which their own facility's records do not show."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    struct,
    when,
)

from kintrace.dates import ReportDates
from kintrace.functions.calendar import day_of, descending_time_key, in_date_range
from kintrace.functions.observations import is_not_voided
from kintrace.identity.masters import cross_facility_identities
from kintrace.operators.joins import skew_join
from kintrace.plans.followup import get_first_positives
from kintrace.plans.report import build_report_rows
from kintrace.schemas import PERSON_KEY
from kintrace.sources.records import Records
from kintrace.storage.workspace import materialize

_IDENTITY_KEY = ["master_patient_id", "master_us"]


def seen_at_other_facilities(records: Records, dates: ReportDates) -> DataFrame:
    """Return the latest visit at another facility for each index patient or contact whose master identity has one.

    `moved` is true if they were last seen at the other facility, and `positive_elsewhere` is the date of their first
    positive test at any other facility. Each identity is pre-aggregated to one entry per facility, which avoids a
    quadratic join when many records share a card number.
    """
    cross_facility_df = materialize(_get_cross_facility_records(records, dates))
    visit = struct(
        descending_time_key("last_seen").alias("recency"),
        "us",
        "person_id",
        "last_seen",
    )
    latest_visit = F.min(when(col("last_seen").isNotNull(), visit))
    identities_df = (
        cross_facility_df.groupBy(*_IDENTITY_KEY, "us")
        .agg(latest_visit.alias("visit"), F.min("positive_on").alias("positive_on"))
        .groupBy(_IDENTITY_KEY)
        .agg(collect_list(struct("us", "visit", "positive_on")).alias("facilities"))
    )
    other_facilities = F.filter(
        "facilities", lambda facility: facility["us"] != col("us")
    )
    people_df = _get_person_roles(build_report_rows(records, dates)).join(
        cross_facility_df, PERSON_KEY
    )
    return (
        skew_join(people_df, identities_df, _IDENTITY_KEY)
        .withColumns(
            {
                "visit": array_min(other_facilities["visit"]),
                "positive_elsewhere": array_min(other_facilities["positive_on"]),
            }
        )
        .where(col("visit").isNotNull())
        .select(
            "us",
            "person_id",
            "role",
            col("visit.us").alias("other_us"),
            col("visit.person_id").alias("other_patient_id"),
            col("visit.last_seen").alias("last_seen_elsewhere"),
            col("last_seen").alias("last_seen_here"),
            coalesce(col("last_seen") < col("visit.last_seen"), lit(True)).alias(
                "moved"
            ),
            "positive_elsewhere",
        )
    )


def _get_person_roles(report_df: DataFrame) -> DataFrame:
    def build_role_struct(id_column: str, role: str) -> Column:
        return struct(col(id_column).alias("person_id"), lit(role).alias("role"))

    exploded_roles = inline(
        array(
            build_role_struct("patient_id", "index"),
            build_role_struct("conviventePersonId", "contact"),
        )
    )
    role = when(F.min("role") == F.max("role"), F.min("role")).otherwise("both")
    return (
        report_df.select("us", exploded_roles)
        .groupBy(PERSON_KEY)
        .agg(role.alias("role"))
    )


def _get_cross_facility_records(records: Records, dates: ReportDates) -> DataFrame:
    """Return the records of multi-facility identities with last visit (`last_seen`) and first positive (`positive_on`)."""
    visits_df = records.encounter.where(
        is_not_voided() & in_date_range("encounter_datetime", last=dates.monitoring)
    )
    last_visits_df = visits_df.groupBy(col("patient_id").alias("person_id"), "us").agg(
        F.max("encounter_datetime").alias("last_seen")
    )
    return (
        cross_facility_identities(records.patient_identifier)
        .where(col("facilities") > 1)
        .withColumnRenamed("patient_id", "person_id")
        .join(last_visits_df, PERSON_KEY, "left")
        .join(
            get_first_positives(records.obs, None, dates.monitoring), PERSON_KEY, "left"
        )
        .select(
            *PERSON_KEY,
            *_IDENTITY_KEY,
            "last_seen",
            day_of("first_positive").alias("positive_on")
        )
    )
