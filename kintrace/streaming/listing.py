"""Build line list rows from stored facts and links, using the same rules as the batch plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from kintrace import schemas
from kintrace.dates import ReportDates
from kintrace.functions.calendar import age_in_years, in_date_range
from kintrace.functions.text import full_name
from kintrace.operators.joins import skew_join
from kintrace.operators.shape import union_by_name
from kintrace.plans import eligibility, followup, forms, line_list, people
from kintrace.plans.allocations import get_allocation_days
from kintrace.schemas import PATIENT_KEY, PERSON_KEY
from kintrace.streaming.facts import PERSON, REGISTRATION_COLUMNS


class LineListRules:
    """Line list rules for one set of report dates. Expressions are built once and reused across that day's batches."""

    def __init__(self, dates: ReportDates):
        self._is_due = (col("kind") == PERSON) & (col("due") <= dates.monitoring)
        self._is_filled_in = in_date_range("encounter_datetime", last=dates.cutoff)
        self._is_allocated = in_date_range(
            "allocation.obs_datetime", last=dates.monitoring
        )
        self._patient_facts = [
            *_max_aggregates(
                *REGISTRATION_COLUMNS, *followup.treatment_facts(dates), "last_day"
            ),
            F.min("enrolled_on").alias("enrolled_on"),
            *forms.latest_form_aggregates(),
        ]
        is_patient = col("details.patient_voided") == 0
        self._is_enrolled_case = (
            is_patient & forms.is_index_case() & (col("enrolled_on") <= dates.cutoff)
        )
        self._patient_columns = _patient_columns(dates)

        rules = eligibility.rules()
        self._contact_facts = [
            *_max_aggregates("details", "name", *line_list.contact_facts(dates)),
            *line_list.preferred_link_aggregates(rules, ["patient"]),
        ]
        self._contact_columns = (
            line_list.contact_columns()
            | _build_demographic_columns("personContact", dates)
        )
        self._chosen = line_list.best_eligible_link(rules)
        self._closing = line_list.final_columns()

    def rows(
        self, links: DataFrame, facts: DataFrame, worker_accounts: DataFrame
    ) -> DataFrame:
        """Return the line list rows for eligible contacts.

        `links` must contain every link of each contact, and `facts` every fact for both ends of those links.
        """
        pairs = skew_join(links, self._patients(facts, worker_accounts), PATIENT_KEY)
        return (
            union_by_name([facts.where(self._is_due), pairs])
            .groupBy(col("person_id").alias("conviventePersonId"), "us")
            .agg(*self._contact_facts)
            .withColumns(self._contact_columns)
            .withColumn("chosen", self._chosen)
            .where("details IS NOT NULL AND chosen IS NOT NULL")
            .selectExpr("*", "chosen.*", "chosen.patient.*")
            .withColumns(self._closing)
            .to(schemas.LINE_LIST)
        )

    def _patients(self, facts: DataFrame, worker_accounts: DataFrame) -> DataFrame:
        """Return one row per enrolled index patient, with their line list columns in the `patient` struct."""
        allocations = facts.where(self._is_allocated).selectExpr(
            *PERSON_KEY, "has_children", "allocation.*"
        )
        allocation_days = get_allocation_days(allocations, worker_accounts).selectExpr(
            *PERSON_KEY, "(allocationDate, worker) AS last_day"
        )
        return (
            union_by_name(
                [
                    facts.where(self._is_due | self._is_filled_in).withColumnRenamed(
                        "subject", "encounter_id"
                    ),
                    allocation_days,
                ]
            )
            .groupBy(PERSON_KEY)
            .agg(*self._patient_facts)
            .where(self._is_enrolled_case)
            .withColumn("patient", self._patient_columns)
            .selectExpr(
                "person_id AS patient_id",
                "us",
                "patient",
                "patient.data_aceita",
                "patient.personIndexAge",
            )
        )


def _max_aggregates(*column_names: str) -> list[Column]:
    return [expr(f"max({name}) AS {name}") for name in column_names]


def _build_demographic_columns(prefix: str, dates: ReportDates) -> dict[str, Column]:
    name = when(col("name.name_stands"), col("name"))
    return {
        f"{prefix}Age": age_in_years("details.birthdate", dates.as_of),
        f"{prefix}Gender": col("details.gender"),
        f"{prefix}Name": full_name(*[name[part] for part in people.NAME_PARTS]),
    }


def _patient_columns(dates: ReportDates) -> Column:
    latest_allocation = when(col("last_day.worker").isNotNull(), col("last_day"))
    columns = _build_demographic_columns("personIndex", dates) | {
        "nidIndex": col("identifier.identifier"),
        "indexAddress": concat_ws(
            "; ", *[f"address.{part}" for part in people.ADDRESS_PARTS]
        ),
        "telefone": col("phone"),
        "artStartDate": followup.treatment_start(),
        "allocationDate": latest_allocation["allocationDate"],
        "allocatedToUserName": latest_allocation["worker"]["username"],
        "allocatedToPersonName": latest_allocation["worker"]["worker_name"],
    }
    return struct(
        "data_aceita",
        *forms.index_case_columns(),
        *[column.alias(name) for name, column in columns.items()],
    )
