"""Contact counts per index patient and contact attrition through the line list eligibility rules."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from kintrace import codes
from kintrace.dates import ReportDates
from kintrace.functions import outcomes
from kintrace.functions.text import join_true_names
from kintrace.plans import eligibility
from kintrace.plans.contacts import join_links
from kintrace.plans.followup import get_followup_tests
from kintrace.plans.forms import index_cases
from kintrace.plans.line_list import index_priority_order
from kintrace.schemas import CONTACT_KEY, PATIENT_KEY
from kintrace.sources.records import Records
from kintrace.storage.workspace import materialize


def _contact_counts(records: Records, dates: ReportDates) -> DataFrame:
    """Count named, eligible, listed, tested and positive contacts for each enrolled index patient."""
    cases = materialize(eligibility.get_enrolled_cases(records, dates))
    pairs = materialize(
        eligibility.assess_link_eligibility(cases, records, dates)
        .groupBy(*CONTACT_KEY, "patient_id", "data_aceita")
        .agg(bool_or("qualifies").alias("qualifies"))
    )
    named_counts = pairs.groupBy(PATIENT_KEY).agg(
        count("*").alias("named_contacts"),
        count_if("qualifies").alias("eligible_contacts"),
    )
    listed_counts = (
        pairs.where("qualifies")
        .groupBy(CONTACT_KEY)
        .agg(F.min(struct(*index_priority_order()))["patient_id"].alias("patient_id"))
        .join(
            get_followup_tests(records.obs, dates).withColumnsRenamed(
                eligibility.CONTACT_COLUMN_MAPPING
            ),
            CONTACT_KEY,
            "left",
        )
        .groupBy(PATIENT_KEY)
        .agg(count("*").alias("listed_contacts"), *outcomes.result_counts())
    )
    count_cols = [
        "named_contacts",
        "eligible_contacts",
        "listed_contacts",
        "tested",
        "positive",
    ]
    return (
        cases.join(named_counts, PATIENT_KEY, "left")
        .join(listed_counts, PATIENT_KEY, "left")
        .fillna(0, count_cols)
    )


def index_case_roster(records: Records, dates: ReportDates) -> DataFrame:
    """Return every enrolled index patient with contact counts, including patients with no named contacts."""
    return _contact_counts(records, dates).select(
        "us",
        "patient_id",
        "enrolled_on",
        "data_aceita",
        "named_contacts",
        "eligible_contacts",
        "listed_contacts",
    )


def origin_service_yield(records: Records, dates: ReportDates) -> DataFrame:
    """Count contacts and new positives by the index patient's service and test site. Shared contacts count once."""
    return (
        _contact_counts(records, dates)
        .groupBy("indexOrigemCi", "local_teste")
        .agg(
            count("*").alias("index_patients"),
            count_if(col("named_contacts") == 0).alias("without_contacts"),
            F.sum("listed_contacts").alias("contacts"),
            F.sum("tested").alias("tested"),
            F.sum("positive").alias("positive"),
        )
        .withColumn("positives_per_index", col("positive") / col("index_patients"))
    )


def eligibility_attrition(records: Records, dates: ReportDates) -> DataFrame:
    """Count contacts remaining at each eligibility stage per facility. A contact passes if any of their links does."""
    is_enrolled = col("registered") & col("enrolled_on").isNotNull()
    stages = {
        "linked": lit(True),
        "registered": col("registered"),
        "enrolled": is_enrolled,
        "needs_test": is_enrolled & eligibility.needs_test(),
        "eligible": is_enrolled & col("qualifies"),
    }
    stage_counts = (
        eligibility.assess_link_eligibility(
            eligibility.index_patients(records, dates), records, dates
        )
        .groupBy(CONTACT_KEY)
        .agg(*[bool_or(condition).alias(stage) for stage, condition in stages.items()])
        .groupBy("us")
        .agg(*[count_if(stage).alias(stage) for stage in stages])
    )
    return records.facility.select("us").join(stage_counts, "us", "left").fillna(0)


def shared_contacts(records: Records, cutoff: date) -> DataFrame:
    """Find contacts named by multiple index patients. The line list shows each under only one of them."""
    link_types = {f"type_{link}": link for link in sorted(codes.TRACED_LINKS)}
    return (
        join_links(index_cases(records, cutoff), records)
        .where(col("patient_id") != col("conviventePersonId"))
        .groupBy(*CONTACT_KEY, "patient_id", "data_aceita")
        .agg(
            *[
                bool_or(col("relationship") == link).alias(name)
                for name, link in link_types.items()
            ]
        )
        .groupBy("us", "conviventePersonId")
        .agg(
            count("*").alias("index_patients"),
            count_if(f"type_{codes.PARTNER_LINK}").alias("partner_indexes"),
            F.min("data_aceita").alias("first_named"),
            F.max("data_aceita").alias("last_named"),
            join_true_names(
                {str(link): bool_or(name) for name, link in link_types.items()}
            ).alias("link_types"),
        )
        .where(col("index_patients") > 1)
    )
