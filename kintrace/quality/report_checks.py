"""Data quality checks on the final line list and report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    sha2,
    struct,
)

from kintrace.functions.outcomes import accepted, offered, tested
from kintrace.functions.text import true_names_array
from kintrace.operators.numbering import add_group_row_number

# Maximum lengths, in characters, of the report's free-text columns in existing destination tables.
DESTINATION_WIDTHS = {
    "relacionamentoComIndice": 50,
    "allocatedToUserName": 255,
    "allocatedToPersonName": 152,
    "personContactName": 152,
    "personIndexName": 152,
    "personContactGender": 50,
    "personIndexGender": 50,
    "nidIndex": 50,
    "telefone": 50,
    "us": 255,
    "distrito": 255,
}


def find_width_violations(
    report: DataFrame, widths: Mapping[str, int] = DESTINATION_WIDTHS
) -> DataFrame:
    """Find report values that exceed their destination column width. Returns their lengths, not the values."""
    length_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(width).alias("max_length"),
            length(name).alias("actual_length"),
        )
        for name, width in widths.items()
    ]
    column_lengths = report.select(
        "us", "conviventePersonId", inline(array(*length_structs))
    )
    return column_lengths.where(col("actual_length") > col("max_length"))


def cascade_inconsistencies(line_list: DataFrame) -> DataFrame:
    """Return one row per contact and inconsistency in their follow-up steps."""
    accepted_before_offer = col("obsTesteAcceptedDate") < col("obsTesteOferedDate")
    issues = {
        "accepted_without_offer": accepted() & ~offered(),
        "tested_without_acceptance": tested() & ~accepted(),
        "accepted_before_offer": accepted() & offered() & accepted_before_offer,
        "tested_before_allocation": tested()
        & (col("hivTestDateAfter") < col("allocationDate")),
        "own_contact": col("patient_id") == col("conviventePersonId"),
    }
    issue = explode(true_names_array(issues)).alias("issue")
    return line_list.select("us", "conviventePersonId", issue, "patient_id")


def chart_audit_sample(
    line_list: DataFrame, sampling_interval: int = 20, salt: str = "audit"
) -> DataFrame:
    """Sample one in `sampling_interval` contacts, rounded up, per facility and test outcome for a paper chart audit.

    Selects the contacts with the smallest SHA-256 of 'salt|facility|contact id', so an auditor can reproduce
    the sample without this library. Weights sum to the stratum size.
    """
    output_columns = ["us", "conviventePersonId", "patient_id", "hivTestResultAfter"]
    sample_hash = sha2(concat_ws("|", lit(salt), "us", "conviventePersonId"), 256)
    return (
        add_group_row_number(
            line_list.select(*output_columns, sample_hash.alias("ticket")),
            ["us", "hivTestResultAfter"],
            ["ticket"],
        )
        .withColumn("sample_size", ceil(col("group_size") / sampling_interval))
        .where(col("position") <= col("sample_size"))
        .select(*output_columns, col("group_size").alias("stratum_size"), "sample_size")
        .withColumn("weight", col("stratum_size") / col("sample_size"))
    )
