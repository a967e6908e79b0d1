"""Tests for physical plan properties that determine scalability on a large cluster."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kintrace import codes, read_records
from kintrace.analytics import workers
from kintrace.dates import STANDARD_DATES
from kintrace.definitions import render_sql_definition
from kintrace.operators.joins import skew_join
from kintrace.operators.shape import conform_to_schema
from kintrace.plans.line_list import contact_line_list
from kintrace.plans.report import build_report_rows
from kintrace.quality import observations
from tests.clinic import Clinic, write_records
from tests.comparison import assert_matches_sql, count_shuffled_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def report(spark, sample, as_if_large, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    return build_report_rows(
        read_records(spark, sample("sf0.001")).of_facilities(["a", "b"]), STANDARD_DATES
    )


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def test_report_plan_avoids_unscalable_operators(report, plan_of):
    assert (
        re.findall("Broadcast|Cartesian|Window|Python|SinglePartition", plan_of(report))
        == []
    )


def test_obs_is_scanned_five_times_with_predicate_pushdown_and_column_pruning(
    report, plan_of
):
    obs_scans = find_file_scans(plan_of(report), "obs")
    assert len(obs_scans) == 5
    assert all(
        "In(us, [a,b])" in scan and "date_created" not in scan for scan in obs_scans
    )
    assert sum("EqualTo(voided,0)" in scan for scan in obs_scans) == 4


def test_source_tables_of_unselected_columns_are_not_scanned(report, plan_of):
    plan = plan_of(report.select("us", "conviventePersonId", "hivTestResultAfter"))
    assert len(find_file_scans(plan, "obs")) == 2
    for table_name in (
        "person_name",
        "patient_identifier",
        "person_address",
        "person_attribute",
        "user_account",
    ):
        assert find_file_scans(plan, table_name) == []


def test_shuffle_size_does_not_scale_with_tested_non_contacts(
    spark, sample, configure, as_if_large
):
    threshold_key = (
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    )
    configure({"spark.sql.adaptive.enabled": "false", threshold_key: "0"})
    records = read_records(spark, sample("sf0.001"))
    shuffle_counts = []
    for num_non_contacts in (10, 200_000):
        tested_df = spark.range(num_non_contacts).selectExpr(
            *[
                "-1 - id AS obs_id",
                "-1 - id AS person_id",
                f"'{records.facility_names()[0]}' AS us",
                "0 AS voided",
            ],
            f"explode(array({codes.HIV_TESTS[0]}, {codes.TREATMENT_START})) AS concept_id",
            "'2024-06-01' AS obs_datetime",
        )
        obs_df = records.obs.union(conform_to_schema(tested_df, records.obs.schema))
        line_list_df = contact_line_list(records.replacing(obs=obs_df), STANDARD_DATES)
        shuffle_counts.append(count_shuffled_rows(line_list_df))
    assert 0 < shuffle_counts[0] <= shuffle_counts[1] < shuffle_counts[0] + 100
    assert_matches_sql(
        line_list_df, render_sql_definition("contact_line_list"), sample("sf0.001")
    )


def test_shuffle_size_does_not_scale_with_registered_population(
    spark, messy_folder, configure, as_if_large
):
    threshold_key = (
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    )
    configure({"spark.sql.adaptive.enabled": "false", threshold_key: "0"})
    records = read_records(spark, messy_folder)
    shuffle_counts = []
    table_names = (
        "person",
        "person_name",
        "patient_identifier",
        "person_address",
        "person_attribute",
    )
    id_columns = (
        "person_id",
        "patient_id",
        "person_name_id",
        "patient_identifier_id",
        "person_address_id",
    )
    for num_non_contacts in (10, 100_000):
        registered_df = spark.range(num_non_contacts).selectExpr(
            *[f"-1000 - id AS {name}" for name in id_columns],
            *[
                f"'{records.facility_names()[0]}' AS us",
                "0 AS voided",
                "0 AS patient_voided",
            ],
            *[f"{codes.PHONE_ATTRIBUTE} AS person_attribute_type_id", "id AS value"],
        )
        tables = {name: records.table(name) for name in table_names}
        expanded_tables = {
            name: df.union(conform_to_schema(registered_df, df.schema))
            for name, df in tables.items()
        }
        line_list_df = contact_line_list(
            records.replacing(**expanded_tables), STANDARD_DATES
        )
        shuffle_counts.append(count_shuffled_rows(line_list_df))
    assert 0 < shuffle_counts[0] <= shuffle_counts[1] < shuffle_counts[0] + 100
    assert_matches_sql(
        line_list_df, render_sql_definition("contact_line_list"), messy_folder
    )


def test_skew_join_splits_hot_key_when_regular_join_cannot(
    spark, configure, as_if_large, plan_of
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 200_000, 1, 10).withColumn(
        "key", when(col("id") % 20 == 0, col("id")).otherwise(0)
    )
    lookup_df = (
        spark.range(200_000).groupBy((col("id") - col("id") % 2).alias("key")).count()
    )
    totals = []
    for joined_df, expect_split in (
        (skewed_df.join(lookup_df, "key"), False),
        (skew_join(skewed_df, lookup_df, ["key"]), True),
    ):
        totals_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        totals.append(sorted(totals_df.collect()))
        assert ("skew=true" in plan_of(totals_df)) == expect_split
    assert totals[0] == totals[1]


def test_worker_attribution_avoids_join_explosion_for_shared_contact(
    spark, tmp_path, monkeypatch
):
    clinic = Clinic("a").person(999)
    shared_contact_id = 999
    days = [str(STANDARD_DATES.start + timedelta(n)) for n in range(425)]
    for i, test_date in enumerate(days):
        clinic.tested(
            test_date, codes.NEGATIVE if i % 7 else codes.POSITIVE, shared_contact_id
        )
    for patient_id in range(60):
        clinic.person(patient_id).form(patient_id, "2024-01-01").link(
            patient_id, shared_contact_id
        )
        clinic.allocate(
            days[patient_id * 5], f"w{patient_id % 3}", patient_id
        ).allocate(days[patient_id * 5 + 4], "pool", patient_id)
    folder = write_records(tmp_path, [clinic])
    joins = []

    def skew_join_spy(df, lookup, keys):
        joins.append((skew_join(df, lookup, keys), keys))
        return skew_join(df, lookup, keys)

    monkeypatch.setattr(workers, "skew_join", skew_join_spy)
    credited_df = workers.tests_credited_to_workers(
        read_records(spark, folder), STANDARD_DATES
    )
    assert_matches_sql(
        credited_df, render_sql_definition("tests_credited_to_workers"), folder
    )
    assert (
        max(
            row["count"]
            for joined_df, keys in joins
            for row in joined_df.groupBy(keys).count().collect()
        )
        <= 8
    )


def test_obs_validation_uses_hash_joins_without_sorting(
    spark, messy_folder, tmp_path, as_if_large, plan_of, monkeypatch
):
    monkeypatch.setattr(observations, "write_screened", lambda df, *_: df)
    plan = plan_of(
        observations.validate_obs(read_records(spark, messy_folder), str(tmp_path))
    )
    assert plan.count("ShuffledHashJoin") == plan.count("BuildRight") == 2
    assert "Sort" not in plan
