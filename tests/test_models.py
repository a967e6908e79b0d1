"""Tests for model accuracy on holdout data and for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from kintrace import codes, read_records, schemas
from kintrace.analytics.workers import caseload_counts
from kintrace.functions.calendar import month_range
from kintrace.models.contact_risk import predict_not_found_risk, predict_positivity_risk
from kintrace.models.forecast import forecast_allocations
from kintrace.models.worker_segments import SHARE_COLUMNS, segment_workers
from kintrace.operators.shape import conform_to_schema
from kintrace.plans.queries import contact_line_list
from kintrace.storage.workspace import materialize
from tests.clinic import Clinic, write_records
from tests.comparison import collect_row_counts, table

WINTER_MONTHS = month_range(date(2024, 12, 1), date(2025, 2, 1))


@pytest.fixture(scope="module")
def line_list(spark, sample):
    return materialize(contact_line_list(spark, sample("sf0.1")))


def area_under_roc(scored: pd.DataFrame) -> float:
    positives, negatives = (
        scored.score[scored.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_positivity_model_is_accurate_without_holdout_label_leakage(line_list):
    scores = predict_positivity_risk(line_list)
    scored = scores.contacts.orderBy("us", "conviventePersonId").toPandas()
    holdout = scored[scored.split == "holdout"]
    assert len(scored) == line_list.count()
    assert scored.score.between(0, 1).all()
    assert area_under_roc(holdout) >= 0.68
    assert scores.quality.area_under_roc == pytest.approx(
        area_under_roc(holdout), abs=0.005
    )
    assert holdout.score.mean() == pytest.approx(holdout.label.mean(), abs=0.05)

    altered_result = when(col("patient_id") % 5 == 0, codes.POSITIVE).otherwise(
        col("hivTestResultIdAfter")
    )
    rescored_df = predict_positivity_risk(
        line_list.withColumn("hivTestResultIdAfter", altered_result)
    ).contacts
    np.testing.assert_allclose(
        rescored_df.orderBy("us", "conviventePersonId").toPandas().score,
        scored.score,
        atol=1e-6,
    )


def test_not_found_model_generalizes_to_later_quarter(line_list):
    scored = predict_not_found_risk(
        line_list, date(2024, 9, 30), date(2024, 12, 31)
    ).contacts.toPandas()
    assert (scored.label.isna() == (scored.split == "unlabelled")).all()
    assert area_under_roc(scored[scored.split == "holdout"]) >= 0.65


def test_not_found_model_learns_synthetic_signal_and_scores_edge_cases(spark):
    schema = "conviventePersonId int, allocationDate date, telefone string, notFoundReason string, us string"
    train_date = date(2024, 4, 1)
    holdout_date = date(2024, 11, 1)
    labelled_rows = [
        (
            n,
            holdout_date if n > 150 else train_date,
            *(("1", None) if n % 3 else (None, "Viajou")),
            "a",
        )
        for n in range(200)
    ]
    edge_cases = [
        (200, None, None, None, "never seen"),
        (201, date(2025, 1, 1), "", "Viajou", ""),
    ]
    line_list_df = conform_to_schema(
        table(spark, labelled_rows + edge_cases, schema), schemas.LINE_LIST
    )
    scores = predict_not_found_risk(line_list_df, date(2024, 9, 30), date(2024, 12, 31))
    without_phone, with_phone = (
        scores.contacts.where("split = 'unlabelled'")
        .orderBy("conviventePersonId")
        .collect()
    )
    assert (scores.quality.rows, scores.quality.area_under_roc) == (49, 1)
    assert 0 < with_phone.score < without_phone.score < 1


@pytest.mark.parametrize("result", [codes.NEGATIVE, None])
def test_scores_are_constant_without_both_classes(line_list, result):
    scores = predict_positivity_risk(
        line_list.withColumn("hivTestResultIdAfter", lit(result).cast("int"))
    )
    ((score,),) = scores.contacts.select("score").distinct().collect()
    assert 0 <= score <= 1
    assert scores.quality.area_under_roc is None


def test_workers_are_assigned_to_nearest_centroid(line_list):
    workers = segment_workers(caseload_counts(line_list)).toPandas()
    points = workers[list(SHARE_COLUMNS)].to_numpy()
    centroids = workers.groupby("segment")[list(SHARE_COLUMNS)].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), workers.segment]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.02
    assert (assigned_distances**2).sum() <= 0.55 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    schema = "us string, allocatedToUserName string, contacts int, offered int, tested int, not_found int"
    caseloads_df = table(
        spark,
        [("a", None, 2, 1, 1, 0), ("a", "", 4, 2, 2, 0), ("b", "x", 1, 1, 1, 1)],
        schema,
    )
    assert set(
        collect_row_counts(segment_workers(caseloads_df).select("us", "segment"))
    ) == {("a", 0), ("b", 1)}
    assert segment_workers(caseloads_df.limit(0)).collect() == []


def test_forecast_error_is_within_20_percent_without_future_leakage(spark, sample):
    records = read_records(spark, sample("sf0.1"))
    forecast = (
        forecast_allocations(records, WINTER_MONTHS).orderBy("us", "period").toPandas()
    )
    assert (
        forecast.forecast - forecast.actual
    ).abs().sum() <= 0.2 * forecast.actual.sum()
    history_only_df = forecast_allocations(
        records.replacing(obs=records.obs.where("obs_datetime < '2024-11-21'")),
        WINTER_MONTHS,
    )
    np.testing.assert_allclose(
        history_only_df.orderBy("us", "period").toPandas().forecast, forecast.forecast
    )


def test_forecast_clips_declining_trend_at_zero(spark, tmp_path):
    declining_clinic = Clinic("shrinking")
    new_clinic = Clinic("new").allocate("2024-12-05", "w")
    for month, num_patients in ((9, 7), (10, 5), (11, 3)):
        for patient_id in range(num_patients):
            declining_clinic.allocate(f"2024-{month:02}-05", "w", patient_id)
    forecast_df = forecast_allocations(
        read_records(spark, write_records(tmp_path, [declining_clinic, new_clinic])),
        WINTER_MONTHS,
    )
    assert [
        row.forecast for row in forecast_df.orderBy("us", "period").collect()
    ] == pytest.approx([0, 0, 0, 1, 0, 0])
