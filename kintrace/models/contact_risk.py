"""Risk scores for line-list contacts, trained on the contacts with a known outcome.

Features are limited to what is known before the first visit, so the scores can be used to prioritise that visit.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    substring_index,
    when,
)

from kintrace import codes
from kintrace.functions import outcomes
from kintrace.functions.people import age_band, sex
from kintrace.functions.text import match_key
from kintrace.storage.workspace import materialize

log = logging.getLogger(__name__)

# Feature hashing avoids collecting a vocabulary and needs no special handling for unseen categories.
_NUM_HASH_FEATURES = 2**13
# Prior standard deviation of a category's effect on the log-odds. Rare categories are shrunk towards zero.
_COEFFICIENT_PRIOR_SCALE = 0.2


@dataclass(frozen=True)
class HoldoutMetrics:
    """Evaluation metrics on the holdout set. A metric is None when it cannot be computed."""

    rows: int
    mean_label: float | None
    mean_score: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class RiskScores:
    """Each contact's `split`, `label` and `score`, along with the holdout metrics."""

    contacts: DataFrame
    quality: HoldoutMetrics


def predict_positivity_risk(line_list: DataFrame) -> RiskScores:
    """Predict each contact's probability of testing positive, holding out all contacts of every fifth index patient."""
    label = when(outcomes.tested(), outcomes.positive())
    return score_contacts(line_list, label, held_out=col("patient_id") % 5 == 0)


def predict_not_found_risk(
    line_list: DataFrame, trained_through: date, settled_through: date
) -> RiskScores:
    """Predict the probability that a visit fails. Allocations after `settled_through` are too recent to be labelled."""
    label = when(col("allocationDate") <= settled_through, outcomes.not_found())
    return score_contacts(
        line_list, label, held_out=col("allocationDate") > trained_through
    )


def score_contacts(line_list: DataFrame, label: Column, held_out: Column) -> RiskScores:
    """Fit a logistic regression to the labelled rows that are not `held_out`, and score every row."""
    split = (
        when(label.isNull(), "unlabelled").when(held_out, "holdout").otherwise("train")
    )
    feature_cols = _feature_columns()
    dataset = materialize(
        line_list.select(
            "us",
            "conviventePersonId",
            split.alias("split"),
            label.cast("int").alias("label"),
            *[
                coalesce(value.cast("string"), lit("missing")).alias(name)
                for name, value in feature_cols.items()
            ],
        )
    )
    is_train = col("split") == "train"
    num_train, base_rate = dataset.where(is_train).agg(count("*"), avg("label")).first()
    if base_rate is None or base_rate in (0, 1):
        scored = dataset.withColumn(
            "score", lit(0.5 if base_rate is None else base_rate)
        )
    else:
        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        features = hasher.transform(dataset)
        reg_param = 1 / (num_train * _COEFFICIENT_PRIOR_SCALE**2)
        model = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4
        ).fit(features.where(is_train))
        scored = model.transform(features).withColumn(
            "score", vector_to_array("probability")[1]
        )
    contacts = scored.select("us", "conviventePersonId", "split", "label", "score")
    metrics = _evaluate_holdout(contacts.where(col("split") == "holdout"))
    log.info("learned from %d contacts; %s", num_train, metrics)
    return RiskScores(contacts, metrics)


def _feature_columns() -> dict[str, Column]:
    is_partner = col("relationship") == codes.PARTNER_LINK
    return {
        "facility": col("us"),
        "link_type": col("relationship"),
        "link_and_sex": concat_ws("|", is_partner, sex("personContactGender")),
        "link_and_age": concat_ws("|", is_partner, age_band("personContactAge")),
        "contact_age": age_band("personContactAge"),
        "contact_is_child": col("personContactAge") < codes.ADULT_AGE,
        "index_age": age_band("personIndexAge"),
        "index_sex": sex("personIndexGender"),
        "baseline": col("hivTestResultId"),
        "site": col("local_teste"),
        "service": col("indexOrigemCi"),
        "index_treated": col("artStartDate").isNotNull(),
        "has_phone": col("telefone").isNotNull(),
        "has_address": match_key("indexAddress") != "",
        "neighbourhood": match_key(substring_index("indexAddress", ";", 1)),
    }


def _evaluate_holdout(holdout: DataFrame) -> HoldoutMetrics:
    num_rows, mean_label, mean_score = holdout.agg(
        count("*"), avg("label"), avg("score")
    ).first()
    has_both_labels = num_rows > 0 and 0 < mean_label < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout)
        if has_both_labels
        else None
    )
    return HoldoutMetrics(num_rows, mean_label, mean_score, auc)
