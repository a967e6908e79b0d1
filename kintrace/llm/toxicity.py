"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is also learned from the labels, so the approach works for any language. Fitting the trees on the texts that
the lexicon was learned from would leak the labels and cause overfitting. Examples are therefore split into folds, and
each example's features come from an out-of-fold lexicon. One fold is also held out from the trees for calibration.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    greatest,
    lit,
    row_number,
    sqrt,
    xxhash64,
)

from kintrace.llm import blocks
from kintrace.llm.corpus import doc_id, valid_utf8_text
from kintrace.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    compute_dense_features,
    extract_term_occurrences,
)
from kintrace.storage.workspace import materialize

_NUM_FOLDS = 4
# Minimum lift: the Wilson lower bound of a term's toxic rate, rescaled so that the base rate is 0 and always toxic is 1.
_STRONG_LIFT, _WEAK_LIFT = 0.5, 0.25
_EXAMPLES_PER_TASK = 20_000
# Calibration maps whole ranges of raw probabilities to one value. Blend in the raw probability to preserve the ranking.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most `max_examples` labelled documents are sampled by id hash, and the lexicon includes
    every predictive term in them. `known_terms` must be lowercase and are strong terms regardless of the labels.
    """

    max_examples: int = 50_000
    known_terms: Sequence[str] = ()
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A `lexicon` with classifier and calibration `stages`. If `stages` is None, every text scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon = Lexicon()
    stages: PipelineModel | None = None


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null ids and other label values are ignored. An id with conflicting labels counts as toxic, and an id with multiple
    texts is deduplicated to one. Each class needs two distinct texts, one to fit the trees and one to calibrate them.
    Otherwise the model has no trees and predicts the fraction of toxic examples, or 0 if there are no examples.
    """
    examples = _sample_examples(docs, labels, config.max_examples)
    class_counts = np.zeros((_NUM_FOLDS, 2), int)
    for fold, label, count in examples.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not class_counts[:2].all():
        return ToxicityModel(base_rate)

    *out_of_fold_lexicons, lexicon = _build_fold_lexicons(examples, base_rate, config)
    features_df = materialize(_add_features(examples, out_of_fold_lexicons))
    features_df = features_df.coalesce(
        1 + int(class_counts.sum()) // _EXAMPLES_PER_TASK
    ).sortWithinPartitions("features", "label")
    train_df = features_df.where("fold > 0")
    calibration_df = features_df.where("fold = 0")
    gbt = GBTClassifier(
        maxIter=config.trees, maxDepth=config.depth, stepSize=config.learning_rate
    )
    gbt_model = gbt.setMaxBins(128).setSeed(0).fit(train_df)
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    )
    return ToxicityModel(
        base_rate, lexicon, Pipeline(stages=[gbt_model, calibrator]).fit(calibration_df)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that it is toxic based only on its full text.

    A null text is scored as an empty string. Null and duplicate ids are preserved.
    """
    if model.stages is None:
        return docs.select(doc_id(), lit(model.base_rate).alias("score"))
    features_df = _add_features(
        docs.select(doc_id(), lit(0).alias("fold"), valid_utf8_text()), [model.lexicon]
    )
    score = (1 - _TIE_BREAK) * col("calibrated") + _TIE_BREAK * vector_to_array(
        "probability"
    )[1]
    return model.stages.transform(features_df).select("doc_id", score.alias("score"))


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows of `label`, `fold` and `text`, assigning each label's distinct texts to folds round-robin."""
    toxic = col("toxic").cast("int")
    sampled = (
        labels.where(doc_id().isNotNull() & toxic.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max(toxic).alias("label"))
    )
    sampled = sampled.join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled = sampled.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = (
        docs.select(doc_id(), valid_utf8_text())
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
    )
    texts = materialize(
        texts.agg(F.max("text").alias("text")).withColumn("draw", xxhash64("text"))
    )
    row_index = row_number().over(Window.partitionBy("label").orderBy("draw")) - 1
    folds = materialize(
        texts.select("label", "draw")
        .distinct()
        .withColumn("fold", row_index % _NUM_FOLDS)
    )
    return texts.join(broadcast(folds), ["label", "draw"]).select(
        "label", "fold", "text"
    )


def _add_features(df: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Replace `text` with a `features` vector, using the lexicon indexed by each row's `fold`."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                fold_batch = (
                    batch.filter(batch["fold"].to_numpy() == fold)
                    if len(lexicons) > 1
                    else batch
                )
                for block in blocks.row_blocks([fold_batch]):
                    features = compute_dense_features(block["text"], lexicon).ravel()
                    features = blocks.to_list_array(
                        features, len(FEATURE_NAMES) * np.arange(len(block) + 1)
                    )
                    yield block.drop_columns("text").append_column("features", features)

    features_df = df.mapInArrow(
        featurize, f"{df.drop('text').schema.toDDL()}, features array<double>"
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _build_fold_lexicons(
    examples: DataFrame, base_rate: float, config: TrainingConfig
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.row_blocks(batches, 2 * blocks.BLOCK_BYTES):
            group_ids = 2 * block["fold"].to_numpy() + block["label"].to_numpy()
            for terms, term_idx, text_idx in extract_term_occurrences(block["text"]):
                counts = np.bincount(
                    group_ids[text_idx] * len(terms) + term_idx,
                    minlength=len(count_cols) * len(terms),
                )
                yield pa.record_batch(
                    [terms, *counts.reshape(len(count_cols), -1)], ["term", *count_cols]
                )

    count_cols = [
        f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
    ]
    term_counts = examples.mapInArrow(
        count_terms,
        ", ".join(["term string", *[f"{name} long" for name in count_cols]]),
    )
    term_counts = term_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )

    def compute_lift(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
        clean, toxic = (
            sum(col(f"{label}_{fold}") for fold in folds)
            for label in ("clean", "toxic")
        )
        return (_wilson_lower_bound(toxic, clean) - base_rate) / (1 - base_rate)

    term_lifts = term_counts.select(
        "term", array(*map(compute_lift, range(_NUM_FOLDS + 1))).alias("lifts")
    )
    term_lifts = sorted(term_lifts.where(array_max("lifts") >= _WEAK_LIFT).collect())
    return [
        Lexicon(
            strong=[
                *config.known_terms,
                *(term for term, lifts in term_lifts if lifts[i] >= _STRONG_LIFT),
            ],
            weak=[
                term
                for term, lifts in term_lifts
                if _WEAK_LIFT <= lifts[i] < _STRONG_LIFT
            ],
        )
        for i in range(_NUM_FOLDS + 1)
    ]


def _wilson_lower_bound(successes: Column, failures: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for the success rate."""
    trials = successes + failures
    return (
        successes
        + z**2 / 2
        - z * sqrt(successes * failures / greatest(trials, lit(1)) + z**2 / 4)
    ) / (trials + z**2)
