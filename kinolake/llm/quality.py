"""A document quality classifier, co-trained from few labels (Blum and Mitchell, 1998).

One logistic regression model uses only content features, and another only page metadata. In each
round, both score every unlabelled document on Spark, and each model's most confident predictions
become pseudo-labels for the other. Finally, both are calibrated on out-of-fold predictions, and a
third model is stacked on their calibrated logits.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.functions.binding import let
from kinolake.llm.batches import fields
from kinolake.llm.quality_views import VIEWS, build_feature_views
from kinolake.llm.rows import bounded_sample, text_or_empty
from kinolake.operators.joins import skew_join
from kinolake.operators.ranking import top_k_per_group
from kinolake.sources.scratch import Scratch

_NUM_FOLDS = 5
_NUM_POOLS = 256
_L2_PENALTY = 0.01
_PSEUDO_LABEL_WEIGHT = 0.25


class _LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def odds_column(self, features: Column) -> Column:
        products = F.zip_with(
            features, F.lit(self.weights), lambda value, weight: value * weight
        )
        return F.aggregate(
            products, F.lit(self.bias), lambda total, product: total + product
        )


class _Examples(NamedTuple):
    features: np.ndarray
    good: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> _Examples:
        return _Examples(*(column[mask] for column in self))


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, their stacking model, and the pseudo-label count per view.

    A model without views is untrained and scores every text that has words as 0.5.
    """

    views: dict[str, _LinearModel]
    combination: _LinearModel | None
    pseudo_labels: dict[str, int]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, its probabilities of good quality, and a ``keep`` flag.

        The probabilities are ``content_score``, ``metadata_score`` and the combined ``score``. A
        text that is null or has no words scores 0. The output has one row per input row.
        """
        scored = documents.select("doc_id", fields(self._scores(documents)))
        return scored.withColumn("keep", F.col("score") >= threshold)

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return documents.where(self._scores(documents)["score"] >= threshold)

    def _scores(self, documents: DataFrame) -> Column:
        def predict_probabilities(features: Column) -> Column:
            logits = dict.fromkeys(
                [*(f"{view}_score" for view in VIEWS), "score"], F.lit(0.0)
            )
            if self.views:
                view_logits = [
                    self.views[view].odds_column(features[view]) for view in VIEWS
                ]
                logits = dict(
                    zip(
                        logits,
                        [
                            *view_logits,
                            self.combination.odds_column(F.array(view_logits)),
                        ],
                    )
                )
            has_words = features["content"].isNotNull()
            return F.struct(
                *(
                    F.when(has_words, 1 / (1 + F.exp(-logit)))
                    .otherwise(0.0)
                    .alias(name)
                    for name, logit in logits.items()
                )
            )

        return let(build_feature_views(documents.columns), predict_probabilities)


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    exchanges: int = 3,
    per_exchange: int = 500,
    min_confidence: float = 0.9,
    max_labelled: int = 10_000,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, and ``quality`` 1 or 0) and on the unlabelled documents.

    The models are fitted on at most ``max_labelled`` labelled documents. In each of ``exchanges``
    rounds, a view produces at most ``per_exchange`` pseudo-labels with at least ``min_confidence``.
    This quota is capped at the number of labels and split according to their class distribution.

    Labels that are null, conflict, or match no document with words are ignored. Unless both
    classes remain, the model has no views. Other columns are ignored.
    """
    labels_by_doc = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = labels_by_doc.agg(F.avg("quality").alias("good")).where(
        F.col("good").isin(0, 1)
    )
    features = documents.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        fields(build_feature_views(documents.columns)),
    )
    with Scratch(documents.sparkSession, "quality") as scratch:
        non_empty = features.where(F.col("content").isNotNull())
        joined = scratch.materialize(
            skew_join(non_empty, valid_labels, "doc_id", "left")
        )
        sample = bounded_sample(
            joined.dropna(subset="good"), max_labelled, "doc_id", "text_hash"
        )
        labelled = sample.toArrow()
        targets = labelled["good"].to_numpy()
        if len(set(targets)) < 2:
            return QualityModel({}, None, dict.fromkeys(VIEWS, 0))

        examples = {view: [_to_examples(labelled, view, 1.0)] for view in VIEWS}
        quota = min(per_exchange, len(targets)) * np.array(
            [1 - targets.mean(), targets.mean()]
        )
        unlabelled = joined.where(F.col("good").isNull()).drop("good")
        for _ in range(exchanges):
            models = {view: _fit_logistic_regression(*examples[view]) for view in VIEWS}
            pseudo_labels = _select_most_confident(
                unlabelled, models, np.ceil(quota), min_confidence
            )
            for view in VIEWS:
                from_other_view = pseudo_labels.filter(
                    pseudo_labels["teacher"].to_numpy() != view
                )
                if len(from_other_view):
                    examples[view].append(
                        _to_examples(from_other_view, view, _PSEUDO_LABEL_WEIGHT)
                    )
            # Small enough to broadcast: at most per_exchange rows for each view.
            used_hashes = documents.sparkSession.createDataFrame(
                pseudo_labels.select(["text_hash"])
            )
            unlabelled = unlabelled.join(
                F.broadcast(used_hashes), "text_hash", "left_anti"
            )
    return _calibrate_and_combine(
        examples, labelled["text_hash"].to_numpy() % _NUM_FOLDS
    )


def _select_most_confident(
    unlabelled: DataFrame,
    models: dict[str, _LinearModel],
    quota: np.ndarray,
    min_confidence: float,
) -> pa.Table:
    """Return the most confident predictions of each class for each view (``teacher``)."""
    view_logits = (
        F.struct(
            F.lit(view).alias("teacher"), model.odds_column(F.col(view)).alias("odds")
        )
        for view, model in models.items()
    )
    scored = unlabelled.select("*", F.inline(F.array(*view_logits)))
    confident = scored.where(1 / (1 + F.exp(-F.abs("odds"))) >= min_confidence)
    confident = confident.withColumn("good", (F.col("odds") > 0).cast("int"))
    order = [F.abs("odds").desc(), "text_hash", "doc_id"]
    # Compute the top k in two stages to avoid shuffling every task's candidates to only four tasks.
    top_k = confident.withColumn("pool", F.spark_partition_id() % _NUM_POOLS)
    for group_keys in (["teacher", "good", "pool"], ["teacher", "good"]):
        top_k = top_k_per_group(top_k, group_keys, order, int(quota.max()))
    pseudo_labels = top_k.where(F.col("place") <= F.lit(quota)[F.col("good")]).toArrow()
    return pseudo_labels.sort_by(
        [(name, "ascending") for name in ("teacher", "good", "place")]
    )


def _calibrate_and_combine(
    examples: dict[str, list[_Examples]], folds: np.ndarray
) -> QualityModel:
    """Platt-scale each view on its out-of-fold logits, and fit a stacking model to the results."""
    labels = examples[VIEWS[0]][0].good
    # Platt's smoothed targets prevent overconfidence when the classes are perfectly separable.
    targets = np.where(
        labels,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / (len(labels) - labels.sum() + 2),
    )
    view_models, view_logits = {}, []
    for view, (labelled, *pseudo_labelled) in examples.items():
        oof_logits = np.empty((len(labels), 1))
        for fold in np.unique(folds):
            model = _fit_logistic_regression(
                labelled.where(folds != fold), *pseudo_labelled
            )
            oof_logits[folds == fold, 0] = model.odds(labelled.features[folds == fold])
        calibrator = _fit_logistic_regression(
            _Examples(oof_logits, targets, labelled.weights), around=1.0, penalty=1.0
        )
        view_logits.append(calibrator.odds(oof_logits))
        model, (slope,) = (
            _fit_logistic_regression(labelled, *pseudo_labelled),
            calibrator.weights,
        )
        view_models[view] = _LinearModel(
            slope * model.weights, float(slope * model.bias + calibrator.bias)
        )
    stacking_examples = _Examples(
        np.column_stack(view_logits), targets, np.ones(len(labels))
    )
    pseudo_label_counts = {
        view: sum(len(batch.good) for batch in examples[view][1:]) for view in VIEWS
    }
    return QualityModel(
        view_models,
        _fit_logistic_regression(stacking_examples, around=1 / len(VIEWS), penalty=1.0),
        pseudo_label_counts,
    )


def _to_examples(table: pa.Table, view: str, weight: float) -> _Examples:
    features = table[view].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    return _Examples(
        features, table["good"].to_numpy().astype(float), np.full(len(table), weight)
    )


def _fit_logistic_regression(
    *batches: _Examples, around: float = 0.0, penalty: float = _L2_PENALTY
) -> _LinearModel:
    """Fit logistic regression by damped Newton steps, with an L2 penalty centred on ``around``."""
    features, targets, sample_weights = (
        np.concatenate(column) for column in zip(*batches)
    )
    design = np.column_stack([features, np.ones(len(targets))])
    prior_mean = np.append(np.full(features.shape[1], around), 0.0)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + penalty / 2 * np.square(candidate - prior_mean).sum()

    coefs = np.zeros(len(prior_mean))
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (sample_weights * (probs - targets)) + penalty * (
            coefs - prior_mean
        )
        scaled = design * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(prior_mean)), gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = loss(coefs)
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs -= step
    return _LinearModel(coefs[:-1], float(coefs[-1]))
