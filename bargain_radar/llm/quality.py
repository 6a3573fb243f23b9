"""Semi-supervised document quality classifier, trained from a small label set by co-training.

One classifier uses text content and the other uses page metadata (see `quality_views`). In each
round, each classifier scores all unlabelled documents and its most confident predictions become
pseudo-labels for the other. Both are then calibrated on held-out labels, and a document's final
score blends the two calibrated predictions.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.llm.batches import doc_id, apply_text_udf, repartition_small_corpus
from bargain_radar.llm.labels import sample_labels
from bargain_radar.llm.linear import LinearModel, fit_linear, logistic_loss
from bargain_radar.llm.quality_views import (
    VIEWS_SCHEMA,
    VIEWS,
    both_views,
    unpack_features,
)
from bargain_radar.shipping import ship_package
from bargain_radar.sources.scratch import materialize, scratch_scope

QUALITY_THRESHOLD = 0.5

_CALIBRATION_FOLDS = 4
_L2_PENALTY = 0.1
_CALIBRATION_L2_PENALTY = 1.0
_PSEUDO_LABEL_WEIGHT = 0.25


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models for the log-odds of good quality, and a model that blends them."""

    views: dict[str, LinearModel]
    blend: LinearModel


def build_document_views(
    docs: DataFrame, metadata_cols: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Return each row's `doc_id` and both feature views.

    The result is materialized to scratch storage so that texts are read only once. Null text is
    treated as empty, and null metadata as missing.
    """
    metadata_values = (
        F.col(name).cast("string").cast("binary") for name in metadata_cols
    )
    views_col = apply_text_udf(
        docs.sparkSession, both_views, VIEWS_SCHEMA, *metadata_values
    )
    views_df = repartition_small_corpus(
        docs.select(doc_id(), "text", *metadata_cols)
    ).select("doc_id", views_col.alias("views"))
    return materialize(views_df.select("doc_id", "views.*"))


def co_train(
    views: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    rounds: int = 3,
    per_round: int = 500,
    min_confidence: float = 0.9,
) -> QualityModel:
    """Co-train a model on the `quality` column of `labels`, sampling at most `max_documents` rows.

    In each of the `rounds`, each view pseudo-labels up to `per_round` documents per class with a
    predicted probability of at least `min_confidence`. Ties are broken by a hash of the id. If the
    labels are empty or contain only one class, the model gives every document the same score.
    """
    sampled_labels = materialize(sample_labels(labels, "quality", views, max_documents))
    labelled = _collect_examples(views, sampled_labels)
    classes = labelled["label"].to_numpy()
    if classes.all() or not classes.any():
        prior_log_odds = np.log((classes.sum() + 1) / ((~classes).sum() + 1))
        return QualityModel({}, LinearModel(np.zeros(len(VIEWS)), prior_log_odds))

    rank_in_class = np.where(classes, classes.cumsum(), (~classes).cumsum())
    is_holdout = rank_in_class % _CALIBRATION_FOLDS == 0
    seed_set = labelled.filter(~is_holdout)
    train_sets = dict.fromkeys(VIEWS, seed_set)
    models = {view: _fit_view(view, seed_set, len(seed_set)) for view in VIEWS}
    used_ids = sampled_labels.select("doc_id")
    for _ in range(rounds):
        unlabelled = views.dropna(subset="doc_id").join(
            F.broadcast(used_ids), "doc_id", "left_anti"
        )
        pseudo_labels = _select_most_confident(
            unlabelled, models, per_round, min_confidence
        )
        pseudo_examples = _collect_examples(views, pseudo_labels)
        for view in VIEWS:
            new_examples = pseudo_examples.filter(
                pseudo_examples["teacher"].to_numpy() != view
            )
            new_examples = new_examples.select(seed_set.column_names).cast(
                seed_set.schema
            )
            train_sets[view] = pa.concat_tables([train_sets[view], new_examples])
            models[view] = _fit_view(view, train_sets[view], len(seed_set))
        used_ids = used_ids.union(pseudo_labels.select("doc_id"))

    positive_rate = labels.filter("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    holdout_has_both_classes = 0 < classes[is_holdout].sum() < is_holdout.sum()
    return _calibrate(
        models,
        labelled.filter(is_holdout) if holdout_has_both_classes else seed_set,
        positive_rate,
    )


def score_quality(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, blended `score`, `predicted` label and per-view scores.

    `predicted` is 1 if the score is at least `QUALITY_THRESHOLD`. Rows are scored independently,
    including duplicates and rows with a null `doc_id`.
    """
    log_odds_df = _predict_log_odds(views, model.views)
    terms = (
        F.col(view) * float(weight) for view, weight in zip(VIEWS, model.blend.weights)
    )
    score = _sigmoid(sum(terms, F.lit(float(model.blend.bias))))
    return log_odds_df.select(
        "doc_id",
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        *(_sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _predict_log_odds(views: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    ship_package(views.sparkSession)

    def predict_view(view: str) -> Column:
        if view not in models:
            return F.lit(0.0)

        def predict_batch(packed: pa.Array) -> pa.Array:
            return pa.array(models[view](unpack_features(view, packed).astype(float)))

        return F.arrow_udf(predict_batch, "double")(view)

    return views.select("doc_id", *(predict_view(view).alias(view) for view in VIEWS))


def _collect_examples(views: DataFrame, labels: DataFrame) -> pa.Table:
    """Join a size-limited set of labels to both feature views and collect it to the driver."""
    examples = views.join(F.broadcast(labels), "doc_id").dropDuplicates(labels.columns)
    return examples.toArrow().sort_by([(name, "ascending") for name in labels.columns])


def _select_most_confident(
    unlabelled: DataFrame,
    models: dict[str, LinearModel],
    limit: int,
    min_confidence: float,
) -> DataFrame:
    """Return up to `limit` of the most confident predictions per view (`teacher`) and `label`."""
    with scratch_scope():
        log_odds_df = materialize(_predict_log_odds(unlabelled, models))
        top_predictions = [
            log_odds_df.filter(
                sign * F.col(view)
                >= float(np.log(min_confidence / (1 - min_confidence)))
            )
            .orderBy(-sign * F.col(view), F.xxhash64("doc_id"))
            .limit(limit)
            .select(
                "doc_id", F.lit(sign > 0).alias("label"), F.lit(view).alias("teacher")
            )
            for view in VIEWS
            for sign in (1, -1)
        ]
        pseudo_labels = reduce(DataFrame.union, top_predictions)
        return unlabelled.sparkSession.createDataFrame(
            pseudo_labels.toArrow(), pseudo_labels.schema
        )


def _fit_view(view: str, examples: pa.Table, num_true_labels: int) -> LinearModel:
    """Fit one view's classifier to `examples`, whose first `num_true_labels` rows have true labels.

    The remaining rows are pseudo-labelled, and their total weight is capped at that of the true
    labels.
    """
    pseudo_weight = min(
        _PSEUDO_LABEL_WEIGHT, num_true_labels / max(len(examples) - num_true_labels, 1)
    )
    sample_weights = np.where(
        np.arange(len(examples)) < num_true_labels, 1.0, pseudo_weight
    )
    classes = examples["label"].to_numpy()
    return fit_linear(
        unpack_features(view, examples[view]),
        classes,
        logistic_loss,
        _L2_PENALTY,
        sample_weights,
    )


def _calibrate(
    models: dict[str, LinearModel], calibration_set: pa.Table, positive_rate: float
) -> QualityModel:
    """Platt-scale each view and fit the blend, reweighting classes to match `positive_rate`."""
    classes = calibration_set["label"].to_numpy()
    sample_positive_rate = classes.mean()
    sample_weights = np.where(
        classes,
        positive_rate / sample_positive_rate,
        (1 - positive_rate) / (1 - sample_positive_rate),
    )

    def fit_calibrator(*log_odds: np.ndarray) -> LinearModel:
        inputs = np.column_stack(log_odds).astype(float)
        return fit_linear(
            inputs, classes, logistic_loss, _CALIBRATION_L2_PENALTY, sample_weights
        )

    features = {view: unpack_features(view, calibration_set[view]) for view in VIEWS}
    calibrated = {}
    for view, model in models.items():
        platt = fit_calibrator(model(features[view]))
        slope = platt.weights[0]
        calibrated[view] = LinearModel(
            slope * model.weights, slope * model.bias + platt.bias
        )
    return QualityModel(
        calibrated,
        fit_calibrator(*(calibrated[view](features[view]) for view in VIEWS)),
    )
