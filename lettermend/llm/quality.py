"""Semi-supervised document quality classification by co-training (Blum and Mitchell, 1998).

Two logistic regression models are trained on separate feature views: text content and page
metadata. In each round, both score every unlabelled document, and each model's high-confidence
predictions become pseudo-labels for the other. The final score is a weighted combination of their
calibrated predictions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lettermend.llm.quality_views import VIEW_DIMENSIONS, with_feature_views
from lettermend.llm.support.arrays import from_blobs
from lettermend.llm.support.learning import sigmoid
from lettermend.llm.support.sampling import draw, sample_rows
from lettermend.llm.support.workers import make_column_udf, named
from lettermend.sources.scratch import materialize

_NEWTON_STEPS = 12
# Hold out every fourth labelled document to calibrate and combine the per-view models.
_CALIBRATION_STEP = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    ``max_rows`` caps the labelled sample, and ``max_pseudo_rows`` caps the pseudo-labelled sample
    in each round.
    """

    max_rows: int = 20_000
    max_pseudo_rows: int = 10_000
    rounds: int = 3
    confidence: float = 0.9
    pseudo_weight: float = 0.25
    ridge: float = 0.1


@dataclass(frozen=True)
class Logistic:
    """Binary logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        sample_weight: np.ndarray,
        ridge: float,
    ) -> "Logistic":
        """Fit with L2 regularization using Newton's method. Targets may be probabilities."""
        design = np.column_stack([features, np.ones(len(features), features.dtype)])
        coef = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ coef.astype(design.dtype))
            grad = (sample_weight * (probs - targets)).astype(
                design.dtype
            ) @ design + ridge * coef
            hessian_weights = sample_weight * probs * (1 - probs)
            scaled = design * np.sqrt(hessian_weights, dtype=design.dtype)[:, None]
            coef -= np.linalg.solve(scaled.T @ scaled + ridge * np.eye(len(coef)), grad)
        return cls(coef[:-1], float(coef[-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return features @ self.weights + self.bias

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Return a copy calibrated on held-out rows using Platt scaling (Platt, 1999)."""
        platt = _fit_platt_scaling(self.log_odds(features)[:, None], labels)
        return Logistic(
            self.weights * platt.weights[0], self.bias * platt.weights[0] + platt.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """Ensemble of calibrated classifiers, one per feature view.

    ``exchanged`` records the number of pseudo-labels each view received in each round.
    """

    views: dict[str, Logistic]
    combination: Logistic
    exchanged: list[dict[str, int]]

    @classmethod
    def fit(
        cls, features_df: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
    ) -> "QualityModel":
        """Co-train on rows with ``doc_id``, both feature views and a ``label`` of 0, 1 or null."""
        keyed_df = features_df.withColumn("draw", draw("doc_id", *VIEW_DIMENSIONS))
        labelled = sample_rows(
            keyed_df.filter("isnotnull(label)"), settings.max_rows
        ).toArrow()
        labels = labelled["label"].to_numpy()
        features = {
            view: _decode_feature_matrix(view, labelled[view])
            for view in VIEW_DIMENSIONS
        }
        is_holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            class_indices = np.flatnonzero(labels == label)
            is_holdout[class_indices[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]] = True

        def fit_view(
            view: str, pseudo_features: np.ndarray, pseudo_labels: np.ndarray
        ) -> Logistic:
            train_features = np.concatenate(
                [features[view][~is_holdout], pseudo_features]
            )
            targets = np.concatenate([labels[~is_holdout], pseudo_labels])
            # Keep the total weight of pseudo-labels below that of true labels, regardless of count.
            num_labelled = len(train_features) - len(pseudo_features)
            pseudo_weight = settings.pseudo_weight * min(
                1, num_labelled / max(1, len(pseudo_features))
            )
            sample_weight = np.where(
                np.arange(len(train_features)) < num_labelled, 1, pseudo_weight
            )
            model = Logistic.fit(train_features, targets, sample_weight, settings.ridge)
            return model.calibrated(features[view][is_holdout], labels[is_holdout])

        models = {
            view: fit_view(view, features[view][:0], labels[:0])
            for view in VIEW_DIMENSIONS
        }
        pseudo_label_counts = []
        for _ in range(settings.rounds):
            pseudo_labelled = _generate_pseudo_labels(
                keyed_df.filter("isnull(label)"), models, settings
            )
            models = {
                view: fit_view(view, *pseudo_labelled[view]) for view in VIEW_DIMENSIONS
            }
            pseudo_label_counts.append(
                {view: len(pseudo_labelled[view][1]) for view in VIEW_DIMENSIONS}
            )
        log_odds = np.column_stack(
            [
                models[view].log_odds(features[view][is_holdout])
                for view in VIEW_DIMENSIONS
            ]
        )
        return cls(
            models,
            _fit_platt_scaling(log_odds, labels[is_holdout]),
            pseudo_label_counts,
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Score documents from their feature views. See ``score_documents`` for the schema."""
        view_weights = zip(VIEW_DIMENSIONS, self.combination.weights.tolist())
        weighted_sum = sum(
            F.col(f"{view}_odds") * weight for view, weight in view_weights
        )
        score = _to_probability(weighted_sum + self.combination.bias)
        return _with_log_odds(features_df, self.views).select(
            "doc_id",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            *(
                _to_probability(F.col(f"{view}_odds")).alias(f"{view}_score")
                for view in VIEW_DIMENSIONS
            ),
        )


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    metadata_columns: Sequence[str] = ("source", "lang"),
    label_column: str = "quality",
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Co-train on a partially labelled corpus (1 = good, 0 = poor) and score every document.

    Returns one row per input row: ``doc_id``, ``score``, ``predicted`` (1 if ``score`` >= 0.5),
    and the per-view ``content_score`` and ``metadata_score``.

    Texts are never truncated, and null text is treated as empty. Null metadata is treated as a
    regular value. Labels other than 0 and 1 are ignored, and conflicting labels for an ID resolve
    to 0. Rows with a null ID are unlabelled, and rows are not deduplicated. With no labels, every
    score is 0.5. Empty input returns no rows.
    """
    valid_labels_df = labels.select(
        named(id_column).alias("doc_id"), named(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    features_df = with_feature_views(docs, id_column, text_column, metadata_columns)
    features_df = materialize(features_df.join(deduped_labels_df, "doc_id", "left"))
    return QualityModel.fit(features_df, settings).score(features_df)


def _generate_pseudo_labels(
    unlabelled_df: DataFrame, models: dict[str, Logistic], settings: CoTrainingConfig
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return features and pseudo-labels per view, using the other view's confident predictions."""
    threshold = float(np.log(settings.confidence / (1 - settings.confidence)))
    max_abs_log_odds = F.greatest(*(F.abs(f"{view}_odds") for view in VIEW_DIMENSIONS))
    confident_df = _with_log_odds(unlabelled_df, models).filter(
        max_abs_log_odds >= threshold
    )
    sample = sample_rows(confident_df, settings.max_pseudo_rows).toArrow()
    pseudo_labelled = {}
    for student, teacher in zip(VIEW_DIMENSIONS, reversed(VIEW_DIMENSIONS)):
        log_odds = sample[f"{teacher}_odds"].to_numpy()
        mask = abs(log_odds) >= threshold
        pseudo_labelled[student] = (
            _decode_feature_matrix(student, sample[student])[mask],
            log_odds[mask] > 0,
        )
    return pseudo_labelled


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> Logistic:
    """Fit a logistic model on columns of log-odds using Platt's smoothed targets.

    Falls back to averaging the columns if either class is missing.
    """
    num_negative, num_positive = np.bincount(labels, minlength=2)
    if not (num_negative and num_positive):
        return Logistic(np.full(log_odds.shape[1], 1 / log_odds.shape[1]), 0.0)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return Logistic.fit(log_odds, targets, np.ones(len(labels)), ridge=0.1)


def _decode_feature_matrix(view: str, blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        from_blobs(blobs, np.float16)[0]
        .reshape(-1, VIEW_DIMENSIONS[view])
        .astype(np.float32)
    )


def _predict_log_odds(view: str, model: Logistic, blobs: pa.Array) -> pa.Array:
    return pa.array(model.log_odds(_decode_feature_matrix(view, blobs)))


def _with_log_odds(features_df: DataFrame, models: dict[str, Logistic]) -> DataFrame:
    for view, model in models.items():
        predict_udf = make_column_udf(
            features_df.sparkSession, partial(_predict_log_odds, view, model), "double"
        )
        features_df = features_df.withColumn(f"{view}_odds", predict_udf(view))
    return features_df


def _to_probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
