"""Semi-supervised document quality classification using co-training (Blum and Mitchell).

One logistic regression uses only content features and another only page metadata. In each round, both score all
unlabelled documents and pass their most confident predictions to each other as pseudo-labels. Each view is calibrated
on out-of-fold predictions against ground-truth labels, and the same predictions are used to fit the ensemble weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import mix_hash
from starmart.llm.fitting import fit_logistic, linear_scores, sigmoid
from starmart.llm.frames import hash_sample, map_batches, store
from starmart.llm.quality_views import VIEWS, build_feature_views, unpack_view
from starmart.operators.joins import anti_join
from starmart.operators.ordering import get_top_n_per_group

_NUM_FOLDS = 3
_PENALTIES = {"content": 0.01, "metadata": 0.5}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Training uses at most ``max_labels`` ground-truth labels. Each round pseudo-labels up to
    ``handed`` documents per view and class, each with a calibrated probability of at least ``confidence``.
    """

    max_labels: int = 20_000
    exchanges: int = 3
    handed: int = 250
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights per view, ensemble weights, and the number of pseudo-labels each view received."""

    weights: dict[str, np.ndarray]
    combination: np.ndarray
    received: dict[str, int]

    def score(self, views: DataFrame) -> DataFrame:
        """Predict the overall and per-view probability of good quality for each ``build_feature_views`` row."""

        def score_batch(batch: pa.RecordBatch) -> dict:
            logits = {
                view: linear_scores(
                    unpack_view(batch, view).astype(float), self.weights[view]
                )
                for view in VIEWS
            }
            combined_logits = linear_scores(
                np.column_stack([logits[view] for view in VIEWS]), self.combination
            )
            return {"doc_id": batch["doc_id"], "score": sigmoid(combined_logits)} | {
                v: sigmoid(logits[v]) for v in VIEWS
            }

        return map_batches(
            views,
            score_batch,
            "doc_id bigint, score double, content double, metadata double",
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1), and score every row of ``docs``.

    The result has ``doc_id`` and three probabilities of quality 1: ``score``, ``content_score`` and ``metadata_score``.
    Texts are never truncated. Null text is treated as empty, and a null source or language is a separate category. Rows
    with a null or duplicate id are scored normally. Null labels are ignored, conflicting labels resolve to 0, and every
    score is 0.5 if there are no labels. Ties in confidence go to the smaller id. Other columns are ignored, and empty
    input produces empty output.
    """
    views = store(build_feature_views(docs))
    return (
        co_train(views, labels, config)
        .score(views)
        .withColumnsRenamed({v: f"{v}_score" for v in VIEWS})
    )


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit the model on the materialized output of ``build_feature_views``."""
    labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    labels = store(labels.agg(F.min("quality").cast("double").alias("label")))
    labelled = _collect_views(hash_sample(labels, config.max_labels, "doc_id"), views)
    pseudo_labelled = labelled.slice(0, 0).append_column(
        "teacher", pa.array([], pa.string())
    )
    model = _fit_quality_model(labelled, pseudo_labelled)
    for _ in range(config.exchanges):
        predictions = anti_join(model.score(views), labels, "doc_id").unpivot(
            "doc_id", list(VIEWS), "teacher", "good"
        )
        existing_keys = views.sparkSession.createDataFrame(
            pseudo_labelled.select(["doc_id", "teacher"])
        )
        candidates = predictions.dropna().join(
            F.broadcast(existing_keys), ["doc_id", "teacher"], "left_anti"
        )
        new_examples = _collect_views(_select_pseudo_labels(candidates, config), views)
        if not len(new_examples):
            break
        pseudo_labelled = pa.concat_tables(
            [pseudo_labelled, new_examples], promote_options="default"
        )
        model = _fit_quality_model(labelled, pseudo_labelled)
    return model


def _select_pseudo_labels(
    predictions: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    uncertainty = F.least("good", 1 - F.col("good"))
    confident_predictions = predictions.where(
        uncertainty <= 1 - config.confidence
    ).withColumn("label", F.round("good"))
    top_predictions = get_top_n_per_group(
        confident_predictions,
        ["teacher", "label"],
        [uncertainty, "doc_id"],
        config.handed,
        "place",
    )
    return top_predictions.select("doc_id", "label", "teacher")


def _collect_views(selected_docs: DataFrame, views: DataFrame) -> pa.Table:
    """Collect one pair of feature views per row of ``selected_docs``, which must be small enough for the driver."""
    min_views = F.min(F.struct(*VIEWS)).alias("views")
    examples = (
        views.join(F.broadcast(selected_docs), "doc_id")
        .groupBy(*selected_docs.columns)
        .agg(min_views)
    )
    return (
        examples.select(*selected_docs.columns, "views.*").toArrow().sort_by("doc_id")
    )


def _fit_quality_model(labelled: pa.Table, pseudo_labelled: pa.Table) -> QualityModel:
    weights = {}
    pseudo_label_counts = {}
    oof_logits = []
    for view in VIEWS:
        pseudo_examples = pseudo_labelled.filter(pc.field("teacher") != view)
        weights[view], logits = _fit_calibrated(view, labelled, pseudo_examples)
        pseudo_label_counts[view] = len(pseudo_examples)
        oof_logits.append(logits)
    ensemble_weights = fit_logistic(
        np.column_stack(oof_logits),
        labelled["label"].to_numpy(),
        1.0,
        np.array([0.5, 0.5, 0]),
    )
    return QualityModel(weights, ensemble_weights, pseudo_label_counts)


def _fit_calibrated(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean weights across folds and the labelled rows' out-of-fold logits, both after Platt scaling."""
    features = np.vstack(
        [unpack_view(labelled, view), unpack_view(pseudo_labelled, view)]
    )
    labels = np.concatenate(
        [labelled["label"].to_numpy(), pseudo_labelled["label"].to_numpy()]
    )
    folds = mix_hash(labelled["doc_id"].to_numpy()) % _NUM_FOLDS
    models, oof_logits = [], np.zeros(len(labelled))
    for fold in range(_NUM_FOLDS):
        val_indices = np.flatnonzero(folds == fold)
        models.append(
            fit_logistic(
                np.delete(features, val_indices, 0),
                np.delete(labels, val_indices),
                _PENALTIES[view],
            )
        )
        oof_logits[val_indices] = linear_scores(features[val_indices], models[-1])
    slope, intercept = fit_logistic(
        oof_logits[:, None], labels[: len(labelled)], 1.0, np.array([1.0, 0])
    )
    weights = slope * np.mean(models, axis=0)
    weights[-1] += intercept
    return weights, slope * oof_logits + intercept
